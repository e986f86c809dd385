"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = b"WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Record(NamedTuple):
    """A record's header fields (lowercase keys), content block, and gzip member offset and length."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int


def compute_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, following WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_uri(url: str) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def build_http_header(payload_bytes: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response for an HTML page."""
    lines = "HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"
    return (
        "\r\n".join([*lines, f"Content-Length: {payload_bytes}"]).encode() + _BLANK_LINE
    )


def serialize_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip one record, omitting null fields. The output is deterministic."""
    header_items = {**fields, "Content-Length": len(block)}.items()
    header = "".join(
        f"\r\n{name}: {value}" for name, value in header_items if value is not None
    )
    record = VERSION + header.encode() + _BLANK_LINE + block + _BLANK_LINE
    return gzip.compress(record, level, mtime=0)


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into header fields and body, skipping the start line."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream records from an archive, raising an error if it is corrupt or truncated."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof and (buffer := file.read(_READ_BYTES)):
            parts.append(decompressor.decompress(buffer))
            length += len(buffer)
        buffer = decompressor.unused_data
        message = b"".join(parts)
        fields, body = split_message(message)
        block = body.removesuffix(_BLANK_LINE)
        content_length = fields.get("content-length")
        if not (
            decompressor.eof
            and message.startswith(b"WARC/")
            and content_length == str(len(block))
        ):
            raise ValueError(f"no whole WARC record at byte {offset}")
        yield Record(fields, block, offset, length - len(buffer))
        offset += length - len(buffer)
