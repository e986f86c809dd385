"""Executor-side raw file I/O: write-once storage, hashing and line-aligned block reads.

Spark has no sink that writes one named file per row, and its file sources list all paths in one
process. Passing paths as rows lets the executors handle any number of files on their own.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice, starmap

import pyarrow as pa
from pyarrow import fs

_BATCH_BYTES = 32 << 20
_MAX_CONCURRENT_CALLS = 16
_SEARCH_BYTES = 64 << 10
_MAX_NAME_BYTES = 255
_SPECIAL_NAMES = frozenset(("", ".", ".."))
_LINE_BREAK = re.compile(rb"[\r\n]")
# A byte-order mark and empty lines may come before the header.
_HEADER = re.compile(rb"(?:\xef\xbb\xbf)?[\r\n]*[^\r\n]*")


class RawStore:
    """A file store under a root URI, addressed by relative ``volume_path``."""

    def __init__(self, root: str) -> None:
        self._root = root
        self.remote = not root.startswith("file:")
        if self.remote:
            self._fs, self._base = fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", root)
            )
        else:
            self._fs = fs.LocalFileSystem()
            self._base = re.sub("^file:/+", "/", root)

    def each(self, operation: Callable, *columns: Iterable) -> Iterator:
        """Map ``operation`` over ``columns``, using threads for I/O-bound remote stores."""
        call_args = zip(*columns, strict=True)
        if not self.remote:
            yield from starmap(operation, call_args)
            return
        with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
            while chunk := list(islice(call_args, _MAX_CONCURRENT_CALLS)):
                yield from pool.map(lambda args: operation(*args), chunk)

    def uri(self, volume_path: str) -> str:
        """Return the file's full URI."""
        return f"{self._root}/{_sanitize_path(volume_path)}"

    def holds(self, volume_path: str | None) -> bool:
        """Return whether ``volume_path`` is not ``None`` and points to an existing file."""
        return (
            volume_path is not None
            and self._fs.get_file_info(self._path(volume_path)).is_file
        )

    def open(self, volume_path: str) -> pa.NativeFile:
        """Open the file for reading."""
        return self._fs.open_input_file(self._path(volume_path))

    def write_once(self, volume_path: str, content: bytes) -> bytes:
        """Write ``content`` unless the file exists, and return the bytes read back from storage.

        A temporary file is renamed into place, so readers never see a partial write. Task retries
        are idempotent: identical content is accepted, and a mismatch raises ``FileExistsError``.
        """
        if not self.holds(volume_path):
            path = self._path(volume_path)
            parent_dir = posixpath.dirname(path)
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
            self._fs.create_dir(parent_dir)
            with self._fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            if self.holds(volume_path):
                self._fs.delete_file(temp_path)
            else:
                self._fs.move(temp_path, path)
        stored_content = self.read_block(volume_path, 0, None)
        if stored_content != content:
            raise FileExistsError(
                f"{self.uri(volume_path)} already holds different bytes"
            )
        return stored_content

    def read_block(self, volume_path: str, start: int, end: int | None) -> bytes:
        """Read the header (first non-empty line), followed by the lines between two byte offsets.

        Both offsets advance to the next line break, so adjacent blocks have no gaps or overlaps.
        ``end=None`` reads to the end of the file; with ``start=0`` it returns the exact contents.
        """
        with self.open(volume_path) as file:
            if start == 0 and end is None:
                return file.read()
            header = _read_header(file)
            block_start = _find_offset(file, _LINE_BREAK, max(start, len(header)))
            block_end = (
                file.size()
                if end is None
                else _find_offset(file, _LINE_BREAK, max(end, len(header)))
            )
            return header + file.read_at(block_end - block_start, block_start)

    def header(self, volume_path: str | None) -> bytes | None:
        """Read through the first non-empty line, or return ``None`` if the file is missing."""
        if not self.holds(volume_path):
            return None
        with self.open(volume_path) as file:
            return _read_header(file)

    def content_hash(self, volume_path: str | None) -> str | None:
        """Compute the file's SHA-256 in chunks, or return ``None`` if the file is missing."""
        if not self.holds(volume_path):
            return None
        with self.open(volume_path) as file:
            return hashlib.file_digest(file, "sha256").hexdigest()

    def _path(self, volume_path: str) -> str:
        return f"{self._base}/{_sanitize_path(volume_path)}"


def write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write ``content`` to ``volume_path``, replacing the content column with its size and hash.

    ``stored_as`` holds the sanitized path if it differs from the original, and is null otherwise.
    """
    store = RawStore(root)
    for batch in batches:
        sizes, hashes = [], []
        for content in store.each(
            store.write_once, *_columns_to_lists(batch, "volume_path", "content")
        ):
            sizes.append(len(content))
            hashes.append(hashlib.sha256(content).hexdigest())
        path_pairs = (
            (path, _sanitize_path(path)) for path in batch["volume_path"].to_pylist()
        )
        renamed_paths = [
            sanitized if sanitized != path else None for path, sanitized in path_pairs
        ]
        yield (
            batch.drop_columns(["content"])
            .append_column("source_size", pa.array(sizes, pa.int64()))
            .append_column("content_hash", pa.array(hashes, pa.string()))
            .append_column("stored_as", pa.array(renamed_paths, pa.string()))
        )


def hash_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``file_hash`` column with the SHA-256 of the file at ``volume_path``."""
    store = RawStore(root)
    for batch in batches:
        hashes = list(
            store.each(store.content_hash, *_columns_to_lists(batch, "volume_path"))
        )
        yield batch.append_column("file_hash", pa.array(hashes, pa.string()))


def read_headers(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``header`` column read from the file at ``volume_path``."""
    store = RawStore(root)
    for batch in batches:
        headers = list(
            store.each(store.header, *_columns_to_lists(batch, "volume_path"))
        )
        yield batch.append_column("header", pa.array(headers, pa.binary()))


def read_blocks(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each row's block, replacing the offset columns with ``source_file`` and ``content``."""
    store = RawStore(root)
    for batch in batches:
        passthrough = batch.drop_columns(["block_start", "block_end"])
        paths, starts, ends = _columns_to_lists(
            batch, "volume_path", "block_start", "block_end"
        )
        blocks = zip(
            paths, store.each(store.read_block, paths, starts, ends), strict=True
        )
        uris, contents, buffered_bytes = [], [], 0
        for rows_read, (path, content) in enumerate(blocks, start=1):
            uris.append(store.uri(path))
            contents.append(content)
            buffered_bytes += len(content)
            if buffered_bytes >= _BATCH_BYTES or rows_read == batch.num_rows:
                yield (
                    passthrough.slice(rows_read - len(uris), len(uris))
                    .append_column("source_file", pa.array(uris, pa.string()))
                    .append_column("content", pa.array(contents, pa.binary()))
                )
                uris, contents, buffered_bytes = [], [], 0


def _columns_to_lists(batch: pa.RecordBatch, *names: str) -> list[list]:
    return [batch[name].to_pylist() for name in names]


def _sanitize_path(volume_path: str) -> str:
    """Hash segments that are invalid or allow path traversal, as publisher names are untrusted."""

    def is_safe(segment: str) -> bool:
        is_special = segment in _SPECIAL_NAMES or "\0" in segment
        return not is_special and len(segment.encode()) <= _MAX_NAME_BYTES

    segments = volume_path.split("/")
    # Fast path: nearly every path can be validated as a whole.
    if is_safe(volume_path) and _SPECIAL_NAMES.isdisjoint(segments):
        return volume_path
    return "/".join(
        (
            segment
            if is_safe(segment)
            else "~" + hashlib.sha256(segment.encode()).hexdigest()
        )
        for segment in segments
    )


def _read_header(file: pa.NativeFile, length: int = _SEARCH_BYTES) -> bytes:
    """Read through the end of the first non-empty line. A single read is nearly always enough."""
    header = _HEADER.match(file.read_at(min(length, file.size()), 0))[0]
    return header if len(header) < length else _read_header(file, 2 * length)


def _find_offset(file: pa.NativeFile, pattern: re.Pattern, position: int) -> int:
    """Return the offset of the first match at or after ``position``, or the file size if none."""
    size = file.size()
    for offset in range(position, size, _SEARCH_BYTES):
        if match := pattern.search(file.read_at(_SEARCH_BYTES, offset)):
            return offset + match.start()
    return size
