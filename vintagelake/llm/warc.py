"""Write pages to deduplicated WARC archives and read them back, with I/O on the executors."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vintagelake.llm import warc_format
from vintagelake.llm.arrays import SLICE_SIZE, slice_batches
from vintagelake.operators.joins import join_lookup
from vintagelake.sources.file_io import RawStore
from vintagelake.sources.folders import Folder
from vintagelake.sources.scratch import checkpoint_dataframe

_RECORDS_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("captured_at", pa.timestamp("us", "UTC")),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to", pa.int64()),
        ("refers_to_record", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("payload", pa.binary()),
    ]
)
_PLACEHOLDER_URL = "about:blank"
# Approximate memory overhead of a buffered record, excluding its payload.
_RECORD_BYTES = 1024


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: Column,
    *,
    least_revisit_bytes: int = 0,
    archive_bytes: int = 32 << 20,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return an archive manifest.

    Among pages with identical payloads of at least ``least_revisit_bytes``, the lowest id becomes a
    ``response`` and the rest become ``revisit`` records with no payload. Archives roll over at
    about ``archive_bytes`` and are content-addressed, so task retries are safe. The checkpointed
    manifest lists each ``archive`` that belongs to the output.

    Null html defaults to an empty payload, a null url to ``about:blank`` and a null timestamp to
    the Unix epoch. Pages are never truncated. Rows tied for the lowest id are all responses; a row
    with a null id is a response only if no row with the same payload has an id. Other columns are
    ignored, and empty input writes no archives.
    """
    root = Folder(pages.sparkSession, location).uri
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url").cast("string"), F.lit(_PLACEHOLDER_URL)).alias("url"),
        F.coalesce(captured_at.cast("timestamp"), F.timestamp_seconds(F.lit(0))).alias(
            "time"
        ),
        # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
        F.unhex(F.sha2(payload, 256)).alias("content"),
        F.octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    capture_key = F.when(F.isnotnull("page_id"), F.struct("page_id", "url", "time"))
    originals = (
        captures.filter(F.col("size") >= least_revisit_bytes)
        .groupBy("content")
        .agg(F.min(capture_key).alias("original"), F.count("*").alias("n"))
    )
    duplicate_payloads = checkpoint_dataframe(originals.filter("n > 1").drop("n"))
    joined = join_lookup(
        captures, duplicate_payloads, ["content"], spread_by=["page_id", "url"]
    )
    revisit_target = F.when(
        ~F.col("original.page_id").eqNullSafe(F.col("page_id")), F.col("original")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = RawStore(root)
        members = []
        buffered_bytes = 0
        for batch in slice_batches(batches, "payload"):
            for capture in batch.to_pylist():
                members.append(_serialize_capture(capture, compression_level))
                buffered_bytes += len(members[-1])
                if buffered_bytes >= archive_bytes:
                    yield _store(store, members)
                    members, buffered_bytes = [], 0
        if members:
            yield _store(store, members)

    classified = joined.withColumn("original", revisit_target)
    return checkpoint_dataframe(
        classified.mapInArrow(
            write_partition, "archive string, n_records long, n_bytes long"
        )
    )


def read_archives(archives: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Return one row per ``response`` or ``revisit`` record in the files listed in ``archive``.

    Each file is streamed by one task, and every response is validated against its digest. Rows hold
    the record's fields, the size and digest of its full payload, and its ``offset`` and ``length``
    in the file. ``payload`` is null for revisits, and for all records if ``payloads`` is false.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                for row in _read_captures(archive):
                    rows.append(row if payloads else row | {"payload": None})
                    buffered_bytes += _RECORD_BYTES + len(rows[-1]["payload"] or b"")
                    if buffered_bytes >= SLICE_SIZE:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = archives.select("archive").repartitionByRange(
        num_partitions, "archive"
    )
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def _serialize_capture(capture: dict, compression_level: int) -> bytes:
    original = capture["original"]
    content_hash = capture["content"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, content_hash),
        "WARC-Date": _format_warc_date(capture),
        "WARC-Target-URI": warc_format.escape_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{warc_format.compute_digest(capture['payload'])}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture["page_id"],
    }
    http_header = warc_format.build_http_header(capture["size"])
    if not original:
        return warc_format.serialize_record(
            fields, http_header + capture["payload"], compression_level
        )
    revisit_fields = {
        "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original, content_hash),
        "WARC-Refers-To-Target-URI": warc_format.escape_uri(original["url"]),
        "WARC-Refers-To-Date": _format_warc_date(original),
        "WARC-Truncated": "length",
        "Refers-To-Page-ID": original["page_id"],
    }
    return warc_format.serialize_record(
        fields | revisit_fields, http_header, compression_level
    )


def _format_warc_date(capture: dict) -> str:
    return capture["time"].astimezone(UTC).replace(tzinfo=None).isoformat() + "Z"


def _record_id(capture: dict, content_hash: bytes) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    name = f"{capture['url']} {capture['page_id']} {_format_warc_date(capture)} {content_hash.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _store(store: RawStore, members: list[bytes]) -> pa.RecordBatch:
    content = b"".join(members)
    name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.gz"
    store.write_once(name, content)
    manifest_entry = {
        "archive": store.uri(name),
        "n_records": len(members),
        "n_bytes": len(content),
    }
    return pa.RecordBatch.from_pylist([manifest_entry])


def _read_captures(archive: str) -> Iterator[dict]:
    folder, _, name = archive.rpartition("/")
    with RawStore(folder).open(name) as file:
        for record in warc_format.read_records(file):
            if record.fields.get("warc-type") in ("response", "revisit"):
                yield _parse_capture(record, archive)


def _parse_capture(record: warc_format.Record, archive: str) -> dict:
    fields, (http_headers, payload) = record.fields, warc_format.split_message(
        record.block
    )
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = declared_digest if algorithm == "sha1" else None
    size = _parse_int(http_headers.get("content-length"))
    if fields["warc-type"] == "revisit":
        payload = None
    elif digest in (None, actual_digest := warc_format.compute_digest(payload)):
        digest, size = actual_digest, len(payload)
    else:
        raise ValueError(
            f"the payload at byte {record.offset} of {archive} has another digest"
        )
    return {
        "page_id": _parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "captured_at": datetime.fromisoformat(fields["warc-date"]),
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
