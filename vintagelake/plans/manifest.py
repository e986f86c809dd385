"""Read and update the manifest, which stores the current state of every tracked file and feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.payloads import ACCEPTED
from vintagelake.operators.cleaning import deduplicate_by_key, require_columns
from vintagelake.operators.joins import join_lookup
from vintagelake.operators.merge import update_where, upsert
from vintagelake.operators.ordering import with_row_number
from vintagelake.operators.quality import find_duplicate_keys
from vintagelake.plans import audit
from vintagelake.sources import feeds
from vintagelake.sources.inputs import MANIFEST_COLUMNS, MANIFEST_SCHEMA, OBJECT_KEY
from vintagelake.sources.tables import (
    Lake,
    VersionedTable,
    TableVersion,
    create_empty_df,
)

MANIFEST = "audit.manifest"
ACTIVE = "active"
REMOVED = "removed"

_AMENDMENTS = "amendments"
_BATCH_KEY = ["source_name", "batch_ts"]


def open_manifest(lake: Lake, initial_rows: DataFrame | None = None) -> VersionedTable:
    """Return the manifest table. If it is missing, create it empty or from ``initial_rows``."""
    table = lake.table(MANIFEST)
    if not table.exists():
        df = (
            create_empty_df(lake.spark, MANIFEST_SCHEMA)
            if initial_rows is None
            else initial_rows
        )
        table.write(
            require_columns(df, MANIFEST_COLUMNS, "manifest").select(*MANIFEST_COLUMNS)
        )
    return table


def read_manifest(lake: Lake) -> DataFrame:
    """Read the manifest with any amendments applied, one row per source and object."""
    version = lake.table(MANIFEST).latest()
    base = version.read().select(*MANIFEST_COLUMNS)
    return (
        apply_amendments(base, version.read(_AMENDMENTS), "commit")
        if _is_amended(version)
        else base
    )


def write_amendments(version: TableVersion, amendments: DataFrame) -> None:
    """Write only the changed manifest rows. They are merged on read until the next full rewrite."""
    write_fn = version.append if _is_amended(version) else version.write
    write_fn(
        amendments.select(*MANIFEST_COLUMNS, F.lit(version.number).alias("commit")),
        _AMENDMENTS,
    )


def apply_amendments(
    manifest: DataFrame, amendments: DataFrame, order_col: str
) -> DataFrame:
    """Upsert each object's latest amendment, ordered by ``order_col``, into the manifest."""
    latest = deduplicate_by_key(
        amendments.select(*MANIFEST_COLUMNS, order_col), OBJECT_KEY, [order_col]
    ).drop(order_col)
    return manifest.join(amendments, OBJECT_KEY, "left_anti").unionByName(latest)


def refused_batch_keys(updates: DataFrame) -> DataFrame:
    """Return the objects with multiple distinct records in a batch, and their ``row_count``."""
    records = updates.select("update_id", *_BATCH_KEY, "source_object").distinct()
    return find_duplicate_keys(records, [*_BATCH_KEY, "source_object"])


def merge_batches(
    lake: Lake, updates: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Upsert records from other loaders as if in batch order, and return the stored manifest.

    A batch is the records of one source that share a ``batch_ts``; redelivered records count once.
    A batch with duplicate object keys is rejected entirely and reported in
    ``audit.refused_batch_keys``. ``keep`` columns are set on insert and never updated.

    The result depends only on each key's first and last update, so one merge applies all batches.
    """
    table = open_manifest(lake)
    duplicate_keys = audit.write_findings(
        lake, "refused_batch_keys", refused_batch_keys(updates)
    )
    rejected_batches = duplicate_keys.select(*_BATCH_KEY).distinct()
    valid_updates = join_lookup(
        updates, rejected_batches, _BATCH_KEY, "left_anti", spread_by=["update_id"]
    )

    update_cols = [
        name for name in MANIFEST_COLUMNS if name not in {*OBJECT_KEY, *keep}
    ]
    latest = F.max_by(F.struct(*update_cols), "batch_ts")
    net_updates = valid_updates.groupBy(*OBJECT_KEY).agg(
        *(latest[name].alias(name) for name in update_cols),
        *(F.min_by(name, "batch_ts").alias(name) for name in keep),
    )
    return table.write(upsert(read_manifest(lake), net_updates, OBJECT_KEY, keep))


def mark_seen(manifest: DataFrame, seen_objects: DataFrame) -> DataFrame:
    """Mark matched rows as active and ``touched``, and set their ``last_seen_dt`` to ``seen_at``.

    The join key is every column of ``seen_objects`` except ``seen_at``. Each manifest row must have
    at most one match.
    """
    is_touched = F.col("seen_at").isNotNull()
    joined = manifest.join(seen_objects, seen_objects.drop("seen_at").columns, "left")
    assignments = {"status": F.lit(ACTIVE), "last_seen_dt": F.col("seen_at")}
    return update_where(joined, is_touched, assignments).select(
        *manifest.columns, is_touched.alias("touched")
    )


def touch_unchanged(lake: Lake, responses: DataFrame) -> DataFrame:
    """Mark feeds that returned an unchanged payload as seen, without landing any data.

    Returns the stored manifest, with ``touched`` true for rows that match an accepted response.
    """
    accepted_at = F.when(F.col("verdict") == ACCEPTED, F.col("fetched_at"))
    by_payload = feeds.with_canonical_form(responses).groupBy(
        *OBJECT_KEY, "content_hash"
    )
    seen_objects = by_payload.agg(F.max(accepted_at).alias("seen_at"))
    with open_manifest(lake).next_version() as version:
        return version.write(
            mark_seen(read_manifest(lake), version.write(seen_objects, "sightings"))
        )


def with_versions_landed(manifest: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add ``versions_landed``, the number of ``receipts`` for each object."""
    counts = receipts.groupBy(*OBJECT_KEY).agg(F.count("*").alias("versions_landed"))
    return manifest.join(counts, OBJECT_KEY, "left").fillna({"versions_landed": 0})


def status_counts(manifest: DataFrame) -> DataFrame:
    """Count objects by source and status."""
    return manifest.groupBy("source_name", "status").agg(
        F.count("*").alias("object_count")
    )


def build_report(manifest: DataFrame) -> DataFrame:
    """Build the manifest report for operators, numbering rows by object name within each source."""
    return with_row_number(
        manifest.drop("source_url"), ["source_name"], ["source_object"]
    ).select(
        "source_name",
        F.col("position").cast("int"),
        "source_object",
        "status",
        "source_modified_dt",
        "source_size",
        "content_hash",
        "landing_dir",
        "volume_path",
        "first_seen_dt",
        "last_seen_dt",
        "ingested_dt",
    )


def _is_amended(version: TableVersion) -> bool:
    return version.written_in(_AMENDMENTS) > version.written_in()
