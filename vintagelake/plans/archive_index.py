"""Jobs over a raw store export, which has one ``volume_path`` and ``content`` row per file.

These jobs classify files, validate them against the manifest, and rebuild history from them.
They never modify the files or the manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.functions.text import content_hash
from vintagelake.functions.times import parse_utc_timestamp
from vintagelake.operators import history
from vintagelake.operators.joins import (
    Lookup,
    join_lookup,
    join_with_prefilter,
    prefilter_by_keys,
)
from vintagelake.plans import audit, layer_tables
from vintagelake.plans.datasets import (
    OBSERVATION_HISTORY,
    OBSERVATIONS,
    OBSERVATIONS_FILE,
)
from vintagelake.sources import delimited, raw_files
from vintagelake.sources.inputs import OBJECT_KEY
from vintagelake.sources.scratch import StagingArea, checkpoint_dataframe
from vintagelake.sources.tables import Lake

REPLAYED_HISTORY = "silver.replayed_observations"

_SNAPSHOT_KEY = ["source_name", "snapshot_ts"]
# Capture groups: source (1), folder (2), timestamp (3), feed marker (4) and object name (5).
_VERSION_PATH = r"\Araw/([^/]+)/inbound/([^/]+)/v=([0-9]{8}T[0-9]{12})(Z?)/([^/]+)\z"


def build_inventory(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Parse each file's object key and ``version_ts`` from its path, and assign a ``role``.

    A version is ``current`` if its object's manifest row references it, ``superseded`` if it
    predates that row's ``ingested_dt``, and ``unreferenced`` otherwise. Files without a valid
    version path are ``stray``. ``superseded_at`` is the timestamp of the next version.
    """
    path = F.col("volume_path")
    version_ts = F.col("version_ts")
    path_parts = (F.regexp_extract(path, _VERSION_PATH, group) for group in range(1, 6))
    source, folder, timestamp, feed_marker, object_name = path_parts
    expected_folder = F.when(feed_marker == "", object_name).otherwise(
        raw_files.FEED_TOPIC
    )
    timestamped = files.withColumn(
        "version_ts", F.when(folder == expected_folder, parse_utc_timestamp(timestamp))
    )
    versions = timestamped.select(
        path,
        F.when(version_ts.isNotNull(), source).alias("source_name"),
        F.when(version_ts.isNotNull(), object_name).alias("source_object"),
        version_ts,
        F.octet_length("content").cast("long").alias("file_size"),
    )
    current_versions = manifest.select(
        *OBJECT_KEY, path.alias("current_path"), "ingested_dt"
    )
    role = (
        F.when(version_ts.isNull(), "stray")
        .when(path == F.col("current_path"), "current")
        .when(version_ts < F.col("ingested_dt"), "superseded")
        .otherwise("unreferenced")
    )
    is_superseded = F.col("role") == "superseded"
    # Partition non-superseded files by path to avoid skew from the null keys of stray files.
    newest_first = Window.partitionBy(
        *OBJECT_KEY, F.when(~is_superseded, path)
    ).orderBy(-F.unix_micros(version_ts))
    next_ts = F.min(version_ts).over(
        newest_first.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        join_lookup(versions, current_versions, OBJECT_KEY, spread_by=["volume_path"])
        .withColumn("role", role)
        .withColumn(
            "superseded_at", F.when(is_superseded, F.coalesce(next_ts, "ingested_dt"))
        )
        .select(path, *OBJECT_KEY, version_ts, "role", "superseded_at", "file_size")
    )


def audit_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the ``actual_size``, ``actual_hash`` and ``verdict`` for each manifest row's file.

    Verdicts are ``no_path``, ``missing``, ``unreadable``, ``ok`` (hash matches), ``altered``
    (hash or size mismatch) or ``unverified``. Files not in the manifest are not hashed.
    """
    paths = Lookup.measure(manifest.select("volume_path"))
    file_stats = prefilter_by_keys(files, paths, ["volume_path"]).select(
        "volume_path",
        F.lit(True).alias("found"),
        F.octet_length("content").cast("long").alias("actual_size"),
        content_hash("content").alias("actual_hash"),
    )
    expected_hash = F.col("content_hash")
    verdict = (
        F.when(F.isnull("volume_path"), "no_path")
        .when(F.isnull("found"), "missing")
        .when(F.isnull("actual_hash"), "unreadable")
        .when(expected_hash == F.col("actual_hash"), "ok")
        .when(
            expected_hash.isNotNull() | (F.col("source_size") != F.col("actual_size")),
            "altered",
        )
        .otherwise("unverified")
    )
    joined = join_lookup(
        manifest,
        checkpoint_dataframe(file_stats),
        ["volume_path"],
        spread_by=OBJECT_KEY,
    )
    return joined.select(
        *OBJECT_KEY,
        "volume_path",
        "actual_size",
        "actual_hash",
        verdict.alias("verdict"),
    )


def replay_history(lake: Lake, files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rebuild each source's SCD2 observation history from the archive and return the stored table.

    ``opened_by`` and ``closed_by`` record each row's file lineage. Versions that are unreadable or
    altered, lack a column or have no valid rows close no records; see ``audit.skipped_versions``.
    """
    spec = OBSERVATION_HISTORY.per("source_name")
    with StagingArea(lake.spark) as staging:
        versions = _observation_versions(staging, files, manifest)
        readable = versions.filter(F.isnull("reason")).select(*_SNAPSHOT_KEY, "content")
        parsed = delimited.named_rows(readable, OBSERVATIONS.raw_columns)
        snapshots = staging.keep(OBSERVATIONS.per(*_SNAPSHOT_KEY).curate(parsed))
        schedule = checkpoint_dataframe(
            history.build_snapshot_schedule(snapshots, spec.version, spec.scope)
        )

        skipped = versions.drop("content").join(schedule, _SNAPSHOT_KEY, "left_anti")
        audit.write_findings(
            lake, "skipped_versions", skipped.fillna("no_rows", ["reason"])
        )
        lineage = {
            "opened_by": _observation_file_path("start_at"),
            "closed_by": _observation_file_path("end_at"),
        }
        scd2 = history.build_scd2_from_snapshots(snapshots, schedule, spec).withColumns(
            lineage
        )
        stored = lake.table(REPLAYED_HISTORY).write(scd2)
    layer_tables.refresh_views(lake, [REPLAYED_HISTORY])
    return stored


def _observation_versions(
    staging: StagingArea, files: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return current and superseded observation file versions, with any ``reason`` to skip them."""
    path = F.col("volume_path")
    inventory = build_inventory(
        files.filter(path.endswith(f"/{OBSERVATIONS_FILE}")), manifest
    )
    snapshots = inventory.withColumnRenamed("version_ts", "snapshot_ts")
    is_ingested = F.col("role").isin("current", "superseded") & (
        path == _observation_file_path("snapshot_ts")
    )
    selected = snapshots.filter(is_ingested).select(path, *_SNAPSHOT_KEY)
    versions = staging.keep(
        join_with_prefilter(files, checkpoint_dataframe(selected), ["volume_path"])
    )

    mismatches = audit_files(versions, manifest).filter(F.col("verdict") == "altered")
    altered = checkpoint_dataframe(mismatches.select(path, "verdict").distinct())
    missing_cols = delimited.missing_names(F.col("content"), OBSERVATIONS.raw_columns)
    skip_reason = F.coalesce(
        F.when(F.isnull("content"), "unreadable"),
        F.col("verdict"),
        F.when(F.size(missing_cols) > 0, "missing_columns"),
    )
    audited = join_lookup(versions, altered, ["volume_path"], spread_by=_SNAPSHOT_KEY)
    return audited.select(*_SNAPSHOT_KEY, path, "content", skip_reason.alias("reason"))


def _observation_file_path(timestamp_col: str) -> Column:
    """Build the source's observation file path for a landing timestamp; null if that is null."""
    return raw_files.file_path(
        F.col("source_name"), F.lit(OBSERVATIONS_FILE), F.col(timestamp_col)
    )
