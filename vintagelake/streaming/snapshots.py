"""Incrementally update the observation history as full snapshots arrive.

Rows missing from a partial snapshot would be treated as deletes. To prevent this, each snapshot is
written to its own partition first, followed by a completion marker. The stream consumes the markers
and reads a partition only after its marker exists.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.errors import SnapshotError
from vintagelake.functions.times import instant_of
from vintagelake.plans import silver
from vintagelake.plans.datasets import OBSERVATIONS
from vintagelake.session import tune_task_size
from vintagelake.sources.folders import Folder
from vintagelake.sources.inputs import RAW_OBSERVATIONS_SCHEMA
from vintagelake.sources.tables import Lake, create_empty_df
from vintagelake.streaming.inbox import (
    FILES_PER_BATCH,
    deliver,
    run_foreach_batch,
    read_inbox,
)

_MARKER_SCHEMA = "snapshot_ts timestamp, row_count bigint"


def write_snapshot_rows(raw: DataFrame, inbox: str) -> None:
    """Append raw observations, partitioned by snapshot. A snapshot may span multiple writes."""
    snapshots_df = OBSERVATIONS.check(raw).withColumn(
        "snapshot", F.unix_micros("snapshot_ts")
    )
    snapshots_df.write.mode("append").partitionBy("snapshot").parquet(f"{inbox}/rows")


def write_completion_markers(raw: DataFrame, inbox: str) -> None:
    """Write a completion marker with the expected row count for each snapshot in ``raw``."""
    markers_df = raw.groupBy("snapshot_ts").agg(F.count("*").alias("row_count"))
    deliver(markers_df, f"{inbox}/complete")


def deliver_snapshots(raw: DataFrame, inbox: str) -> None:
    """Write full snapshots to the inbox, followed by their completion markers."""
    write_snapshot_rows(raw, inbox)
    write_completion_markers(raw, inbox)


def follow_snapshots(
    lake: Lake, inbox: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Fold all newly completed snapshots into ``silver.observations``, and return that table."""
    markers_df = read_inbox(
        lake.spark, f"{inbox}/complete", _MARKER_SCHEMA, files_per_batch
    )
    run_foreach_batch(
        markers_df,
        lambda batch_df: apply_completed_snapshots(lake, inbox, batch_df),
        lake,
        "snapshots",
    )
    history = silver.observation_history(lake)
    if not history.table.exists():
        silver.extend_observation_history(
            lake, create_empty_df(lake.spark, RAW_OBSERVATIONS_SCHEMA)
        )
    return history.read()


def apply_completed_snapshots(lake: Lake, inbox: str, batch_df: DataFrame) -> None:
    """Apply all completed, unapplied snapshots up to and including the latest one in the batch.

    Markers written at the same time may arrive out of order, so a batch also picks up older markers
    that the stream has not delivered yet. Their own batch then has nothing left to apply.
    If a marker is redelivered, its snapshot is rechecked and any late-arriving rows are reported.
    """
    spark = lake.spark
    history = silver.observation_history(lake)
    max_snapshot_ts = instant_of(
        batch_df.agg(F.unix_micros(F.max("snapshot_ts"))).first()[0]
    )
    markers_df = spark.read.schema(_MARKER_SCHEMA).parquet(f"{inbox}/complete")
    pending_df = markers_df.filter(F.col("snapshot_ts") <= max_snapshot_ts)
    if history.table.exists():
        skipped_df = history.applied().join(batch_df, "snapshot_ts", "left_anti")
        pending_df = pending_df.join(skipped_df, "snapshot_ts", "left_anti")
    # Collect only one row per snapshot; the timestamps identify the partitions to read.
    expected_counts = dict(
        pending_df.groupBy(F.unix_micros("snapshot_ts")).max("row_count").collect()
    )
    if expected_counts:
        silver.extend_observation_history(
            lake, _read_complete_snapshots(spark, inbox, expected_counts)
        )


def _read_complete_snapshots(
    spark: SparkSession, inbox: str, expected_counts: dict[int, int]
) -> DataFrame:
    """Read snapshots by epoch microseconds, raising ``SnapshotError`` if any has too few rows."""
    rows_dir = Folder(spark, f"{inbox}/rows")
    partition_names = (f"snapshot={micros}" for micros in expected_counts)
    partition_paths = [
        f"{rows_dir.uri}/{name}" for name in partition_names if rows_dir.holds(name)
    ]
    tune_task_size(spark, *partition_paths)
    raw = spark.read.schema(RAW_OBSERVATIONS_SCHEMA).parquet(*partition_paths)
    actual_counts = Counter(
        dict(raw.groupBy(F.unix_micros("snapshot_ts")).count().collect())
    )
    if missing_counts := Counter(expected_counts) - actual_counts:
        raise SnapshotError(
            f"announced rows are missing in {rows_dir.uri}: {dict(missing_counts)}"
        )
    return raw
