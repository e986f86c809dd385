"""Queries that replay a stored table through a streaming job, as a backfill would.

Rows are delivered unchanged, in batches. The job processes each batch and stops, then resumes from
its checkpoint for the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vintagelake.queries.context import Inputs
from vintagelake.sources.tables import Lake
from vintagelake.streaming import feed_health, files, inbox, manifest_updates, snapshots


def stream_observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the observation history incrementally, applying each snapshot once it is complete."""
    raw = Inputs(spark, data_dir).raw_observations
    lake = Lake.scratch(spark)
    run_stream = snapshots.follow_snapshots
    write_batch = snapshots.deliver_snapshots
    return _replay_as_stream(lake, raw, "snapshot_ts", run_stream, write_batch)


def stream_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each distinct observation file version once, and count rows and series per version."""
    downloads = Inputs(spark, data_dir).served_files
    lake = Lake.scratch(spark)
    return files.count_by_version(
        _replay_as_stream(lake, downloads, "run_ts", files.follow_downloads)
    )


def stream_manifest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream with late and duplicate records into the manifest, keeping the latest."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake_with_manifest()
    return _replay_as_stream(
        lake, inputs.manifest_updates, "batch_ts", manifest_updates.follow_updates
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming API responses, records and bytes by UTC day and validation result."""
    responses = Inputs(spark, data_dir).api_responses
    lake = Lake.scratch(spark)
    return _replay_as_stream(
        lake, responses, "fetched_at", feed_health.follow_responses
    )


def _replay_as_stream(
    lake: Lake,
    rows: DataFrame,
    time: str,
    run_stream: Callable[[Lake, str], DataFrame],
    write_batch: Callable[[DataFrame, str], None] = inbox.deliver,
) -> DataFrame:
    inbox_dir = lake.location("inbox")
    for batch in inbox.split_by_time(rows, time):
        write_batch(batch, inbox_dir)
        result = run_stream(lake, inbox_dir)
    return result
