"""Streaming upserts into the manifest. Stale updates never overwrite newer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.operators.merge import upsert_latest
from vintagelake.plans.manifest import open_manifest, read_manifest
from vintagelake.sources.inputs import MANIFEST_UPDATES_SCHEMA, OBJECT_KEY
from vintagelake.sources.scratch import StagingArea
from vintagelake.sources.tables import Lake
from vintagelake.streaming.inbox import FILES_PER_BATCH, run_foreach_batch, read_inbox

_LATEST_UPDATES_PART = "winning_updates"
_LATEST_UPDATES_SCHEMA = (
    "source_name string, source_object string, last_seen_dt timestamp, update_id bigint"
)


def follow_updates(
    lake: Lake, inbox: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Merge all newly arrived updates and return the stored manifest."""
    open_manifest(lake)
    updates_df = read_inbox(lake.spark, inbox, MANIFEST_UPDATES_SCHEMA, files_per_batch)
    run_foreach_batch(
        updates_df,
        lambda batch_df: merge_batch(lake, batch_df),
        lake,
        "manifest_updates",
    )
    return read_manifest(lake)


def merge_batch(lake: Lake, batch_df: DataFrame) -> None:
    """Upsert a batch, keeping each object's latest row by ``last_seen_dt``, then ``update_id``.

    The IDs of the retained updates are stored in a separate part that other writers do not modify,
    so tie-breaking is independent of batch boundaries and replays are idempotent. A row whose
    timestamp was not set by an update record loses all ties.
    """
    table = open_manifest(lake)
    key_cols = [*OBJECT_KEY, "last_seen_dt"]
    latest_updates_df = table.read_or_empty(
        _LATEST_UPDATES_SCHEMA, _LATEST_UPDATES_PART
    )
    # Wrap the join key in a struct so that the timestamp comparison is null-safe.
    latest_updates_df = latest_updates_df.select(
        F.struct(*key_cols).alias("moment"), "update_id"
    )
    manifest_df = read_manifest(lake).withColumn("moment", F.struct(*key_cols))
    manifest_df = manifest_df.join(latest_updates_df, "moment", "left").drop("moment")
    with StagingArea(lake.spark) as staging, table.next_version() as version:
        # Stage the batch so it is read only once and Spark has size statistics for join planning.
        updates_df = staging.keep(batch_df)
        merged_df = upsert_latest(
            manifest_df, updates_df, OBJECT_KEY, ["last_seen_dt", "update_id"]
        )
        applied_updates_df = version.write(merged_df).dropna(subset="update_id")
        version.write(
            applied_updates_df.select(*key_cols, "update_id"), _LATEST_UPDATES_PART
        )
