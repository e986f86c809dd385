"""Daily API response counts by verdict, exact even with late or duplicate deliveries.

A watermark would drop late responses, and deduplicating without one would grow streaming state
without bound. Instead, processed IDs are stored in the same commit as the counts. A duplicate falls
on the same day as its original, so each batch reads only the IDs within its date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.functions.times import utc_day_start
from vintagelake.sources import feeds
from vintagelake.sources.inputs import API_RESPONSES_SCHEMA
from vintagelake.sources.scratch import StagingArea
from vintagelake.sources.tables import Lake
from vintagelake.streaming.inbox import FILES_PER_BATCH, run_foreach_batch, read_inbox

FEED_HEALTH_TABLE = "audit.feed_health"

_COUNTS_SCHEMA = (
    "day_start timestamp, verdict string, response_count bigint, record_total bigint, "
    "body_bytes bigint"
)
_COUNTED_PART = "counted"
_COUNTED_SCHEMA = "day bigint, response_id bigint"


def follow_responses(
    lake: Lake, inbox: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Count all newly arrived responses and return the stored counts."""
    responses_df = read_inbox(lake.spark, inbox, API_RESPONSES_SCHEMA, files_per_batch)
    run_foreach_batch(
        responses_df,
        lambda batch_df: update_counts(lake, batch_df),
        lake,
        "feed_health",
    )
    return read_counts(lake)


def read_counts(lake: Lake) -> DataFrame:
    """Return total responses, records and body bytes per UTC day and verdict."""
    return lake.table(FEED_HEALTH_TABLE).read_or_empty(_COUNTS_SCHEMA)


def update_counts(lake: Lake, batch_df: DataFrame) -> None:
    """Add unprocessed responses to the counts. Replaying a batch leaves the counts unchanged."""
    table = lake.table(FEED_HEALTH_TABLE)
    day_col = F.col("day")
    measures = {
        "response_count": F.lit(1),
        "record_total": F.coalesce("record_count", F.lit(0)),
        "body_bytes": F.coalesce(F.octet_length("body"), F.lit(0)),
    }
    classified_df = feeds.with_verdict(batch_df).select(
        F.unix_seconds(utc_day_start("fetched_at")).alias("day"),
        "response_id",
        "verdict",
        *(measure.cast("long").alias(name) for name, measure in measures.items()),
    )
    with StagingArea(lake.spark) as staging, table.next_version() as version:
        staged_df = staging.keep(classified_df.distinct())
        min_day, max_day = staged_df.agg(F.min(day_col), F.max(day_col)).first()
        processed_df = table.read_or_empty(_COUNTED_SCHEMA, _COUNTED_PART).filter(
            day_col.between(min_day, max_day)
        )
        new_df = staged_df.join(processed_df, "response_id", "left_anti")
        version.append(new_df.select("day", "response_id"), _COUNTED_PART)
        increments_df = new_df.select(
            F.timestamp_seconds(day_col).alias("day_start"), "verdict", *measures
        )
        grouped = (
            read_counts(lake).unionByName(increments_df).groupBy("day_start", "verdict")
        )
        version.write(grouped.agg(*(F.sum(name).alias(name) for name in measures)))
