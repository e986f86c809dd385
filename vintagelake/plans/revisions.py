"""Track revisions to observations and their derived aggregates across successive snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.functions.times import epoch_hour
from vintagelake.operators.grouping import in_whole_groups
from vintagelake.operators.merge import apply_changes, find_changes
from vintagelake.operators.ordering import with_lag_and_lead
from vintagelake.plans import gold
from vintagelake.plans.datasets import OBSERVATION_KEY, QUARTERS, SERIES_KEY
from vintagelake.sources.history_tables import Scd2Table
from vintagelake.sources.tables import Lake

YEARLY_TOTALS = "gold.series_yearly_totals"

_MATCH_TYPES = ("value_revised", "footnote_only", "unchanged")


def compare_as_of_to_current(history: Scd2Table, as_of_ts: Column) -> DataFrame:
    """Return the observations as of ``as_of_ts``, each with its ``current_value`` if it has one."""
    current_values = history.current().select(
        *OBSERVATION_KEY, F.col("value").alias("current_value")
    )
    return history.as_of(as_of_ts).join(current_values, list(OBSERVATION_KEY), "left")


def with_last_appearance(snapshots: DataFrame) -> DataFrame:
    """Add ``previous`` to curated rows: a struct of the key's prior timestamp, value and footnotes."""
    lag_struct = F.struct("snapshot_ts", "value", "footnote_codes")
    return with_lag_and_lead(snapshots, OBSERVATION_KEY, "snapshot_ts", lag_struct)


def change_volume(snapshots: DataFrame) -> DataFrame:
    """Count the inserted, deleted, revised and unchanged keys in each curated snapshot.

    Each row is compared with the previous row for its key and grouped by that row's timestamp. Only
    counts for the immediately preceding snapshot are matches; deletes are derived from the totals.
    This takes a single scan of the rows and no join on them.

    Rows curated with ``with_last_appearance`` as the post-processing step are not shuffled again.
    """
    with_previous = (
        snapshots
        if "previous" in snapshots.columns
        else with_last_appearance(snapshots)
    )
    previous = F.col("previous")
    same_value = previous["value"] == F.col("value")
    same_footnote = previous["footnote_codes"].eqNullSafe(F.col("footnote_codes"))
    latest_counts = F.max(F.struct("since", *_MATCH_TYPES))
    per_snapshot = (
        with_previous.groupBy("snapshot_ts", previous["snapshot_ts"].alias("since"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(~same_value).alias("value_revised"),
            F.count_if(same_value & ~same_footnote).alias("footnote_only"),
            F.count_if(same_value & same_footnote).alias("unchanged"),
        )
        .groupBy("snapshot_ts")
        .agg(F.sum("rows").alias("rows"), latest_counts.alias("nearest"))
    )
    snapshot_size = F.struct("snapshot_ts", "rows")
    hour_bucket = epoch_hour("snapshot_ts")
    is_adjacent = F.col("nearest.since") == previous["snapshot_ts"]
    match_counts = {
        name: F.when(is_adjacent, F.col("nearest")[name]).otherwise(0)
        for name in _MATCH_TYPES
    }
    total_matched = sum(match_counts.values())
    return with_lag_and_lead(
        per_snapshot, (), "snapshot_ts", snapshot_size, hour_bucket
    ).select(
        "snapshot_ts",
        (F.col("rows") - total_matched).alias("inserted"),
        (F.coalesce(previous["rows"], F.lit(0)) - total_matched).alias("deleted"),
        *(count.alias(name) for name, count in match_counts.items()),
    )


def revision_summary(snapshots: DataFrame) -> DataFrame:
    """Count revised quarterly values per series and measure the change from first to last release.

    The input only needs to be cleaned, as for ``gold.pivot_by_period``. It is scanned more than once.
    """

    def compute_revision(quarter: str) -> Column:
        published_at = F.when(F.col(quarter).isNotNull(), F.col("snapshot_ts"))
        net_change = F.max_by(quarter, published_at) - F.min_by(quarter, published_at)
        is_revised = F.min(quarter) != F.max(quarter)
        return F.struct(
            F.round(net_change, gold.DECIMALS).alias("revision"),
            is_revised.alias("revised"),
        )

    def summarize(df: DataFrame) -> DataFrame:
        abs_revision = F.abs("revision")
        return (
            gold.pivot_by_period(df, scope=["snapshot_ts"])
            .groupBy("series_id", "year")
            .agg(F.array(*map(compute_revision, QUARTERS)).alias("quarters"))
            .select("series_id", F.inline("quarters"))
            .filter(F.col("revised").isNotNull())
            .groupBy("series_id")
            .agg(
                F.count("*").alias("observation_count"),
                F.count_if("revised").alias("revised_count"),
                F.round(F.sum("revision"), gold.DECIMALS).alias("net_revision"),
                F.round(F.sum(abs_revision), gold.DECIMALS).alias("total_abs_revision"),
                F.max(abs_revision).alias("max_abs_revision"),
            )
        )

    return in_whole_groups(snapshots, SERIES_KEY, summarize)


def best_year_by_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the best year and ``previous_best_year`` for each series and snapshot."""
    scope = ["snapshot_ts"]
    best_years = gold.best_years(gold.yearly_totals(snapshots, scope), scope)
    # Each window partition has at most one row per snapshot, regardless of the observation count.
    series_window = Window.partitionBy("series_id").orderBy("snapshot_ts")
    return best_years.withColumn(
        "previous_best_year", F.lag("best_year").over(series_window)
    )


def rebuild_yearly_totals(lake: Lake, snapshot: DataFrame) -> DataFrame:
    """Overwrite the stored yearly totals with those computed from a snapshot, and return them."""
    return lake.table(YEARLY_TOTALS).write(gold.yearly_totals(snapshot))


def update_yearly_totals(lake: Lake, snapshot: DataFrame) -> DataFrame:
    """Merge only a snapshot's changes into the stored yearly totals, and return the changes.

    The changes are stored alongside the merged table for incremental consumers.
    """
    table = lake.table(YEARLY_TOTALS)
    key_cols = ["series_id", "year"]
    existing_totals = table.read()
    changes = find_changes(existing_totals, gold.yearly_totals(snapshot), key_cols)
    changes = changes.withColumn("previous_value", F.col("previous.annual_value")).drop(
        "previous"
    )
    with table.next_version() as version:
        changes = version.write(changes, "changes")
        version.write(apply_changes(existing_totals, changes, key_cols))
    return changes
