"""Queries that track observation and population revisions across snapshots."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.functions.times import instant_of
from vintagelake.operators.quality import is_valid
from vintagelake.plans import revisions, silver
from vintagelake.plans.datasets import OBSERVATION_HISTORY, OBSERVATIONS
from vintagelake.queries.context import Inputs
from vintagelake.sources.history_tables import Scd1Table
from vintagelake.sources.tables import Lake

AS_OF = datetime(2025, 1, 1, tzinfo=UTC)


def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 observation history; each row is valid from ``start_at`` until ``end_at``."""
    return Inputs(spark, data_dir).stored_history().read()


def history_apply_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot into the prior history, and return the closed and inserted rows."""
    raw = Inputs(spark, data_dir).raw_observations
    lake = Lake.scratch(spark)
    latest_ts = instant_of(silver.latest_snapshot_time(raw))
    silver.extend_observation_history(
        lake, raw.filter(F.col("snapshot_ts") < latest_ts)
    )
    snapshot = raw.filter(F.col("snapshot_ts") == latest_ts)
    return silver.extend_observation_history(
        lake, snapshot, allow_empty=False
    ).changes_at(latest_ts)


def observations_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF
) -> DataFrame:
    """Compare the observations as of ``moment`` (default: 2025-01-01) with their current values."""
    return revisions.compare_as_of_to_current(
        Inputs(spark, data_dir).stored_history(), F.lit(moment)
    )


def observations_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known value of each observation; withdrawn ones are soft-deleted."""
    target_table = Lake.scratch(spark).table("silver.observations_last_known")
    scd1_table = Scd1Table(target_table, OBSERVATION_HISTORY)
    cleaned = OBSERVATIONS.clean(Inputs(spark, data_dir).raw_observations)
    # Skip deduplication to save a shuffle: the table keeps the max row per key, as curation does.
    scd1_table.apply(cleaned, allow_empty=True, where=is_valid(OBSERVATIONS.rules))
    return scd1_table.read()


def population_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 population history, with each feed versioned independently."""
    responses = Inputs(spark, data_dir).api_responses
    return silver.extend_population_history(Lake.scratch(spark), responses).read()


def snapshot_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated, deleted and unchanged observations per snapshot."""
    snapshots = Inputs(spark, data_dir).snapshots(then=revisions.with_last_appearance)
    return revisions.change_volume(snapshots)


def series_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the frequency and size of revisions to each series' first published values."""
    raw = Inputs(spark, data_dir).raw_observations
    return revisions.revision_summary(OBSERVATIONS.clean(raw))


def best_year_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' best year as of each snapshot, to show where revisions changed it."""
    raw = Inputs(spark, data_dir).raw_observations
    return revisions.best_year_by_snapshot(OBSERVATIONS.clean(raw))


def yearly_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the previous snapshot's stored yearly totals, and return the changes."""
    raw = Inputs(spark, data_dir).raw_observations
    lake = Lake.scratch(spark)
    latest_ts = instant_of(silver.latest_snapshot_time(raw))
    previous = silver.latest_snapshot(raw.filter(F.col("snapshot_ts") < latest_ts))
    revisions.rebuild_yearly_totals(lake, OBSERVATIONS.clean(previous))
    current = raw.filter(F.col("snapshot_ts") == latest_ts)
    return revisions.update_yearly_totals(lake, OBSERVATIONS.clean(current))
