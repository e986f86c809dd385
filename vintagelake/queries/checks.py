"""Queries that monitor deliveries and reconcile data across layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagelake.operators import parity
from vintagelake.plans import gold, monitoring, silver
from vintagelake.plans.datasets import OBSERVATIONS
from vintagelake.queries.context import Inputs


def duplicate_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observation keys in each snapshot, with identical or conflicting values."""
    return monitoring.duplicate_observation_keys(
        Inputs(spark, data_dir).raw_observations
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile observation row counts from raw to gold for each snapshot."""
    return monitoring.reconcile_layers(Inputs(spark, data_dir).raw_observations)


def snapshot_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw snapshot with the previous one and count the rows that differ."""
    raw = OBSERVATIONS.check(Inputs(spark, data_dir).raw_observations)
    snapshots = raw.select("snapshot_ts", *OBSERVATIONS.raw_columns)
    comparison = parity.compare_consecutive_snapshots(snapshots, "snapshot_ts")
    return comparison.withColumnRenamed("previous", "previous_ts")


def approx_snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and keys per snapshot, as a cheap check for partial deliveries."""
    return monitoring.snapshot_profile(Inputs(spark, data_dir).raw_observations)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of current values per measure and value type, for use in range checks."""
    inputs = Inputs(spark, data_dir)
    return monitoring.value_quantiles(inputs.current_quarters(), inputs.series())


def quarter_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that no yearly total includes more than four quarters, and count those with fewer."""
    return monitoring.quarter_completeness(Inputs(spark, data_dir).yearly_totals())


def population_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched years in the population join, per series and quarter."""
    return monitoring.population_coverage(Inputs(spark, data_dir).population_analysis())


def series_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare series key coverage across the observations, series metadata and best years."""
    inputs = Inputs(spark, data_dir)
    observations = OBSERVATIONS.valid(inputs.latest_snapshot)
    best_years = gold.best_years(inputs.yearly_totals())
    return monitoring.series_coverage(observations, best_years, inputs.series())


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that are referenced by a series but missing from the code lists."""
    inputs = Inputs(spark, data_dir)
    return monitoring.unmatched_codes(
        inputs.series(), silver.curate_codes(inputs.raw_codes)
    )


def annual_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each current annual average against the mean of that year's four quarters."""
    return monitoring.check_annual_averages(Inputs(spark, data_dir).cleaned_latest())


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing quarters within each series, which leave yearly totals incomplete."""
    return monitoring.series_gaps(
        Inputs(spark, data_dir).current_quarters("snapshot_ts")
    )
