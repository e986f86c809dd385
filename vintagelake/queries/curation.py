"""Queries that clean, cast and deduplicate the raw tables, and report data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagelake.operators.cleaning import union_all
from vintagelake.plans import audit, silver
from vintagelake.plans.datasets import (
    OBSERVATIONS,
    PERIODS,
    POPULATION,
    SERIES_KEY,
    silver_datasets,
)
from vintagelake.queries.context import RUN_YEAR, Inputs
from vintagelake.sources.tables import Lake


def curate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, valid observations, deduplicated by snapshot, series, year and period."""
    return Inputs(spark, data_dir).snapshots()


def curate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned, typed metadata row per series, and report malformed base years."""
    inputs = Inputs(spark, data_dir)
    malformed = silver.malformed_base_years(inputs.raw_series)
    audit.write_findings(Lake.scratch(spark), "malformed_base_years", malformed)
    return inputs.series()


def malformed_base_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw series whose base year fails to parse and is neither blank nor "-"."""
    return silver.malformed_base_years(Inputs(spark, data_dir).raw_series)


def curate_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per footnote, sector, measure, class, duration and seasonal code."""
    return silver.curate_codes(Inputs(spark, data_dir).raw_codes)


def curate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one abbreviation and name per period code."""
    return PERIODS.curate(Inputs(spark, data_dir).raw_periods)


def curate_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one positive population value per nation and year."""
    return POPULATION.curate(Inputs(spark, data_dir).raw_population)


def observation_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations that pass and fail each quality rule, per snapshot."""
    raw = Inputs(spark, data_dir).raw_observations
    return OBSERVATIONS.rule_metrics(raw, together=SERIES_KEY).drop("dataset")


def reference_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series, period, code and population rows that pass and fail each quality rule."""
    datasets = silver_datasets(RUN_YEAR)
    raw_tables = Inputs(spark, data_dir).raw_tables(without=OBSERVATIONS.name)
    return union_all(
        datasets[name].rule_metrics(raw) for name, raw in raw_tables.items()
    )


def observation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw observations that fail a drop rule, and return them with the failed rules."""
    raw = Inputs(spark, data_dir).raw_observations
    return silver.quarantine_observations(Lake.scratch(spark), raw)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ten silver tables and return their raw, rejected, stored and current row counts."""
    raw_tables = Inputs(spark, data_dir).raw_tables()
    lake = Lake.scratch(spark)
    silver.refresh(lake, raw_tables, RUN_YEAR)
    return silver.control_totals(lake, list(raw_tables))
