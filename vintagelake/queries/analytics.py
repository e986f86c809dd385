"""Queries that compute, store, publish and validate the analytical results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vintagelake.operators.joins import join_with_prefilter
from vintagelake.plans import analysis, gold, layer_tables, serving, silver, validation
from vintagelake.plans.datasets import PERIODS, POPULATION
from vintagelake.queries.context import RUN_YEAR, Inputs
from vintagelake.sources import feeds
from vintagelake.sources.tables import Lake


def series_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each series with the descriptions of its five codes and a readable label."""
    inputs = Inputs(spark, data_dir)
    return gold.enrich_series(inputs.series(), inputs.codes())


def series_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the current quarterly values by series and year, and add the series description."""
    inputs = Inputs(spark, data_dir)
    labels = gold.series_labels(inputs.series(), inputs.codes())
    return gold.yearly_stats(inputs.cleaned_latest(), labels)


def series_best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year with the highest sum of current quarterly values for each series."""
    return _labelled_best_years(Inputs(spark, data_dir))


def top_best_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten series with the highest best-year totals."""
    return analysis.top_best_years(_labelled_best_years(Inputs(spark, data_dir)))


def sector_best_year_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three series by best-year total for each sector and value type."""
    inputs = Inputs(spark, data_dir)
    return analysis.top_series_by_sector(_labelled_best_years(inputs), inputs.series())


def national_population_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population of the United States, with one row per year."""
    return Inputs(spark, data_dir).national_population()


def population_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of the national population for 2013-2018."""
    return analysis.population_stats(Inputs(spark, data_dir).national_population())


def feed_population_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population statistics per nation from each feed's latest accepted payload."""
    responses = Inputs(spark, data_dir).api_responses
    latest = join_with_prefilter(
        responses, feeds.get_latest_accepted(responses), ["response_id"]
    )
    records = feeds.explode_population_records(
        feeds.with_population_records(latest.select("body"))
    )
    return analysis.population_stats(POPULATION.curate(records), by=["nation"])


def population_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the current quarterly observations to the national population by year."""
    return Inputs(spark, data_dir).population_analysis()


def series_population_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default series' first-quarter value per year, with the population if available."""
    return analysis.series_slice(Inputs(spark, data_dir).population_analysis())


def series_population_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``series_population_slice`` for plotting, limited to years with population data."""
    return analysis.series_slice(
        Inputs(spark, data_dir).population_analysis(), matched_only=True
    )


def series_population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate observation values with the national population, per series and quarter."""
    return analysis.population_correlation(
        Inputs(spark, data_dir).population_analysis()
    )


def observations_described(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the current observations with series label, period name and footnote text."""
    inputs = Inputs(spark, data_dir)
    codes = inputs.codes()
    return analysis.enrich_observations(
        inputs.current(),
        labels=gold.series_labels(inputs.series(), codes),
        periods=PERIODS.curate(inputs.raw_periods),
        footnotes=analysis.footnote_texts(inputs.cleaned_latest(), codes),
    )


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four gold tables from stored silver tables, and return their control totals."""
    return gold.control_totals(Inputs(spark, data_dir).lake_with_gold())


def publish_serving_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three SQL serving views over the gold tables, and return dashboard metrics."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark)
    curated = silver.SilverTables(
        observations=inputs.current_quarters(),
        series=inputs.series(),
        codes=silver.curate_codes(inputs.raw_codes),
        population=POPULATION.curate(inputs.raw_population),
    )
    gold.refresh(lake, curated)
    serving.publish(lake)
    return serving.dashboard_metrics(spark)


def validate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each published result against an independent computation from silver."""
    lake = Inputs(spark, data_dir).lake_with_gold()
    serving.publish(lake)
    return validation.validate_answers(lake)


def publish_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all silver and gold tables by name, and profile their columns from a new session."""
    lake = Lake.scratch(spark)
    prefix = f"lake_{uuid.uuid4().hex}"
    silver.refresh(lake, Inputs(spark, data_dir).raw_tables(), RUN_YEAR)
    gold.refresh(lake, silver.SilverTables.read(lake))
    layer_tables.publish(lake, prefix)
    return layer_tables.data_dictionary(spark.newSession(), prefix)


def _labelled_best_years(inputs: Inputs) -> DataFrame:
    labels = gold.series_labels(inputs.series(), inputs.codes())
    return gold.labelled_best_years(inputs.cleaned_latest(), labels)
