"""Analytical queries and exports built on curated and gold data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.operators.joins import Lookup, join_dimension, join_lookup
from vintagelake.operators.ordering import top_k, top_k_per_group
from vintagelake.plans import gold
from vintagelake.plans.datasets import OBSERVATION_KEY
from vintagelake.sources.scratch import checkpoint_dataframe

MIN_CORRELATED_YEARS = 3


@dataclass(frozen=True)
class AnalysisParams:
    """Parameters for the serving queries: a nation, a year range, and one series and quarter."""

    nation: str = gold.NATION
    first_year: int = 2013
    last_year: int = 2018
    series_id: str = "PRS00000001"
    period: str = "Q01"


DEFAULT_ANALYSIS_PARAMS = AnalysisParams()


def population_stats(
    population: DataFrame,
    params: AnalysisParams = DEFAULT_ANALYSIS_PARAMS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the mean, sample standard deviation and actual year coverage over the year range."""
    in_range = population.filter(
        F.col("year").between(params.first_year, params.last_year)
    )
    return in_range.groupBy(*by).agg(
        F.min("year").alias("start_year"),
        F.max("year").alias("end_year"),
        F.count("*").alias("number_of_years"),
        F.avg("population").alias("mean_population"),
        F.stddev_samp("population").alias("stddev_population"),
    )


def series_slice(
    analysis: DataFrame,
    params: AnalysisParams = DEFAULT_ANALYSIS_PARAMS,
    matched_only: bool = False,
) -> DataFrame:
    """Filter to one series and quarter. For charts, ``matched_only`` drops null populations."""
    condition = (F.col("series_id") == params.series_id) & (
        F.col("period") == params.period
    )
    filtered = analysis.filter(condition)
    return filtered.dropna(subset="population") if matched_only else filtered


def top_best_years(best_years: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` series with the highest best-year totals."""
    return top_k(best_years, k, _best_year_sort_order())


def top_series_by_sector(
    best_years: DataFrame, series: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` series per sector and duration; rates and levels are not comparable."""
    keys = ["sector_code", "duration_code"]
    joined = best_years.join(series.select("series_id", *keys).dropna(), "series_id")
    top_series = top_k_per_group(joined, keys, k, _best_year_sort_order())
    return top_series.select(*keys, "position", *best_years.columns, "group_size")


def footnote_texts(observations: DataFrame, codes: Lookup) -> DataFrame:
    """Map each distinct ``footnote_codes`` containing a known code to its ``footnote_text``."""
    footnotes = codes.part(F.col("code_list") == "footnote", "code", "code_text")
    exploded_codes = (
        observations.select("footnote_codes")
        .distinct()
        .select(
            "*", F.posexplode(F.split("footnote_codes", ",")).alias("place", "code")
        )
        .withColumn("code", F.trim("code"))
    )
    # The collected list is bounded: each group holds only the codes from one string.
    sorted_texts = F.sort_array(F.collect_list(F.struct("place", "code_text")))
    return (
        join_lookup(
            exploded_codes, footnotes, ["code"], "inner", spread_by=["footnote_codes"]
        )
        .dropna(subset="code_text")
        .groupBy("footnote_codes")
        .agg(F.array_join(sorted_texts["code_text"], "; ").alias("footnote_text"))
    )


def enrich_observations(
    observations: DataFrame, labels: DataFrame, periods: DataFrame, footnotes: DataFrame
) -> DataFrame:
    """Join curated observations to their series label, period name and ``footnote_texts``."""
    df = observations
    period_names = periods.select("period", "period_name")
    for lookup, join_key in ((footnotes, "footnote_codes"), (period_names, "period")):
        df = join_lookup(
            df, checkpoint_dataframe(lookup), [join_key], spread_by=OBSERVATION_KEY
        )
    series_labels = labels.select("series_id", "series_label")
    return join_dimension(
        df, series_labels, ["series_id"], spread_by=OBSERVATION_KEY
    ).select(*OBSERVATION_KEY, "value", "series_label", "period_name", "footnote_text")


def population_correlation(analysis: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between value and population per series and quarter.

    The result is null if either is constant. Each group has one row per year with a population.
    """
    window = Window.partitionBy("series_id", "period")

    def rescale(name: str) -> Column:
        # Dividing by a power of two is exact and prevents overflow when values are squared.
        scale = F.pow(
            2.0, F.least(F.floor(F.log2(F.max(F.abs(name)).over(window))), F.lit(1023))
        )
        return (F.col(name) / scale - F.min(name).over(window) / scale).alias(name)

    stddev_product = F.stddev_pop("value") * F.stddev_pop("population")
    ratio = F.try_divide(F.covar_pop("value", "population"), stddev_product)
    correlation = F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)
    return (
        analysis.dropna(subset="population")
        .select("series_id", "period", rescale("value"), rescale("population"))
        .groupBy("series_id", "period")
        .agg(F.count("*").alias("year_count"), correlation.alias("correlation"))
        .filter(F.col("year_count") >= MIN_CORRELATED_YEARS)
    )


def _best_year_sort_order() -> list[Column]:
    return [-F.col("best_year_value"), F.col("series_id")]
