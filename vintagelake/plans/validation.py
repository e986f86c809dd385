"""Validation of the published results by recomputing each from silver with a different API.

SQL views are checked with the DataFrame API, and the DataFrame-built best years with SQL. To stay
independent, this module deliberately calls none of the code that builds gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.operators import parity
from vintagelake.operators.cleaning import union_all
from vintagelake.plans import serving
from vintagelake.plans.analysis import DEFAULT_ANALYSIS_PARAMS, AnalysisParams
from vintagelake.plans.silver import SilverTables
from vintagelake.sources.tables import Lake

VERDICTS = "audit.answer_verdicts"

_BEST_YEARS_SQL = """
    SELECT series_id, year, total, quarters
    FROM (
        SELECT series_id, year, round(sum(value), 6) AS total, count(*) AS quarters,
               rank() OVER (
                   PARTITION BY series_id ORDER BY round(sum(value), 6) DESC, year DESC
               ) AS place
        FROM {observations}
        WHERE period RLIKE r'\\AQ0[1-4]\\z'
        GROUP BY series_id, year
    )
    WHERE place = 1
"""


def validate_answers(
    lake: Lake,
    params: AnalysisParams = DEFAULT_ANALYSIS_PARAMS,
    database: str | None = None,
) -> DataFrame:
    """Compare the published results with recomputed ones, returning one row per question."""
    spark = lake.spark
    silver = SilverTables.read(lake)
    yearly_population = (
        silver.population.filter(F.lower("nation") == params.nation.lower())
        .groupBy("year")
        .agg(F.max("population").alias("people"))
    )
    comparisons = {
        "population_range_stats": (
            serving.POPULATION_STATS_VIEW,
            _expected_population_stats(yearly_population, params),
        ),
        "series_best_year": (
            serving.BEST_YEAR_VIEW,
            spark.sql(_BEST_YEARS_SQL, observations=silver.observations),
        ),
        "series_population_slice": (
            serving.SERIES_POPULATION_VIEW,
            _expected_series_slice(silver.observations, yearly_population, params),
        ),
    }

    def compare_answer(question: str) -> DataFrame:
        view, expected = comparisons[question]
        actual = serving.read_view(spark, view, database).drop("series_label")
        return parity.compare(actual, expected).select(
            F.lit(question).alias("question"), "*"
        )

    return union_all(map(compare_answer, comparisons))


def _expected_population_stats(
    yearly_population: DataFrame, params: AnalysisParams
) -> DataFrame:
    year = F.col("year")
    population = F.col("people").cast("double")
    return yearly_population.filter(
        (year >= params.first_year) & (year <= params.last_year)
    ).agg(
        F.min(year),
        F.max(year),
        F.count(year),
        F.try_divide(F.sum(population), F.count(year)),
        F.sqrt(F.var_samp(population)),
    )


def _expected_series_slice(
    observations: DataFrame, yearly_population: DataFrame, params: AnalysisParams
) -> DataFrame:
    return (
        observations.filter(F.col("series_id") == params.series_id)
        .filter(F.col("period") == params.period)
        .join(yearly_population, "year", "left")
        .select("series_id", "year", "period", "value", "people")
    )
