"""The gold layer: series labels, yearly totals, best years and population analysis.

``scope`` columns, such as a source or a snapshot, are additional grouping and join keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.operators.cleaning import deduplicate_by_key, union_all
from vintagelake.operators.joins import Lookup, join_dimension, join_lookup
from vintagelake.operators.quality import has_null, is_valid, not_null
from vintagelake.plans import layer_tables
from vintagelake.plans.datasets import (
    CODE_TEXT_COLUMNS,
    OBSERVATION_KEY,
    QUARTERS,
    is_quarterly,
)
from vintagelake.plans.silver import SilverTables
from vintagelake.session import run_concurrently
from vintagelake.sources.tables import Lake

NATION = "united states"

# Round sums to this many decimal places so floating-point error never breaks a tie.
DECIMALS = 6

# The code lists that describe a series; the first three make up its label.
SERIES_CODE_LISTS = ("sector", "measure", "class", "duration", "seasonal")
LABEL_CODE_LISTS = SERIES_CODE_LISTS[:3]
LABEL_PARTS = [CODE_TEXT_COLUMNS[name] for name in LABEL_CODE_LISTS]
BEST_YEAR_COLUMNS = [
    "series_id",
    "series_label",
    "best_year",
    "best_year_value",
    "quarter_count",
]

# Maps each gold table to (other key columns, year column, measure column). None may be null.
TABLES = {
    "national_population_yearly": ((), "year", "population"),
    "series_yearly_stats": (("series_id",), "year", "annual_value"),
    "series_best_year": (("series_id",), "best_year", "best_year_value"),
    "population_analysis": (("series_id", "period"), "year", "value"),
}


def national_population(population: DataFrame, nation: str = NATION) -> DataFrame:
    """Filter valid rows to a nation, ignoring case; deduplicate by year to avoid join fan-out."""
    national = population.filter(F.lower("nation") == nation.lower())
    return deduplicate_by_key(national, ["year"], ["population", "nation"])


def enrich_series(
    series: DataFrame,
    codes: Lookup,
    code_lists: Sequence[str] = SERIES_CODE_LISTS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return each series with its codes, descriptions (null if unknown) and ``series_label``."""
    output_cols = []
    for name in code_lists:
        code_col = f"{name}_code"
        text_col = CODE_TEXT_COLUMNS[name]
        lookup_cols = (
            *scope,
            F.col("code").alias(code_col),
            F.col("code_text").alias(text_col),
        )
        lookup = codes.part(F.col("code_list") == name, *lookup_cols)
        series = join_lookup(
            series, lookup, [*scope, code_col], spread_by=["series_id"]
        )
        output_cols += [code_col, text_col]
    label = F.concat_ws(" | ", *LABEL_PARTS)
    return series.select(*scope, "series_id", *output_cols, label.alias("series_label"))


def series_labels(
    series: DataFrame, codes: Lookup, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each series' label and its three parts, joining only the required code lists."""
    enriched = enrich_series(series, codes, LABEL_CODE_LISTS, scope)
    return enriched.select(*scope, "series_id", "series_label", *LABEL_PARTS)


def pivot_by_period(
    observations: DataFrame,
    periods: Sequence[str] = QUARTERS,
    scope: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Pivot periods to columns per series and year, adding ``quarter_sum`` and ``quarter_count``.

    Input only needs to be cleaned, not curated. Duplicate periods resolve to their maximum value,
    as in curation, so a single hash aggregate both deduplicates and totals. Adding the four
    columns in a fixed order also makes the sum independent of partitioning.

    Rows with a null series or year are excluded from the period columns, but still contribute to
    the additional aggregates in ``also``.
    """
    value = F.when(~has_null(["series_id", "year"]), F.col("value"))
    period_aggs = (
        F.max(F.when(F.col("period") == name, value)).alias(name) for name in periods
    )
    totals = {
        "quarter_sum": sum(F.coalesce(quarter, F.lit(0.0)) for quarter in QUARTERS),
        "quarter_count": sum(F.isnotnull(quarter).cast("long") for quarter in QUARTERS),
    }
    return (
        observations.groupBy(*scope, "series_id", "year")
        .agg(*period_aggs, *also)
        .withColumns(totals)
    )


def quarterly_values(observations: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Curate quarterly values from cleaned rows, shuffling one row per year instead of four."""
    keys = [*scope, "series_id", "year"]
    unpivoted = pivot_by_period(observations, scope=scope).unpivot(
        keys, list(QUARTERS), "period", "value"
    )
    return unpivoted.filter(F.col("value").isNotNull())


def yearly_totals(observations: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute ``annual_value`` and ``quarter_count`` per series and year, keeping partial years."""
    total = F.round("quarter_sum", DECIMALS).alias("annual_value")
    with_quarters = pivot_by_period(observations, scope=scope).filter(
        "quarter_count > 0"
    )
    return with_quarters.select(*scope, "series_id", "year", total, "quarter_count")


def best_years(yearly: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the row with the highest total for each series, breaking ties by latest year."""
    best = deduplicate_by_key(yearly, [*scope, "series_id"], ["annual_value", "year"])
    return best.withColumnsRenamed(
        {"year": "best_year", "annual_value": "best_year_value"}
    )


def yearly_stats(
    observations: DataFrame, labels: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join ``yearly_totals`` to ``series_labels``, keeping series that have no label."""
    join_keys = [*scope, "series_id"]
    totals = yearly_totals(observations, scope)
    labelled = join_dimension(totals, labels, join_keys, spread_by=["year"])
    return labelled.select(*labels.columns, *totals.drop(*join_keys).columns)


def labelled_best_years(observations: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute best years from observations, joining labels after reducing to one row per series."""
    best = best_years(yearly_totals(observations))
    return best.join(labels, "series_id", "left").select(*BEST_YEAR_COLUMNS)


def population_analysis(observations: DataFrame, national: DataFrame) -> DataFrame:
    """Left join quarterly observations to the national population by year."""
    quarterly = observations.filter(is_quarterly())
    population_by_year = national.select("year", "population")
    joined = join_lookup(
        quarterly, population_by_year, ["year"], spread_by=["series_id"]
    )
    return joined.select(*OBSERVATION_KEY, "value", "population")


def refresh(lake: Lake, silver: SilverTables, nation: str = NATION) -> None:
    """Overwrite the four gold tables: two built from silver, then two using that stored output."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        keys, year_col, measure_col = TABLES[name]
        valid = df.filter(is_valid(not_null(*keys, year_col, measure_col)))
        return lake.table(f"gold.{name}").write(valid)

    def write_series_tables() -> None:
        labels = series_labels(silver.series, Lookup.measure(silver.codes))
        yearly = write_table(
            "series_yearly_stats", yearly_stats(silver.observations, labels)
        )
        write_table("series_best_year", best_years(yearly.drop(*LABEL_PARTS)))

    def write_population_tables() -> None:
        population_by_year = national_population(silver.population, nation)
        national = write_table("national_population_yearly", population_by_year)
        write_table(
            "population_analysis", population_analysis(silver.observations, national)
        )

    run_concurrently(lake.spark, [write_series_tables, write_population_tables])
    layer_tables.refresh_views(lake, [f"gold.{name}" for name in TABLES])


def control_totals(lake: Lake) -> DataFrame:
    """Return the row count, series count, year range and measure sum of each stored gold table."""

    def summarise_table(name: str) -> DataFrame:
        keys, year_col, measure_col = TABLES[name]
        series_count = (
            F.count_distinct("series_id") if keys else F.lit(None).cast("long")
        )
        stored = lake.table(f"gold.{name}").read()
        return stored.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            series_count.alias("series_count"),
            F.min(year_col).alias("first_year"),
            F.max(year_col).alias("last_year"),
            F.sum(F.col(measure_col).cast("double")).alias("total"),
        )

    return union_all(map(summarise_table, TABLES))
