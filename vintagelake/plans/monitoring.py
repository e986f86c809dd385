"""Delivery monitoring and layer reconciliation checks. They only report and never drop data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.functions.times import utc_year
from vintagelake.operators import quality
from vintagelake.operators.cleaning import union_all
from vintagelake.operators.grouping import in_whole_groups
from vintagelake.operators.joins import join_dimension
from vintagelake.plans import gold
from vintagelake.plans.datasets import (
    ANNUAL_AVERAGE,
    FIRST_PLAUSIBLE_YEAR,
    OBSERVATION_KEY,
    OBSERVATIONS,
    PLAUSIBLE_YEARS_AHEAD,
    QUARTERS,
    SERIES_KEY,
    is_quarterly,
    quarter_index,
)

# Publishers round quarters and averages separately, so the two may differ by this much.
AVERAGE_TOLERANCE = 0.1

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14
# Approximate quantiles have a rank error of at most 1/5000 of a group's row count.
_QUANTILE_ACCURACY = 5000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Spark plans a distinct count as four aggregates. A task running all four holds four hash tables.
_DISTINCT_COUNT_TABLES = 4


def duplicate_observation_keys(raw: DataFrame) -> DataFrame:
    """Find duplicate keys within each snapshot. Multiple distinct values indicate a real conflict.

    Duplicates are rare, so map-side aggregation saves little, and a distinct count needs two
    shuffles. The data is shuffled once by series instead. ``raw`` is scanned more than once.
    """
    aggregations = {
        "distinct_values": F.count_distinct("value"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
    }
    key_cols = ["snapshot_ts", *OBSERVATION_KEY]
    return in_whole_groups(
        OBSERVATIONS.clean(raw),
        SERIES_KEY,
        lambda df: quality.find_duplicate_keys(df, key_cols, aggregations),
        weight=F.lit(_DISTINCT_COUNT_TABLES),
    )


def reconcile_layers(raw: DataFrame) -> DataFrame:
    """Count each snapshot's raw rows by outcome: rejected, duplicate, quarterly or other period."""
    counts = (
        F.count("*").alias("raw_rows"),
        F.count_if(quality.is_valid(OBSERVATIONS.rules)).alias("valid_rows"),
    )
    # A year's quarters are pivoted into one row, while every other period gets its own row.
    cleaned = OBSERVATIONS.clean(raw).withColumn(
        "other", F.when(~is_quarterly(), F.col("period"))
    )
    pivoted = gold.pivot_by_period(cleaned, scope=["snapshot_ts", "other"], also=counts)
    has_quarters = F.col("quarter_count") > 0
    quarterly_rows = F.sum("quarter_count")
    other_rows = F.count_if(F.col("other").isNotNull() & (F.col("valid_rows") > 0))
    return pivoted.groupBy("snapshot_ts").agg(
        F.sum("raw_rows").alias("raw_rows"),
        (F.sum("raw_rows") - F.sum("valid_rows")).alias("rejected_rows"),
        (F.sum("valid_rows") - quarterly_rows - other_rows).alias("duplicate_rows"),
        quarterly_rows.alias("quarterly_rows"),
        other_rows.alias("other_period_rows"),
        F.count_if(has_quarters).alias("series_years"),
        F.sum(F.when(has_quarters, F.col("quarter_sum"))).alias("value_total"),
    )


def snapshot_profile(raw: DataFrame) -> DataFrame:
    """Estimate the distinct series, distinct keys and cumulative distinct keys of each snapshot.

    Only HLL sketches are shuffled, which makes this the cheapest check for a partial delivery.
    """
    is_valid = quality.is_valid(OBSERVATIONS.rules)
    hashes = {
        "series": F.when(is_valid, F.xxhash64("series_id")),
        "keys": F.when(is_valid, F.xxhash64(*OBSERVATION_KEY)),
    }
    sketches = (
        OBSERVATIONS.clean(raw)
        .withColumns(hashes)
        .groupBy("snapshot_ts")
        .agg(
            F.count("*").alias("raw_rows"),
            *(F.hll_sketch_agg(name, _SKETCH_PRECISION).alias(name) for name in hashes),
        )
    )
    # The unpartitioned window is safe: it unions one sketch of at most 16 KB per snapshot.
    cumulative_sketch = F.hll_union_agg("keys").over(Window.orderBy("snapshot_ts"))
    return sketches.select(
        "snapshot_ts",
        "raw_rows",
        F.hll_sketch_estimate("series").alias("series_estimate"),
        F.hll_sketch_estimate("keys").alias("key_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("keys_so_far_estimate"),
    )


def value_quantiles(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Return min, max and approximate quantiles of quarterly values by measure and duration."""
    group_cols = ["measure_code", "duration_code"]
    approx_quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quarterly = observations.filter(is_quarterly())
    series_dim = series.select("series_id", *group_cols).dropna()
    return (
        join_dimension(
            quarterly, series_dim, ["series_id"], "inner", spread_by=OBSERVATION_KEY
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
            F.max("value").alias("max_value"),
        )
    )


def quarter_completeness(yearly_totals: DataFrame) -> DataFrame:
    """Return a one-row summary counting the yearly totals with too few or too many quarters."""
    quarter_count = F.col("quarter_count")
    return yearly_totals.agg(
        F.count("*").alias("series_years"),
        F.min(quarter_count).alias("min_quarters"),
        F.max(quarter_count).alias("max_quarters"),
        F.count_if(quarter_count < len(QUARTERS)).alias("partial_rows"),
        F.count_if(quarter_count > len(QUARTERS)).alias("invalid_rows"),
    )


def population_coverage(analysis: DataFrame) -> DataFrame:
    """Count the years with and without a matching population for each series and quarter."""
    return analysis.groupBy("series_id", "period").agg(
        F.count("*").alias("total_rows"),
        F.count("population").alias("population_matches"),
        (F.count("*") - F.count("population")).alias("population_missing"),
    )


def series_coverage(
    observations: DataFrame, best_years: DataFrame, series: DataFrame
) -> DataFrame:
    """Return a one-row summary of series coverage in valid observations, best years and metadata."""
    period_type = F.when(is_quarterly(), "quarterly").otherwise("other")
    tagged_series = union_all(
        df.select("series_id", tag.alias("place"))
        for df, tag in (
            (observations, period_type),
            (best_years, F.lit("result")),
            (series, F.lit("described")),
        )
    )
    tags = ("quarterly", "other", "result", "described")
    flags = tagged_series.groupBy("series_id").agg(
        *(F.bool_or(F.col("place") == tag).alias(tag) for tag in tags)
    )
    is_observed = F.col("quarterly") | F.col("other")
    has_metadata = F.col("described")
    return flags.agg(
        F.count_if(is_observed).alias("observed_series"),
        F.count_if("quarterly").alias("quarterly_series"),
        F.count_if("result").alias("result_series"),
        F.count_if(has_metadata).alias("described_series"),
        F.count_if(is_observed & ~has_metadata).alias("undescribed_series"),
        F.count_if(has_metadata & ~is_observed).alias("unobserved_series"),
    )


def unmatched_codes(series: DataFrame, codes: DataFrame) -> DataFrame:
    """Find series codes that are missing from the code lists and so cause incomplete labels."""
    code_cols = [F.col(f"{name}_code").alias(name) for name in gold.SERIES_CODE_LISTS]
    return (
        series.unpivot("series_id", code_cols, "code_list", "code")
        .dropna(subset="code")
        .groupBy("code_list", "code")
        .agg(
            F.count("*").alias("series_count"),
            F.min("series_id").alias("first_series_id"),
        )
        .join(codes, ["code_list", "code"], "left_anti")
    )


def check_annual_averages(observations: DataFrame) -> DataFrame:
    """Compare each published annual average with its year's quarterly mean and add a ``verdict``."""
    is_complete = F.col("quarter_count") == len(QUARTERS)
    published_avg = F.col(ANNUAL_AVERAGE)
    computed_avg = F.when(is_complete, F.col("quarter_sum") / len(QUARTERS))
    verdict = (
        F.when(~is_complete, "incomplete")
        .when(F.abs("deviation") > AVERAGE_TOLERANCE, "mismatch")
        .otherwise("ok")
    )
    return (
        gold.pivot_by_period(observations, (*QUARTERS, ANNUAL_AVERAGE))
        .filter(published_avg.isNotNull())
        .select(
            "series_id",
            "year",
            published_avg.alias("published_average"),
            "quarter_count",
            F.round(computed_avg, gold.DECIMALS).alias("computed_average"),
            F.round(published_avg - computed_avg, gold.DECIMALS).alias("deviation"),
        )
        .withColumn("verdict", verdict)
    )


def series_gaps(snapshot: DataFrame) -> DataFrame:
    """Find ranges of missing quarters between observed quarters in one curated snapshot.

    Implausible years are excluded, which also limits each window partition to a few hundred rows.
    """
    max_year = utc_year("snapshot_ts") + PLAUSIBLE_YEARS_AHEAD
    is_plausible = F.col("year").between(FIRST_PLAUSIBLE_YEAR, max_year)
    quarterly = snapshot.filter(is_quarterly() & is_plausible).withColumn(
        "quarter", quarter_index()
    )
    next_quarter = F.lead("quarter").over(
        Window.partitionBy("series_id").orderBy("quarter")
    )
    gaps = quarterly.select(
        "series_id",
        (F.col("quarter") + 1).alias("first"),
        (next_quarter - 1).alias("last"),
    ).filter("first <= last")

    def decode_quarter(prefix: str, index_col: str) -> tuple[Column, Column]:
        year = F.floor(F.col(index_col) / len(QUARTERS)).cast("int")
        period = F.lit(list(QUARTERS))[(F.col(index_col) % len(QUARTERS)).cast("int")]
        return year.alias(f"{prefix}_year"), period.alias(f"{prefix}_period")

    gap_length = F.expr("last - first + 1").alias("missing_quarters")
    return gaps.select(
        "series_id",
        *decode_quarter("from", "first"),
        *decode_quarter("to", "last"),
        gap_length,
    )
