"""Two-way multiset comparison of results and of consecutive snapshots.

Rows are weighted +1 on one side and -1 on the other, so matching rows sum to zero. With partial
aggregation, even a row duplicated a billion times adds only one row per task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.errors import SchemaError
from vintagelake.operators.history import build_snapshot_schedule
from vintagelake.operators.joins import join_lookup
from vintagelake.sources.scratch import checkpoint_dataframe

RELATIVE_TOLERANCE = 1e-9


def compare(
    primary: DataFrame, alternate: DataFrame, tolerance: float = RELATIVE_TOLERANCE
) -> DataFrame:
    """Return one row with each side's total and unmatched row counts, and a ``status``.

    Columns are compared by position with null-safe equality, and floats match within the relative
    ``tolerance``. Approximate matching partitions unmatched rows by their non-float columns and
    sorts each partition, so those columns should identify a row unless ``tolerance`` is 0.
    """
    if len(primary.columns) != len(alternate.columns):
        raise SchemaError(f"cannot compare {primary.columns} with {alternate.columns}")
    columns = [f"c{index}" for index in range(len(primary.columns))]
    weighted = (
        primary.toDF(*columns)
        .withColumn("surplus", F.lit(1))
        .unionByName(alternate.toDF(*columns).withColumn("surplus", F.lit(-1)))
    )
    net_counts = weighted.groupBy(*columns).agg(
        F.sum("surplus").alias("surplus"), F.count("*").alias("rows")
    )
    float_cols = [
        name for name, dtype in weighted.dtypes if dtype in ("float", "double")
    ]
    if float_cols and tolerance:
        net_counts = _match_within_tolerance(
            net_counts,
            [name for name in columns if name not in float_cols],
            float_cols,
            tolerance,
        )

    surplus = F.col("surplus")
    totals = {
        "primary_rows": F.expr("(rows + surplus) DIV 2"),
        "alternate_rows": F.expr("(rows - surplus) DIV 2"),
        "primary_minus_alternate": _clamp_non_negative(surplus),
        "alternate_minus_primary": _clamp_non_negative(-surplus),
    }
    summary = net_counts.agg(
        *(
            F.coalesce(F.sum(expr), F.lit(0)).alias(name)
            for name, expr in totals.items()
        )
    )
    status = _parity_status("primary_minus_alternate", "alternate_minus_primary")
    return summary.withColumn("status", status)


def compare_consecutive_snapshots(snapshots: DataFrame, version: str) -> DataFrame:
    """Compare each snapshot after the first with the ``previous`` one, using exact equality.

    ``only_in_snapshot`` and ``only_in_previous`` count the unmatched rows on each side.
    """
    columns = [name for name in snapshots.columns if name != version]
    schedule = checkpoint_dataframe(build_snapshot_schedule(snapshots, version))
    with_schedule = join_lookup(snapshots, schedule, [version], spread_by=columns)

    def build_weighted_pair(later_col: str, earlier_col: str, weight: int) -> Column:
        pair = F.col(later_col).alias(version), F.col(earlier_col).alias("previous")
        return F.struct(*pair, F.lit(weight).alias("surplus"))

    pairs = F.array(
        build_weighted_pair(version, "previous", 1),
        build_weighted_pair("following", version, -1),
    )
    surplus = F.col("surplus")
    return (
        with_schedule.select(*columns, F.inline(pairs))
        .dropna(subset=[version, "previous"])
        .groupBy(version, "previous", *columns)
        .agg(F.sum(surplus).alias("surplus"))
        .groupBy(version, "previous")
        .agg(
            F.sum(_clamp_non_negative(surplus)).alias("only_in_snapshot"),
            F.sum(_clamp_non_negative(-surplus)).alias("only_in_previous"),
        )
        .withColumn("status", _parity_status("only_in_snapshot", "only_in_previous"))
    )


def _match_within_tolerance(
    net_counts: DataFrame,
    exact_cols: Sequence[str],
    float_cols: Sequence[str],
    tolerance: float,
) -> DataFrame:
    """Merge counts of rows equal on ``exact_cols`` and within ``tolerance`` on ``float_cols``."""

    def is_close(a: Column, b: Column) -> Column:
        diff = F.abs(a - b)
        in_tolerance = (diff <= tolerance * F.greatest(F.abs(a), F.abs(b))) & (
            diff < float("inf")
        )
        return a.eqNullSafe(b) | F.coalesce(in_tolerance, F.lit(False))

    # Salt rows that already match exactly so they cannot skew a window partition.
    df = net_counts.withColumn(
        "settled", F.when(F.col("surplus") == 0, F.xxhash64(*float_cols))
    )
    cluster_keys = [*exact_cols, "settled"]
    for name in float_cols:
        ordered_window = Window.partitionBy(*cluster_keys).orderBy(name)
        starts_cluster = ~is_close(F.col(name), F.lag(name).over(ordered_window))
        df = df.withColumn("jump", starts_cluster.cast("int"))
        df = df.withColumn(f"{name}_cluster", F.sum("jump").over(ordered_window))
        cluster_keys.append(f"{name}_cluster")

    # Small differences can accumulate. If a cluster's min and max are not within tolerance, leave
    # its rows unmerged so that a real mismatch never passes.
    cluster_window = Window.partitionBy(*cluster_keys)
    all_close = F.lit(True)
    for name in float_cols:
        all_close &= is_close(
            F.min(name).over(cluster_window), F.max(name).over(cluster_window)
        )
    df = df.withColumn("apart", F.when(~all_close, F.struct(*float_cols)))
    sums = (F.sum(name).alias(name) for name in ("surplus", "rows"))
    return df.groupBy(*cluster_keys, "apart").agg(*sums)


def _clamp_non_negative(value: Column) -> Column:
    return F.greatest(value, F.lit(0))


def _parity_status(left_only_col: str, right_only_col: str) -> Column:
    return F.when(F.col(left_only_col) + F.col(right_only_col) == 0, "PASS").otherwise(
        "FAIL"
    )
