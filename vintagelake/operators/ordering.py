"""Skew-resistant lag/lead, running totals, row numbers and top-k for potentially large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vintagelake.sources.scratch import checkpoint_dataframe

_TOP_K_SALT_BUCKETS = 1024


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value: Column,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``previous`` and ``following``: the lag and lead of ``value`` within each group.

    ``order_by`` must be unique within a group. For large groups, pass a ``bucket`` that increases
    with ``order_by``, such as its hour. Lag and lead are then computed per bucket, and only each
    bucket's first and last rows go through a group-wide window. This costs a second shuffle, so
    it is only worthwhile when rows are narrow and a bucket can hold many of them.
    """
    if bucket is None:
        window = Window.partitionBy(*keys).orderBy(order_by)
        return df.withColumns(
            {
                "previous": F.lag(value).over(window),
                "following": F.lead(value).over(window),
            }
        )

    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(order_by)
    bucketed = df.withColumn("_bucket", bucket).withColumns(
        {
            "previous": F.lag(value).over(bucket_window),
            "following": F.lead(value).over(bucket_window),
            "_first": F.lag(F.lit(False), default=True).over(bucket_window),
            "_last": F.lead(F.lit(False), default=True).over(bucket_window),
        }
    )
    is_first = F.col("_first")
    is_last = F.col("_last")
    boundary_window = Window.partitionBy(
        *keys, F.when(~(is_first | is_last), F.col("_bucket"))
    ).orderBy(order_by)
    return bucketed.withColumns(
        {
            "previous": F.when(is_first, F.lag(value).over(boundary_window)).otherwise(
                F.col("previous")
            ),
            "following": F.when(is_last, F.lead(value).over(boundary_window)).otherwise(
                F.col("following")
            ),
        }
    ).drop("_bucket", "_first", "_last")


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, value: Column, bucket: Column
) -> DataFrame:
    """Add ``running_total``: the cumulative sum of ``value`` per group, including the current row.

    ``order_by`` and ``bucket`` are as in ``with_lag_and_lead``. Only each bucket's first row goes
    through a group-wide window, which sums the preceding buckets to get that bucket's offset.
    """
    bucket_keys = [*keys, "_bucket"]
    is_first = F.col("_first")
    value = F.coalesce(value, F.lit(0))
    bucket_window = Window.partitionBy(*bucket_keys)
    cross_bucket_window = _preceding_rows_window(
        [*keys, F.when(~is_first, F.col("_bucket"))], order_by
    )
    bucket_offset = F.coalesce(F.sum("_brought").over(bucket_window), F.lit(0))
    total = F.sum(value).over(bucket_window.orderBy(order_by)) + bucket_offset
    return (
        df.withColumn("_bucket", bucket)
        .withColumn("_first", F.row_number().over(bucket_window.orderBy(order_by)) == 1)
        .withColumn("_taken", F.sum(value).over(bucket_window))
        .withColumn(
            "_brought", F.when(is_first, F.sum("_taken").over(cross_bucket_window))
        )
        .select(*df.columns, total.alias("running_total"))
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``: the 1-based row number within each group, ascending by ``order_by``.

    Rows are range-partitioned and numbered per partition. Only groups that span partitions need
    an offset, so the broadcast offset table has fewer rows than there are partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint to keep them stable before counting.
    partitioned = checkpoint_dataframe(partitioned)
    range_keys = [*keys, "_range"]
    preceding_window = _preceding_rows_window(keys, "_range")
    offsets = (
        partitioned.groupBy(*range_keys)
        .count()
        .select(
            F.struct(*range_keys).alias("_piece"),
            F.sum("count").over(preceding_window).alias("_offset"),
        )
        .filter(F.col("_offset").isNotNull())
    )
    row_number = F.row_number().over(Window.partitionBy(*range_keys).orderBy(*order_by))
    return (
        partitioned.withColumn("_piece", F.struct(*range_keys))
        .join(F.broadcast(offsets), "_piece", "left")
        .select(
            *df.columns,
            (row_number + F.coalesce("_offset", F.lit(0))).alias("position"),
        )
    )


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Each task emits only its local top ``k``.

    ``order_by`` expressions sort ascending; negate a numeric column to sort it descending.
    """
    entry = F.struct(
        F.struct(*order_by).alias("rank"), F.struct(*df.columns).alias("row")
    )
    top_entries = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    ranked = top_entries.select(F.posexplode("entries.row").alias("index", "row"))
    return ranked.select((F.col("index") + 1).alias("position"), "row.*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, order_by: Sequence[Column]
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``position`` and the ``group_size``.

    Each group is salted into up to 1,024 buckets, and only each bucket's top ``k`` rows are ranked
    group-wide. ``order_by`` is as in ``top_k`` and must be unique within a group.
    """
    salted_window = Window.partitionBy(*keys, "_heat")
    candidates = (
        df.withColumn(
            "_heat", F.pmod(F.xxhash64(*order_by), F.lit(_TOP_K_SALT_BUCKETS))
        )
        .withColumn("_place", F.row_number().over(salted_window.orderBy(*order_by)))
        .withColumn(
            "_heat_size", F.when(F.col("_place") == 1, F.count("*").over(salted_window))
        )
        .filter(F.col("_place") <= k)
    )
    group_window = Window.partitionBy(*keys)
    return candidates.select(
        *df.columns,
        F.row_number().over(group_window.orderBy(*order_by)).alias("position"),
        F.sum("_heat_size").over(group_window).alias("group_size"),
    ).filter(F.col("position") <= k)


def _preceding_rows_window(keys: Sequence[Column | str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
