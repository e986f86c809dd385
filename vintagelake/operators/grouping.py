"""Run per-group jobs on partitions sized by row count rather than by bytes on disk."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.operators.joins import task_rows

Job = Callable[[DataFrame], DataFrame]

# Rows are counted per hash bucket, not per group, to bound the aggregation and its collected result.
_NUM_BUCKETS = 1 << 16


def in_whole_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    job: Job,
    spread_by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Apply ``job`` to ``rows`` partitioned by group. The job must not combine different groups.

    Groups are kept intact in partitions of about ``spark.vintagelake.hotKeyRows`` rows. All of the
    job's aggregates and windows reuse that shuffle, scan tasks do not sort or hash their splits,
    and each group's rows stay colocated, which improves compression.

    Groups too large for one task use the job's own shuffles, so duplicates are still combined
    map-side. The same applies to all rows if they fit in one task or ``group_cols`` is empty. A job
    with no duplicates to combine can have those rows repartitioned by ``spread_by`` first. If the
    job expands its input, ``weight`` gives the number of rows each input row represents.

    With ``group_cols``, ``rows`` is counted eagerly and read again, so pass a materialized table.
    """

    def run_fallback(df: DataFrame) -> DataFrame:
        return job(df.repartition(*spread_by) if spread_by else df)

    if not group_cols:
        return run_fallback(rows)
    max_rows = task_rows(rows)
    bucket_size = F.col("count")
    bucket = F.pmod(F.xxhash64(*group_cols), F.lit(_NUM_BUCKETS)).cast("int")
    row_count = F.count("*") if weight is None else F.sum(weight)
    bucket_sizes_df = rows.groupBy(bucket.alias("bucket")).agg(row_count.alias("count"))
    unskewed_count, skewed_buckets = bucket_sizes_df.agg(
        F.coalesce(F.sum(F.when(bucket_size <= max_rows, bucket_size)), F.lit(0)),
        F.collect_list(F.when(bucket_size > max_rows, F.col("bucket"))),
    ).first()
    if unskewed_count <= max_rows:
        return run_fallback(rows)

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(unskewed_count / (max_rows * parallelism)) * parallelism
    if not skewed_buckets:
        return job(rows.repartition(num_partitions, *group_cols))
    is_skewed = bucket.isin(skewed_buckets)
    unskewed_df = rows.filter(~is_skewed).repartition(num_partitions, *group_cols)
    return job(unskewed_df).unionByName(run_fallback(rows.filter(is_skewed)))
