"""Tests for sharding: balanced sizes, contiguous slots and minimal row reassignment."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from vintagelake.llm.sharding import assign_shards, write_shards


def shard_sizes(sharded_df) -> list[int]:
    """Assert that slots are contiguous and return the sorted row counts of non-empty shards."""
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return sorted(map(len, slots_by_shard.values()))


def get_shard_assignments(
    spark, num_rows: int, num_shards: int, **options
) -> dict[int, int]:
    sharded_df = assign_shards(
        spark.range(num_rows).toDF("doc_id"), num_shards, **options
    )
    return dict(collect_sorted_rows(sharded_df.select("doc_id", "shard")))


@pytest.mark.parametrize("count", [0, 3, 2 * len(EDGE_CASE_TEXTS)])
def test_balances_edge_case_rows_and_preserves_columns(spark, count):
    ids = [None if i % 5 == 0 else i // 3 for i in range(count)]
    df = with_conflicting_columns(
        documents(spark, (EDGE_CASE_TEXTS * 2)[:count], ids), "_lane", "count", "slot"
    )
    sharded_df = assign_shards(df, 8)
    assert shard_sizes(sharded_df) == sorted(
        Counter(i % 8 for i in range(count)).values()
    )
    assert_same_rows(sharded_df.select(*df.drop("slot").columns), df.drop("slot"))


def test_hot_key_is_split_across_tasks(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
    sharded_df = assign_shards(df, 8, lane_rows=50)
    assert shard_sizes(sharded_df) == [375] * 8
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows if row.doc_id == 0).values()) < 600


def test_only_overflow_rows_are_reassigned(spark):
    unbounded = get_shard_assignments(spark, 8000, 8, slack=8)
    bounded = get_shard_assignments(spark, 8000, 8)
    overflow = sum(
        max(count - 1000, 0) for count in Counter(unbounded.values()).values()
    )
    num_reassigned = sum(bounded[key] != shard for key, shard in unbounded.items())
    assert 0 < overflow <= num_reassigned <= 2 * overflow


def test_adding_a_shard_or_rows_reassigns_few_rows(spark):
    baseline, more_shards, more_rows = (
        get_shard_assignments(spark, *size)
        for size in [(8000, 8), (8000, 9), (8400, 8)]
    )
    assert sum(
        more_shards[key] != shard for key, shard in baseline.items()
    ) < 0.2 * len(baseline)
    assert sum(more_rows[key] != shard for key, shard in baseline.items()) < 0.03 * len(
        baseline
    )


def test_shards_are_written_in_slot_order_regardless_of_input_partitioning(
    spark, tmp_path
):
    df = spark.range(200).toDF("doc_id")
    write_shards(
        assign_shards(df.repartition(5), 2), str(tmp_path / "shards"), file_rows=30
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select("doc_id", "shard", "slot"), assign_shards(df, 2))
    for file in (tmp_path / "shards").rglob("*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert (
            slots == list(range(slots[0], slots[0] + len(slots))) and len(slots) <= 30
        )
