"""Build a globally sorted index of archive captures using an external merge sort.

Each task sorts its captures into runs and splits them at the range partition boundaries. All runs
for a range are shuffled to one task, which merges them with a loser tree (Knuth, The Art of
Computer Programming, volume 3, section 5.4.1). Captures are never re-sorted.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from vintagelake.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    to_list_array,
    find_run_starts,
)
from vintagelake.llm.columns import named
from vintagelake.llm.web import url_key
from vintagelake.operators.joins import join_lookup
from vintagelake.sources.scratch import checkpoint_dataframe

_OUTPUT_COLUMNS = ("url_key", "position", "capture_number", "n_captures")
_SAMPLES_PER_RANGE = 64


class LoserTree:
    """Merges ``k`` sorted runs with ``log k`` comparisons per item.

    Each internal node stores the loser of its comparison, so replacing the winner only updates one
    leaf-to-root path. Iteration yields ``(item, run_index)``, with ties going to the earlier run.
    """

    def __init__(self, runs: Sequence[Iterable]) -> None:
        self._runs = [iter(run) for run in runs]

    def __iter__(self) -> Iterator[tuple[object, int]]:
        num_runs = len(self._runs)
        if not num_runs:
            return
        losers = [None] * num_runs
        winners = losers + [self._entry(run_index) for run_index in range(num_runs)]
        for node in range(num_runs - 1, 0, -1):
            winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
        exhausted, item, run_index = winners[1]
        while not exhausted:
            yield item, run_index
            winner = self._entry(run_index)
            node = (num_runs + run_index) // 2
            while node:
                if losers[node] < winner:
                    winner, losers[node] = losers[node], winner
                node //= 2
            exhausted, item, run_index = winner

    def _entry(self, run_index: int) -> tuple[bool, object, int]:
        """Return the run's next entry, or a sentinel that sorts last if the run is exhausted."""
        for item in self._runs[run_index]:
            return False, item, run_index
        return True, None, run_index


def index_captures(records: DataFrame, *, range_captures: int = 100_000) -> DataFrame:
    """Index the records from ``read_archives`` in ``url_key`` and ``captured_at`` order.

    Adds ``url_key``, the 0-based global ``position``, the 1-based ``capture_number`` within each
    key, and the per-key count ``n_captures``. Each task merges at most about ``range_captures``
    rows; a key with more captures spans several range partitions.

    Ties on key and timestamp are broken by ``page_id``, ``archive`` and ``offset``, and duplicate
    rows get distinct positions. Nulls sort first. Other columns pass through unless their names
    collide with an output column. Empty input produces empty output.
    """
    records = records.drop(*_OUTPUT_COLUMNS).withColumn(
        "url_key", url_key(F.col("url"))
    )
    record_struct = F.struct(*map(named, records.columns)).alias("record")
    keyed_df = checkpoint_dataframe(
        records.select(_sort_key().alias("key"), record_struct)
    )
    boundaries = _sample_range_boundaries(keyed_df, range_captures)

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = batch.sort_by("key")
            range_ids = np.array(
                [bisect_right(boundaries, key) for key in _keys_to_list(run["key"])],
                np.int32,
            )
            starts = find_run_starts(range_ids)
            range_runs = to_list_array(
                run.to_struct_array(), np.append(starts, len(run))
            )
            yield pa.record_batch({"range": range_ids[starts], "run": range_runs})

    runs_schema = keyed_df.select(
        F.lit(0).alias("range"), F.array(F.struct("*")).alias("run")
    ).schema
    runs_df = checkpoint_dataframe(keyed_df.mapInArrow(build_sorted_runs, runs_schema))
    range_sizes = runs_df.groupBy("range").agg(F.sum(F.size("run"))).toArrow()
    range_offsets = lengths_to_offsets(
        np.bincount(*(column.to_numpy() for column in range_sizes.columns))
    )

    merged_schema = keyed_df.select(
        "record", F.lit(0).cast("long").alias("position")
    ).schema

    def merge_runs(range_runs: pa.Table) -> pa.Table:
        entries, offsets = flatten_lists(range_runs["run"])
        keys = _keys_to_list(entries.field("key"))
        cursors = offsets[:-1].tolist()
        order = []
        for _, run_index in LoserTree(
            [keys[start:end] for start, end in zip(cursors, offsets[1:])]
        ):
            order.append(cursors[run_index])
            cursors[run_index] += 1
        positions = range_offsets[range_runs["range"][0].as_py()] + np.arange(
            len(order)
        )
        columns = [entries.field("record").take(order), positions]
        # Timestamps arrive in the session time zone and must be returned in UTC.
        return pa.table(columns, schema=to_arrow_schema(merged_schema))

    by_range = runs_df.repartitionById(len(boundaries) + 1, "range").groupBy("range")
    return _with_capture_numbers(
        checkpoint_dataframe(by_range.applyInArrow(merge_runs, merged_schema))
    )


def _sort_key() -> Column:
    """Build a binary composite key that preserves the sort order of its fields."""

    def to_sortable_hex(value: Column) -> Column:
        return F.lpad(F.hex(value.cast("long").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")

    parts = (
        F.replace(F.col("url_key"), F.lit("\0"), F.lit("%00")),
        to_sortable_hex(F.unix_micros("captured_at")),
        to_sortable_hex(F.col("page_id")),
        F.substring_index("archive", "/", -1),
        to_sortable_hex(F.col("offset")),
    )
    return F.concat_ws("\0", *(F.coalesce(part, F.lit("")) for part in parts)).cast(
        "binary"
    )


def _sample_range_boundaries(keyed_df: DataFrame, range_captures: int) -> list[bytes]:
    """Sample boundary keys for ranges of roughly equal size. They only affect load balancing."""
    row_count = keyed_df.count()
    spark = keyed_df.sparkSession
    num_ranges = max(
        math.ceil(row_count / range_captures), spark.sparkContext.defaultParallelism
    )
    modulus = max(1, row_count // (num_ranges * _SAMPLES_PER_RANGE))
    sample_df = keyed_df.select("key").filter(
        F.pmod(F.xxhash64("key"), F.lit(modulus)) == 0
    )
    by_range = sample_df.repartitionByRange(num_ranges, "key").groupBy(
        F.spark_partition_id()
    )
    return sorted(by_range.agg(F.min("key").alias("key")).toArrow()["key"].to_pylist())[
        1:
    ]


def _with_capture_numbers(index_df: DataFrame) -> DataFrame:
    """Number each key's captures relative to its first position, avoiding a window function."""
    index_df = index_df.withColumn("url_key", F.col("record.url_key"))
    key_stats_df = index_df.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("n_captures")
    )
    multi_capture_df = checkpoint_dataframe(key_stats_df.filter("n_captures > 1"))
    return join_lookup(
        index_df, multi_capture_df, ["url_key"], spread_by=["position"]
    ).select(
        "record.*",
        "position",
        F.coalesce(F.col("position") - F.col("first") + 1, F.lit(1)).alias(
            "capture_number"
        ),
        F.coalesce("n_captures", F.lit(1)).alias("n_captures"),
    )


def _keys_to_list(keys: pa.Array) -> list[bytes]:
    return keys.to_numpy(zero_copy_only=False).tolist()
