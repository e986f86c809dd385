"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The method is from Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads"
(SODA 2018). The ring has a fixed number of positions, so assignments are planned from per-position
row counts rather than individual rows. Each row then looks up its route in the plan by rank.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.errors import ConfigError
from vintagelake.llm.columns import named
from vintagelake.operators.cleaning import unused_column_name
from vintagelake.sources.scratch import checkpoint_dataframe

# Maximum number of lanes (salted sub-partitions) per skewed ring position. A lane's ID is
# position * _NUM_LANES + salt.
_NUM_LANES = 1 << 16
_ROUTE_TYPE = pa.struct(
    [("end_rank", pa.int64()), ("shard", pa.int32()), ("shift", pa.int64())]
)


def assign_shards(
    rows: DataFrame,
    shards: int,
    key: Sequence[str] = ("doc_id",),
    *,
    slack: float = 0.0,
    virtual_nodes: int = 256,
    positions: int = 1 << 16,
    lane_rows: int = 500_000,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean
    by that fraction, and fewer rows move when shards or rows are added. The input is scanned twice
    and shuffled once. At most three entries per ring position, plus one per shard, are collected
    and broadcast.

    Null keys hash like any other value. Rows with duplicate keys get distinct slots, ordered by
    content hash. Skewed positions with more than ``lane_rows`` rows are salted into lanes based on
    input order, so that no single task ranks them all. Text size does not affect balancing, empty
    input gives empty output, and existing ``shard`` or ``slot`` columns are replaced.
    """
    if min(shards, virtual_nodes, positions, lane_rows) < 1 or slack < 0:
        raise ConfigError(
            "the ring's sizes must be positive, and slack must not be negative"
        )
    lane_col, rank_col, routes_col = (
        unused_column_name(rows, name) for name in ("_lane", "_rank", "_routes")
    )
    key_hash = F.xxhash64(*map(named, key))
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    hashed = rows.withColumn(lane_col, F.pmod(key_hash, F.lit(positions)) * _NUM_LANES)
    hashed, loads = _split_skewed_positions(hashed, lane_col, positions, lane_rows)

    plan = ConsistentHashRing(shards, virtual_nodes, positions).walk(loads, slack)
    routing_table = pa.table(
        {
            lane_col: pa.array(plan, pa.int64()),
            routes_col: pa.array(plan.values(), pa.list_(_ROUTE_TYPE)),
        }
    )
    lane_window = Window.partitionBy(lane_col).orderBy(
        key_hash, F.xxhash64(*map(named, hashable_cols))
    )
    ranked = hashed.withColumn(rank_col, F.row_number().over(lane_window) - 1)
    routed = ranked.join(
        F.broadcast(rows.sparkSession.createDataFrame(routing_table)), lane_col, "left"
    )
    route = F.filter(routes_col, lambda route: route["end_rank"] > F.col(rank_col))[0]
    output_cols = {"shard": route["shard"], "slot": route["shift"] + F.col(rank_col)}
    return routed.withColumns(output_cols).drop(lane_col, rank_col, routes_col)


def write_shards(assigned: DataFrame, location: str, file_rows: int = 100_000) -> None:
    """Write Parquet files to a new directory, partitioned by ``shard`` and each sorted by ``slot``.

    Each shard is written by multiple tasks in parallel, in ranges of ``file_rows`` slots.
    """
    repartitioned = assigned.repartition("shard", F.floor(F.col("slot") / file_rows))
    writer = repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", file_rows).parquet(location)


class ConsistentHashRing:
    """A hash ring whose virtual node positions are independent of the number of shards."""

    def __init__(self, shards: int, virtual_nodes: int, positions: int) -> None:
        self._shards, self._positions = shards, positions
        node_hashes = (
            (int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()), shard)
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        self._nodes = sorted(
            (digest % positions, digest, shard) for digest, shard in node_hashes
        )

    def walk(
        self, loads: Mapping[int, int], slack: float
    ) -> dict[int, list[tuple[int, int, int]]]:
        """Assign each lane's rows to shards with free capacity, shortest clockwise distance first.

        Returns a list of ``(end_rank, shard, shift)`` routes per lane. Each route sends the lane's
        next rows, up to ``end_rank`` (exclusive), to ``shard``, with ``slot = rank + shift``.
        """
        capacities = self._capacities(sum(loads.values()), slack)
        shard_loads = [0] * self._shards
        plan = defaultdict(list)
        heap = [
            self._arrival(lane_id, bisect_left(self._nodes, (lane_id // _NUM_LANES,)))
            for lane_id in loads
        ]
        heapq.heapify(heap)
        while heap:
            _, lane, node, shard = heapq.heappop(heap)
            start_rank = plan[lane][-1][0] if plan[lane] else 0
            if n_assigned := min(
                loads[lane] - start_rank, capacities[shard] - shard_loads[shard]
            ):
                plan[lane].append(
                    (start_rank + n_assigned, shard, shard_loads[shard] - start_rank)
                )
                shard_loads[shard] += n_assigned
            if start_rank + n_assigned < loads[lane]:
                heapq.heappush(heap, self._arrival(lane, node + 1))
        return plan

    def _arrival(self, lane: int, node: int) -> tuple[int, int, int, int]:
        wraparounds, index = divmod(node, len(self._nodes))
        position, _, shard = self._nodes[index]
        return (
            wraparounds * self._positions + position - lane // _NUM_LANES,
            lane,
            node,
            shard,
        )

    def _capacities(self, total_rows: int, slack: float) -> list[int]:
        base, remainder = divmod(total_rows, self._shards)
        headroom = math.floor(slack * total_rows / self._shards)
        return [base + (shard < remainder) + headroom for shard in range(self._shards)]


def _split_skewed_positions(
    rows: DataFrame, lane_col: str, positions: int, lane_rows: int
) -> tuple[DataFrame, dict[int, int]]:
    """Salt skewed ring positions into lanes, and return the rows and per-lane row counts."""
    loads = _count_rows_per_lane(rows, lane_col)
    limit = max(lane_rows, 2 * sum(loads.values()) // positions + 1)
    split_counts = {
        lane: min(math.ceil(n / limit), _NUM_LANES)
        for lane, n in loads.items()
        if n > limit
    }
    if not split_counts:
        return rows, loads
    splits_col = unused_column_name(rows, "_splits")
    split_table = pa.table(
        {lane_col: list(split_counts), splits_col: list(split_counts.values())}
    )
    skewed_lanes = F.broadcast(rows.sparkSession.createDataFrame(split_table))
    # Duplicate rows differ only by physical position, so checkpoint to keep their salts stable.
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.col(splits_col))
    salted = rows.join(skewed_lanes, lane_col).withColumn(
        lane_col, F.col(lane_col) + salt
    )
    salted = checkpoint_dataframe(salted.drop(splits_col))
    unsalted = rows.join(skewed_lanes, lane_col, "left_anti")
    unsalted_loads = {
        lane: load for lane, load in loads.items() if lane not in split_counts
    }
    return unsalted.unionByName(salted), unsalted_loads | _count_rows_per_lane(
        salted, lane_col
    )


def _count_rows_per_lane(rows: DataFrame, lane_col: str) -> dict[int, int]:
    lanes, counts = rows.groupBy(lane_col).count().toArrow().columns
    return dict(zip(lanes.to_numpy().tolist(), counts.to_numpy().tolist(), strict=True))
