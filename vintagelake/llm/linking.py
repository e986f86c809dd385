"""Tiling and clustering helpers shared by the near-duplicate operators.

A *node* is a 64-bit content fingerprint that represents all exact duplicates of that content.
Nodes are compared in *tiles* of bounded size. Instead of emitting every matching pair, a task
emits only each node's component root and link count among the pairs it found.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.operators.components import connected_components, label_components
from vintagelake.operators.joins import join_lookup
from vintagelake.sources.scratch import checkpoint_dataframe

TILE_PAIR_COLUMNS = ("low_tile", "high_tile")
LINKS_SCHEMA = "node long, root long, n_links long"


def with_tiles(
    nodes: DataFrame,
    group_cols: Sequence[str],
    load: Column,
    is_settled: Column | None = None,
    lot: Column | None = None,
) -> DataFrame:
    """Partition each group into tiles with a total ``load`` of at most roughly one.

    Adds each node's ``tile`` and its group's ``n_tiles`` and ``n_open``. The first ``n_open`` tiles
    hold unsettled nodes. The rest hold settled nodes, which need not be compared with each other.
    ``lot`` is the bucketing key that selects a tile within each range, and defaults to a hash of
    the node.
    """
    is_settled = F.lit(False) if is_settled is None else is_settled

    def count_tiles(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, load).otherwise(0))).cast("int")

    tile_counts = nodes.groupBy(*group_cols).agg(
        count_tiles(~is_settled).alias("n_open"),
        (count_tiles(~is_settled) + count_tiles(is_settled)).alias("n_tiles"),
    )
    non_default_counts = checkpoint_dataframe(
        tile_counts.filter("n_open != 1 OR n_tiles != 1")
    )
    with_counts = join_lookup(
        nodes, non_default_counts, group_cols, spread_by=["node"]
    ).fillna(1, ["n_open", "n_tiles"])
    lot = F.hash("node") if lot is None else lot
    n_open = F.col("n_open")
    settled_tile = n_open + F.pmod(lot, F.col("n_tiles") - n_open)
    return with_counts.withColumn(
        "tile", F.when(is_settled, settled_tile).otherwise(F.pmod(lot, n_open))
    )


def replicate_to_tile_pairs(tiled: DataFrame) -> DataFrame:
    """Replicate each node to every tile pair containing its tile, except pairs of settled tiles."""
    n_partners = F.when(F.col("tile") < F.col("n_open"), F.col("n_tiles")).otherwise(
        F.col("n_open")
    )
    partner_tile = F.explode(
        F.when(n_partners > 0, F.sequence(F.lit(0), n_partners - 1))
    )
    return with_tile_pair(tiled.withColumn("partner", partner_tile))


def with_tile_pair(paired: DataFrame) -> DataFrame:
    """Add ``TILE_PAIR_COLUMNS``, holding each row's ``tile`` and ``partner`` in ascending order."""
    ordered_tiles = F.least("tile", "partner"), F.greatest("tile", "partner")
    return paired.withColumns(dict(zip(TILE_PAIR_COLUMNS, ordered_tiles))).drop(
        "partner", "n_open", "n_tiles"
    )


def split_tile_pair(tile_pair: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each tile, or the same array twice for a self-pair."""
    tiles = tile_pair["tile"].to_numpy()
    low, high = (tile_pair[name][0].as_py() for name in TILE_PAIR_COLUMNS)
    left = np.flatnonzero(tiles == low)
    return left, left if low == high else np.flatnonzero(tiles == high)


def summarize_links(nodes: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate links into one ``LINKS_SCHEMA`` row per linked node.

    ``left`` and ``right`` are row indices into ``nodes``, with each link listed once.
    """
    ids = nodes["node"].to_numpy()
    copies = nodes["copies"].to_numpy()
    directed_edges = (left, right), (right, left)
    counts = sum(
        np.bincount(src, copies[dst], len(ids)) for src, dst in directed_edges
    ).astype(np.int64)
    roots = label_components(len(ids), left, right)
    is_linked = counts > 0
    return pa.table(
        {
            "node": ids[is_linked],
            "root": ids[roots[is_linked]],
            "n_links": counts[is_linked],
        }
    )


def label_clusters(
    members: DataFrame, nodes: DataFrame, links: DataFrame, id_col: str
) -> DataFrame:
    """Replace each member's ``node`` column with ``n_links`` and ``component_id``.

    ``nodes`` provides each node's ``copies`` and ``first_id``, the minimum ``id_col`` of its
    members. Exact duplicates also count as links. A member without a node is a singleton cluster.
    """
    links = checkpoint_dataframe(links)
    components = connected_components(links.select("node", "root"))
    combined = nodes.select("node", "copies", "first_id")
    for df in (links.drop("root"), components):
        combined = combined.unionByName(df, allowMissingColumns=True)
    node_stats = combined.groupBy("node").agg(
        (F.max("copies") - 1 + F.coalesce(F.sum("n_links"), F.lit(0))).alias("n_links"),
        F.coalesce(F.max("component"), "node").alias("component"),
        F.min("first_id").alias("first_id"),
    )
    linked_nodes = checkpoint_dataframe(node_stats.filter("n_links > 0"))
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = join_lookup(
        linked_nodes, component_ids, ["component"], spread_by=["node"]
    )
    clusters = clusters.select("node", "n_links", "component_id")
    labelled = join_lookup(members, clusters, ["node"], spread_by=[id_col])
    labelled = labelled.fillna(0, ["n_links"]).drop("node")
    return labelled.withColumn("component_id", F.coalesce("component_id", id_col))
