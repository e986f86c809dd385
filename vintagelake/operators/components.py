"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.operators.joins import Lookup, join_lookup, task_rows
from vintagelake.sources.scratch import checkpoint_dataframe


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for an undirected graph given as a two-column edge list.

    The label is one of the component's nodes. Nodes with only self-loops are excluded.

    Each iteration contracts every node into the neighbour with the smallest hash and relabels the
    edges. This removes a constant fraction of the nodes, so even a long chain takes a logarithmic
    number of iterations, and each processes fewer edges than the last.
    Once at most ``spark.vintagelake.hotKeyRows`` edges remain, a single task contracts them.
    """
    graph_df = _deduplicate_edges(edges_df.toDF("a", "b"))
    leader_mappings: list[DataFrame] = []
    while graph_df.count() > task_rows(graph_df):
        leader_mappings.append(
            checkpoint_dataframe(_choose_leaders(graph_df, seed=len(leader_mappings)))
        )
        leaders = Lookup.measure(leader_mappings[-1])
        graph_df = _deduplicate_edges(
            _relabel(_relabel(graph_df, "a", leaders, "b"), "b", leaders, "a")
        )

    remaining_df = graph_df.toDF("node", "leader").coalesce(1)
    labels_df = checkpoint_dataframe(
        remaining_df.mapInArrow(_contract_in_memory, remaining_df.schema)
    )
    for mapping_df in reversed(leader_mappings):
        labels_df = checkpoint_dataframe(
            _relabel(mapping_df, "leader", Lookup.measure(labels_df), "node")
        )
    return labels_df.select("node", F.col("leader").alias("component"))


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its component, using in-memory union-find."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[col_index] for col_index in (0, 1) for batch in batches]
        )
        endpoints = endpoints.dictionary_encode()
        nodes = endpoints.dictionary
        roots = label_components(
            len(nodes), *np.split(endpoints.indices.to_numpy().astype(np.int64), 2)
        )
        yield pa.record_batch({"node": nodes, "leader": nodes.take(roots)})


def _deduplicate_edges(graph_df: DataFrame) -> DataFrame:
    """Remove duplicate edges and self-loops, then checkpoint to truncate the lineage."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return checkpoint_dataframe(
        graph_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _choose_leaders(graph_df: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("leader"),
        )
        for endpoint in ("a", "b")
    )
    candidates_df = graph_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_endpoints).alias("bid"),
    )
    return candidates_df.groupBy("node").agg(F.min("bid")["leader"].alias("leader"))


def _relabel(df: DataFrame, node_col: str, leaders: Lookup, salt_by: str) -> DataFrame:
    """Replace nodes in ``node_col`` with their leaders, salting high-degree nodes by ``salt_by``."""
    leader_lookup = Lookup(
        leaders.rows.select("node", "leader").toDF(node_col, "_leader"), leaders.small
    )
    joined_df = join_lookup(df, leader_lookup, [node_col], spread_by=[salt_by])
    return joined_df.withColumn(node_col, F.coalesce("_leader", node_col)).drop(
        "_leader"
    )
