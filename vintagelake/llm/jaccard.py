"""Exact n-gram Jaccard similarity self-join using signature trees.

A single tree over the whole corpus would have every bit set near its root and prune nothing, so
the sets are first partitioned into neighbourhoods with separate trees. No matching pair is lost:

1. Deduplicate identical sets into one node, and reduce each node to its shared shingle bundles.
2. Group nodes connected by prefix bundles into neighbourhoods. The rarest bundle that a matching
   pair shares is in both prefixes (the prefix filter of Chaudhuri, Ganti and Kaushik, ICDE 2006).
3. Split each neighbourhood into bounded tiles, and replicate nodes to their candidate tile pairs.
4. Join the two signature trees of each tile pair.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.errors import ConfigError
from vintagelake.llm.arrays import flatten_lists
from vintagelake.llm.columns import select_id_and_text, named
from vintagelake.llm.identities import deduplicate_by_doc_id
from vintagelake.llm.linking import (
    LINKS_SCHEMA,
    TILE_PAIR_COLUMNS,
    replicate_to_tile_pairs,
    label_clusters,
    summarize_links,
    split_tile_pair,
    with_tiles,
)
from vintagelake.llm.neighbourhoods import (
    replicate_to_candidate_tile_pairs,
    with_neighbourhoods,
)
from vintagelake.llm.shingles import summarize_shingle_sets, find_shared_bundles
from vintagelake.llm.signature_tree import SignatureSets, find_similar_pairs
from vintagelake.operators.joins import join_lookup
from vintagelake.sources.scratch import checkpoint_dataframe

# A node with this many bundles counts as two nodes towards a tile's capacity.
_BUNDLES_PER_PLACE = 512


def jaccard_classes(
    documents: DataFrame,
    *,
    width: int = 5,
    percent: int = 75,
    count_links: bool = False,
    tile_nodes: int = 1024,
    bucket_postings: int = 2_500_000,
) -> DataFrame:
    """Cluster documents by Jaccard similarity.

    Returns each document's ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in its
    connected component.

    Each document is represented by its distinct shingles of ``width`` words, with ASCII letters
    lowercased. Two documents are linked if their intersection is at least ``percent`` of their
    union. The result is exact, except that shingles and sets are compared by 64-bit fingerprint.
    ``tile_nodes`` and ``bucket_postings`` only bound task memory and do not affect the result.

    ``count_links`` adds ``n_links``, the number of other directly linked documents. Counting is
    quadratic in the size of a near-duplicate group, whereas clustering alone is linear.

    A text shorter than ``width`` words is a single shingle. Null texts and texts without words
    have no links. Texts are not truncated. Each input row produces one output row, even with
    duplicate ids, and ``component_id`` is null only if every id in the cluster is null. Other
    columns are ignored, and empty input produces empty output.
    """
    if min(width, percent, tile_nodes, bucket_postings) < 1 or percent > 100:
        raise ConfigError("the sizes must be positive, and percent from 1 to 100")
    documents = select_id_and_text(documents)
    members = checkpoint_dataframe(
        summarize_shingle_sets(documents, width, bucket_postings)
    )
    nodes = checkpoint_dataframe(
        members.filter("node IS NOT NULL")
        .groupBy("node", "n_shingles", "drawn")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    )
    shared_bundles = find_shared_bundles(documents, nodes, width, bucket_postings)
    sets = shared_bundles.join(nodes.select("node", "n_shingles", "copies"), "node")

    load = (1 + F.size("bundles") / _BUNDLES_PER_PLACE) / tile_nodes
    tiled = _assign_tiles(with_neighbourhoods(sets, percent, load), load)
    if count_links:
        links = _traverse(replicate_to_candidate_tile_pairs(tiled, percent), percent)
    else:
        links = _find_spanning_links(tiled, load, percent)
    clusters = label_clusters(members.drop("drawn"), nodes, links, "doc_id")
    return clusters.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each ``jaccard_classes`` cluster.

    ``doc_id`` is treated as the primary key: rows with a null id are dropped, and rows sharing an
    id are deduplicated, keeping the text that sorts last. All columns pass through unchanged.
    """
    documents = deduplicate_by_doc_id(documents)
    clusters = jaccard_classes(documents, **options)
    duplicate_ids = checkpoint_dataframe(
        clusters.filter("doc_id != component_id").select("doc_id")
    )
    deduplicated = join_lookup(
        documents, duplicate_ids, ["doc_id"], "left_anti", spread_by=["doc_id"]
    )
    return deduplicated.select(*map(named, documents.columns))


def _assign_tiles(
    sets: DataFrame, load: Column, is_settled: Column | None = None
) -> DataFrame:
    return with_tiles(sets, ["neighbourhood"], load, is_settled, lot=F.col("lot"))


def _find_spanning_links(tiled: DataFrame, load: Column, percent: int) -> DataFrame:
    """Find a subset of links that is sufficient to connect each cluster.

    In a multi-tile neighbourhood, every tile is first compared with the hub, the neighbourhood's
    most representative node. Nodes connected to the hub are marked as settled: they are already in
    the same cluster and need not be compared with each other.
    """
    multi_tile = tiled.filter("n_tiles > 1")
    if multi_tile.isEmpty():
        return _traverse(replicate_to_tile_pairs(tiled), percent)

    def add_bundle_score(acc: Column, bundle: Column) -> Column:
        return acc + F.log(bundle["holders"]) * bundle["weight"]

    hub_score = F.aggregate("bundles", F.lit(0.0), add_bundle_score) / F.col(
        "n_shingles"
    )
    hub = F.max_by(F.struct(*multi_tile.columns), F.struct(hub_score, "node")).alias(
        "hub"
    )
    hubs = checkpoint_dataframe(
        multi_tile.groupBy("neighbourhood").agg(hub).select("hub.*")
    )
    hub_replicas = hubs.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    self_pair = dict.fromkeys(TILE_PAIR_COLUMNS, F.col("tile"))
    with_hubs = hub_replicas.withColumn("guest", F.lit(True)).unionByName(
        multi_tile, allowMissingColumns=True
    )
    hub_links = checkpoint_dataframe(
        _traverse(with_hubs.withColumns(self_pair), percent)
    )

    roots = hubs.select(F.col("node").alias("root"))
    hub_connected = join_lookup(
        hub_links, roots, ["root"], "left_semi", spread_by=["node"]
    )
    settled_nodes = hub_connected.select(
        "node", F.lit(True).alias("settled")
    ).distinct()
    sets = tiled.drop("tile", "n_open", "n_tiles").join(settled_nodes, "node", "left")
    tiled = _assign_tiles(checkpoint_dataframe(sets), load, F.isnotnull("settled"))
    return hub_links.unionByName(
        _traverse(replicate_to_candidate_tile_pairs(tiled, percent), percent)
    )


def _traverse(tile_pairs: DataFrame, percent: int) -> DataFrame:
    def join_trees(tile_pair: pa.Table) -> pa.Table:
        if "guest" in tile_pair.column_names:
            # Sort the hub first so that it becomes the root of its connected component.
            tile_pair = tile_pair.sort_by("guest")
        bundles, offsets = flatten_lists(tile_pair["bundles"])
        bundle_ids, weights = (
            bundles.field(name).to_numpy() for name in ("bundle", "weight")
        )
        sets = SignatureSets(
            tile_pair["n_shingles"].to_numpy(), offsets, bundle_ids, weights
        )
        pairs = find_similar_pairs(sets, *split_tile_pair(tile_pair), percent)
        return summarize_links(tile_pair, *pairs)

    grouped = tile_pairs.drop("leads", "lot").groupBy(
        "neighbourhood", *TILE_PAIR_COLUMNS
    )
    return grouped.applyInArrow(join_trees, LINKS_SCHEMA)
