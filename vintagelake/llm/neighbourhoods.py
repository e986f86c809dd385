"""Lossless candidate generation: select the shingle sets and tile pairs to compare.

A set's *reach* at a bundle is the total weight of that bundle and all its more frequent bundles.
The overlap of two sets is at most the smaller reach at their rarest shared bundle (the prefix and
positional filters; Xiao, Wang, Lin and Yu, WWW 2008). A set's prefix bundles (the ``leads`` column)
are those with enough reach to meet the threshold. They are checked against per-bundle statistics,
first across the corpus and then per tile, so a set is replicated only to tiles that could contain
a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.llm.arrays import lengths_to_offsets, flatten_lists, slice_batches
from vintagelake.llm.linking import with_tile_pair
from vintagelake.llm.signature_tree import meets_jaccard_threshold
from vintagelake.operators.components import connected_components
from vintagelake.operators.joins import join_lookup
from vintagelake.sources.scratch import checkpoint_dataframe

# Colocate sets by their most frequent prefix bundle, in chunks of at most this fraction of a tile.
_FAMILY_FRACTION = 0.25


def with_neighbourhoods(sets: DataFrame, percent: int, load: Column) -> DataFrame:
    """Filter to sets that could have a link, and add their ``leads`` and ``neighbourhood``.

    Linked sets always share a neighbourhood. Similar sets also get equal or adjacent bucketing
    keys (the ``lot`` column), so they share a tile as far as their ``load`` allows.
    """
    sets = checkpoint_dataframe(
        sets.filter(100 * F.col("n_shared") >= percent * F.col("n_shingles"))
    )
    prefixes = _explode_prefix_bundles(sets, percent)
    bundle_stats = prefixes.groupBy("bundle").agg(
        F.count("*").alias("n_sets"), *_best_case_aggregates()
    )
    shared_bundles = checkpoint_dataframe(bundle_stats.filter("n_sets > 1"))
    prefixes = join_lookup(
        prefixes, shared_bundles, ["bundle"], "inner", spread_by=["node"]
    )
    node_prefixes = (
        prefixes.filter(_is_link_candidate(percent))
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("reach", "bundle")), asc=False).alias(
                "leads"
            ),
            F.max(F.struct("n_sets", "bundle")).alias("family"),
        )
    )
    sets = checkpoint_dataframe(sets.join(node_prefixes, "node"))

    bundle_ids = F.col("leads.bundle")
    labels = connected_components(sets.select(bundle_ids[0], F.explode(bundle_ids)))
    labels = labels.toDF("rarest", "neighbourhood")
    sets = sets.withColumn("rarest", bundle_ids[0])
    labelled = join_lookup(sets, labels, ["rarest"], spread_by=["node"])
    n_chunks = F.ceil(F.col("family.n_sets") * load / _FAMILY_FRACTION)
    return labelled.select(
        F.coalesce("neighbourhood", "rarest").alias("neighbourhood"),
        (F.hash("family.bundle") + F.pmod(F.xxhash64("node"), n_chunks)).alias("lot"),
        *("node", "n_shingles", "copies", "bundles", "leads"),
    )


def replicate_to_candidate_tile_pairs(tiled: DataFrame, percent: int) -> DataFrame:
    """Replicate each set to the tile pairs where it could match, except pairs of settled tiles."""
    is_open = F.col("tile") < F.col("n_open")
    multi_tile = tiled.filter("n_tiles > 1 AND n_open > 0")
    prefixes = multi_tile.select(
        "node", "n_shingles", "tile", is_open.alias("open"), F.inline("leads")
    )
    tile_stats = prefixes.groupBy("bundle", "open", F.col("tile").alias("partner")).agg(
        *_best_case_aggregates()
    )
    # Include the open flag in the join key so that a large settled group is never self-joined.
    allowed_flags = F.when(F.col("open"), F.lit([True, False])).otherwise(F.lit([True]))
    tile_stats = checkpoint_dataframe(
        tile_stats.withColumn("open", F.explode(allowed_flags))
    )
    joined = join_lookup(
        prefixes, tile_stats, ["bundle", "open"], "inner", spread_by=["node"]
    )
    candidates = joined.filter(
        _is_link_candidate(percent) & (F.col("partner") != F.col("tile"))
    )
    cross_tile = multi_tile.join(
        candidates.select("node", "partner").distinct(), "node"
    )
    same_tile = tiled.filter(is_open).withColumn("partner", F.col("tile"))
    return with_tile_pair(same_tile.unionByName(cross_tile))


def _explode_prefix_bundles(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per set and bundle whose reach is at least ``percent`` of the set's size."""

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bundles"):
            bundles, offsets = flatten_lists(batch["bundles"])
            rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
            cumulative_weights = lengths_to_offsets(bundles.field("weight").to_numpy())
            reach = cumulative_weights[offsets[1:]][rows] - cumulative_weights[:-1]
            indices = np.flatnonzero(
                100 * reach >= percent * batch["n_shingles"].to_numpy()[rows]
            )
            set_columns = {
                name: batch[name].take(rows[indices]) for name in ("node", "n_shingles")
            }
            bundle_ids = bundles.field("bundle").take(indices)
            yield pa.record_batch(
                set_columns | {"bundle": bundle_ids, "reach": reach[indices]}
            )

    schema = "node long, n_shingles long, bundle long, reach long"
    return sets.select("node", "n_shingles", "bundles").mapInArrow(
        extract_prefixes, schema
    )


def _best_case_aggregates() -> list[Column]:
    """Return the minimum size and maximum reach, which give an upper bound on similarity."""
    return [F.min("n_shingles").alias("least_size"), F.max("reach").alias("most_reach")]


def _is_link_candidate(percent: int) -> Column:
    combined_size = F.col("n_shingles") + F.col("least_size")
    return meets_jaccard_threshold(
        F.least("reach", "most_reach"), combined_size, percent
    )
