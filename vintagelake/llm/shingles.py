"""Build the shingle sets of a corpus and compress them to their shared shingles.

Most shingles occur in only one set and contribute only to its size. The rest are grouped into
*bundles*: shingles that occur in exactly the same sets, such as those of one quoted passage. A set
of hundreds of shingles is thus represented losslessly by its size and a few weighted bundles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_strings,
    to_list_array,
    lookup_sorted,
    concat_ranges,
    find_run_starts,
    slice_batches,
    sum_segments,
)
from vintagelake.llm.words import WordOffsets, mix64, rolling_hash

# A shingle is hot if its postings would fill _HOT_SHARE of a bucket. Postings are sampled at a rate
# that gives such a shingle about _HOT_DRAWS samples. Sampling affects only which postings are
# spread across buckets, never the result.
_HOT_SHARE, _HOT_DRAWS = 0.02, 32
# A shingle outside the top million accounts for less than a millionth of all postings.
_MAX_HOT_SHINGLES = 1_000_000
_MAX_FREQUENCY = np.iinfo(np.int32).max


class ShingleSets:
    """Shingle sets for a batch of texts: text ``t`` has ``shingles[bounds[t]:bounds[t + 1]]``."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = WordOffsets(texts, lower_ascii=True)
        # Pad non-empty texts shorter than the shingle width so they produce exactly one shingle.
        padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        hashes = np.insert(
            words.fingerprints(), np.repeat(words.bounds[1:], padding), 0
        )
        lengths = words.counts + padding
        n_windows = np.maximum(lengths - width + 1, 0)
        shingles = rolling_hash(hashes, width)[
            concat_ranges(lengths_to_offsets(lengths)[:-1], n_windows)
        ]

        bounds = lengths_to_offsets(n_windows)
        for doc_shingles in np.split(shingles, bounds[1:-1]):
            doc_shingles.sort()
        distinct_idx = find_run_starts(
            shingles, np.repeat(np.arange(len(n_windows), dtype=np.int32), n_windows)
        )
        self.shingles = shingles[distinct_idx]
        self.bounds = np.searchsorted(distinct_idx, bounds)
        self.sizes = np.diff(self.bounds)
        self.nodes = mix64(sum_segments(self.shingles, self.bounds))


class HotShingles(NamedTuple):
    """Sorted shingles too frequent for one bucket, with their document frequencies (``holders``).

    The first shingle of each bundle carries the bundle's full weight; the others have weight zero.
    """

    shingles: np.ndarray
    holders: np.ndarray
    weights: np.ndarray


def summarize_shingle_sets(
    documents: DataFrame, width: int, postings_per_bucket: int
) -> DataFrame:
    """Return each document's ``n_shingles``, set fingerprint (``node``) and sample (``drawn``)."""
    sample_interval = max(1, int(postings_per_bucket * _HOT_SHARE / _HOT_DRAWS))

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = ShingleSets(batch["text"], width)
            posting_hashes = sets.shingles + np.repeat(sets.nodes, sets.sizes)
            sample_idx = np.flatnonzero(
                posting_hashes <= np.iinfo(np.uint64).max // sample_interval
            )
            shingles = sets.shingles[sample_idx].view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    "node": pa.array(sets.nodes.view(np.int64), mask=sets.sizes == 0),
                    "drawn": to_list_array(
                        shingles, np.searchsorted(sample_idx, sets.bounds)
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, node long, drawn array<long>"
    return documents.mapInArrow(summarize_partition, schema)


def find_shared_bundles(
    documents: DataFrame, nodes: DataFrame, width: int, postings_per_bucket: int
) -> DataFrame:
    """Return each node's ``bundles`` as ``(holders, bundle, weight)`` structs, and ``n_shared``.

    Bundles are sorted rarest first. Every posting of every distinct set is counted. Postings are
    shuffled as packed binary blocks into enough buckets to keep each within
    ``postings_per_bucket``. ``nodes`` holds the distinct sets from ``summarize_shingle_sets``.
    """
    n_postings = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = n_partitions * max(
        1, math.ceil(n_postings / postings_per_bucket / n_partitions)
    )
    hot = _bundle_hot_shingles(documents, width, _find_hot_shingles(nodes))

    def bundle_bucket(packed_postings: pa.Table) -> pa.Table:
        return _bundle_shingles(packed_postings, hot)

    emit_postings = partial(_emit_postings, width=width, buckets=buckets, hot=hot)
    packed_postings = documents.mapInArrow(
        emit_postings, "bucket int, shingles binary, nodes binary"
    )
    by_bucket = packed_postings.repartitionById(n_partitions, "bucket").groupBy(
        "bucket"
    )
    partial_bundles = by_bucket.applyInArrow(
        bundle_bucket, "node long, holders int, bundle long, weight int"
    )
    by_bundle = partial_bundles.repartition("node").groupBy("node", "holders", "bundle")
    return (
        by_bundle.agg(F.sum("weight").cast("int").alias("weight"))
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "bundle", "weight"))).alias(
                "bundles"
            ),
            F.sum("weight").alias("n_shared"),
        )
    )


def _find_hot_shingles(nodes: DataFrame) -> np.ndarray:
    sample_counts = (
        nodes.select(F.explode("drawn").alias("shingle")).groupBy("shingle").count()
    )
    hot_counts = sample_counts.filter(F.col("count") >= _HOT_DRAWS).orderBy(
        F.desc("count"), "shingle"
    )
    shingles = hot_counts.limit(_MAX_HOT_SHINGLES).toArrow()["shingle"]
    return np.sort(shingles.to_numpy().view(np.uint64))


def _bundle_hot_shingles(
    documents: DataFrame, width: int, hot: np.ndarray
) -> HotShingles:
    """Group hot shingles that always co-occur, so that a template yields one posting per set.

    No bucket sees every set containing a hot shingle, so bundle IDs are precomputed as a sum of set
    fingerprints across tasks. The sum is aggregated as two 32-bit halves to avoid overflow.
    """
    if not len(hot):
        return HotShingles(hot, np.zeros(0, np.int64), np.zeros(0, np.int64))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies, hash_sums = np.zeros((2, len(hot)), np.int64)
        for batch in slice_batches(batches, "text"):
            sets = ShingleSets(batch["text"], width)
            match_idx, hot_idx = lookup_sorted(sets.shingles, hot)
            np.add.at(frequencies, hot_idx, 1)
            np.add.at(
                hash_sums,
                hot_idx,
                np.repeat(sets.nodes.view(np.int64), sets.sizes)[match_idx],
            )
        seen_idx = np.flatnonzero(frequencies)
        high, low = np.divmod(hash_sums[seen_idx], 1 << 32)
        yield pa.record_batch(
            {
                "place": seen_idx,
                "holders": frequencies[seen_idx],
                "high": high,
                "low": low,
            }
        )

    schema = "place long, holders long, high long, low long"
    partial_sums = documents.select("text").mapInArrow(aggregate_partition, schema)
    totals = (
        partial_sums.groupBy("place")
        .sum("holders", "high", "low")
        .toArrow()
        .sort_by("place")
    )
    hot_idx, frequencies, high, low = (column.to_numpy() for column in totals.columns)
    _, first_idx, sizes = np.unique(
        (high << 32) + low, return_index=True, return_counts=True
    )
    weights = np.zeros_like(frequencies)
    weights[first_idx] = sizes
    return HotShingles(hot[hot_idx], np.minimum(frequencies, _MAX_FREQUENCY), weights)


def _emit_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int, hot: HotShingles
) -> Iterator[pa.RecordBatch]:
    """Emit each set's postings once per task, bucketed by shingle, or by set for hot shingles."""
    seen_nodes: set[int] = set()
    for batch in slice_batches(batches, "text"):
        sets = ShingleSets(batch["text"], width)
        new_nodes = {
            node: row
            for row, node in enumerate(sets.nodes.tolist())
            if node not in seen_nodes
        }
        seen_nodes.update(new_nodes)
        rows = np.fromiter(new_nodes.values(), np.int64)
        shingles = sets.shingles[concat_ranges(sets.bounds[rows], sets.sizes[rows])]
        nodes = np.repeat(sets.nodes[rows], sets.sizes[rows])
        match_idx, hot_idx = lookup_sorted(shingles, hot.shingles)
        bucket_ids = (shingles % buckets).astype(np.min_scalar_type(buckets))
        bucket_ids[match_idx] = nodes[match_idx] % buckets
        emit_idx = np.delete(
            np.arange(len(shingles)), match_idx[hot.weights[hot_idx] == 0]
        )
        order = emit_idx[np.argsort(bucket_ids[emit_idx], kind="stable")]
        starts = find_run_starts(bucket_ids[order])
        bounds = np.append(starts, len(order))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]].astype(np.int32),
                "shingles": to_binary_array(shingles[order], bounds),
                "nodes": to_binary_array(nodes[order], bounds),
            }
        )


def _bundle_shingles(packed_postings: pa.Table, hot: HotShingles) -> pa.Table:
    """Group a bucket's shared shingles into weighted bundles, keyed by the sets containing them."""
    shingles, nodes = _find_repeated_postings(packed_postings, hot.shingles)
    starts = find_run_starts(shingles)
    bounds = np.append(starts, len(shingles))
    bundle_ids = sum_segments(mix64(nodes), bounds)
    local_counts = np.diff(bounds)
    # A bucket has only some of a hot shingle's postings, so use the shingle hash as the bundle ID.
    match_idx, _ = lookup_sorted(shingles[starts], hot.shingles)
    bundle_ids[match_idx] = shingles[starts[match_idx]]
    shared_idx = np.union1d(match_idx, np.flatnonzero(local_counts > 1))
    bundle_ids, first_idx, weights = np.unique(
        bundle_ids[shared_idx], return_index=True, return_counts=True
    )
    starts = starts[shared_idx[first_idx]]
    local_counts = local_counts[shared_idx[first_idx]]
    frequencies = local_counts.copy()
    match_idx, hot_idx = lookup_sorted(shingles[starts], hot.shingles)
    frequencies[match_idx], weights[match_idx] = (
        hot.holders[hot_idx],
        hot.weights[hot_idx],
    )
    return pa.table(
        {
            "node": nodes[concat_ranges(starts, local_counts)].view(np.int64),
            "holders": np.repeat(frequencies.astype(np.int32), local_counts),
            "bundle": np.repeat(bundle_ids.view(np.int64), local_counts),
            "weight": np.repeat(weights.astype(np.int32), local_counts),
        }
    )


def _find_repeated_postings(
    packed_postings: pa.Table, hot: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, deduplicated postings for shingles that are hot or occur more than once."""
    shingles = flatten_strings(packed_postings["shingles"])[0].view(np.uint64)
    order = np.argsort(shingles)
    shingles = shingles[order]
    keep_mask = np.zeros(len(shingles), bool)
    is_duplicate = shingles[1:] == shingles[:-1]
    keep_mask[lookup_sorted(shingles, hot)[0]] = True
    keep_mask[1:] |= is_duplicate
    keep_mask[:-1] |= is_duplicate
    shingles = shingles[keep_mask]
    order = order[keep_mask]
    nodes = flatten_strings(packed_postings["nodes"])[0].view(np.uint64)[order]
    order = np.lexsort((nodes, shingles))
    distinct_idx = order[find_run_starts(shingles[order], nodes[order])]
    return shingles[distinct_idx], nodes[distinct_idx]
