"""Near-duplicate embedding detection, using binary codes to select pairs for exact comparison.

Only the codes are shuffled to every LSH bucket. A full vector is joined in only where the
confidence bound leaves it in a candidate pair, and each pair is verified in just one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vintagelake.errors import ConfigError
from vintagelake.llm.arrays import (
    to_binary_array,
    flatten_strings,
    flatten_lists,
    to_list_array,
    slice_batches,
)
from vintagelake.llm.binary_codes import LshBanding, Quantizer, candidate_pair_mask
from vintagelake.llm.linking import (
    LINKS_SCHEMA,
    TILE_PAIR_COLUMNS,
    replicate_to_tile_pairs,
    label_clusters,
    summarize_links,
    split_tile_pair,
    with_tiles,
)
from vintagelake.sources.scratch import checkpoint_dataframe

_BUCKET_COLUMNS = ("length", "band", "bucket")
_CODES_SCHEMA = (
    "node long, length int, code binary, alignments array<float>, buckets array<long>"
)
_COMPONENTS_PER_BATCH = 1 << 20


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    miss: float = 1e-6,
    tile_vectors: int = 1536,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two ``embedding`` vectors are linked if their double-precision cosine similarity is at least
    ``threshold``; there are no false positives. Regardless of table size, LSH banding and the
    confidence bounds each miss a pair at the threshold with probability about ``miss``, and more
    similar pairs less often. The lowest id in each cluster is kept. ``tile_vectors`` limits task
    memory. Exact duplicates add no comparisons, but counting links among near-duplicates takes time
    quadratic in their number.

    Null, empty and zero vectors, and those with a null or non-finite component, are never linked,
    nor are vectors of different dimensions. There is one output row per input row, even for
    duplicate ids. Rows with a null id are linked normally but never kept. Other columns are
    ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < miss < 1 and tile_vectors > 1):
        raise ConfigError(
            "threshold and miss must lie between 0 and 1, and tile_vectors above 1"
        )
    vector = F.col("embedding")
    is_invalid = F.exists(vector, lambda x: x.isNull() | ~(F.abs(x) < float("inf")))
    node = F.when(~is_invalid & F.exists(vector, lambda x: x != 0), F.xxhash64(vector))
    members_df = embeddings.select(
        F.col("vec_id").cast("long"), node.alias("node"), vector
    )
    nodes_df = checkpoint_dataframe(
        members_df.filter("node IS NOT NULL")
        .groupBy("node", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )

    banding = LshBanding.fitting(nodes_df.count(), tile_vectors // 2, threshold, miss)
    search = _SimilaritySearch(Quantizer(banding, seed), banding, threshold, miss)
    codes_df = checkpoint_dataframe(
        nodes_df.select("node", "embedding").mapInArrow(search.encode, _CODES_SCHEMA)
    )
    bucketed_df = codes_df.select(
        "*", F.posexplode("buckets").alias("band", "bucket")
    ).drop("buckets")
    tile_pairs_df = replicate_to_tile_pairs(
        with_tiles(bucketed_df, _BUCKET_COLUMNS, F.lit(1 / tile_vectors))
    )
    candidates_df = _apply_per_tile_pair(
        tile_pairs_df, search.screen, tile_pairs_df.schema
    )
    candidate_vectors_df = candidates_df.join(nodes_df.drop("first_id"), "node")
    links_df = _apply_per_tile_pair(
        candidate_vectors_df, search.recompute, LINKS_SCHEMA
    )

    clusters_df = label_clusters(
        members_df.drop("embedding"), nodes_df, links_df, "vec_id"
    )
    is_canonical = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    return clusters_df.select(
        "vec_id", "n_links", "component_id", is_canonical.alias("kept")
    )


def _apply_per_tile_pair(
    df: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    return df.groupBy(*_BUCKET_COLUMNS, *TILE_PAIR_COLUMNS).applyInArrow(
        lambda pair: func(pair), schema
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side steps of the similarity search."""

    quantizer: Quantizer
    banding: LshBanding
    threshold: float
    miss: float

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "embedding"):
            dims = np.diff(flatten_lists(batch["embedding"])[1])
            for dim in np.unique(dims):
                dim_batch = batch.filter(dims == dim)
                vectors, norms = _scale_vectors(dim_batch["embedding"])
                codes, alignments = self.quantizer.encode(vectors / norms[:, None])
                row_offsets = np.arange(len(dim_batch) + 1)
                buckets = self.banding.buckets(codes)
                yield pa.record_batch(
                    {
                        "node": dim_batch["node"],
                        "length": np.full(len(dim_batch), dim, np.int32),
                        "code": to_binary_array(
                            codes.ravel(), row_offsets * codes.shape[1]
                        ),
                        "alignments": to_list_array(
                            alignments.ravel(), row_offsets * 2
                        ),
                        "buckets": to_list_array(
                            buckets.ravel(), row_offsets * self.banding.bands
                        ),
                    }
                )

    def screen(self, tile_pair: pa.Table) -> pa.Table:
        """Return the rows that belong to at least one candidate pair."""
        is_candidate = np.zeros(len(tile_pair), bool)
        for indices in self._undecided(tile_pair):
            is_candidate[indices] = True
        return tile_pair.filter(is_candidate)

    def recompute(self, tile_pair: pa.Table) -> pa.Table:
        """Verify candidate pairs by exact cosine similarity and summarize the resulting links."""
        first, second = self._undecided(tile_pair)
        vectors, norms = _scale_vectors(tile_pair["embedding"])
        is_match = np.zeros(len(first), bool)
        batch_size = _COMPONENTS_PER_BATCH // vectors.shape[1] + 1
        for start in range(0, len(first), batch_size):
            a = first[start : start + batch_size]
            b = second[start : start + batch_size]
            similarities = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (
                norms[a] * norms[b]
            )
            is_match[start : start + batch_size] = similarities >= self.threshold
        return summarize_links(tile_pair, first[is_match], second[is_match])

    def _undecided(self, tile_pair: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices of candidate pairs, excluding any that collided in an earlier band."""
        dim = tile_pair["length"][0].as_py()
        band = tile_pair["band"][0].as_py()
        codes = flatten_strings(tile_pair["code"])[0].reshape(len(tile_pair), -1)
        alignments = flatten_lists(tile_pair["alignments"])[0].to_numpy().reshape(-1, 2)
        left, right = split_tile_pair(tile_pair)
        left_estimates, right_estimates = (
            self.quantizer.decode(codes[indices], alignments[indices], dim, code_index)
            for code_index, indices in enumerate((left, right))
        )
        is_candidate = candidate_pair_mask(
            left_estimates, right_estimates, self.threshold, self.miss
        )
        if left is right:
            nodes = tile_pair["node"].to_numpy()
            is_candidate &= nodes[:, None] < nodes
        left_pos, right_pos = np.divmod(
            np.flatnonzero(is_candidate), max(len(right), 1)
        )
        first, second = left[left_pos], right[right_pos]
        for buckets in self.banding.buckets(codes).T[:band]:
            is_new = buckets[first] != buckets[second]
            first, second = first[is_new], second[is_new]
        return first, second


def _scale_vectors(
    embeddings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaled by powers of two to avoid overflow."""
    vectors = (
        flatten_lists(embeddings)[0]
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)
