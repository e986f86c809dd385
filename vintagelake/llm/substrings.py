"""Exact substring deduplication across documents using relative Lempel-Ziv (RLZ) factorization.

The corpus is its own reference, partitioned into blocks by passage anchor. A passage can only have
a long match within its anchor's block, so skipping the other blocks loses no matches. Passages
whose anchor occurs in just one document are never extracted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.errors import ConfigError
from vintagelake.llm.arrays import concat_ranges, slice_batches
from vintagelake.llm.columns import named
from vintagelake.llm.factoring import ReferenceBlock
from vintagelake.llm.passages import (
    PASSAGE_CONTENT_SCHEMA,
    PASSAGE_INDEX_SCHEMA,
    remove_spans,
    cut_passages,
    file_passages,
)
from vintagelake.llm.words import WordOffsets, rolling_hash
from vintagelake.operators.joins import join_dimension, join_lookup
from vintagelake.sources.scratch import StagingArea, checkpoint_dataframe

# The version, a hash of the text, distinguishes rows with duplicate ids.
_DOCUMENT_KEY = ["doc_id", "version"]
_PASSAGE_KEY = [*_DOCUMENT_KEY, "start"]
_FACTORS_SCHEMA = "doc_id long, version long, start int, end int, source_id long"
_EMPTY_SPANS_SQL = (
    "CAST(array() AS array<struct<start: int, end: int, source_id: long>>)"
)
# An anchor is a hot key if its passages exceed this fraction of a block.
_HOT_ANCHOR_FRACTION = 0.25


def remove_repeats(
    documents: DataFrame, *, width: int = 50, block_passages: int = 8192
) -> DataFrame:
    """Remove from ``text`` every ``width``-word window that also occurs in a lower ``doc_id``.

    Adds ``n_words`` (before removal), ``n_removed`` and the removed ``spans``. Each span has word
    offsets ``start`` and ``end`` (exclusive) and the ``source_id`` of a matching document. Windows
    are matched against the original input, and every match is verified word by word.
    ``block_passages`` bounds task memory and does not affect what is removed.

    Null texts stay null and have zero words. Texts are processed in full, and those shorter than a
    window are unchanged. Rows with the same id are all kept and are not deduplicated against each
    other. Rows with a null id are excluded from matching. Other columns pass through unless their
    name collides with an output column. Empty input produces empty output.
    """
    if min(width, block_passages) < 1:
        raise ConfigError("width and block_passages must be positive")
    extra_cols = [
        name for name in documents.columns if name.lower() not in ("doc_id", "text")
    ]
    text = F.col("text").cast("string")
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("version"),
        text,
        *(named(name).alias(f"other_{index}") for index, name in enumerate(extra_cols)),
    )
    hot_threshold = math.ceil(block_passages * _HOT_ANCHOR_FRACTION)
    candidates = _find_candidate_passages(texts, width, hot_threshold)
    factors = _factorize_blocks(
        _assign_blocks(texts, candidates, width, hot_threshold, block_passages), width
    )
    deduped = _apply_span_removal(
        texts.join(_merge_factors(factors), _DOCUMENT_KEY, "left")
    )

    aliases = {name: f"other_{index}" for index, name in enumerate(extra_cols)}
    result_cols = ["n_words", "n_removed", "spans"]
    passthrough_cols = [
        name for name in documents.columns if name.lower() not in result_cols
    ]
    deduped = deduped.withColumn(
        "doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType)
    )
    return deduped.select(
        *(F.col(aliases.get(name, name)).alias(name) for name in passthrough_cols),
        *result_cols,
    )


def _find_candidate_passages(
    texts: DataFrame, width: int, hot_threshold: int
) -> DataFrame:
    """Collect each document's passages that share an anchor with another. Null out hot anchors."""
    with_ids = texts.filter(F.isnotnull("doc_id")).select(*_DOCUMENT_KEY, "text")
    passage_index = with_ids.mapInArrow(
        partial(file_passages, width=width), PASSAGE_INDEX_SCHEMA
    )
    with StagingArea(texts.sparkSession) as staging:
        staged_index = staging.keep(passage_index)
        anchor_stats = staged_index.groupBy("anchor").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            (F.count("*") > hot_threshold).alias("crowded"),
        )
        shared_anchors = anchor_stats.filter("shared").drop("shared")
        matched = join_dimension(
            staged_index, shared_anchors, ["anchor"], "inner", spread_by=_PASSAGE_KEY
        )
        anchor = F.when(~F.col("crowded"), F.col("anchor")).alias("anchor")
        candidates = F.collect_set(F.struct(anchor, "start", "length")).alias("wanted")
        return checkpoint_dataframe(matched.groupBy(*_DOCUMENT_KEY).agg(candidates))


def _assign_blocks(
    texts: DataFrame,
    candidates: DataFrame,
    width: int,
    hot_threshold: int,
    block_passages: int,
) -> DataFrame:
    """Assign each candidate passage to every ``block`` that factorizes or references it."""
    anchors = candidates.select(F.explode("wanted.anchor").alias("anchor"))
    total_count, non_hot_count = anchors.agg(F.count("*"), F.count("anchor")).first()
    # Leave the outer join unfiltered so the final join can reuse this shuffle of the texts.
    joined = texts.join(candidates, _DOCUMENT_KEY, "left")
    candidate_text = F.when(F.isnotnull("wanted"), F.col("text")).alias("text")
    passages = joined.select(*_DOCUMENT_KEY, "wanted", candidate_text)
    passages = passages.mapInArrow(cut_passages, PASSAGE_CONTENT_SCHEMA)
    if non_hot_count < total_count:
        hot_passages = checkpoint_dataframe(
            passages.filter(F.isnull("anchor")).drop("anchor")
        )
        passages = passages.filter(F.isnotnull("anchor")).unionByName(
            _split_hot_anchors(hot_passages, width, hot_threshold)
        )

    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = max(num_partitions, math.ceil(total_count / block_passages))
    assigned = passages.withColumn(
        "block", F.pmod(F.xxhash64("anchor"), F.lit(num_blocks)).cast("int")
    )
    return assigned.drop("anchor").repartitionById(num_partitions, "block")


def _split_hot_anchors(
    hot_passages: DataFrame, width: int, hot_threshold: int
) -> DataFrame:
    """Replace hot anchors with salted anchors of at most about ``hot_threshold`` passages each.

    An all-pairs comparison is infeasible and unnecessary: a passage only needs the few passages
    where its windows first occur. Each such representative (``lead``) is replicated once per
    ``hot_threshold`` passages that reference it.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "passage"):
            words = WordOffsets(batch["passage"])
            counts = words.counts - width + 1
            starts = concat_ranges(words.bounds[:-1], counts)
            keys = rolling_hash(words.fingerprints(), width)[starts]
            rows = batch.select(_PASSAGE_KEY).take(
                np.repeat(np.arange(len(batch)), counts)
            )
            yield rows.append_column("key", pa.array(keys.view(np.int64)))

    passage_key = F.struct(*_PASSAGE_KEY)
    exact_matches = _with_representatives(
        hot_passages.select(*_PASSAGE_KEY, F.xxhash64("passage").alias("key"))
    )
    distinct = hot_passages.join(
        exact_matches.filter(F.col("lead") == passage_key), _PASSAGE_KEY, "left_semi"
    )
    window_hashes = distinct.mapInArrow(
        hash_windows, "doc_id long, version long, start int, key long"
    )
    window_matches = _with_representatives(checkpoint_dataframe(window_hashes))
    # A passage repeated within a document inherits the representatives of its first occurrence.
    same_document = F.col("lead.doc_id") == F.col("doc_id")
    window_refs = (
        window_matches.filter(~same_document)
        .select(passage_key.alias("equal"), "lead")
        .distinct()
    )
    inherited_refs = (
        exact_matches.filter(same_document)
        .withColumnRenamed("lead", "equal")
        .join(window_refs, "equal")
    )
    references = checkpoint_dataframe(
        exact_matches.filter(~same_document).unionByName(inherited_refs.drop("equal"))
    )

    num_salts = F.ceil(F.count("*") / hot_threshold).alias("copies")
    salt_counts = checkpoint_dataframe(references.groupBy("lead").agg(num_salts))
    references = join_lookup(references, salt_counts, ["lead"], spread_by=_PASSAGE_KEY)
    salted = references.select(
        *_PASSAGE_KEY, "lead", F.pmod(F.xxhash64(passage_key), "copies").alias("copy")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    salted = salted.unionByName(salt_counts.select("lead.*", "lead", all_salts))
    anchors = salted.select(*_PASSAGE_KEY, F.xxhash64("lead", "copy").alias("anchor"))
    return hot_passages.join(anchors, _PASSAGE_KEY)


def _with_representatives(keyed_passages: DataFrame) -> DataFrame:
    """Replace each passage's ``key`` with ``lead``, the first passage that has that key."""
    representatives = keyed_passages.groupBy("key").agg(
        F.min(F.struct(*_PASSAGE_KEY)).alias("lead")
    )
    return join_dimension(
        keyed_passages, representatives, ["key"], "inner", spread_by=_PASSAGE_KEY
    ).drop("key")


def _factorize_blocks(blocks: DataFrame, width: int) -> DataFrame:
    def factorize_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        doc_ids = block["doc_id"].to_numpy()
        factors = ReferenceBlock(block["passage"], doc_ids, width).factors()
        start = block["start"].to_numpy()[factors.passage] + factors.start
        return pa.table(
            {
                "doc_id": doc_ids[factors.passage],
                "version": block["version"].to_numpy()[factors.passage],
                "start": start.astype(np.int32),
                "end": (start + factors.length).astype(np.int32),
                "source_id": doc_ids[factors.source],
            }
        )

    return blocks.groupBy("block").applyInArrow(factorize_block, _FACTORS_SCHEMA)


def _merge_factors(factors: DataFrame) -> DataFrame:
    """Merge each document's factors into disjoint ``spans`` and count the ``n_removed`` words."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_starts = factors.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    with_span_ids = with_span_starts.withColumn(
        "span", F.count_if("opens").over(doc_window)
    )
    spans = with_span_ids.groupBy(*_DOCUMENT_KEY, "span").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("source_id").alias("source_id"),
    )
    return spans.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "source_id"))).alias(
            "spans"
        ),
        F.sum(F.col("end") - F.col("start")).alias("n_removed"),
    )


def _apply_span_removal(texts: DataFrame) -> DataFrame:
    def remove_batch_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            n_words, deduped_text = remove_spans(batch["text"], batch["spans"])
            text_index = batch.schema.get_field_index("text")
            yield batch.set_column(text_index, "text", deduped_text).append_column(
                "n_words", n_words
            )

    filled = texts.withColumn("spans", F.coalesce("spans", F.expr(_EMPTY_SPANS_SQL)))
    filled = filled.fillna(0, ["n_removed"])
    return filled.mapInArrow(
        remove_batch_spans,
        filled.withColumn("n_words", F.lit(None).cast("long")).schema,
    )
