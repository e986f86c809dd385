"""Split texts into overlapping passages indexed by anchor hash, and remove spans from texts.

A window's anchor is the minimum hash of its word n-grams (winnowing: Schleimer, Wilkerson and
Aiken, SIGMOD 2003), so identical windows have the same anchor. A passage is a run of consecutive
windows with the same anchor, and every window belongs to exactly one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vintagelake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_lists,
    concat_ranges,
    find_run_starts,
    slice_batches,
)
from vintagelake.llm.words import WordOffsets, rolling_hash, rolling_min

PASSAGE_INDEX_SCHEMA = "doc_id long, version long, anchor long, start int, length int"
PASSAGE_CONTENT_SCHEMA = (
    "doc_id long, version long, anchor long, start int, passage binary"
)

# A quarter-window n-gram rarely matches by chance, but still anchors many consecutive windows.
_RUNS_PER_WINDOW = 4


def file_passages(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Build the passage index: the anchor, start word offset and word count of each passage."""
    ngram_size = max(1, width // _RUNS_PER_WINDOW)
    for batch in slice_batches(batches, "text"):
        words = WordOffsets(batch["text"])
        n_windows = np.maximum(words.counts - width + 1, 0)
        rows = np.repeat(np.arange(len(batch)), n_windows)
        window_starts = concat_ranges(words.bounds[:-1], n_windows)
        ngram_hashes = rolling_hash(words.fingerprints(), ngram_size)
        anchors = rolling_min(ngram_hashes, width - ngram_size + 1)[window_starts]
        # Repetitive text can have one anchor throughout, so cap each passage at `width` windows.
        run_starts = find_run_starts(rows, anchors)
        n_passages = (np.diff(run_starts, append=len(window_starts)) - 1) // width + 1
        first_windows = np.repeat(run_starts, n_passages) + width * concat_ranges(
            0, n_passages
        )
        yield _make_batch_with_document_keys(
            batch,
            rows[first_windows],
            anchor=anchors[first_windows].view(np.int64),
            start=(
                window_starts[first_windows] - words.bounds[rows[first_windows]]
            ).astype(np.int32),
            length=(
                np.diff(first_windows, append=len(window_starts)) + width - 1
            ).astype(np.int32),
        )


def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of the passages listed in each row's ``wanted`` column."""
    for batch in slice_batches(batches, "text"):
        words = WordOffsets(batch["text"])
        requested, offsets = flatten_lists(batch["wanted"])
        rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
        first_word = words.bounds[rows] + requested.field("start").to_numpy()
        last_word = first_word + requested.field("length").to_numpy() - 1
        starts, ends = words.starts[first_word], words.ends[last_word]
        data = memoryview(words.data)
        buffer = b"".join(
            [data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        )
        passages = to_binary_array(
            np.frombuffer(buffer, np.uint8), lengths_to_offsets(ends - starts)
        )
        index_columns = {name: requested.field(name) for name in ("anchor", "start")}
        yield _make_batch_with_document_keys(
            batch, rows, **index_columns, passage=passages
        )


def remove_spans(texts: pa.Array, spans: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return each text's original word count, and the text with the words in ``spans`` removed.

    Spans must be disjoint. Whitespace following a removed word is also removed, and all other
    bytes are preserved.
    """
    words = WordOffsets(texts)
    spans, offsets = flatten_lists(spans)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    span_starts, span_ends = (
        words.bounds[rows] + spans.field(name).to_numpy() for name in ("start", "end")
    )
    text_ends = words.origins[1:] - WordOffsets.GAP
    next_word_starts = np.minimum(
        np.append(words.starts, len(words.data))[span_ends], text_ends[rows]
    )
    # Keep the byte ranges before, between and after each text's spans.
    keep_starts = np.sort(np.concatenate([words.origins[:-1], next_word_starts]))
    keep_ends = np.sort(np.concatenate([words.starts[span_starts], text_ends]))
    data = memoryview(words.data)
    buffer = b"".join(
        [
            data[a:b]
            for a, b in zip(keep_starts.tolist(), keep_ends.tolist(), strict=True)
        ]
    )
    text_offsets = lengths_to_offsets(keep_ends - keep_starts)[
        offsets + np.arange(len(offsets))
    ]
    cleaned_texts = to_binary_array(np.frombuffer(buffer, np.uint8), text_offsets).view(
        pa.string()
    )
    return pa.array(words.counts), pc.if_else(texts.is_valid(), cleaned_texts, None)


def _make_batch_with_document_keys(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: object
) -> pa.RecordBatch:
    return pa.record_batch(
        {key: batch[key].take(rows) for key in ("doc_id", "version")} | columns
    )
