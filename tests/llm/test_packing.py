"""Tests that packing emits every token exactly once and each placement minimizes the sum of squares."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    generate_corpus_with_duplicates,
    with_conflicting_columns,
)
from vintagelake.llm.packing import (
    Segment,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)

CAPACITY, END, PAD = 512, 2, 7


def make_segment(length: int) -> Segment:
    return Segment(0, length, 0, bytes(4 * length))


def unpack_token_ids(token_bytes: bytes) -> list[int]:
    return np.frombuffer(token_bytes, "<u4").tolist()


@pytest.fixture(scope="module")
def packed(spark, tokenizer_pair):
    vocabulary, ref_tokenizer = tokenizer_pair("word_bpe_49k.json")
    texts = generate_corpus_with_duplicates(4)
    df = with_conflicting_columns(documents(spark, texts), "partition", "ids", "offset")
    segments_df = pack_documents(
        df, vocabulary, end_id=END, capacity=CAPACITY, least_gap=4
    )
    expected_ids = [
        [*ref_tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for text in texts
    ]
    return segments_df, segments_df.collect(), expected_ids


def test_segments_reconstruct_document_token_ids_in_order(packed):
    _, segments, expected = packed
    ids_by_doc = defaultdict(list)
    for row in sorted(segments, key=lambda row: row.start):
        assert (row.start, row.doc_tokens) == (
            len(ids_by_doc[row.doc_id]),
            len(expected[row.doc_id]),
        )
        assert row.length == len(unpack_token_ids(row.ids)) > 0
        ids_by_doc[row.doc_id] += unpack_token_ids(row.ids)
    assert ids_by_doc == dict(enumerate(expected))


def test_sequences_are_contiguous_nearly_full_and_deterministic(packed):
    segments_df, segments, _ = packed
    sequences = defaultdict(list)
    for row in sorted(segments, key=lambda row: row.offset):
        assert row.offset == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += unpack_token_ids(row.ids)
    assert max(map(len, sequences.values())) == CAPACITY
    assert sum(map(len, sequences.values())) > 0.99 * CAPACITY * len(sequences)
    assembled = assemble_sequences(segments_df, pad_id=PAD, capacity=CAPACITY).collect()
    assert {row.sequence_id: unpack_token_ids(row.ids) for row in assembled} == {
        sequence_id: ids + [PAD] * (CAPACITY - len(ids))
        for sequence_id, ids in sequences.items()
    }


@pytest.mark.parametrize("ids", [[], [None, 5, 5]])
def test_packs_all_rows_including_null_and_duplicate_ids(spark, tokenizer_pair, ids):
    vocabulary, _ = tokenizer_pair("word_bpe_49k.json")
    segments_df = pack_documents(
        documents(spark, ["a b"] * len(ids), ids), vocabulary, end_id=END
    )
    assert collect_sorted_rows(segments_df.select("doc_id", "start", "length")) == [
        (doc_id, 0, 3) for doc_id in ids
    ]


def test_packer_picks_highest_fill_level_that_minimizes_sum_of_squares():
    rng, capacity, level_counts = random.Random(0), 12, Counter()
    packer = SumOfSquaresPacker(capacity, least_gap=1, max_open=10**6)

    def simulate_placement(level: int, length: int) -> Counter:
        updated_counts = level_counts + Counter([level + length]) - Counter([level])
        return Counter(
            {fill: count for fill, count in updated_counts.items() if fill < capacity}
        )

    for length in rng.choices([2, 3, 5, 7, 8, 11], k=600):
        candidate_levels = [
            fill
            for fill in sorted({0, *level_counts}, reverse=True)
            if fill + length <= capacity
        ]
        best_level = min(
            candidate_levels,
            key=lambda fill: sum(
                count**2 for count in simulate_placement(fill, length).values()
            ),
        )
        assert packer.best_level(length) == best_level
        packer.add(make_segment(length))
        level_counts = simulate_placement(best_level, length)


def test_packer_splits_segments_to_fill_sequences_at_max_open_limit():
    packer = SumOfSquaresPacker(capacity=100, least_gap=1, max_open=10)
    completed = [
        sequence for _ in range(1000) for sequence in packer.add(make_segment(70))
    ]
    assert [sum(segment.length for segment in sequence) for sequence in completed] == [
        100
    ] * 700
