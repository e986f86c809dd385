"""Tests for substring deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    plan_of,
    collect_sorted_rows,
    settings,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    generate_corpus_with_duplicates,
    with_conflicting_columns,
)
from vintagelake.llm.factoring import ReferenceBlock
from vintagelake.llm.substrings import remove_repeats
from vintagelake.operators.joins import HOT_KEY_ROWS_SETTING


def summarize_removals(deduped_df) -> list[tuple]:
    rows = collect_sorted_rows(
        deduped_df.select("doc_id", "n_words", "n_removed", "text")
    )
    return [(*counts, " ".join(brute_force.words_of(text))) for *counts, text in rows]


def test_removal_handles_edge_cases_duplicate_ids_and_conflicting_columns(spark):
    texts = generate_corpus_with_duplicates(3)
    ids = [None if i % 37 == 0 else i // 2 * 3 - 40 for i in range(len(texts))]
    conflicting_cols = "version", "wanted", "spans", "other_0", "a.b"
    df = with_conflicting_columns(documents(spark, texts, ids), *conflicting_cols)
    deduped_df = remove_repeats(df).cache()
    assert_same_rows(
        summarize_removals(deduped_df),
        brute_force.remove_duplicate_substrings(ids, texts),
    )
    passthrough_df = deduped_df.select("version", "wanted", "other_0", "`a.b`")
    assert collect_sorted_rows(passthrough_df.distinct()) == [("mine",) * 4]
    assert deduped_df.filter("text IS NULL").count() == texts.count(None)
    deduped_df.unpersist()


@pytest.mark.parametrize("width", [50, 6])
def test_splitting_hot_anchors_preserves_all_matches(spark, width):
    texts = generate_corpus_with_duplicates(width)
    with settings(
        spark, LARGE_DATA_CONF | {HOT_KEY_ROWS_SETTING: "20"} if width == 50 else {}
    ):
        actual = summarize_removals(
            remove_repeats(documents(spark, texts), width=width, block_passages=24)
        )
    assert_same_rows(
        actual, brute_force.remove_duplicate_substrings(range(len(texts)), texts, width)
    )


def test_spans_record_source_document_and_remaining_whitespace_is_preserved(spark):
    texts = ["a b c d", " x\ty\n a  b c\nz\n\nb c d ", "b c d", "a b\n"]
    results = (
        remove_repeats(documents(spark, texts), width=3).orderBy("doc_id").collect()
    )
    assert [row.text for row in results] == ["a b c d", " x\ty\n z\n\n", "", "a b\n"]
    spans = [list(map(tuple, row.spans)) for row in results]
    assert spans == [[], [(2, 5, 0), (6, 9, 0)], [(0, 3, 0)], []]


@pytest.mark.parametrize("texts", [[], [None, "", "short"]])
def test_empty_input_and_texts_shorter_than_window_are_unchanged(spark, texts):
    deduped_df = remove_repeats(documents(spark, texts))
    expected = [(*row, 0) for row in enumerate(texts)]
    assert (
        collect_sorted_rows(deduped_df.select("doc_id", "text", "n_removed"))
        == expected
    )


def test_texts_are_shuffled_once(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(
        "doc_id", "text"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert plan_of(remove_repeats(df)).count("FileScan") == 1


def test_finds_window_spanning_greedy_factor_boundary():
    passages = pa.array(["a b c d", "c d e", "a b c d e f"])
    factors = ReferenceBlock(passages, np.arange(3), width=3).factors()
    assert np.transpose(factors).tolist() == [[2, 0, 4, 0], [2, 2, 3, 1]]


@examples(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", max_size=80).map(" ".join), min_size=1, max_size=8),
    st.integers(1, 7),
)
def test_factors_cover_exactly_the_windows_of_earlier_passages(texts, width):
    factors = ReferenceBlock(pa.array(texts), np.arange(len(texts)), width).factors()
    covered_positions = [set() for _ in texts]
    for passage, start, length, _ in zip(*factors):
        covered_positions[passage].update(range(start, start + length))
    expected = brute_force.remove_duplicate_substrings(range(len(texts)), texts, width)
    assert list(map(len, covered_positions)) == [
        n_removed for _, _, n_removed, _ in expected
    ]
