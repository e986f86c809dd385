"""Tests for the quality rules against brute-force counts. The low-quality texts are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tests.helpers import plan_of, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    generate_prose,
    generate_corpus_with_duplicates,
    with_conflicting_columns,
)
from vintagelake.errors import ConfigError
from vintagelake.llm.quality import Threshold, evaluate_quality


def test_counts_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    texts = [
        *generate_corpus_with_duplicates(5),
        "a a a",
        "a a a a",
        "a b c a b c d",
        "x\n\n \nx\r\nx\n \nx",
        "#*$%&|<>^",
    ]
    result_df = evaluate_quality(
        with_conflicting_columns(documents(spark, texts), "n_words", "kept", "_fields")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert collect_sorted_rows(result_df.select("doc_id", *count_cols, "_fields")) == [
        (i, *brute_force.quality_counts(text), "mine") for i, text in enumerate(texts)
    ]


def test_each_rule_flags_only_its_violation_and_prose_passes(spark):
    rng = random.Random(0)
    words = generate_prose(rng, 200).split()
    cases = {
        **{generate_prose(rng, 50, language): [] for language in ("en", "de", "fr")},
        None: ["length"],
        " ".join(words[:49]): ["length"],
        " ".join(word * 4 if len(word) > 5 else word for word in words): [
            "word_length"
        ],
        " #".join(words[:40]) + " " + " ".join(words[40:]): ["symbols"],
        " ".join(word for word in words if len(word) > 5): ["stop_words"],
        "\n".join(f"{a} {b}" for a, b in zip(words[::2], words[1::2])): ["line_length"],
        " ".join(words) + "\nread more" * 3: ["repeated_lines"],
        " ".join(words * 2): ["repeated_words"],
    }
    results = evaluate_quality(documents(spark, list(cases))).collect()
    assert {row.text: row.failed_rules for row in results} == cases
    assert all(row.kept == (not row.failed_rules) for row in results)


def test_custom_thresholds_are_inclusive_and_reject_unknown_metrics(spark):
    thresholds = [Threshold("hashes", "n_symbols", per="n_words", least=0.1, most=0.3)]
    texts = ["#" * count + "w " * 10 for count in range(5)]
    result_df = evaluate_quality(documents(spark, texts), thresholds).orderBy("doc_id")
    assert [row.kept for row in result_df.collect()] == [False, True, True, True, False]
    with pytest.raises(ConfigError):
        evaluate_quality(documents(spark, []), [Threshold("typo", "n_wrods", least=1)])


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_plan_uses_native_expressions_and_splits_text_once_even_when_filtered(
    spark, data_root
):
    result_df = evaluate_quality(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    )
    for plan in map(plan_of, (result_df, result_df.filter("kept").select("doc_id"))):
        assert not re.search("Exchange|Python|Arrow|Generate", plan)
        assert len(re.findall(r"\\x0D\]\+, 0\)", plan)) == 1
