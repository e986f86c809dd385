"""End-to-end tests that each corpus pipeline stage removes only the data it targets."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

import corpus_pipeline
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)


def test_each_stage_drops_expected_rows_and_clean_documents_are_packed(
    spark, tmp_path, tokenizer_pair
):
    rng = random.Random(0)
    languages = ["en", "de", "fr"] * 5
    texts = {
        i: generate_prose(rng, 200, language) for i, language in enumerate(languages)
    }
    unique_suffix = generate_prose(rng, 150)
    words = texts[0].split()
    texts |= {
        20: "".join(rng.choices("bcjkqvwxz ", k=900)),
        21: None,
        30: generate_prose(rng, 20),
        31: " | ".join(generate_prose(rng, 90).split()),
        40: texts[3],
        41: replace_random_words(rng, texts[4], 2),
        50: f"{' '.join(words[40:110])} {unique_suffix}",
        51: " ".join(words[100:180]),
        60: generate_prose(rng, 9000),
    }
    ids = [*texts, 60, None]
    labels = languages + [None] * (len(ids) - len(languages))
    docs_df = documents(
        spark, [texts.get(doc_id, texts[6]) for doc_id in ids], ids, lang=labels
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "language", "n_words", "spans", "component_id"
    )

    columns, remaining_ids = docs_df.columns, set(ids)
    dropped_ids_by_stage = [{20, 21}, {30, 31}, {40, 41, None}, {51}]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df, remaining_ids = (
            spark.read.parquet(str(tmp_path / name)),
            remaining_ids - dropped_ids,
        )
        assert docs_df.columns == columns
        assert {
            tuple(row) for row in docs_df.select("doc_id", "kept", "spans").collect()
        } == {(doc_id, "mine", "mine") for doc_id in remaining_ids}
    expected = {doc_id: texts[doc_id] for doc_id in sorted(remaining_ids)} | {
        50: unique_suffix
    }
    assert collect_sorted_rows(docs_df.select("doc_id", "text", "n_chars")) == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]

    _, ref_tokenizer = tokenizer_pair("word_bpe_49k.json")
    ids_by_doc = defaultdict(list)
    for row in (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
        .orderBy("start")
        .collect()
    ):
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert ids_by_doc == {
        doc_id: [*ref_tokenizer.encode(text).ids, 2]
        for doc_id, text in expected.items()
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    segments_df = corpus_pipeline.run(spark, str(tmp_path))
    assert segments_df.count() == 0 and "sequence_id" in segments_df.columns
