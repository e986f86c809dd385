"""Tests for token counting, encoding and decoding against the ``tokenizers`` library."""

from __future__ import annotations

import json
import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.helpers import make_df, plan_of, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from vintagelake.errors import ConfigError
from vintagelake.llm import bpe
from vintagelake.llm.automaton import TokenAutomaton
from vintagelake.llm.token_counts import MergeCounter, count_tokens
from vintagelake.llm.vocabulary import Vocabulary, byte_alphabet

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[:4],
    generate_prose(random.Random(1), 40_000, "fr"),
]
TEXTS += ["".join(filter(str.isalpha, generate_prose(random.Random(2), 4000, "de")))]
FRAGMENTS = [*" \n  aΣ.,7", "  ", "'s", "Éß", "<|endoftext|>"]


def make_small_tokenizer(merges: list[tuple[str, str]]) -> Tokenizer:
    tokens = dict.fromkeys([*byte_alphabet(), *map("".join, merges)])
    tokenizer = Tokenizer(
        models.BPE({token: i for i, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_ids_and_decoded_texts_match_reference_tokenizer(
    spark, tokenizer_pair, name
):
    vocabulary, ref_tokenizer = tokenizer_pair(name)
    df = with_conflicting_columns(
        documents(spark, TEXTS), "ids", "decoded", "n_tokens", "other"
    )
    result_df = bpe.decode(
        bpe.encode(count_tokens(df, vocabulary), vocabulary), vocabulary
    )
    expected_ids = [
        ref_tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    ]
    assert collect_sorted_rows(
        result_df.select("doc_id", "n_tokens", "ids", "decoded", "other")
    ) == [
        (i, len(ids), ids, ref_tokenizer.decode(ids, skip_special_tokens=False), "mine")
        for i, ids in enumerate(expected_ids)
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_ids_and_counts_match_reference_tokenizer_for_arbitrary_text(
    spark, tokenizer_pair, name
):
    vocabulary, ref_tokenizer = tokenizer_pair(name)
    encoder = bpe.Encoder(spark, vocabulary)
    counter = MergeCounter(vocabulary)
    letters = st.text(st.characters(max_codepoint=0x52F, categories=["L"]), max_size=4)

    @examples(deadline=None, max_examples=300)
    @given(
        st.lists(st.sampled_from(FRAGMENTS) | letters | st.text(max_size=3)).map(
            "".join
        )
    )
    def assert_matches_reference(text):
        expected = ref_tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder(pa.array([text]))[0].tolist() == expected
        assert counter.count_chunks([text.encode()]) == [len(expected)]

    assert_matches_reference()


@pytest.mark.parametrize("seed", range(12))
def test_automaton_accepts_only_canonical_tokenizations_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 9:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    ref_tokenizer = make_small_tokenizer(merges)
    vocabulary = Vocabulary(json.loads(ref_tokenizer.to_str()))
    automaton = TokenAutomaton(vocabulary)
    counter = MergeCounter(vocabulary)
    paths = list(product(tokens, repeat=3))
    ids, offsets = automaton.encode(list(map("".join, paths)))
    for i, path in enumerate(paths):
        expected = ref_tokenizer.encode("".join(path)).ids
        path_ids = list(map(ref_tokenizer.token_to_id, path))
        assert ids[offsets[i] : offsets[i + 1]].tolist() == expected
        assert counter.count_word("".join(path)) == len(expected)
        assert automaton.accepts(path_ids) == (path_ids == expected)


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(spark, tokenizer_pair):
    vocabulary, ref_tokenizer = tokenizer_pair("byte_bpe_50k.json")
    truncated_ids = ref_tokenizer.encode("😀").ids[:1]
    df = make_df(
        spark,
        "n int, ids array<int>",
        [(0, None), (1, [None, -1, 64, 10**6]), (2, truncated_ids)],
    )
    decoded_df = bpe.decode(df, vocabulary).select("n", "decoded")
    assert collect_sorted_rows(decoded_df) == [
        (0, ""),
        (1, "a"),
        (2, ref_tokenizer.decode(truncated_ids)),
    ]


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark, tokenizer_pair):
    vocabulary, _ = tokenizer_pair(TOKENIZER_FILES[1])
    df = spark.range(1).selectExpr("string(id) AS text").filter("text = 'none'")
    result_df = bpe.decode(
        bpe.encode(count_tokens(df, vocabulary), vocabulary), vocabulary
    )
    assert result_df.collect() == [] and "Exchange" not in plan_of(result_df)


def test_rejects_unsupported_or_missing_tokenizers(tmp_path):
    out_of_order = json.loads(make_small_tokenizer([("ab", "a"), ("a", "b")]).to_str())
    with pytest.raises(ConfigError, match="before any merge uses it"):
        TokenAutomaton(Vocabulary(out_of_order))
    with pytest.raises(ConfigError, match="dropout"):
        Vocabulary(out_of_order | {"model": out_of_order["model"] | {"dropout": 0.1}})
    with pytest.raises(ConfigError, match="no tokenizer"):
        Vocabulary.load("absent.json", str(tmp_path))
