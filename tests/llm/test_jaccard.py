"""Tests for the n-gram Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_sorted_rows,
    settings,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    generate_corpus_with_duplicates,
    with_conflicting_columns,
)
from vintagelake.errors import ConfigError
from vintagelake.llm import jaccard, signature_tree
from vintagelake.llm.arrays import lengths_to_offsets
from vintagelake.llm.jaccard import drop_near_duplicates, jaccard_classes
from vintagelake.operators.joins import HOT_KEY_ROWS_SETTING


def make_signature_sets(sets: list[set[int]]) -> signature_tree.SignatureSets:
    sizes = np.array(list(map(len, sets)))
    bundles = np.concatenate([sorted(bundle_ids) for bundle_ids in sets])
    return signature_tree.SignatureSets(
        sizes, lengths_to_offsets(sizes), bundles, np.ones_like(bundles)
    )


def test_clustering_handles_edge_cases_duplicate_ids_and_conflicting_columns(spark):
    texts = generate_corpus_with_duplicates(1)
    ids = [None if i % 37 == 0 else i // 2 * 3 - 40 for i in range(len(texts))]
    df = with_conflicting_columns(
        documents(spark, texts, ids), "node", "n_shingles", "component_id", "tile"
    )
    result_df = jaccard_classes(df, count_links=True, tile_nodes=24)
    assert_same_rows(result_df, brute_force.cluster_by_jaccard(ids, texts))


def test_hot_shingles_and_groups_larger_than_a_tile_preserve_all_edges(spark):
    texts = generate_corpus_with_duplicates(2)
    expected = [
        row[:3] for row in brute_force.cluster_by_jaccard(range(len(texts)), texts)
    ]
    with settings(spark, LARGE_DATA_CONF | {HOT_KEY_ROWS_SETTING: "40"}):
        result_df = jaccard_classes(
            documents(spark, texts), tile_nodes=8, bucket_postings=1600
        )
        assert_same_rows(result_df, expected)


@pytest.fixture
def traversed(monkeypatch):
    """Capture the input DataFrame of each tree traversal."""
    captured_dfs = []
    original_traverse = jaccard._traverse

    def traverse_spy(tile_pairs, percent):
        captured_dfs.append(tile_pairs)
        return original_traverse(tile_pairs, percent)

    monkeypatch.setattr(jaccard, "_traverse", traverse_spy)
    return captured_dfs


def numbered_words(prefix: str, start: int, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def test_prunes_dissimilar_pages_sharing_a_template_before_comparison(spark, traversed):
    template = numbered_words("w", 0, 100)
    texts = [
        f"{template} {numbered_words(f'own{n}-', 0, 18 + n % 12)}" for n in range(200)
    ]
    texts += [f"{texts[0]} more"]
    expected = [
        row[:3] for row in brute_force.cluster_by_jaccard(range(len(texts)), texts)
    ]
    assert_same_rows(jaccard_classes(documents(spark, texts), tile_nodes=8), expected)
    assert sum(df.count() for df in traversed) == 2


def test_each_hot_template_collapses_to_one_weighted_bundle(spark, traversed):
    # All pages share the header and half share the footer. Some are duplicated or missing a word.
    header = numbered_words("h", 0, 40)
    footer = numbered_words("f", 0, 30)
    texts = [
        f"{header} {numbered_words(f'own{n}-', 0, 1 + n % 9)} {footer * (n % 2)}"
        for n in range(90)
    ]
    texts += [*texts[:7], *texts[:3], texts[1].replace("h20 ", ""), None]
    result_df = jaccard_classes(
        documents(spark, texts), count_links=True, bucket_postings=1600
    )
    assert_same_rows(
        result_df, brute_force.cluster_by_jaccard(range(len(texts)), texts)
    )
    (tile_pairs_df,) = traversed
    assert max(len(row["bundles"]) for row in tile_pairs_df.collect()) <= 4


def test_long_revision_chain_is_not_replicated_to_every_tile(spark, traversed):
    texts = [numbered_words("w", 5 * n, 60) for n in range(400)]
    result_df = jaccard_classes(documents(spark, texts), count_links=True, tile_nodes=8)
    assert_same_rows(
        result_df, brute_force.cluster_by_jaccard(range(len(texts)), texts)
    )
    # Of about 50 tiles, a document needs at most its own and those of the 22 documents it overlaps.
    (tile_pairs_df,) = traversed
    assert (
        max(row["count"] for row in tile_pairs_df.groupBy("node").count().collect())
        <= 23
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "q r s t u v", "q r s t u v w"]
    assert collect_sorted_rows(jaccard_classes(documents(spark, texts))) == [
        (0, 3, 0),
        (1, 4, 0),
        (2, 2, 2),
        (3, 3, 3),
    ]


@pytest.mark.parametrize("texts", [[], [None, " ", None]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    result_df = jaccard_classes(documents(spark, texts))
    assert collect_sorted_rows(result_df) == [(i, 0, i) for i in range(len(texts))]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts = ["a b c", "A  b c", "a b c", "x", "y", None, None, "no id"]
    df = with_conflicting_columns(
        documents(spark, texts, [4, 2, 2, 7, 7, 8, 9, None]), "count", "row"
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "text", "count")) == [
        (2, "a b c", "mine"),
        (7, "y", "mine"),
        (8, None, "mine"),
        (9, None, "mine"),
    ]


@examples(deadline=None, max_examples=60)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=90),
    st.integers(1, 100),
)
def test_dual_traversal_finds_exactly_the_similar_pairs(sets, threshold_pct):
    all_indices = np.arange(len(sets))
    pairs = signature_tree.find_similar_pairs(
        make_signature_sets(sets), all_indices, all_indices, threshold_pct
    )
    assert sorted(map(sorted, pairs.T.tolist())) == [
        [a, b]
        for a in range(len(sets))
        for b in range(a + 1, len(sets))
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


@pytest.mark.parametrize("bundles", [20, 1000])
def test_traversal_prunes_dissimilar_clusters_despite_signature_bit_collisions(bundles):
    num_clusters = 6
    cluster_size = signature_tree.LEAF_SETS
    sets = make_signature_sets(
        [set(range(n * bundles, (n + 1) * bundles)) for n in range(num_clusters)]
        * cluster_size
    )
    all_indices = np.arange(num_clusters * cluster_size)
    tree = signature_tree.SignatureTree(sets, all_indices)
    assert (
        len(list(signature_tree.find_candidate_leaf_pairs(tree, tree, 75)))
        <= num_clusters + 2
    )
    pairs = signature_tree.find_similar_pairs(sets, all_indices, all_indices, 75)
    assert pairs.shape[1] == num_clusters * cluster_size * (cluster_size - 1) // 2


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ConfigError):
        jaccard_classes(documents(spark, []), percent=0)
