"""Brute-force reference implementations of the corpus operators on in-memory lists."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Callable
from itertools import combinations

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def find_connected_components(
    ids: list, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's component ID (minimum reachable ID) and degree by checking all pairs."""
    components = [{row} for row in range(len(ids))]
    degrees = Counter()
    for a, b in combinations(range(len(ids)), 2):
        if has_edge(a, b):
            degrees.update((a, b))
            if components[a] is not components[b]:
                for row in (merged := components[a] | components[b]):
                    components[row] = merged
    min_ids = [
        min({ids[row] for row in members} - {None}, default=None)
        for members in components
    ]
    return [(min_ids[row], degrees[row]) for row in range(len(ids))]


def cluster_by_jaccard(
    ids: list, texts: list, width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    tokenized = [words_of((text or "").translate(_LOWER)) for text in texts]
    shingle_sets = [
        set(word_ngrams(words, min(width, len(words)))) if words else set()
        for words in tokenized
    ]

    def is_similar(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    return [
        (doc_id, len(shingles), *component)
        for doc_id, shingles, component in zip(
            ids, shingle_sets, find_connected_components(ids, is_similar)
        )
    ]


def remove_duplicate_substrings(ids: list, texts: list, width: int = 50) -> list[tuple]:
    """Return each row's ID, word count, removed word count and remaining text."""
    min_id_by_window, results = {}, []
    for doc_id, text in zip(ids, texts):
        for window in word_ngrams(words_of(text), width) if doc_id is not None else ():
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    for doc_id, words in zip(ids, map(words_of, texts)):
        windows = word_ngrams(words, width) if doc_id is not None else ()
        starts = [
            i for i, window in enumerate(windows) if min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), remaining_text))
    return results


def quality_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(word_ngrams(words, 3))
    starts = [
        i
        for i, trigram in enumerate(word_ngrams(words, 3))
        if trigram_counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(3)}),
    )


def cluster_embeddings(
    ids: list, vectors: list, threshold: float = 0.95
) -> list[tuple]:
    def normalize(vector: list | None) -> np.ndarray | None:
        values = np.array(vector or [0], np.float32).astype(np.float64)
        is_valid = np.isfinite(values).all() and values.any()
        return values / np.linalg.norm(values) if is_valid else None

    normalized = list(map(normalize, vectors))

    def is_similar(a: int, b: int) -> bool:
        comparable = (
            normalized[a] is not None
            and normalized[b] is not None
            and len(normalized[a]) == len(normalized[b])
        )
        return comparable and normalized[a] @ normalized[b] >= threshold

    components = zip(ids, find_connected_components(ids, is_similar))
    return [
        (vec_id, degree, min_id, vec_id is not None and vec_id == min_id)
        for vec_id, (min_id, degree) in components
    ]
