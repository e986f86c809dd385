"""Relative Lempel-Ziv parsing of passages against an indexed reference block.

Based on Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv Compression of Genomes for Large-Scale
Storage and Retrieval" (SPIRE 2010), adapted to operate on words and keep only long factors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vintagelake.llm.arrays import concat_ranges, find_run_starts
from vintagelake.llm.words import WordOffsets, rolling_hash

_WORD_BATCH_OFFSETS = np.arange(32)


class Factors(NamedTuple):
    """Each factor's passage index, word offset within it, length and source passage index."""

    passage: np.ndarray
    start: np.ndarray
    length: np.ndarray
    source: np.ndarray


class ReferenceBlock:
    """Passages in document order, indexed by their n-grams of ``width`` words.

    Each passage is matched only against passages in the block from earlier documents.
    """

    def __init__(self, passages: pa.Array, doc_ids: np.ndarray, width: int) -> None:
        words = WordOffsets(passages)
        self._width = width
        self._bounds = words.bounds
        self._words = words.numbered()
        self._passage = np.repeat(np.arange(len(doc_ids), dtype=np.int32), words.counts)

        starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - width + 1, 0)
        )
        hashes = rolling_hash(self._words.astype(np.uint64) + 1, width)[starts]
        order = np.argsort(hashes)
        group_starts = find_run_starts(hashes[order])
        first_seen = np.empty_like(starts)
        group_sizes = np.diff(group_starts, append=len(starts))
        first_seen[order] = np.repeat(
            np.minimum.reduceat(starts[order], group_starts), group_sizes
        )
        in_reference = (
            doc_ids[self._passage[first_seen]] < doc_ids[self._passage[starts]]
        )
        # Index candidate factor starts and their source positions. The last seed is a sentinel.
        self._seeds = np.append(starts[in_reference], len(self._words))
        self._sources = first_seen[in_reference]

    def factors(self) -> Factors:
        """Parse all passages greedily from left to right into factors of at least ``width`` words.

        Words that start no such factor are literals and are skipped. A greedy factor may end inside
        an n-gram that matches elsewhere in the reference, so parsing resumes at the first n-gram
        that extends past the factor's end. Factors can therefore overlap.
        """
        matches = [np.zeros((3, 0), np.int64)]
        cursor, end = self._bounds[:-1], self._bounds[1:]
        while len(cursor):
            seed = np.searchsorted(self._seeds, cursor)
            active = self._seeds[seed] < end
            start = self._seeds[seed[active]]
            source = self._sources[seed[active]]
            end = end[active]
            max_length = np.minimum(
                end - start, self._bounds[self._passage[source] + 1] - source
            )
            length = self._match_lengths(start, source, max_length)
            matches.append(np.stack([start, length, source])[:, length >= self._width])
            cursor = start + np.maximum(length - self._width, 0) + 1
        start, length, source = np.concatenate(matches, axis=1)
        passage = self._passage[start]
        return Factors(
            passage, start - self._bounds[passage], length, self._passage[source]
        )

    def _match_lengths(
        self, start: np.ndarray, source: np.ndarray, max_length: np.ndarray
    ) -> np.ndarray:
        """Count consecutive matching words from each pair of positions, up to ``max_length``."""
        length = np.zeros(len(start), np.int64)
        active = np.arange(len(start))
        while len(active):
            offsets = length[active, None] + _WORD_BATCH_OFFSETS
            target_words = self._words.take(start[active, None] + offsets, mode="clip")
            source_words = self._words.take(source[active, None] + offsets, mode="clip")
            is_match = (target_words == source_words) & (
                offsets < max_length[active, None]
            )
            all_match = is_match.all(axis=1)
            length[active] += np.where(
                all_match, len(_WORD_BATCH_OFFSETS), is_match.argmin(axis=1)
            )
            active = active[all_match]
        return length
