"""Vectorized word splitting, with 64-bit fingerprints of words and sliding word windows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from vintagelake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_strings,
    concat_ranges,
    sum_segments,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordOffsets:
    """Byte offsets of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``origins[t]`` and contains
    words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive). A null text has no words.
    """

    # Pad each text with spaces to delimit its last word and allow eight-byte reads.
    GAP = 8

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, lower_ascii: bool = False
    ) -> None:
        data, self.origins = flatten_strings(texts, b" " * self.GAP)
        if lower_ascii:
            data = data | ((data - ord("A") < 26).view(np.uint8) << 5)
        self.data = data
        self._in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def numbered(self) -> np.ndarray:
        """Dictionary-encode the words. Ids are collision-free but only valid within this batch."""
        words = to_binary_array(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode().indices.to_numpy()

    def fingerprints(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches and machines."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = uint64_view[offsets] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(blocks + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO_64)

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_indices] - 1) // 8
        tail_offsets = np.repeat(
            self.starts[long_indices], tail_counts
        ) + 8 * concat_ranges(1, tail_counts)
        tail_hashes = hash_blocks(
            tail_offsets, np.repeat(self.ends[long_indices], tail_counts) - tail_offsets
        )
        hashes[long_indices] += sum_segments(
            tail_hashes, lengths_to_offsets(tail_counts)
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` unsigned 64-bit values."""
    return _rolling_reduce(
        values, width, lambda left, right: mix64(left * _GOLDEN_RATIO_64 + right)
    )


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _rolling_reduce(values, width, np.minimum)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each window by combining two shorter ones that cover it, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
