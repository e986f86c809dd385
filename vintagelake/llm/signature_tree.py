"""Signature trees over shingle sets, and their join by dual traversal.

A set is given by its size and its *bundles*: groups of shingles that occur in exactly the same
sets, each with its number of shingles as its weight. The overlap of two sets is the weight of their
common bundles.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple, TypeVar

import numpy as np

from vintagelake.llm.arrays import concat_ranges

Numbers = TypeVar("Numbers")

LEAF_SETS = 16
SIGNATURE_BITS = 4096

_PAIRS_PER_BATCH = 2048
_CHILD_PAIR_OFFSETS = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0)


class SignatureSets:
    """Sets with a bitmap each. Set ``s`` has ``bundles[bounds[s]:bounds[s + 1]]``, rarest first.

    A bit weighs as much as all bundles that fall on it, so the common bits of two bitmaps weigh at
    least as much as the overlap of their sets.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        bounds: np.ndarray,
        bundles: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        self.sizes = sizes
        self.rarest = bundles[bounds[:-1]]
        self._starts = bounds[:-1]
        self._lengths = np.diff(bounds)
        _, firsts, self._numbers = np.unique(
            bundles, return_index=True, return_inverse=True
        )
        self.weights = weights[firsts].astype(np.float64)

        width = min(SIGNATURE_BITS, 8 * (len(firsts) // 8 + 1))
        bits = np.zeros((len(sizes), width), bool)
        bits[np.repeat(np.arange(len(sizes)), self._lengths), self._numbers % width] = (
            True
        )
        self.bitmaps = np.packbits(bits, axis=1)
        bit_weights = np.bincount(np.arange(len(firsts)) % width, self.weights, width)
        self._byte_weights = bit_weights.reshape(-1, 8) @ _BYTE_TO_BITS

    def weigh(self, bitmaps: np.ndarray) -> np.ndarray:
        """The weight of the bits in each bitmap."""
        return self._byte_weights[np.arange(bitmaps.shape[1]), bitmaps].sum(axis=1)

    def incidence(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the bundles that some of these sets have, and which set has which."""
        lengths = self._lengths[members]
        held = self._numbers[concat_ranges(self._starts[members], lengths)]
        numbers, columns = np.unique(held, return_inverse=True)
        matrix = np.zeros((len(members), len(numbers)), bool)
        matrix[np.repeat(np.arange(len(members)), lengths), columns] = True
        return numbers, matrix


class TreeLevel(NamedTuple):
    """For each node of one depth, the OR of the bitmaps below it and the range of their sizes."""

    bitmaps: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def parents(self, fan_out: int) -> TreeLevel:
        firsts = np.arange(0, len(self.least), fan_out)
        merges = np.bitwise_or, np.minimum, np.maximum
        return TreeLevel(
            *(merge.reduceat(values, firsts) for merge, values in zip(merges, self))
        )


class SignatureTree:
    """A binary tree over some of the ``sets``. Like sets are neighbours, so bitmaps stay sparse."""

    def __init__(self, sets: SignatureSets, members: np.ndarray) -> None:
        self.sets = sets
        members = members[np.lexsort((sets.sizes[members], sets.rarest[members]))]
        self.leaves = np.split(members, range(LEAF_SETS, len(members), LEAF_SETS))
        sizes = sets.sizes[members]
        self.levels = [
            TreeLevel(sets.bitmaps[members], sizes, sizes).parents(LEAF_SETS)
        ]
        while len(self.levels[-1].least) > 1:
            self.levels.append(self.levels[-1].parents(2))
        self._incidences: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def level(self, height: int) -> TreeLevel:
        """The nodes this far above the leaves; the root alone from its own height on."""
        return self.levels[min(height, len(self.levels) - 1)]

    def incidence(self, leaf: int) -> tuple[np.ndarray, np.ndarray]:
        """The exact contents of a leaf, worked out when a traversal first reaches it."""
        if leaf not in self._incidences:
            self._incidences[leaf] = self.sets.incidence(self.leaves[leaf])
        return self._incidences[leaf]


def find_similar_pairs(
    sets: SignatureSets, left: np.ndarray, right: np.ndarray, percent: int
) -> np.ndarray:
    """The pairs of a ``left`` and a ``right`` set with a Jaccard similarity of ``percent`` or more.

    They come as two rows of set numbers. If ``left is right``, each pair of two sets comes once.
    """
    found = [np.zeros((2, 0), np.int64)]
    if len(left) and len(right):
        ours = SignatureTree(sets, left)
        theirs = ours if left is right else SignatureTree(sets, right)
        found += (
            _compare_leaves(ours, a, theirs, b, percent)
            for a, b in find_candidate_leaf_pairs(ours, theirs, percent)
        )
    return np.concatenate(found, axis=1)


def find_candidate_leaf_pairs(
    ours: SignatureTree, theirs: SignatureTree, percent: int
) -> Iterator[tuple[int, int]]:
    """Descend both trees together, and drop each pair of nodes whose sets cannot overlap enough."""
    root = np.zeros(1, np.int64)
    pending = [(max(len(ours.levels), len(theirs.levels)) - 1, root, root)]
    while pending:
        height, a, b = pending.pop()
        own = ours.level(height)
        other = theirs.level(height)
        exists = (
            (a < len(own.least))
            & (b < len(other.least))
            & ((a <= b) | (ours is not theirs))
        )
        a, b = a[exists], b[exists]
        common_bits = ours.sets.weigh(own.bitmaps[a] & other.bitmaps[b])
        most_overlap = np.minimum(common_bits, np.minimum(own.most[a], other.most[b]))
        possible = meets_jaccard_threshold(
            most_overlap, own.least[a] + other.least[b], percent
        )
        a, b = a[possible], b[possible]
        if height == 0:
            yield from zip(a.tolist(), b.tolist(), strict=True)
            continue
        a, b = (
            (2 * nodes[:, None] + child).ravel()
            for nodes, child in zip((a, b), _CHILD_PAIR_OFFSETS)
        )
        for at in range(0, len(a), _PAIRS_PER_BATCH):
            pending.append(
                (
                    height - 1,
                    a[at : at + _PAIRS_PER_BATCH],
                    b[at : at + _PAIRS_PER_BATCH],
                )
            )


def _compare_leaves(
    ours: SignatureTree, a: int, theirs: SignatureTree, b: int, percent: int
) -> np.ndarray:
    sets = ours.sets
    own = ours.leaves[a]
    other = theirs.leaves[b]
    (own_numbers, own_has), (other_numbers, other_has) = ours.incidence(
        a
    ), theirs.incidence(b)
    common, own_at, other_at = np.intersect1d(own_numbers, other_numbers, True, True)
    overlap = (own_has[:, own_at] * sets.weights[common]) @ other_has[:, other_at].T
    linked = meets_jaccard_threshold(
        overlap, sets.sizes[own][:, None] + sets.sizes[other], percent
    )
    rows, columns = np.nonzero(
        np.triu(linked, 1) if ours is theirs and a == b else linked
    )
    return np.stack([own[rows], other[columns]])


def meets_jaccard_threshold(
    overlap: Numbers, both_sizes: Numbers, percent: int
) -> Numbers:
    """Whether an overlap is ``percent`` of the union or more, for arrays or for columns."""
    return 100 * overlap >= percent * (both_sizes - overlap)
