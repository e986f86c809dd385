"""Binary quantization of unit vectors using random rotations and stored correction factors.

Based on Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound"
(SIGMOD 2024). A code stores the sign bits of the rotated vector. Inverting the rotation and
dividing by the code's ``alignment`` with the vector gives the original vector plus an orthogonal
``error`` of known norm and uniformly random direction. Each vector is encoded under two independent
rotations, so the dot product of one vector's first reconstruction and another's second is an
unbiased estimate of their cosine similarity.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_MIN_BITS = 128
# Accounts for rounding estimates and correction factors to single precision.
_ROUNDING_TOLERANCE = 1e-4


class VectorEstimates(NamedTuple):
    """Unbiased estimates of unit vectors and the norms of their reconstruction errors."""

    vectors: np.ndarray
    errors: np.ndarray


class LshBanding(NamedTuple):
    """LSH parameters. Vectors are compared only if all ``bits`` match in one of the ``bands``."""

    bands: int
    bits: int

    @classmethod
    def fitting(
        cls, num_vectors: int, bucket_size: int, threshold: float, miss_rate: float
    ) -> LshBanding:
        """Choose bits for the target bucket size and bands to cap the false negative rate."""
        bits = min(max(1, math.ceil(math.log2(max(num_vectors, 1) / bucket_size))), 62)
        p_mismatch = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            math.ceil(math.log(miss_rate) / math.log(p_mismatch)) if p_mismatch else 1,
            bits,
        )

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id for each band."""
        signs = np.unpackbits(codes, axis=1, count=self.bands * self.bits)
        return signs.reshape(len(codes), self.bands, self.bits) @ (
            1 << np.arange(self.bits)
        )


class Quantizer:
    """Binary quantizer with two rotations per dimensionality, fully determined by the seed."""

    def __init__(self, banding: LshBanding, seed: int) -> None:
        self._least_bits = max(_MIN_BITS, math.ceil(banding.bands * banding.bits / 2))
        self._seed = seed
        self._by_length: dict[int, np.ndarray] = {}

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's two codes, packed into a row of bytes, and their alignments."""
        rotated = np.stack(
            [vectors @ rotation.T for rotation in self._rotations(vectors.shape[1])], 1
        )
        codes = np.packbits(rotated.reshape(len(vectors), -1) > 0, axis=1)
        return codes, np.abs(rotated).sum(axis=2).astype(np.float32)

    def decode(
        self, codes: np.ndarray, alignments: np.ndarray, dim: int, code_index: int
    ) -> VectorEstimates:
        """Estimate each vector from its first or second code, as selected by ``code_index``."""
        signs = np.unpackbits(np.hsplit(codes, 2)[code_index], axis=1) * 2.0 - 1
        vectors = (
            signs @ self._rotations(dim)[code_index] / alignments[:, code_index, None]
        )
        errors = np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors) - 1, 0))
        return VectorEstimates(vectors.astype(np.float32), errors.astype(np.float32))

    def _rotations(self, dim: int) -> np.ndarray:
        """Return cached rotations for zero-padded vectors. The extra bits reduce the error."""
        if dim not in self._by_length:
            bits = 64 * math.ceil(max(dim, self._least_bits) / 64)
            rng = np.random.default_rng([self._seed, dim])
            gaussian = rng.standard_normal((2, bits, dim))
            q, r = np.linalg.qr(gaussian)
            self._by_length[dim] = q * np.sign(np.einsum("rii->ri", r))[:, None]
        return self._by_length[dim]


def candidate_pair_mask(
    left: VectorEstimates, right: VectorEstimates, threshold: float, miss_rate: float
) -> np.ndarray:
    """Return a boolean matrix of the pairs whose upper confidence bound reaches ``threshold``.

    For a pair whose true similarity reaches the threshold, the three error terms are sub-Gaussian
    with the variance below, so the false negative probability is at most about ``miss_rate``.
    """
    left_sq_error = left.errors[:, None] ** 2
    right_sq_error = right.errors**2
    sin_squared = 1 - threshold**2
    scale = 2 * math.log(1 / miss_rate) / max(left.vectors.shape[1] - 1, 1)
    upper_bound = scale * (left_sq_error + sin_squared) * right_sq_error
    upper_bound += scale * sin_squared * left_sq_error
    np.sqrt(upper_bound, out=upper_bound)
    upper_bound += left.vectors @ right.vectors.T
    return upper_bound >= threshold - _ROUNDING_TOLERANCE
