"""Exact inner products of integer vectors, several candidates per multiplication (Kronecker substitution).

The same component of several candidates, each biased to be non-negative, is packed into equal-width bit fields of one
64-bit word. Multiplying the word by an anchor's component multiplies all its fields, and summing over the components
leaves one inner product in each field. Carries and borrows between fields cancel modulo 2^64, so a field need only be
wide enough for a final score, which is bounded by the product of the two vectors' norms.
"""

from __future__ import annotations

import math

import numpy as np

from ratelock.llm.integer_vectors import squared_norms

_WORD_BITS = 64


class PackedCandidates:
    """Candidates bit-packed for scoring against any of the `anchors`. Unit vectors at scale 256 fit three per word."""

    def __init__(self, candidates: np.ndarray, anchors: np.ndarray) -> None:
        max_squared_norms = [
            int(squared_norms(matrix).max(initial=0))
            for matrix in (candidates, anchors)
        ]
        self._max_score = math.isqrt(math.prod(max_squared_norms))
        self._bias = -int(candidates.min(initial=0))
        self._n_candidates, n_dims = candidates.shape
        self.field_bits = max(
            2 * self._max_score, int(candidates.max(initial=0)) + self._bias, 1
        ).bit_length()
        self._shifts = np.arange(
            _WORD_BITS // self.field_bits, dtype=np.uint64
        ) * np.uint64(self.field_bits)

        # Pad unused fields with the biased zero vector, whose score cannot overflow into adjacent fields.
        n_words = -(-self._n_candidates // len(self._shifts))
        biased = np.full((len(self._shifts) * n_words, n_dims), self._bias, np.uint64)
        biased[: self._n_candidates] = candidates + self._bias
        fields = biased.reshape(len(self._shifts), n_words, n_dims)
        self.words = np.bitwise_or.reduce(fields << self._shifts[:, None, None])

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return the inner product matrix, with one row per anchor and one column per candidate."""
        sums = (self.words @ anchors.astype(np.uint64).T).T
        # Remove the bias from every field and offset its score into the range [0, 2 * max_score].
        offset = (self._max_score - self._bias * anchors.sum(axis=1)).astype(np.uint64)
        packed_scores = (
            np.ascontiguousarray(sums)
            + (offset * (np.uint64(1) << self._shifts).sum())[:, None]
        )
        fields = (packed_scores[:, None, :] >> self._shifts[:, None]) & np.uint64(
            2**self.field_bits - 1
        )
        return (
            fields.view(np.int64).reshape(len(anchors), -1)[:, : self._n_candidates]
            - self._max_score
        )
