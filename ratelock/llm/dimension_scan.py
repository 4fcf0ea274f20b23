"""Top-k vector search that scans one block of dimensions at a time and prunes candidates early.

After a random rotation, the fraction of a squared distance that lies in the first d of D dimensions follows
Beta(d/2, (D - d)/2), regardless of the vectors. Each block therefore tests the hypothesis that a candidate is
close enough to enter a query's top k, and prunes it when its partial distance is too large (based on
Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search", 2023).

Distances are measured between unit vectors. A candidate x exceeds a score s for query q if and only if their
squared distance is below 2 - 2s / (|q| |x|).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Rotated vectors are float32; this tolerance prevents rounding errors from pruning a tie.
_ROUNDING_TOLERANCE = 1e-5
_MAX_GATHERED_VALUES = 2**20

# Gathering one pair costs about as much as ten entries of a dense matrix product.
_SPARSE_PAIR_THRESHOLD = 0.1


class Vectors(NamedTuple):
    """Vectors with their ids and norms, and their rotated unit vectors as `blocks[block, row, dimension]`."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: np.ndarray

    def take(self, indices) -> Vectors:
        """Return the vectors at the given indices."""
        return Vectors(
            self.ids[indices],
            self.originals[indices],
            self.norms[indices],
            self.blocks[:, indices],
        )


def compute_pruning_thresholds(
    dimensions: int, block_dimensions: int, significance: float
) -> np.ndarray:
    """Return each block's cumulative squared-distance fraction at `significance` standard deviations above the mean."""
    mean = np.minimum(
        np.arange(block_dimensions, dimensions + block_dimensions, block_dimensions)
        / dimensions,
        1,
    )
    return np.minimum(
        mean + significance * np.sqrt(mean * (1 - mean) / (dimensions / 2 + 1)), 1
    )


def _pairwise_sum(
    function, left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Sum an element-wise function over the dimensions of the selected vector pairs, in batches to bound memory."""
    batch_size = max(_MAX_GATHERED_VALUES // left.shape[1], 1)
    offsets = range(0, max(len(rows), 1), batch_size)
    return np.concatenate(
        [
            function(
                left[rows[i : i + batch_size]], right[columns[i : i + batch_size]]
            ).sum(axis=1)
            for i in offsets
        ]
    )


def _squared_norms(block: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", block, block)


def prune_candidate_pairs(
    queries: Vectors, candidates: Vectors, min_scores: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that survive pruning, given each query's minimum score.

    Each block uses a dense matrix product while many pairs are active. Once few remain, only those are gathered.
    """
    radius = 2 - 2 * (min_scores / queries.norms)[:, None] / candidates.norms
    distance = np.full(radius.shape, -_ROUNDING_TOLERANCE, np.float32)
    is_active = np.ones(radius.shape, bool)
    blocks = zip(queries.blocks, candidates.blocks, shares)
    for left, right, threshold in blocks:
        distance += (
            _squared_norms(left)[:, None] + _squared_norms(right) - 2 * (left @ right.T)
        )
        is_active &= distance <= threshold * radius
        if np.count_nonzero(is_active) <= _SPARSE_PAIR_THRESHOLD * is_active.size:
            break
    rows, columns = np.divmod(np.flatnonzero(is_active), is_active.shape[1])
    distance = distance[rows, columns]
    radius = radius[rows, columns]
    for left, right, threshold in blocks:
        distance += _pairwise_sum(
            lambda a, b: np.square(a - b), left, rows, right, columns
        )
        is_active = distance <= threshold * radius
        rows = rows[is_active]
        columns = columns[is_active]
        distance = distance[is_active]
        radius = radius[is_active]
    return rows, columns


class TopKAccumulator:
    """Tracks each query's running top k candidates by exact inner product, breaking ties by smaller id.

    `floors` holds each query's minimum score, based on results already found elsewhere.
    """

    def __init__(
        self,
        queries: Vectors,
        floors: np.ndarray,
        k: int,
        shares: np.ndarray,
        exclude_own_id: bool,
    ) -> None:
        self._queries = queries
        self._floors = floors
        self._shares = shares
        self._exclude_own_id = exclude_own_id
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)

    def scan(self, query_indices: np.ndarray, candidates: Vectors) -> None:
        """Update the top k of the queries at `query_indices` with a new batch of candidates."""
        queries = self._queries.take(query_indices)
        k = self.ids.shape[1]
        min_scores = np.maximum(
            self.scores[query_indices, -1], self._floors[query_indices]
        )
        rows, columns = prune_candidate_pairs(
            queries, candidates, min_scores, self._shares
        )
        scores = _pairwise_sum(
            np.multiply, queries.originals, rows, candidates.originals, columns
        )
        is_eligible = scores >= min_scores[rows]
        if self._exclude_own_id:
            is_eligible &= queries.ids[rows] != candidates.ids[columns]

        updated_queries = np.unique(query_indices[rows[is_eligible]])
        pair_queries = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[rows[is_eligible]]]
        )
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[is_eligible]]
        )
        ids = np.concatenate(
            [self.ids[updated_queries].ravel(), candidates.ids[columns[is_eligible]]]
        )
        order = np.lexsort((ids, -scores, pair_queries))
        top_indices = order[
            np.searchsorted(pair_queries[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )
