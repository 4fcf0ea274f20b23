"""Group vectors into blocks in Hilbert curve order, with a min/max bounding box (zone map) per block.

The curve preserves spatial locality, so the bounding boxes are as tight as the data allows. A box bounds the
distance from any point to every vector in its block, so most distant points are pruned without scanning the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelock.llm.batches import Batches, byte_slices, map_partitions, to_list_array
from ratelock.llm.integer_vectors import to_matrix, to_vectors, squared_norms
from ratelock.operators.skew import get_shuffle_partitions

# The curve targets 2^128 cells, or more if high dimensionality would leave fewer than two bits per axis.
_CURVE_BITS = 128
_MIN_AXIS_BITS, _MAX_AXIS_BITS = 2, 16

_BLOCK_SCHEMA = "ids array<long>, low array<int>, high array<int>, total array<long>, components binary"


def hilbert_keys(coords: np.ndarray, axis_bits: int) -> np.ndarray:
    """Return the Hilbert index of each row as big-endian bytes. Coordinates must be below 2^axis_bits.

    Vectorized implementation of the transform in Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(coords.T, np.uint16, order="C")
    for level in range(axis_bits - 1, 0, -1):
        low_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            is_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - is_set))
            axes[0] ^= (low_mask * is_set) | swap_mask
            axis ^= swap_mask
    bit_planes = np.concatenate(
        [((axes >> level) & 1).astype(np.uint8) for level in reversed(range(axis_bits))]
    )
    return np.packbits(np.bitwise_xor.accumulate(bit_planes).T, axis=1)


class Block(NamedTuple):
    """A block of vectors with their sum and minimum bounding box."""

    low: np.ndarray
    high: np.ndarray
    total: np.ndarray
    vectors: np.ndarray

    def may_be_nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the sorted indices of points that may be nearest to some location in the box, including ties.

        The pivot is the point with the smallest maximum distance to the box. A point is pruned if its minimum
        distance exceeds that bound, or if the pivot is closer even at the corner most favourable to the point.
        """
        min_sq_dists = squared_norms(points - np.clip(points, self.low, self.high))
        max_sq_dists = squared_norms(np.maximum(points - self.low, self.high - points))
        candidates = np.flatnonzero(min_sq_dists <= max_sq_dists.min())
        pivot = points[max_sq_dists.argmin()]
        corners = np.where(points[candidates] > pivot, self.high, self.low)
        return candidates[
            squared_norms(points[candidates] - corners)
            <= squared_norms(pivot - corners)
        ]


def iter_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    """Yield the blocks in a batch of `build_hilbert_blocks` output without copying their vectors."""
    block_stats = (to_matrix(batch[name]) for name in ("low", "high", "total"))
    for low, high, total, components in zip(*block_stats, batch["components"]):
        yield Block(
            low,
            high,
            total,
            np.frombuffer(components.as_buffer(), "<i4").reshape(-1, len(low)),
        )


def _bounding_box(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum of each vector dimension."""

    def compute_batch_bounds(batches: Batches) -> Iterator[dict]:
        for matrix in (to_matrix(batch["vector"]) for batch in batches):
            yield {
                "axis": np.arange(matrix.shape[1]),
                "low": matrix.min(axis=0),
                "high": matrix.max(axis=0),
            }

    batch_bounds_df = map_partitions(
        df.select("vector"), compute_batch_bounds, "axis int, low long, high long"
    )
    axis_bounds = sorted(
        batch_bounds_df.groupBy("axis").agg(F.min("low"), F.max("high")).collect()
    )
    return np.array([low for _, low, _ in axis_bounds]), np.array(
        [high for _, _, high in axis_bounds]
    )


def build_hilbert_blocks(df: DataFrame, block_size: int) -> DataFrame:
    """Sort rows by Hilbert index and pack them into blocks of at most `block_size` rows.

    The input needs an `id` and a fixed-length integer `vector`. Rows are range-partitioned by Hilbert index, with
    the id and row number as tie-breakers so that a skewed cell can span several partitions.
    """
    low, high = _bounding_box(df)
    axis_bits = min(
        max(_CURVE_BITS // max(len(low), 1), _MIN_AXIS_BITS), _MAX_AXIS_BITS
    )

    def add_hilbert_keys(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            keys = hilbert_keys(
                ((to_matrix(batch["vector"]) - low) << axis_bits) // (high - low + 1),
                axis_bits,
            )
            binary_keys = byte_slices(
                keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
            )
            yield {
                "place": binary_keys,
                "id": batch["id"],
                "row_no": np.arange(len(keys)),
                "vector": batch["vector"],
            }

    def pack_blocks(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            matrix = to_matrix(batch["vector"])
            starts = np.arange(0, batch.num_rows, block_size)
            offsets = np.append(starts, batch.num_rows)
            yield {
                "ids": to_list_array(batch["id"], offsets),
                "low": to_vectors(np.minimum.reduceat(matrix, starts)),
                "high": to_vectors(np.maximum.reduceat(matrix, starts)),
                "total": to_vectors(np.add.reduceat(matrix, starts)),
                "components": byte_slices(
                    matrix.astype("<i4").ravel(), offsets * 4 * matrix.shape[1]
                ),
            }

    sort_cols = ("place", "id", "row_no")
    keyed_df = map_partitions(
        df, add_hilbert_keys, "place binary, id long, row_no int, vector array<int>"
    )
    sorted_df = keyed_df.repartitionByRange(
        get_shuffle_partitions(df), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return map_partitions(sorted_df.select("id", "vector"), pack_blocks, _BLOCK_SCHEMA)
