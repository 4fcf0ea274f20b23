"""Quantise embeddings to integer vectors so that sums and products are exact regardless of evaluation order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratelock.llm.batches import (
    Batches,
    flatten_list_array,
    map_partitions,
    to_list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
)

# Below this squared norm, any inner product or squared distance between two vectors fits in 62 bits.
_MAX_SQUARED_NORM = 2.0**59


def quantise_vectors(df: DataFrame, scale: int, n_dims: int | None = None) -> DataFrame:
    """Replace each component x of the `vector` column with floor(scale * x), computed in double precision.

    Drops rows whose vector is null, has a null or non-finite component, or does not match `n_dims` when given.
    Fails the job if a vector's norm is too large for exact 64-bit arithmetic, rather than silently dropping the row.
    """
    passthrough_schema = df.drop("vector").schema.toNullable()

    def quantise_batches(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            values, offsets = flatten_list_array(batch["vector"])
            values = values.to_numpy(zero_copy_only=False)
            row_indices = offsets_to_parent_indices(offsets)
            sizes = np.diff(offsets)
            is_valid = batch["vector"].is_valid().to_numpy(zero_copy_only=False)
            is_valid[row_indices[~np.isfinite(values)]] = False
            if n_dims is not None:
                is_valid &= sizes == n_dims
            components = np.floor(scale * values[is_valid[row_indices]])
            if (
                np.bincount(row_indices[is_valid[row_indices]], components**2).max(
                    initial=0
                )
                >= _MAX_SQUARED_NORM
            ):
                raise ValueError(
                    f"A vector is too long for exact arithmetic at scale {scale}; choose a smaller one"
                )
            vectors = to_list_array(
                components.astype(np.int32), sizes_to_offsets(sizes[is_valid])
            )
            yield {
                name: batch[name].filter(is_valid) for name in passthrough_schema.names
            } | {"vector": vectors}

    doubles_df = df.withColumn("vector", col("vector").cast("array<double>"))
    return map_partitions(
        doubles_df, quantise_batches, f"{passthrough_schema.toDDL()}, vector array<int>"
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padding shorter vectors."""
    values, offsets = flatten_list_array(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values.to_numpy()
    return matrix


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of `to_matrix`."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)
