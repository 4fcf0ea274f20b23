"""Exact k-means over integer vectors, using zone maps to prune each block's candidate centroids.

The vectors are sorted once into Hilbert blocks and materialized. Iterations never shuffle vectors: the centroids are
sent to the blocks, and each block is compared only with the centroids that its bounding box cannot rule out. A block
with a single candidate adds its precomputed sum without being scanned. Each task returns one partial sum per centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    lit,
    pmod,
    posexplode,
    sha2,
)

from ratelock.llm.batches import Batches, map_partitions
from ratelock.llm.integer_vectors import (
    to_matrix,
    to_vectors,
    quantise_vectors,
    squared_norms,
)
from ratelock.llm.zone_maps import iter_blocks, build_hilbert_blocks
from ratelock.sources.files import materialize
from ratelock.sources.literals import create_literal_table

# Every task holds all centroids in memory, so their total number of components is capped.
MAX_CENTROID_COMPONENTS = 2**22

# Below this limit float64 represents integers exactly, and its matrix multiplication is much faster than int64's.
_FLOAT64_EXACT_LIMIT = 2**52


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index and exact squared distance. Ties go to the lowest index."""
    vectors = vectors.astype(np.int64)
    vector_sq_norms = squared_norms(vectors)
    centroid_sq_norms = squared_norms(centroids)
    dtype = (
        np.float64
        if max(vector_sq_norms.max(), centroid_sq_norms.max()) < _FLOAT64_EXACT_LIMIT
        else np.int64
    )
    distances = centroid_sq_norms - 2 * (
        vectors.astype(dtype) @ centroids.astype(dtype).T
    ).astype(np.int64)
    return distances.argmin(axis=1), distances.min(axis=1) + vector_sq_norms


def _init_centroids(
    vectors_df: DataFrame, n_clusters: int, seed: int, n_dims: int
) -> np.ndarray:
    sample_hash = sha2(concat_ws(":", lit(seed), "id"), 256)
    sampled_rows = vectors_df.orderBy(sample_hash, "vector").limit(n_clusters).collect()
    return np.array([row.vector for row in sampled_rows], np.int64).reshape(-1, n_dims)


def _update_centroids(blocks_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, setting each non-empty cluster's centroid to the floored mean of its vectors."""

    def compute_partial_sums(batches: Batches) -> Iterator[dict]:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for block in (block for batch in batches for block in iter_blocks(batch)):
            candidates = block.may_be_nearest(centroids)
            if len(candidates) == 1:
                sums[candidates] += block.total
                sizes[candidates] += len(block.vectors)
                continue
            assignments = candidates[
                find_nearest_centroids(block.vectors, centroids[candidates])[0]
            ]
            order = assignments.argsort()
            clusters, starts, counts = np.unique(
                assignments[order], return_index=True, return_counts=True
            )
            sums[clusters] += np.add.reduceat(
                block.vectors[order], starts, dtype=np.int64
            )
            sizes[clusters] += counts
        non_empty = np.flatnonzero(sizes)
        yield {
            "cluster": non_empty,
            "size": sizes[non_empty],
            "sums": to_vectors(sums[non_empty]),
        }

    total = F.sum(col("sum").cast("decimal(28,0)"))
    size = F.sum("size")
    means = (
        map_partitions(
            blocks_df.drop("ids"),
            compute_partial_sums,
            "cluster int, size long, sums array<long>",
        )
        .select("cluster", "size", posexplode("sums").alias("axis", "sum"))
        .groupBy("cluster", "axis")
        .agg(call_function("div", total - pmod(total, size), size).alias("mean"))
        .toArrow()
    )
    new_centroids = centroids.copy()
    new_centroids[means["cluster"].to_numpy(), means["axis"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return new_centroids


def _assign_clusters(blocks_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign_partition(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            block_results = []
            for block in iter_blocks(batch):
                candidates = block.may_be_nearest(centroids)
                nearest, distances = find_nearest_centroids(
                    block.vectors, centroids[candidates]
                )
                block_results.append((candidates[nearest], distances))
            clusters, distances = map(np.concatenate, zip(*block_results))
            yield {
                "vec_id": batch["ids"].flatten(),
                "cluster": clusters,
                "distance": distances,
            }

    return map_partitions(
        blocks_df, assign_partition, "vec_id long, cluster int, distance long"
    )


@dataclass(frozen=True)
class Clustering:
    """K-means result: `centroids` (one per row) and materialized `members` (`vec_id`, `cluster`, squared `distance`)."""

    centroids: np.ndarray
    members: DataFrame

    def clusters(self) -> DataFrame:
        """Return `cluster`, `centroid`, `n_vectors` and `cluster_inertia` for each cluster, including empty ones."""
        rows = list(enumerate(self.centroids.tolist()))
        centroids_df = create_literal_table(
            self.members.sparkSession, rows, "cluster int, centroid array<long>"
        )
        aggregates = (
            count("*").alias("n_vectors"),
            F.sum("distance").alias("cluster_inertia"),
        )
        return centroids_df.join(
            self.members.groupBy("cluster").agg(*aggregates), "cluster", "left"
        ).fillna(0)

    def save(self, folder: str) -> None:
        """Write the `members` and `clusters` Parquet tables under `folder`. Fails if either already exists."""
        self.members.write.parquet(f"{folder}/members")
        self.clusters().write.parquet(f"{folder}/clusters")


def load_centroids(spark: SparkSession, folder: str) -> np.ndarray:
    """Load the centroids of a saved clustering, one per row, ordered by cluster id."""
    clusters_df = spark.read.parquet(f"{folder}/clusters")
    if (
        clusters_df.agg(F.sum(F.size("centroid"))).first()[0] or 0
    ) > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"The centroids in {folder} have over {MAX_CENTROID_COMPONENTS} components"
        )
    return to_matrix(
        clusters_df.orderBy("cluster")
        .select("centroid")
        .toArrow()["centroid"]
        .combine_chunks()
    )


def cluster_vectors(
    vectors: DataFrame,
    *,
    n_clusters: int,
    n_dims: int,
    iterations: int = 5,
    scale: int = 256,
    seed: int = 0,
    start: np.ndarray | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 256,
) -> Clustering:
    """Cluster the vectors with k-means, quantising each component x to the integer floor(scale * x).

    Centroids 0, 1, ... are initialised to the vectors with the smallest SHA-256 of `<seed>:<id>`. Each iteration
    assigns every vector to its nearest centroid and updates each centroid to the floored mean of its vectors; empty
    clusters keep their centroid. A final pass reassigns the vectors. All arithmetic is exact, so neither `block_rows`
    nor the partitioning affects the result.

    Pass `start` to warm-start from the centroids of an earlier clustering at the same scale. The run resumes exactly
    where the earlier one ended; with zero iterations it only assigns new vectors to the existing clusters.

    Distance ties go to the lowest cluster id. A vector is dropped if it is null, has a null or non-finite component,
    or does not have `n_dims` components. Duplicate rows are each counted and returned, as are rows with a null id,
    which use the hash of `<seed>` alone; hash ties are broken by vector. With fewer vectors than `n_clusters` there
    is one centroid per vector, and empty input gives no centroids. Other columns are never read.
    """
    if (
        min(n_clusters, n_dims, block_rows) < 1
        or n_clusters * n_dims > MAX_CENTROID_COMPONENTS
    ):
        raise ValueError(
            f"Sizes must be positive, and clusters times dimensions at most {MAX_CENTROID_COMPONENTS}"
        )
    if start is not None and (
        start.shape != (n_clusters, n_dims) or start.dtype != np.int64
    ):
        raise ValueError(
            f"The start must be {n_clusters} centroids of {n_dims} 64-bit integers each"
        )
    input_df = vectors.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    quantised_df = materialize(quantise_vectors(input_df, scale, n_dims))
    blocks_df = materialize(build_hilbert_blocks(quantised_df, block_rows))
    centroids = (
        _init_centroids(quantised_df, n_clusters, seed, n_dims)
        if start is None
        else start
    )
    for _ in range(iterations):
        centroids, previous_centroids = (
            _update_centroids(blocks_df, centroids),
            centroids,
        )
        if np.array_equal(centroids, previous_centroids):
            break
    return Clustering(centroids, materialize(_assign_clusters(blocks_df, centroids)))
