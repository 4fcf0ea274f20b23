import hashlib
import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from ratelock.llm.clustering import cluster_vectors, load_centroids
from ratelock.llm.integer_vectors import quantise_vectors
from ratelock.llm.queries import centroid_clustering, table
from ratelock.llm.zone_maps import (
    Block,
    iter_blocks,
    build_hilbert_blocks,
    hilbert_keys,
)
from tests.llm.made_up import quantize_vector, make_embeddings_df, sorted_rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(
    rows: list[tuple], n_clusters: int, n_dims: int, seed: int = 0
) -> tuple[list, list]:
    """Run five k-means iterations and return the centroids and each vector's (id, cluster, distance)."""
    valid_rows = [
        (key, vector)
        for key, raw, *_ in rows
        if (vector := quantize_vector(raw)) and len(vector) == n_dims
    ]
    shuffled = sorted(
        (sha256(str(seed) if key is None else f"{seed}:{key}"), vector)
        for key, vector in valid_rows
    )
    centroids = [vector for _, vector in shuffled[:n_clusters]]

    def assign_cluster(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), n)
            for n, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(5):
        assignments = [assign_cluster(vector)[0] for _, vector in valid_rows]
        for cluster_id in set(assignments):
            members = [
                vector
                for (_, vector), cluster in zip(valid_rows, assignments)
                if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids, [(key, *assign_cluster(vector)) for key, vector in valid_rows]


def make_blobs(n_rows: int, n_dims: int, n_blobs: int = 12) -> list[tuple]:
    rng = np.random.default_rng(n_dims)
    points = rng.normal(size=(n_blobs, n_dims))[rng.integers(n_blobs, size=n_rows)]
    return [
        (n, vector, 0)
        for n, vector in enumerate(
            (points + rng.normal(0, 0.05, points.shape)).tolist()
        )
    ]


@pytest.mark.parametrize(("n_dims", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_dims, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=n_dims)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@settings(deadline=None, database=None, max_examples=300)
@given(
    *[
        st.lists(
            st.tuples(st.integers(-6, 6), st.integers(-6, 6)), min_size=1, max_size=6
        )
    ]
    * 2
)
def test_zone_map_never_prunes_nearest_point(vectors, points):
    vectors = np.array(vectors)
    points = np.array(points)
    candidates = Block(
        vectors.min(axis=0), vectors.max(axis=0), vectors.sum(axis=0), vectors
    ).may_be_nearest(points)
    distances = ((vectors[:, None] - points) ** 2).sum(axis=2)
    assert set(np.nonzero(distances == distances.min(axis=1, keepdims=True))[1]) <= set(
        candidates
    )


@pytest.mark.parametrize(("n_dims", "block_rows"), [(2, 8), (64, 1), (64, 256)])
def test_clusters_match_reference_k_means(spark, n_dims, block_rows):
    rows = make_blobs(300, n_dims)
    actual = cluster_vectors(
        make_embeddings_df(spark, rows),
        n_clusters=9,
        n_dims=n_dims,
        block_rows=block_rows,
    )
    centroids, members = reference_k_means(rows, 9, n_dims)
    assert actual.centroids.tolist() == centroids
    assert sorted_rows(actual.members) == sorted_rows(members)


def test_saved_centroids_resume_training_and_assign_new_vectors(spark, tmp_path):
    rows = make_blobs(300, 2)
    params = {"n_clusters": 9, "n_dims": 2}
    cluster_vectors(make_embeddings_df(spark, rows), iterations=1, **params).save(
        str(tmp_path)
    )
    saved_centroids = load_centroids(spark, str(tmp_path))
    resumed = cluster_vectors(
        make_embeddings_df(spark, rows), iterations=4, start=saved_centroids, **params
    )
    centroids, members = reference_k_means(rows, 9, 2)
    assert saved_centroids.tolist() != resumed.centroids.tolist() == centroids

    assigned = cluster_vectors(
        make_embeddings_df(spark, rows[:3]),
        iterations=0,
        start=resumed.centroids,
        **params,
    )
    assert (assigned.centroids.tolist(), sorted_rows(assigned.members)) == (
        centroids,
        sorted_rows(members[:3]),
    )
    for invalid_centroids in (saved_centroids[:5], saved_centroids / 256):
        with pytest.raises(ValueError, match="9 centroids of 2"):
            cluster_vectors(
                make_embeddings_df(spark, rows), start=invalid_centroids, **params
            )


def test_zone_maps_prune_most_centroids_for_clustered_vectors(spark):
    rows = make_blobs(6_000, 64)
    vectors = quantise_vectors(
        make_embeddings_df(spark, rows).selectExpr(
            "vec_id AS id", "embedding AS vector"
        ),
        256,
    )
    centroids = np.array([quantize_vector(vector) for _, vector, _ in rows[:40]])
    blocks = [
        block
        for batch in build_hilbert_blocks(vectors, 32).toArrow().to_batches()
        for block in iter_blocks(batch)
    ]
    assert sum(len(block.vectors) for block in blocks) == len(rows)
    assert np.mean([len(block.may_be_nearest(centroids)) for block in blocks]) < 10


def test_duplicate_vectors_do_not_skew_partitions(spark):
    vectors = spark.range(3_000).select(
        lit(None).cast("long").alias("id"), lit([1, 2]).alias("vector")
    )
    partition_sizes = (
        build_hilbert_blocks(vectors, 64)
        .groupBy(spark_partition_id())
        .agg(F.sum(F.size("ids")))
    )
    assert max(size for _, size in partition_sizes.collect()) < 1_500


def test_handles_edge_case_rows_ties_and_empty_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (n, vector, None)
        for n, vector in enumerate(
            invalid_vectors + [[0.0, 0.0]] * 4 + [[-0.001, 1e5], [-3e5, 1.0]]
        )
    ]
    rows += [
        (None, [1.0, 0.0], 0),
        (None, [-1.0, 0.0], 0),
        (20, [0.5, 0.0], 0),
        (20, [0.5, 0.0], 0),
    ]
    for n_clusters in (3, 50):
        actual = cluster_vectors(
            make_embeddings_df(spark, rows),
            n_clusters=n_clusters,
            n_dims=2,
            block_rows=2,
        )
        centroids, members = reference_k_means(rows, n_clusters, 2)
        assert actual.centroids.tolist() == centroids
        assert sorted_rows(actual.members) == sorted_rows(members)
    assert sorted(row.n_vectors for row in actual.clusters().collect()) == [0] * 4 + [
        1
    ] * 4 + [2, 4]


def test_empty_input_returns_no_clusters(spark):
    actual = cluster_vectors(make_embeddings_df(spark, []), n_clusters=3, n_dims=2)
    assert actual.members.isEmpty() and actual.clusters().isEmpty()


def test_rejects_vector_overflow_and_oversized_centroid_matrix(spark):
    with pytest.raises(Exception, match="too long for exact arithmetic"):
        cluster_vectors(
            make_embeddings_df(spark, [(1, [1e30], 0)]), n_clusters=1, n_dims=1
        )
    with pytest.raises(ValueError, match="clusters times dimensions"):
        cluster_vectors(make_embeddings_df(spark, []), n_clusters=10**6, n_dims=64)


def test_clustering_query_matches_reference_k_means_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    centroids, members = reference_k_means(
        table(spark, data_dir, "embeddings").collect(), 40, 64, seed=2
    )
    inertia = [
        sum(distance for _, assignment, distance in members if assignment == cluster)
        for cluster in range(40)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*member, inertia[member[1]], sum(inertia), digests[member[1]])
        for member in members
    ]
    assert sorted_rows(centroid_clustering(spark, data_dir)) == sorted_rows(expected)
