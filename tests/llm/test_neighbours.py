import math

import numpy as np
import pytest

from ratelock.llm import neighbours
from ratelock.llm.dimension_scan import (
    Vectors,
    compute_pruning_thresholds,
    prune_candidate_pairs,
)
from ratelock.llm.neighbours import VectorIndex
from ratelock.llm.queries import nearest_neighbours, table
from ratelock.sources.literals import create_literal_table
from tests.llm.made_up import with_clashing_columns


def make_embeddings_df(spark, rows: list[tuple]):
    return with_clashing_columns(
        create_literal_table(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_recall(
    results: list, matrix: np.ndarray, query_ids: range, k: int
) -> float:
    scores = matrix[query_ids] @ matrix.T
    scores[range(len(query_ids)), query_ids] = -np.inf
    ground_truth = {
        (query_id, vec_id)
        for query_id, row in zip(query_ids, scores)
        for vec_id in np.argsort(-row, kind="stable")[:k]
    }
    ranked = sorted(results, key=lambda row: (row.query_id, -row.score, row.vec_id))
    assert [row.rank for row in ranked] == list(range(1, k + 1)) * len(query_ids)
    assert [row.score for row in results] == pytest.approx(
        [matrix[r.query_id] @ matrix[r.vec_id] for r in results], rel=1e-12
    )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_recall_on_sample_vectors(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    matrix = np.array(
        [
            row.embedding
            for row in table(spark, folder, "embeddings").orderBy("vec_id").collect()
        ]
    )
    results = nearest_neighbours(spark, folder).collect()
    assert brute_force_recall(results, matrix, range(0, len(matrix), 20), 20) > 0.93


def test_recall_with_clusters_varying_norms_and_duplicate_vectors(spark, monkeypatch):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(30, 21))[rng.integers(30, size=3_000)] + 0.4 * rng.normal(
        size=(3_000, 21)
    )
    matrix *= rng.uniform(0.5, 2, size=(3_000, 1))
    matrix = np.round(matrix * 64) / 64
    matrix[::3] = matrix[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(matrix.tolist())))
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 40)
    index = VectorIndex.build(embeddings_df, segment_rows=400, block_dimensions=8)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    recall = brute_force_recall(
        index.search(queries_df, k=10).collect(), matrix, range(0, 3_000, 20), 10
    )
    assert index.recall(queries_df, k=10) == pytest.approx(recall) and recall > 0.93


def test_prunes_most_distant_candidates_after_half_the_dimensions():
    unit_vectors = np.random.default_rng(1).normal(size=(2_000, 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    first_half = unit_vectors.reshape(2_000, 4, 16).swapaxes(0, 1)[:2]
    vectors = Vectors(np.arange(2_000), unit_vectors, np.ones(2_000), first_half)
    query_idx, candidate_idx = prune_candidate_pairs(
        vectors.take(slice(20)),
        vectors,
        np.full(20, 0.5),
        compute_pruning_thresholds(64, 16, 2.6),
    )
    assert (
        len(query_idx) < 0.15 * 20 * 2_000 and (query_idx == candidate_idx).sum() == 20
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (4, [2.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (2, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]], start=10
    )
    embeddings_df = make_embeddings_df(spark, rows)
    index = VectorIndex.build(embeddings_df)
    results_df = index.search(embeddings_df.where("vec_id = 0 OR vec_id >= 10"))
    assert sorted(results_df.collect()) == [
        (0, 1, 3, 2.0),
        (0, 2, 4, 2.0),
        (0, 3, 2, -1.0),
    ]
    assert index.search(embeddings_df.limit(0)).isEmpty()
    assert VectorIndex.build(embeddings_df.limit(0)).search(embeddings_df).isEmpty()


def test_batched_search_on_loaded_index_matches_unbatched_search_on_original(
    spark, tmp_path, monkeypatch
):
    matrix = np.random.default_rng(3).normal(size=(600, 12))
    embeddings_df = create_literal_table(
        spark, list(enumerate(matrix.tolist())), "key long, point array<double>"
    )
    original_index = VectorIndex.build(
        embeddings_df,
        id_col="key",
        vector_col="point",
        segment_rows=200,
        block_dimensions=4,
    )
    original_index.save(str(tmp_path))
    queries_df = embeddings_df.where("key % 50 = 0")
    monkeypatch.setattr(
        VectorIndex,
        "_n_waves",
        lambda index, *sizes: 1 if index is original_index else 3,
    )
    results = VectorIndex.load(spark, str(tmp_path)).search(queries_df, k=5).collect()
    assert len(results) == 60 and sorted(results) == sorted(
        original_index.search(queries_df, k=5).collect()
    )
    with pytest.raises(Exception, match="already exists"):
        original_index.save(str(tmp_path))
