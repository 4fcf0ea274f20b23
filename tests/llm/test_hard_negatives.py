import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import GroupedData
from pyspark.sql.functions import col, lit

from ratelock.llm.hard_negatives import NegativeMiner
from ratelock.llm.packed_products import PackedCandidates
from ratelock.llm.queries import mine_hard_negatives, table
from tests.llm.made_up import quantize_vector, make_embeddings_df, sorted_rows
from tests.support import physical_plan


def brute_force_triplets(
    rows: list[tuple], anchor_stride: int, n_positives: int = 5, n_negatives: int = 10
) -> list[tuple]:
    quantized = [(key, label, quantize_vector(vector)) for key, vector, label in rows]
    valid = {
        key: (label, vector)
        for key, label, vector in sorted(
            (r for r in quantized if None not in r), reverse=True
        )
    }
    triplets = []
    for anchor in (key for key in valid if key % anchor_stride == 0):
        anchor_label, anchor_vector = valid[anchor]
        scores = {
            key: sum(a * b for a, b in zip(anchor_vector, vector))
            for key, (_, vector) in valid.items()
            if key != anchor
        }
        ranked = sorted(scores, key=lambda key: (-scores[key], key))
        for positive in [key for key in ranked if valid[key][0] == anchor_label][
            :n_positives
        ]:
            pos_score = scores[positive]
            negatives = [
                key
                for key in ranked
                if valid[key][0] != anchor_label
                and 30 * pos_score <= 100 * scores[key] <= 90 * pos_score
            ]
            triplets += [
                (anchor, positive, rank, key, pos_score, scores[key])
                for rank, key in enumerate(negatives[:n_negatives], 1)
            ]
    return triplets


@settings(deadline=None, database=None, max_examples=300)
@given(st.data(), st.integers(0, 6), st.integers(0, 28), st.integers(0, 28))
def test_packed_products_are_exact(data, n_dims, candidate_bits, anchor_bits):
    def draw_matrix(bits: int) -> np.ndarray:
        component = st.integers(-(2**bits), 2**bits) | st.sampled_from(
            [-(2**bits), 0, 2**bits]
        )
        vector = st.lists(component, min_size=n_dims, max_size=n_dims)
        return np.array(data.draw(st.lists(vector, min_size=1, max_size=9)), np.int64)

    candidates = draw_matrix(candidate_bits)
    anchors = draw_matrix(anchor_bits)
    assert (
        PackedCandidates(candidates, anchors).scores(anchors) == anchors @ candidates.T
    ).all()


def test_unit_vectors_are_packed_three_per_word():
    vectors = np.random.default_rng(0).normal(size=(300, 64))
    vectors = np.floor(
        256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(np.int64)
    assert PackedCandidates(vectors, vectors).words.shape == (100, 64)


@pytest.mark.parametrize(
    "tile", [(8192, 65_536), (7, 50)], ids=["one tile", "many tiles"]
)
def test_triplets_match_brute_force_with_many_ties(spark, tile):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 4, (240, 3)) / 4
    labels = np.maximum(rng.integers(-2, 4, 240), 0)
    rows = list(zip(range(-40, 200), vectors.tolist(), labels.tolist()))
    miner = NegativeMiner(3, 4, tile_anchors=tile[0], tile_candidates=tile[1])
    triplets_df = miner.mine(make_embeddings_df(spark, rows), col("vec_id") % 10 == 0)
    assert (
        sorted_rows(triplets_df)
        == sorted_rows(brute_force_triplets(rows, 10, 3, 4))
        != []
    )
    assert "CartesianProduct" not in physical_plan(
        triplets_df
    ) and "NestedLoop" not in physical_plan(triplets_df)


def test_each_anchor_batch_replicates_candidates_only_for_its_own_groups(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    shuffled_counts = []
    original_cogroup = GroupedData.cogroup
    rows = list(
        zip(
            range(100),
            rng.normal(size=(100, 4)).tolist(),
            rng.integers(3, size=100).tolist(),
        )
    )

    def spy_cogroup(anchors: GroupedData, candidates: GroupedData):
        shuffled_counts.append(
            sum(tile["count"] for tile in candidates.count().collect())
        )
        return original_cogroup(anchors, candidates)

    monkeypatch.setattr(GroupedData, "cogroup", spy_cogroup)
    triplets_df = NegativeMiner(tile_anchors=4, wave_groups=2).mine(
        make_embeddings_df(spark, rows), col("vec_id") % 5 == 0
    )
    assert sorted_rows(triplets_df) == sorted_rows(brute_force_triplets(rows, 5)) != []
    assert shuffled_counts == [200, 200, 100] * 2


def test_score_band_bounds_are_inclusive(spark):
    rows = [(0, [1.0], 0), (1, [10.0], 0)] + [(n, [float(n)], 1) for n in (2, 3, 9, 10)]
    triplets_df = NegativeMiner(scale=1).mine(
        make_embeddings_df(spark, rows), col("vec_id") == 0
    )
    assert sorted_rows(triplets_df) == [(0, 1, 1, 9, 10, 9), (0, 1, 2, 3, 10, 3)]


def test_edge_case_rows_match_brute_force(spark):
    edge_cases = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [],
        [0.5],
        [0.5, 0.1, 9.0],
        [0.0, 0.0],
        [-1.0, -1.0],
    ]
    rows = [
        (2 * n + label, vector, label)
        for n, vector in enumerate(edge_cases)
        for label in (0, 1)
    ]
    rows += [
        (30, [1.0, 1.0], 0),
        (30, [1.0, 1.0], 0),
        (31, [1e5, 1.0], 0),
        (32, [5e4, 0.0], 1),
        (33, [1.0], 7),
    ]
    rows += [
        (34, [0.7, 0.0], 1),
        (34, [0.6, 0.0], 1),
        (None, [0.5, 0.5], 1),
        (35, [0.5, 0.5], None),
    ]
    triplets_df = NegativeMiner(tile_anchors=4, tile_candidates=3).mine(
        make_embeddings_df(spark, rows), lit(True)
    )
    assert sorted_rows(triplets_df) == sorted_rows(brute_force_triplets(rows, 1)) != []


def test_empty_input_or_no_anchors_returns_no_rows(spark):
    assert NegativeMiner().mine(make_embeddings_df(spark, []), lit(True)).isEmpty()
    assert (
        NegativeMiner()
        .mine(
            make_embeddings_df(spark, [(1, [1.0], 0), (2, [1.0], 0)]), col("vec_id") > 2
        )
        .isEmpty()
    )


def test_rejects_invalid_settings():
    for kwargs in (
        {"n_positives": 0},
        {"tile_candidates": 0},
        {"wave_groups": 0},
        {"band": (0.9, 0.3)},
    ):
        with pytest.raises(ValueError):
            NegativeMiner(**kwargs)


def test_sample_data_matches_brute_force(spark, sample_data):
    embeddings_df = table(spark, str(sample_data / "sf0.1"), "embeddings")
    assert sorted_rows(mine_hard_negatives(embeddings_df)) == sorted_rows(
        brute_force_triplets(embeddings_df.collect(), 100)
    )
