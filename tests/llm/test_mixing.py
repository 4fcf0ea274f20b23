from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelock.llm import mixing
from ratelock.llm.mixing import Mixer, compute_balanced_weights
from ratelock.llm.pfair import PfairScheduler
from tests.llm.made_up import make_documents_df, sorted_rows


def make_corpus_df(spark, **sizes: int):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_documents_df(
        spark,
        [(n, "text", source) for n, source in enumerate(sources)],
        ", source string",
    )


def max_lag(order: list, weights: dict) -> Fraction:
    slot_counts, lags = Counter(), []
    for elapsed, source in enumerate(order, start=1):
        slot_counts[source] += 1
        lags += [
            abs(slot_counts[name] - Fraction(weight * elapsed, sum(weights.values())))
            for name, weight in weights.items()
        ]
    return max(lags)


def ideal_cumulative_totals(
    shares: list[int], block_counts: list[int]
) -> list[list[Fraction]]:
    """Return each source's ideal total after every slot, splitting slots by share among non-exhausted sources."""
    totals = [[Fraction(0)] * len(shares)]
    for _ in range(sum(block_counts)):
        allocated, remaining = totals[-1], Fraction(1)
        while remaining:
            active_shares = [
                share * (total < count)
                for share, total, count in zip(shares, allocated, block_counts)
            ]
            step = min(
                remaining / sum(active_shares),
                *[
                    (block_counts[n] - allocated[n]) / share
                    for n, share in enumerate(active_shares)
                    if share
                ],
            )
            allocated, remaining = [
                total + step * share for total, share in zip(allocated, active_shares)
            ], remaining - step * sum(active_shares)
        totals.append(allocated)
    return totals


def earliest_deadline_first(totals: list[list[Fraction]]) -> list[int]:
    order = []
    for slot_end_totals in totals[1:]:
        slot_counts = Counter(order)
        released = [
            source
            for source, total in enumerate(slot_end_totals)
            if total > slot_counts[source]
        ]
        order.append(
            min(
                released,
                key=lambda source: sum(
                    row[source] < slot_counts[source] + 1 for row in totals
                ),
            )
        )
    return order


SOURCES = st.lists(
    st.tuples(st.integers(1, 5) | st.integers(1, 300), st.integers(1, 25)),
    min_size=1,
    max_size=7,
)


@settings(deadline=None, database=None, max_examples=200)
@given(SOURCES)
def test_schedule_is_earliest_deadline_first_with_lag_below_one_block(sources):
    shares, block_counts = zip(*sources)
    order = [
        turn.source
        for turn in PfairScheduler(shares, block_counts).turns(0, sum(block_counts))
    ]
    totals = ideal_cumulative_totals(shares, block_counts)
    assert order == earliest_deadline_first(totals)
    for slot, ideal in enumerate(totals):
        assert all(
            abs(order[:slot].count(source) - total) < 1
            for source, total in enumerate(ideal)
        )


def test_weights_are_renormalized_when_source_is_exhausted(spark):
    mixer = Mixer({"a": 3, "b": 1, "c": 4}, block_size=1)
    rows = (
        mixer.schedule(make_corpus_df(spark, a=30, b=20, c=8))
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows] == list(range(58))
    assert ["abc".index(row.source) for row in rows] == earliest_deadline_first(
        ideal_cumulative_totals([3, 1, 4], [30, 20, 8])
    )
    assert Counter((row.phase, row.source, row.target_weight) for row in rows) == {
        (0, "a", 3 / 8): 6,
        (0, "b", 1 / 8): 2,
        (0, "c", 4 / 8): 8,
        (1, "a", 3 / 4): 24,
        (1, "b", 1 / 4): 8,
        (2, "b", 1): 10,
    }


def test_only_explicit_budget_truncates_mix(spark):
    mixed_df = Mixer({"a": 1, "b": 1}, budget=0.5, block_size=1).mix(
        make_corpus_df(spark, a=90, b=10)
    )
    assert dict(mixed_df.groupBy("source").count().collect()) == {"a": 40, "b": 10}


def test_blocks_are_scheduled_within_windows_until_source_is_exhausted(spark):
    docs_df = make_corpus_df(spark, a=400, b=20, c=50, d=50, unwanted=5)
    mixer = Mixer(
        {"a": 0.7, "b": 0.1, "c": 0.1, "d": 0.1, "absent": 5},
        block_size=2,
        max_phases=1,
    )
    rows = mixer.schedule(docs_df).collect()
    scheduled = sorted((row for row in rows if row.kept), key=lambda row: row.position)

    assert sorted(row.doc_id for row in rows) == list(range(525))
    assert Counter(row.source for row in scheduled) == {
        "a": 140,
        "b": 20,
        "c": 20,
        "d": 20,
    }
    assert [row.position for row in scheduled] == list(range(200))
    assert all(row.release <= row.slot < row.deadline for row in scheduled)
    assert (
        max_lag(
            [row.source for row in scheduled[::2]], {"a": 7, "b": 1, "c": 1, "d": 1}
        )
        < 1
    )
    mixed_df = mixer.mix(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in scheduled
    ]


def test_default_weights_use_all_of_small_sources_and_cap_large_ones_equally(spark):
    assert compute_balanced_weights({"hot": 70, "mid": 25, "tiny": 5}, 80) == {
        "hot": 50,
        "mid": 25,
        "tiny": 5,
    }
    mixed_df = Mixer(block_size=1, budget=0.5).mix(
        make_corpus_df(spark, hot=140, mid=58, tiny=2)
    )
    assert dict(mixed_df.groupBy("source").count().collect()) == {
        "hot": 49,
        "mid": 49,
        "tiny": 2,
    }


def test_weights_apply_to_token_counts_across_epochs(spark):
    rows = [(n, "text", "short", 10) for n in range(100)] + [
        (n, "text", "long", 100) for n in range(100, 103)
    ]
    docs_df = make_documents_df(spark, rows, ", source string, tokens int")
    mixed_df = Mixer(
        {"short": 1, "long": 1},
        epochs=2,
        block_size=50,
        size_col="tokens",
        max_phases=1,
    ).mix(docs_df)
    assert dict(mixed_df.groupBy("source").sum("tokens").collect()) == {
        "short": 600,
        "long": 600,
    }


@pytest.mark.parametrize("weights", [None, {"web": 0.99996, "rare": 0.00004}])
def test_source_with_tiny_weight_is_scheduled_within_its_windows(spark, weights):
    rows = [(n, "text", "web", 10_000) for n in range(10)] + [
        (n, "text", "rare", 1) for n in range(10, 14)
    ]
    docs_df = make_documents_df(spark, rows, ", source string, tokens int")
    scheduled = (
        Mixer(weights, block_size=1, size_col="tokens")
        .schedule(docs_df)
        .where("kept AND source = 'rare'")
        .collect()
    )
    assert len(scheduled) == 4 and all(
        row.release <= row.slot < row.deadline for row in scheduled
    )


def test_includes_all_weighted_sources_and_logs_unweighted_ones(spark, caplog):
    mixed_df = Mixer({"web": 1, "dust": 1e-9}).mix(
        make_corpus_df(spark, web=8, dust=1, unwanted=1)
    )
    assert Counter(row.source for row in mixed_df.collect()) == {"web": 8, "dust": 1}
    assert "['unwanted']" in caplog.text


def test_late_slot_range_with_tiny_weight_does_not_require_full_replay():
    scheduler = PfairScheduler([10**12, 2 * 10**12, 1], [10**10, 2 * 10**10, 1])
    assert [
        turn.source for turn in scheduler.turns(3 * 10**10 - 3, 3 * 10**10 + 1)
    ] == [1, 0, 1, 2]


def test_rows_with_null_or_duplicate_ids_are_ordered_by_content(spark):
    rows = [(doc_id, f"text {n}", "web") for n in range(40) for doc_id in (None, 7)]
    first, second = (
        Mixer().mix(make_documents_df(spark, input_rows, ", source string")).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert first == second


def test_preserves_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "", "a"),
        (None, "x" * 1_000_000, "a"),
        (2, "twice", ""),
        (2, "twice", ""),
    ]
    mixer = Mixer(budget=1)
    mixed_df = mixer.mix(make_documents_df(spark, rows, ", source string"))
    assert sorted_rows(mixed_df.select("doc_id", "text", "source")) == sorted_rows(rows)
    assert mixer.mix(make_corpus_df(spark)).isEmpty()


def test_rejects_invalid_settings(spark, monkeypatch):
    with pytest.raises(ValueError, match="negative"):
        Mixer({"a": -1}).mix(make_corpus_df(spark, a=1))
    for kwargs in ({"budget": -1}, {"epochs": 0}, {"block_size": 0}):
        with pytest.raises(ValueError, match="at least"):
            Mixer(**kwargs)
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="coarser"):
        Mixer().mix(make_corpus_df(spark, a=1, b=1))


def test_includes_all_rows_without_weights_or_budget(spark):
    assert sorted(
        row.doc_id
        for row in Mixer().mix(make_corpus_df(spark, a=70, b=21, c=9)).collect()
    ) == list(range(100))


@settings(deadline=None, database=None, max_examples=500)
@given(SOURCES, st.integers(0, 200))
def test_slot_range_matches_slice_of_full_schedule(sources, start):
    scheduler = PfairScheduler(*zip(*sources))
    n_slots = sum(count for _, count in sources)
    assert (
        list(scheduler.turns(start % n_slots, n_slots))
        == list(scheduler.turns(0, n_slots))[start % n_slots :]
    )


def test_small_sources_are_fully_included_under_heavy_skew(spark):
    sizes = {"huge": 1_000_000, "a": 10_000, "b": 10_099}
    # Each row spans 10 blocks, so under-allocating a source by 10 blocks drops a row.
    rows = [(n, "text", source, 10) for source in "ab" for n in range(1_000)]
    rows += [(n, "text", "b", 9) for n in range(1_000, 1_011)] + [
        (0, "text", "huge", sizes["huge"])
    ]
    docs_df = make_documents_df(spark, rows, ", source string, tokens int")
    scheduled = (
        Mixer(budget=0.8, block_size=1, size_col="tokens")
        .schedule(docs_df)
        .where("source != 'huge'")
        .collect()
    )
    assert len(scheduled) == 2_011 and all(
        row.kept and row.release <= row.slot < row.deadline for row in scheduled
    )
    assert all(row.target_weight == sizes[row.source] / 816_080 for row in scheduled)


def test_arbitrary_precision_weights_hold_across_slot_batches(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_BATCH_SLOTS", 7)
    weights = {"a": 7 * 10**40 + 1, "b": 2 * 10**40, "c": 10**40}
    schedule_df = Mixer(weights, block_size=1, max_phases=1).schedule(
        make_corpus_df(spark, a=70, b=50, c=50)
    )
    scheduled = sorted(schedule_df.where("kept").collect(), key=lambda row: row.slot)
    assert [row.slot for row in scheduled] == list(range(100))
    assert all(row.release <= row.slot < row.deadline for row in scheduled)
    assert max_lag([row.source for row in scheduled], weights) < 1
