from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from ratelock import Feeds
from ratelock.jobs.pullthrough import fitted_grids, rebuild_grid, train_challenger
from ratelock.mart import tables
from ratelock.plans import pullthrough
from ratelock.plans.defaults import HOLDOUT_FROM, LAST_CLOSE
from ratelock.settings import PullThroughModel
from tests.made_up import (
    make_status_change,
    make_lock_event,
    make_funding,
    make_lock,
    make_loan_record,
)
from tests.support import get_single_row, index_rows_by_key


def make_resolved_lock_feeds(
    id_prefix: str,
    n_locks: int,
    n_funded: int,
    price="102",
    month="2026-05",
    **overrides,
) -> dict[str, list]:
    """Build feeds for locks last marked at `price`, where the first `n_funded` fund and the rest expire."""
    lock_ids = [f"{id_prefix}{n}" for n in range(n_locks)]
    dates = {"lock_ts": f"{month}-01 10:00:00", "expire_ts": f"{month}-20 00:00:00"}
    return {
        "rate_locks": [
            make_lock(lock_id, **dates, **overrides) for lock_id in lock_ids
        ],
        "lock_status_hist": [
            make_status_change(lock_id, f"{month}-05 10:00:00", net_price_current=price)
            for lock_id in lock_ids
        ],
        "funded_loans": [
            make_funding(lock_id, f"{month}-10 10:00:00")
            for lock_id in lock_ids[:n_funded]
        ],
    }


def test_rebuild_grid_shrinks_leaves_toward_parent_and_retains_versions(deliver, mart):
    deliver(**make_resolved_lock_feeds("calm", 10, 9))
    feeds = deliver(**make_resolved_lock_feeds("rally", 10, 3, price="103"))
    rebuild_grid(feeds, mart, date(2026, 6, 29))
    rebuild_grid(feeds, mart, LAST_CLOSE)
    rebuild_grid(
        feeds, mart, LAST_CLOSE, PullThroughModel(shrinkage=0, cap=Decimal("0.85"))
    )

    grids = index_rows_by_key(fitted_grids(mart), "as_of_date", "rate_itm_bucket")
    assert {
        (day.day, bucket): float(row.pt_forecast)
        for (day, bucket), row in grids.items()
    } == {
        (29, "atm"): 0.66,
        (29, "otm_deep"): 0.54,
        (29, None): 0.6,
        (30, "atm"): 0.85,
        (30, "otm_deep"): 0.3,
        (30, None): 0.6,
    }
    assert get_single_row(mart.read(tables.SLOPE)).as_of_date == LAST_CLOSE


def test_slope_is_negative_when_fallout_rises_with_price_and_zero_without_variance(
    spark, deliver
):
    deliver(**make_resolved_lock_feeds("down", 1, 1, price="101"))
    deliver(**make_resolved_lock_feeds("up", 1, 0, price="103"))
    feeds = deliver(
        **make_resolved_lock_feeds("flat", 3, 2, price="102.1", channel="jv")
    )
    slopes = index_rows_by_key(
        pullthrough.pt_channel_beta(spark, feeds.folder), "channel"
    )
    assert {channel: row.pt_beta_per_point for channel, row in slopes.items()} == {
        "retail": -0.5,
        "jv": 0,
    }


def test_only_material_concessions_count_as_saves(spark, deliver):
    def make_renegotiation(lock_id: str, price: str) -> list[dict]:
        return [
            make_lock_event(f"{lock_id}a", lock_id, "2026-05-01 10:00:00", "lock"),
            make_lock_event(
                f"{lock_id}b",
                lock_id,
                "2026-05-02 10:00:00",
                "renegotiate",
                borrower_buy_price=price,
            ),
        ]

    events = (
        make_renegotiation("x0", "100.25")
        + make_renegotiation("x1", "100.249999")
        + make_renegotiation("x3", "101")
    )
    feeds = deliver(**make_resolved_lock_feeds("x", 4, 3), lock_events=events)
    vintage = get_single_row(pullthrough.l2f_ex_save(spark, feeds.folder))
    assert (vintage.n_saves, vintage.l2f, vintage.l2f_ex_save) == (1, 0.75, 0.5)


def test_backtest_scores_each_vintage_without_lookahead(spark, deliver):
    deliver(**make_resolved_lock_feeds("april", 4, 1, month="2026-04"))
    feeds = deliver(**make_resolved_lock_feeds("may", 4, 4))
    results = index_rows_by_key(
        pullthrough.pt_walk_forward_backtest(spark, feeds.folder),
        "fit_date",
        "pt_source",
    )
    assert {
        key: (row.pt_expected, row.pt_realized) for key, row in results.items()
    } == {
        (date(2026, 3, 31), "default"): (0.75, 0.25),
        (date(2026, 4, 30), "leaf"): (0.25, 1.0),
    }


def test_challenger_beats_constant_baseline_on_holdout(spark, sample_data, mart):
    report = train_challenger(
        Feeds(spark, sample_data / "sf0.01"), mart, LAST_CLOSE, HOLDOUT_FROM
    )
    assert report.model_path.startswith(mart.location)
    assert report.model_error < report.constant_error
    scores = mart.read(tables.CHALLENGER_SCORE).collect()
    funded_scores, fallout_scores = (
        np.array([row.pt_model for row in scores if row.funded_ind == label])
        for label in (1, 0)
    )
    assert (funded_scores[:, None] > fallout_scores).mean() >= 0.7


def test_challenger_ignores_holdout_labels_and_handles_missing_data(spark, deliver):
    def get_predictions(feeds) -> dict:
        scores = index_rows_by_key(
            pullthrough.pt_challenger_model(spark, feeds.folder), "lock_id"
        )
        return {key: row.pt_model for key, row in scores.items()}

    deliver(
        **make_resolved_lock_feeds(
            "odd",
            2,
            0,
            channel="unseen",
            product=None,
            original_upb=None,
            lock_net_price=None,
        )
    )
    feeds = deliver(
        loan_eligibility=[
            make_loan_record("loan", "2026-05-01 10:00:00", lock_id="odd0")
        ]
        * 2
    )
    assert get_predictions(feeds) == {"odd0": 0.75, "odd1": 0.75}

    assert get_predictions(
        deliver(**make_resolved_lock_feeds("sure", 3, 3, month="2026-01"))
    ) == {"odd0": 0.99, "odd1": 0.99}

    predictions = get_predictions(
        deliver(**make_resolved_lock_feeds("lost", 3, 0, price="103", month="2026-01"))
    )
    assert all(0.05 < probability < 0.99 for probability in predictions.values())
    assert get_predictions(
        deliver(funded_loans=[make_funding("odd0", "2026-05-10 10:00:00")])
    ) == pytest.approx(predictions)


def test_clip_bounds_must_be_probabilities():
    with pytest.raises(ValueError, match="Clip bounds"):
        PullThroughModel(floor=Decimal("0.9"), cap=Decimal("0.1"))


def test_survival_censors_open_locks_and_matches_realized_rate_for_resolved_vintage(
    spark, deliver
):
    june_locks = [
        make_lock(lock_id, lock_ts="2026-06-01 10:00:00")
        for lock_id in ("denied", "quick", "slow", "old")
    ] + [make_lock("new")]
    resolved_feeds = make_resolved_lock_feeds("done", n_locks=7, n_funded=3)
    feeds = deliver(
        rate_locks=june_locks + resolved_feeds["rate_locks"],
        lock_status_hist=[
            make_status_change("denied", "2026-06-03 10:00:00", "denied")
        ],
        funded_loans=[
            make_funding("quick", "2026-06-11 10:00:00"),
            make_funding("slow", "2026-06-21 10:00:00"),
        ]
        + resolved_feeds["funded_loans"],
    )
    curves = pullthrough.vintage_survival(spark, feeds.folder).orderBy("age_days")
    june_curve = curves.where("lock_month = '2026-06-01'").select(
        "age_days", "n_at_risk", "still_open", "cum_funded"
    )
    # The 28 June lock is censored at age 2, so its 1/5 weight is redistributed to the three locks still at risk.
    expected = [
        (2, 5, 12 / 15, 0),
        (10, 3, 8 / 15, 4 / 15),
        (20, 2, 4 / 15, 8 / 15),
        (29, 1, 4 / 15, 8 / 15),
    ]
    assert list(map(tuple, june_curve.collect())) == list(map(pytest.approx, expected))
    may_final = curves.where("lock_month = '2026-05-01'").collect()[-1]
    realized = get_single_row(
        pullthrough.vintage_l2f(spark, feeds.folder).where("lock_month = '2026-05-01'")
    )
    assert (
        may_final.still_open,
        may_final.cum_funded,
        may_final.cum_fallout,
    ) == pytest.approx((0, realized.pt_count, 4 / 7))


def test_funded_relock_is_not_fallout_at_chain_level(spark, deliver):
    expired_locks = [
        make_lock(lock_id, status="expired") for lock_id in ("first", "lost", "trying")
    ]
    relocks = {"second": "first", "open": "trying"}
    feeds = deliver(
        rate_locks=expired_locks + list(map(make_lock, relocks)),
        lock_events=[
            make_lock_event(
                new_id, new_id, "2026-06-29 10:00:00", prior_lock_id=prior_id
            )
            for new_id, prior_id in relocks.items()
        ],
        funded_loans=[make_funding("second", "2026-06-30 10:00:00")],
    )
    assert get_single_row(pullthrough.l2f_by_chain(spark, feeds.folder))[2:] == (
        2,
        1,
        1,
        1,
        1 / 3,
        1 / 2,
    )
