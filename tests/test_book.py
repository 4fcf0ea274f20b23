from datetime import date
from decimal import Decimal

import pytest

from ratelock.functions.times import DateRange
from ratelock.plans import book, position
from ratelock.settings import VolumeResponse
from tests.made_up import (
    make_grid_cell,
    make_status_change,
    make_lock,
    make_mark,
    make_rate_sheet,
    make_sheet_view,
    make_trade,
)
from tests.support import assert_same_rows, get_single_row, index_rows_by_key

LAST_DAYS = DateRange(date(2026, 6, 27), date(2026, 6, 30))


def test_lock_asof_uses_latest_change_before_midnight(spark, deliver):
    feeds = deliver(
        rate_locks=[
            make_lock(lock_id, status="sold")
            for lock_id in ("edge", "tie", "later", "silent")
        ]
        + [make_lock("tomorrow", lock_ts="2026-07-01 00:00:00")],
        lock_status_hist=[
            make_status_change("edge", "2026-06-30 23:59:59.999999", "ctc"),
            make_status_change("edge", "2026-07-01 00:00:00", "funded"),
            make_status_change("tie", "2026-06-29 10:00:00", "scheduled", upb=1),
            make_status_change("tie", "2026-06-29 10:00:00", "approved"),
            make_status_change("later", "2026-07-01 09:00:00", "sold"),
        ],
    )
    states = index_rows_by_key(book.lock_asof(spark, feeds.folder), "lock_id")
    statuses = {lock_id: state.status_asof for lock_id, state in states.items()}
    assert statuses == {
        "edge": "ctc",
        "tie": "approved",
        "later": "locked",
        "silent": "sold",
    }
    assert states["tie"].current_upb == 400_000


def test_valuation_weights_locks_by_pull_through_and_funded_loans_in_full(
    spark, deliver
):
    feeds = deliver(
        rate_locks=[make_lock("locked"), make_lock("funded")],
        lock_status_hist=[
            make_status_change(s, "2026-06-30 12:00:00", s, net_price_current="102.5")
            for s in ("locked", "funded")
        ],
    )
    measures = (
        "pt_weighted_upb",
        "expected_lock_margin_usd",
        "book_mtm_usd",
        "econ_usd",
        "book_dv01_usd",
    )
    valuations = index_rows_by_key(
        book.lock_risk_asof(spark, feeds.folder).select("lock_id", *measures), "lock_id"
    )
    assert valuations["locked"][1:] == (300_000, 6_000, 1_500, 7_500, 156)
    assert valuations["funded"][1:] == (400_000, 8_000, 2_000, 10_000, 208)


def test_scoring_falls_back_from_leaf_to_parent_to_default(spark, deliver):
    feeds = deliver(
        rate_locks=[
            make_lock("leaf"),
            make_lock("parent", lock_net_price=None),
            make_lock("default", channel=None),
        ],
        pt_grids=[
            make_grid_cell("0.6", "atm"),
            make_grid_cell("0.7", "itm"),
            make_grid_cell("1"),
            make_grid_cell("0.2", "otm_deep", as_of_date="2026-05-01"),
            make_grid_cell("0.3", "atm", as_of_date="2026-07-01"),
        ],
    )
    scored_locks = index_rows_by_key(book.lock_pt_live(spark, feeds.folder), "lock_id")
    assert all(row.pt_source == lock_id for lock_id, row in scored_locks.items())
    forecasts = {
        lock_id: float(row.pt_forecast) for lock_id, row in scored_locks.items()
    }
    assert forecasts == {"leaf": 0.6, "parent": 0.99, "default": 0.75}


def test_union_of_date_subranges_matches_full_range(awkward):
    def build_book(start_date: date, end_date: date):
        return book.build_valued_book(awkward, DateRange(start_date, end_date))

    combined_df = (
        build_book(date(2026, 5, 1), date(2026, 5, 30))
        .unionByName(build_book(date(2026, 5, 31), date(2026, 5, 31)))
        .unionByName(build_book(date(2026, 6, 1), date(2026, 7, 1)))
    )
    assert_same_rows(combined_df, build_book(date(2026, 5, 1), date(2026, 7, 1)))


def test_coverage_is_computed_after_aggregating_coupons(spark, deliver):
    feeds = deliver(
        rate_locks=[
            make_lock("a", status="funded", original_upb=100, coupon_bucket="A"),
            make_lock(
                "b",
                status="funded",
                original_upb=900,
                coupon_bucket="A",
                hedge_coupon_bucket="B",
            ),
        ],
        hedge_trades=[
            make_trade("a", "2026-06-29 15:00:00", coupon_bucket="A", notional=50),
            make_trade("b", "2026-06-29 15:00:00", coupon_bucket="B", notional=900),
        ],
    )
    assert (
        get_single_row(position.morning_sheet(spark, feeds.folder)).pt_coverage == 0.95
    )
    coupons = index_rows_by_key(
        position.coupon_drill(spark, feeds.folder), "coupon_bucket"
    )
    assert {coupon: row.pt_coverage for coupon, row in coupons.items()} == {
        "A": 0.5,
        "B": 1.0,
    }


def test_short_realizes_gain_when_paired_off_at_lower_price(spark, deliver):
    pairoff_fields = {"pairoff_price_pts": "100.5"}
    feeds = deliver(
        hedge_trades=[
            make_trade(
                "short",
                "2026-06-26 15:00:00",
                pairoff_ts="2026-06-29 15:00:00",
                **pairoff_fields,
            ),
            make_trade(
                "long",
                "2026-06-30 15:00:00",
                pairoff_ts="2026-06-30 16:00:00",
                side="BUY",
                **pairoff_fields,
            ),
        ],
        tba_marks=[make_mark("2026-06-26 21:00:00", "100.75")],
    )
    cash = index_rows_by_key(
        position.hedge_pairoff_cash(spark, feeds.folder), "pairoff_date"
    )
    assert {day.day: row.realized_pairoff_usd for day, row in cash.items()} == {
        29: 5_000,
        30: -5_000,
    }
    lots = index_rows_by_key(
        position.hedge_lot_snapshot(spark, feeds.folder), "as_of_date"
    )
    assert {day.day: row.mtm_usd for day, row in lots.items()} == {
        26: 2_500,
        27: 2_500,
        28: 2_500,
    }


def test_quality_gates_pass_at_thresholds_and_flag_breaches(spark, deliver):
    feeds = deliver(
        rate_locks=[
            make_lock(str(n), original_upb=1000, channel="retail" if n else "unlisted")
            for n in range(5)
        ],
        lock_status_hist=[
            make_status_change("1", "2026-06-29 10:00:00", upb=2750),
            make_status_change("1", "2026-06-30 10:00:00", upb=0),
        ],
        pt_grids=[make_grid_cell("0.75")],
        hedge_trades=[make_trade("t", "2026-06-28 15:00:00", notional=4500)],
    )
    gates = book.quality_gates(spark, feeds.folder, days=LAST_DAYS).collect()
    observed = {(row.as_of_date.day, row.gate): row.observed for row in gates}
    boundary_values = [
        observed[28, "gate_default_share"],
        observed[28, "gate_coverage"],
        observed[29, "gate_ptwlv_shock"],
    ]
    assert boundary_values == [0.2, 1.2, 0.35]
    assert {
        (row.as_of_date.day, row.gate, row.status)
        for row in gates
        if row.status != "PASS"
    } == {
        (27, "gate_row_count", "FAIL"),
        (30, "gate_coverage", "WARN"),
        (30, "gate_upb", "FAIL"),
        (30, "gate_ptwlv_shock", "FAIL"),
    }


def test_better_sheet_price_raises_volume_and_fallout_and_lowers_margin(spark, deliver):
    # Volume doubles for every quarter point that the market rallies.
    daily_inputs = {
        "2026-06-28": ("100", 90_000),
        "2026-06-29": ("100.25", 180_000),
        "2026-06-30": ("100", 45_000),
    }
    feeds = deliver(
        rate_locks=[
            make_lock(day, lock_ts=f"{day} 15:00:00", original_upb=upb)
            for day, (_, upb) in daily_inputs.items()
        ],
        tba_marks=[make_mark("2026-06-27 21:00:00", 100)]
        + [
            make_mark(f"{day} 21:00:00", inputs[0])
            for day, inputs in daily_inputs.items()
        ],
        pt_grids=[
            make_grid_cell("0.9", "itm"),
            make_grid_cell("0.8", "atm"),
            make_grid_cell("0.6", "otm"),
        ],
    )
    moves = (Decimal("-0.5"), Decimal(0), Decimal("0.5"))
    projections = index_rows_by_key(
        position.what_if_rate_sheet(spark, feeds.folder, moves=moves), "sheet_move_pts"
    )

    def get_projected_values(column: str) -> list:
        return [projections[move][column] for move in moves]

    assert get_projected_values("daily_lock_upb") == [875, 3_500, 14_000]
    assert get_projected_values("new_margin_pts") == [2.5, 2, 1.5]
    assert get_projected_values("daily_margin_usd") == [Decimal("17.50"), 56, 168]
    assert get_projected_values("fallout_rate") == [0.1, 0.2, 0.4]
    assert get_projected_values("open_econ_change_usd") == [630, 0, -1_260]


def test_volume_response_uses_prior_without_market_history(spark, deliver):
    projections_df = position.what_if_rate_sheet(
        spark, deliver(rate_locks=[make_lock("a")]).folder, prior=VolumeResponse(2)
    )
    assert {row.volume_response for row in projections_df.collect()} == {2}


def test_volume_response_blends_measured_application_response_with_prior(
    spark, deliver
):
    # 25% of applications lock at half a point below competitors and 75% at half a point above: a log-volume slope of 1.
    views = [
        make_sheet_view(
            100 * day + n,
            100 * day + n,
            f"2026-06-0{day} 13:00:00",
            lock_id="a" if n < n_locked else None,
        )
        for day, n_locked in ((1, 24), (2, 72))
        for n in range(96)
    ]
    sheets = [
        make_rate_sheet(1, "2026-06-01 12:30:00", "99.5"),
        make_rate_sheet(2, "2026-06-02 12:30:00", "100.5"),
    ]
    feeds = deliver(rate_locks=[make_lock("a")], rate_sheets=sheets, sheet_views=views)
    projection = position.what_if_rate_sheet(
        spark, feeds.folder, prior=VolumeResponse(2, spread=0.25)
    ).first()
    assert (projection.measured_share, projection.volume_response) == pytest.approx(
        (0.75, 1.25)
    )


def test_zero_sheet_move_matches_open_book(spark, awkward_folder):
    baseline_rows = (
        position.what_if_rate_sheet(spark, awkward_folder)
        .where("sheet_move_pts = 0")
        .collect()
    )
    morning_row = get_single_row(position.morning_sheet(spark, awkward_folder))
    assert sum(row.open_upb for row in baseline_rows) == morning_row.locked_upb
    assert (
        sum(row.expected_fallout_upb for row in baseline_rows)
        == morning_row.locked_upb - morning_row.ptwlv
    )
    assert None in {row.channel for row in baseline_rows}
