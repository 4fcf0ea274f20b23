from datetime import date

import pytest

from ratelock.operators.attribution import PNL_COMPONENTS
from ratelock.plans import attribution, position, sale
from tests.made_up import make_grid_cell, make_status_change, make_lock
from tests.support import index_rows_by_key

CLOSE_DATE = date(2026, 6, 30)


def get_nonzero_pnl_components(row) -> dict:
    return {
        name: amount
        for name, amount in row.asDict().items()
        if name.startswith("pnl_") and amount
    }


def test_pnl_bridge_matches_worked_examples(spark, deliver):
    def make_transition(
        lock_id: str, status_before: str, status_after: str, **fields_after
    ) -> list[dict]:
        return [
            make_status_change(lock_id, "2026-06-29 10:00:00", status_before),
            make_status_change(
                lock_id, "2026-06-30 10:00:00", status_after, **fields_after
            ),
        ]

    feeds = deliver(
        rate_locks=[
            make_lock(lock_id) for lock_id in ("open", "funds", "held", "sells")
        ],
        lock_status_hist=[
            *make_transition(
                "open",
                "locked",
                "ctc",
                upb=420_000,
                net_price_current="102.5",
                borrower_buy_price="100.25",
            ),
            *make_transition("funds", "locked", "funded", net_price_current="102.5"),
            *make_transition(
                "held", "funded", "funded", upb=390_000, net_price_current="101.5"
            ),
            *make_transition("sells", "funded", "sold"),
        ],
        pt_grids=[make_grid_cell("0.8", status="ctc")],
    )
    bridge = index_rows_by_key(
        attribution.pnl_lock_bridge(spark, feeds.folder), "as_of_date", "lock_id"
    )
    assert get_nonzero_pnl_components(bridge[CLOSE_DATE, "open"]) == {
        "pnl_market": 1500,
        "pnl_pt_revision": 450,
        "pnl_renego": -840,
        "pnl_upb_change": 360,
        "pnl_residual": 90,
    }
    assert get_nonzero_pnl_components(bridge[CLOSE_DATE, "funds"]) == {
        "pnl_fund_pt_stepup": 2000,
        "pnl_market": 1500,
        "pnl_residual": 500,
    }
    assert get_nonzero_pnl_components(bridge[CLOSE_DATE, "held"]) == {
        "pnl_market": -2000,
        "pnl_upb_change": -150,
    }
    assert get_nonzero_pnl_components(bridge[CLOSE_DATE, "sells"]) == {
        "pnl_fallout": -8000
    }

    with_sales = index_rows_by_key(
        attribution.pnl_attribution_with_sales(spark, feeds.folder), "as_of_date"
    )[CLOSE_DATE]
    assert (with_sales.pnl_sale, with_sales.pnl_fallout) == (-8000, 0)


def test_exit_counts_as_sale_only_when_status_is_sold(spark, deliver):
    feeds = deliver(
        rate_locks=[
            make_lock("sold at once"),
            make_lock("withdrawn"),
            make_lock("sold first", original_upb=40_000),
        ],
        lock_status_hist=[
            make_status_change("sold at once", "2026-06-29 10:00:00"),
            make_status_change("sold at once", "2026-06-30 10:00:00", "sold"),
            make_status_change("withdrawn", "2026-06-29 10:00:00", "funded"),
            make_status_change("withdrawn", "2026-06-30 10:00:00", "withdrawn"),
            make_status_change("sold first", "2026-06-30 10:00:00", "sold"),
        ],
    )
    deliver(rate_locks=[make_lock("stays")])
    close_row = index_rows_by_key(
        attribution.pnl_attribution_with_sales(spark, feeds.folder), "as_of_date"
    )[CLOSE_DATE]
    assert get_nonzero_pnl_components(close_row) == {
        "pnl_sale": -6_600,
        "pnl_fallout": -8_000,
    }


def test_skips_days_with_empty_book(spark, deliver):
    feeds = deliver(
        rate_locks=[
            make_lock(lock_id, lock_ts="2026-06-10 10:00:00")
            for lock_id in ("returns", "leaves")
        ],
        lock_status_hist=[
            make_status_change("leaves", "2026-06-11 10:00:00", "denied"),
            make_status_change("returns", "2026-06-11 10:00:00", "expired"),
            make_status_change("returns", "2026-06-30 10:00:00", net_price_current=103),
        ],
    )
    bridge = index_rows_by_key(
        attribution.pnl_lock_bridge(spark, feeds.folder), "as_of_date", "lock_id"
    )
    assert {day.day for day, _ in bridge} == {10, 30}
    assert (
        bridge[CLOSE_DATE, "returns"].bucket,
        bridge[CLOSE_DATE, "leaves"].bucket,
    ) == ("lock_continuing", "fallout")
    (window_row,) = attribution.attribution_window(spark, feeds.folder).collect()
    assert get_nonzero_pnl_components(window_row) == {
        "pnl_market": 3000,
        "pnl_fallout": -6000,
    }


def test_waterfall_reconciles_across_days(spark, awkward_folder):
    rows = (
        attribution.pnl_attribution_job(spark, awkward_folder)
        .orderBy("as_of_date")
        .collect()
    )
    assert [row.econ_sod for row in rows] == [0] + [row.econ_eod for row in rows[:-1]]
    assert all(
        sum(get_nonzero_pnl_components(row).values())
        == row.d_econ
        == row.econ_eod - row.econ_sod
        for row in rows
    )
    assert all(any(row[component] for row in rows) for component in PNL_COMPONENTS)
    assert len(rows) < (rows[-1].as_of_date - rows[0].as_of_date).days


def test_metrics_select_measures_by_name_and_reject_unsupported_names(
    spark, awkward_folder
):
    by_year_df = attribution.metrics_attribution(
        spark, awkward_folder, grains=["year"], measures=["d_econ"]
    )
    assert by_year_df.columns == ["grain", "period_start", "d_econ"]
    by_channel_df = sale.metrics_loan_economics(
        spark, awkward_folder, dimensions=["channel"], measures=["gos_bps"]
    )
    assert by_channel_df.columns == ["grouped_by", "channel", "gos_bps"]

    with pytest.raises(ValueError, match="position measures: gos_bps"):
        position.metrics_position(spark, awkward_folder, measures=["ptwlv", "gos_bps"])
    with pytest.raises(ValueError, match="attribution measures: ptwlv"):
        attribution.metrics_attribution(spark, awkward_folder, measures=["ptwlv"])
    with pytest.raises(ValueError, match="loan economics dimensions: as_of_date"):
        sale.metrics_loan_economics(spark, awkward_folder, dimensions=["as_of_date"])
