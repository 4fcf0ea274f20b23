import math
from datetime import date
from pathlib import Path

import pytest
from ratelock.mart import tables
from ratelock.plans import sale
from tests.made_up import make_purchase_advice, draw, make_funding, make_lock
from tests.support import get_single_row


def test_gain_on_sale_matches_worked_example(spark, deliver):
    prices = {
        "sale_price_pts": "102.25",
        "srp_pts": 1,
        "llpa_pts": "0.5",
        "gfee_pts": "0.25",
    }
    feeds = deliver(
        rate_locks=[
            make_lock("a", planned_lo_comp_pts="0.75", planned_orig_cost_pts="0.5")
        ],
        funded_loans=[make_funding("a", "2026-06-01 15:00:00")],
        warehouse_draws=[draw("d", "loan-a", "2026-06-01", repay_date="2026-06-19")],
        loan_sales=[
            make_purchase_advice(
                "s",
                "loan-a",
                "2026-06-19 15:00:00",
                file_fee_usd=200,
                pairoff_pnl_usd=400,
                **prices,
            )
        ],
    )
    gain = get_single_row(sale.gos_load_job(spark, feeds.folder))
    assert (gain.carry_usd, gain.nim_usd, gain.gos_usd, gain.slippage_usd) == (
        1_200,
        200,
        4_200,
        1_200,
    )
    assert (gain.gos_pts, gain.slippage_pts) == pytest.approx((1.05, 0.30))

    steps = (
        sale.gos_slippage_waterfall(spark, feeds.folder).orderBy("step_no").collect()
    )
    assert [step.amount_usd for step in steps] == [
        1_000,
        4_000,
        -2_000,
        -1_200,
        -1_200,
        200,
        400,
        0,
    ]
    assert steps[-1].running_usd == gain.slippage_usd


def test_best_execution_deducts_carry_and_excludes_retained_servicing_from_cash_basis(
    spark, deliver
):
    # Dwell time is 10 days for FAST, 46 for SLOW and 28 on average. At 7.2%, carry is 0.02 points per day.
    sales = {"a": ("FAST", "2026-05-11"), "b": ("SLOW", "2026-06-16")}
    bids = [("FAST", 102, False), ("SLOW", "102.5", False), ("KEEP", "102.6", True)]
    base_quote = {"loan_id": "loan-b", "quote_ts": "2026-05-02 10:00:00"}
    feeds = deliver(
        funded_loans=[
            make_funding(lock_id, "2026-05-01 23:00:00") for lock_id in sales
        ],
        warehouse_draws=[
            draw("1", "loan-b", "2026-05-01"),
            draw("2", "loan-b", "2026-05-01", warehouse_rate="0.072"),
        ],
        loan_sales=[
            make_purchase_advice(
                lock_id,
                f"loan-{lock_id}",
                f"{day} 10:00:00",
                route_code=route,
                msr_fv_pts=1 if lock_id == "a" else None,
            )
            for lock_id, (route, day) in sales.items()
        ],
        best_ex_quotes=[
            base_quote | dict(zip(("route_code", "net_price_pts", "includes_msr"), bid))
            for bid in bids
        ],
    )
    routes = (
        sale.best_execution_after_carry(spark, feeds.folder).orderBy("basis").collect()
    )
    assert [(row.basis, row.best_route, *map(float, row[4:])) for row in routes] == [
        ("cash", "FAST", 0.2, 101.8, 0.22, 880),
        ("economic", "KEEP", 0.56, 102.04, 0.46, 1_840),
    ]


def test_loan_ages_out_of_borrowing_base_on_day_30(spark, deliver):
    feeds = deliver(
        funded_loans=[make_funding("a", "2026-05-30 10:00:00")] * 2,
        warehouse_draws=[
            draw(
                "1", "loan-a", "2026-05-30", draw_upb=390_000, repay_date="2026-06-30"
            ),
            draw(
                "2", "loan-unknown", "2026-06-28", draw_upb=1_000, advance_rate="0.95"
            ),
        ],
    )
    borrowing_base = (
        sale.warehouse_borrowing_base(spark, feeds.folder)
        .where("as_of_date >= '2026-06-27'")
        .orderBy("as_of_date")
    )
    assert borrowing_base.select(
        "n_unknown", "own_cash_usd", "borrowing_base_usd", "shortfall_usd"
    ).collect() == [
        (0, 10_000, 392_000, 0),
        (1, 10_000, 380_000, 11_000),
        (1, 10_000, 0, 391_000),
        (1, 0, 0, 1_000),
    ]
