"""Desk-level rebalancing: find the fewest lots across coupons that satisfy the coverage and net DV01 limits.

Per-coupon tickets trade every mismatch, including those that net out across the desk. A plan trades only what the
desk-level limits require. Like tickets, plans are drafts and never affect a later print.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    least,
    lit,
    pmod,
    signum,
    when,
)

from ratelock.functions.money import usd
from ratelock.functions.nulls import null_to_zero
from ratelock.operators.lot_search import Leg, find_min_lot_plan
from ratelock.session import add_package_to_worker_path
from ratelock.settings import POLICY, HedgePolicy

# Durations have four decimals and DV01 is notional * duration / 10,000, so these scales make all values integers.
_WEIGHT_PER_YEAR = 10_000
_WEIGHT_PER_DV01 = 10_000 * _WEIGHT_PER_YEAR

_PLAN_SCHEMA = "print_ts timestamp, coupon_bucket string, total_lots int, lots int"


def _floor_lots(amount: Column, lot_size: int) -> Column:
    """Floor-divide `amount` by `lot_size` using exact arithmetic."""
    return call_function("div", amount - pmod(amount, lit(lot_size)), lit(lot_size))


def _lot_range(low: Column, high: Column, lot_size: int) -> Column:
    return array(-_floor_lots(-low, lot_size), _floor_lots(high, lot_size))


def _plan_print(coupons: pa.Table) -> pa.Table:
    coupons = coupons.sort_by(
        [("mismatch", "descending"), ("coupon_bucket", "ascending")]
    )
    rows = coupons.to_pylist()
    legs = {
        i: Leg(row["sign"], row["max_lots"], row["weight"])
        for i, row in enumerate(rows)
        if row["max_lots"]
    }
    plan = find_min_lot_plan(
        list(legs.values()), rows[0]["net_lots"], rows[0]["net_weight"]
    )
    total_lots = None if plan is None else sum(map(abs, plan))
    lots_by_row = dict(zip(legs, plan or ()))
    return (
        coupons.select(["print_ts", "coupon_bucket"])
        .append_column("total_lots", pa.array([total_lots] * len(rows), pa.int32()))
        .append_column(
            "lots",
            pa.array([lots_by_row.get(i, 0) for i in range(len(rows))], pa.int32()),
        )
    )


def desk_plans(
    positions: DataFrame, marks: DataFrame, policy: HedgePolicy = POLICY
) -> DataFrame:
    """Return a minimal plan's `lots` per market-hours print and coupon: positive to sell, negative to pair off.

    A plan brings desk coverage within the policy band and net DV01 within its limit. Each coupon trades at most one
    ticket, only toward its own book DV01 and without overshooting. It needs a positive duration in `marks`, which has
    one row per print and coupon, to trade at all. Ties between minimal plans are broken by largest mismatch first.
    The `outcome` is `within` (no trade needed), `restored`, or `infeasible` (`total_lots` is null).

    Constraint bounds are computed exactly here. Each search receives only one print's coupons, regardless of book size.
    """
    short_upb, hedgeable_upb, book_dv01, hedge_dv01 = (
        usd(F.sum(name).over(Window.partitionBy("print_no")))
        for name in (
            "tba_short_upb",
            "hedgeable_upb",
            "book_dv01_usd",
            "hedge_dv01_usd",
        )
    )
    dv01_gap = col("book_dv01_usd") - col("hedge_dv01_usd")
    tolerance = book_dv01 * policy.max_net_dv01
    weight = when(
        col("tba_eff_duration") > 0,
        (col("tba_eff_duration") * _WEIGHT_PER_YEAR).cast("long"),
    )
    gap_lots = null_to_zero(
        call_function(
            "div", F.abs(dv01_gap) * _WEIGHT_PER_DV01, weight * policy.lot_size
        )
    )
    coverage_bounds = (
        hedgeable_upb * policy.coverage_low - short_upb,
        hedgeable_upb * policy.coverage_high - short_upb,
    )
    dv01_bounds = (
        (book_dv01 - hedge_dv01 - tolerance) * _WEIGHT_PER_DV01,
        (book_dv01 - hedge_dv01 + tolerance) * _WEIGHT_PER_DV01,
    )
    search_inputs = (
        positions.where(col("print_no") > 0)
        .join(marks, ["print_no", "coupon_bucket"], "left")
        .select(
            "print_no",
            "print_ts",
            "coupon_bucket",
            F.abs(dv01_gap).alias("mismatch"),
            signum(dv01_gap).cast("int").alias("sign"),
            least(gap_lots, lit(policy.max_ticket // policy.lot_size)).alias(
                "max_lots"
            ),
            weight.alias("weight"),
            _lot_range(*coverage_bounds, policy.lot_size).alias("net_lots"),
            _lot_range(*dv01_bounds, policy.lot_size).alias("net_weight"),
        )
    )
    add_package_to_worker_path(positions.sparkSession)
    total_lots = col("total_lots")
    outcome = (
        when(total_lots == 0, "within")
        .when(total_lots > 0, "restored")
        .otherwise("infeasible")
    )
    plans = search_inputs.groupBy("print_no").applyInArrow(_plan_print, _PLAN_SCHEMA)
    return plans.select(
        "print_ts", "coupon_bucket", outcome.alias("outcome"), total_lots, "lots"
    )
