"""Tests for allocating lots to coupons and closings to credit lines, checked against brute force and worked examples."""

import itertools
import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ratelock.operators.first_fit import first_fit
from ratelock.operators.lot_search import Leg, find_min_lot_plan
from ratelock.plans import intraday
from ratelock.settings import HedgePolicy
from ratelock.sources.literals import create_literal_table
from tests.made_up import make_status_change, draw, make_lock, make_mark, make_trade


def spans(bound: int, max_width: int):
    return st.tuples(st.integers(-bound, bound), st.integers(-1, max_width)).map(
        lambda pair: (pair[0], sum(pair))
    )


@settings(deadline=None, database=None, max_examples=1500)
@given(
    st.lists(
        st.builds(Leg, st.sampled_from([1, -1]), st.integers(0, 4), st.integers(1, 12)),
        max_size=5,
    ),
    spans(4, 8),
    spans(25, 3),
)
def test_lot_search_matches_brute_force_minimum(legs, net_lots, net_weight):
    feasible_plans = [
        plan
        for plan in itertools.product(
            *[range(0, leg.sign * (leg.max_lots + 1), leg.sign) for leg in legs]
        )
        if net_lots[0] <= sum(plan) <= net_lots[1]
        and net_weight[0]
        <= sum(lots * leg.weight for lots, leg in zip(plan, legs))
        <= net_weight[1]
    ]
    actual = find_min_lot_plan(legs, net_lots, net_weight)
    assert (actual is None) == (not feasible_plans)
    if feasible_plans:
        assert tuple(actual) in feasible_plans and sum(map(abs, actual)) == min(
            sum(map(abs, plan)) for plan in feasible_plans
        )


def test_lot_search_scales_to_many_coupons_with_large_tickets():
    legs = [Leg(1 if n % 3 else -1, 100, 40_000 + 1_237 * n) for n in range(15)]
    plan = find_min_lot_plan(legs, (300, 320), (19_000_000, 19_100_000))
    assert 300 <= sum(plan) <= 320
    assert (
        19_000_000
        <= sum(lots * leg.weight for lots, leg in zip(plan, legs))
        <= 19_100_000
    )
    assert (
        find_min_lot_plan(
            [leg._replace(weight=2 * leg.weight) for leg in legs],
            (0, 50),
            (1_000_001, 1_000_001),
        )
        is None
    )


def test_desk_rebalance_trades_minimum_lots_to_meet_limits(spark, deliver):
    # Short notional and duration per coupon. Book DV01 is 15,600 and hedge DV01 is 11,200; the tolerance is 780.
    coupons = {"long": (4_000_000, 6), "short": (7_000_000, 4), "over": (12_000_000, 5)}
    feeds = deliver(
        rate_locks=[
            make_lock(coupon, coupon_bucket=coupon, original_upb=10_000_000)
            for coupon in coupons
        ],
        lock_status_hist=[
            make_status_change(coupon, "2026-06-30 10:00:00", "funded")
            for coupon in coupons
        ],
        hedge_trades=[
            make_trade(c, "2026-06-30 10:00:00", coupon_bucket=c, notional=n)
            for c, (n, _) in coupons.items()
        ],
        tba_marks=[
            make_mark("2026-06-30 21:00:00", 101, coupon_bucket=c, tba_eff_duration=d)
            for c, (_, d) in coupons.items()
        ],
    )
    # 18 lots at 150 DV01 each take the long coupon to its limit, and 10 lots at 100 cover the remaining 920.
    plans_df = intraday.desk_rebalance(spark, feeds.folder).drop("print_ts").distinct()
    assert sorted(plans_df.collect()) == [
        (c, "restored", 28, lots) for c, lots in zip(sorted(coupons), (18, 0, 10))
    ]
    capped_df = intraday.desk_rebalance(
        spark, feeds.folder, policy=HedgePolicy(max_ticket=3_700_000)
    )
    assert capped_df.drop("print_ts", "coupon_bucket").distinct().collect() == [
        ("infeasible", None, 0)
    ]


def test_desk_rebalance_returns_no_plans_for_empty_input(spark, deliver):
    assert intraday.desk_rebalance(spark, deliver().folder).isEmpty()


def test_first_fit_matches_reference_implementation_on_skewed_data(spark):
    rng = random.Random(3)
    items = [
        (max(rng.randint(-40, 20), 0), n, Decimal(rng.choice([0, 1, 5, 40, 333])))
        for n in range(30_000)
    ]
    bins = [
        (g, b, Decimal(rng.choice([0, 500, 9_000, 400_000])))
        for g in range(20)
        for b in "abcd"[: 4 - g % 4]
    ]
    capacities, expected = defaultdict(dict), []
    for group, bin_id, capacity in bins:
        capacities[group][bin_id] = capacity
    for group, item_id, size in (item for item in items if item[0] in capacities):
        assigned_bin = min(
            (
                bin_id
                for bin_id, capacity in capacities[group].items()
                if capacity >= size
            ),
            default=None,
        )
        expected.append((group, item_id, size, assigned_bin))
        if assigned_bin:
            capacities[group][assigned_bin] -= size

    actual_df = first_fit(
        create_literal_table(spark, items, "g int, n int, need decimal(18,2)"),
        create_literal_table(spark, bins, "g int, bin string, room decimal(18,2)"),
        ["g"],
        ["n"],
        ["bin"],
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)
