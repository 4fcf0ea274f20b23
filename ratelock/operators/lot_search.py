"""Find the fewest whole lots, across one print's few coupons, that keep net count and net weight within bounds."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple


class Leg(NamedTuple):
    """A coupon that can trade up to `max_lots` in the direction `sign`, each lot adding `sign` times `weight`."""

    sign: int
    max_lots: int
    weight: int


def _greedy_fill_weight(legs: Sequence[Leg], n_lots: int) -> int:
    """Return the total weight of `n_lots` lots, filling the legs greedily in order."""
    total = 0
    for leg in legs:
        total += min(n_lots, leg.max_lots) * leg.weight
        n_lots -= min(n_lots, leg.max_lots)
    return total


class _Side:
    """The legs in one trade direction, with minimum and maximum total weights for a given lot count."""

    def __init__(self, legs: Sequence[Leg], sign: int) -> None:
        self._legs = sorted(
            (leg for leg in legs if leg.sign == sign), key=lambda leg: leg.weight
        )
        self.counts = range(sum(leg.max_lots for leg in self._legs) + 1)
        # Reallocating lots among the legs changes the total weight only by multiples of this stride.
        self.stride = math.gcd(
            *(leg.weight - self._legs[0].weight for leg in self._legs)
        )

    def lightest(self, n_lots: int) -> int:
        return _greedy_fill_weight(self._legs, n_lots)

    def heaviest(self, n_lots: int) -> int:
        return _greedy_fill_weight(self._legs[::-1], n_lots)


def find_min_lot_plan(
    legs: Sequence[Leg],
    net_lot_bounds: tuple[int, int],
    net_weight_bounds: tuple[int, int],
) -> list[int] | None:
    """Return each leg's signed lot count in a minimal plan, or None if no plan is within both inclusive ranges.

    Sell and buy counts are tried in ascending order of their sum, pruned by their weight bounds. A depth-first
    search then allocates them to the legs. It backtracks only when the range is narrower than the gaps between
    achievable weights, as on a very small book.
    """
    suffix_sides = [
        (_Side(legs[leg_index:], 1), _Side(legs[leg_index:], -1))
        for leg_index in range(len(legs) + 1)
    ]

    @cache
    def allocate_lots(
        leg_index: int, n_sold: int, n_bought: int, low: int, high: int
    ) -> tuple[int, ...] | None:
        sells, buys = suffix_sides[leg_index]
        if n_sold not in sells.counts or n_bought not in buys.counts:
            return None
        min_weight = sells.lightest(n_sold) - buys.heaviest(n_bought)
        max_weight = sells.heaviest(n_sold) - buys.lightest(n_bought)
        first_in_range = max(
            min_weight,
            low + (min_weight - low) % (math.gcd(sells.stride, buys.stride) or 1),
        )
        if first_in_range > min(max_weight, high):
            return None
        if leg_index == len(legs):
            return ()
        sign, max_lots, weight = legs[leg_index]
        for lots in range(
            sign * min(max_lots, n_sold if sign > 0 else n_bought), -sign, -sign
        ):
            remaining_counts = (n_sold - max(lots, 0), n_bought + min(lots, 0))
            remaining_plan = allocate_lots(
                leg_index + 1,
                *remaining_counts,
                low - lots * weight,
                high - lots * weight,
            )
            if remaining_plan is not None:
                return lots, *remaining_plan
        return None

    def iter_candidate_counts(n_sold: int) -> Iterator[tuple[int, int]]:
        sells, buys = suffix_sides[0]
        first = bisect_left(
            buys.counts,
            sells.lightest(n_sold) - net_weight_bounds[1],
            key=buys.heaviest,
        )
        stop = bisect_right(
            buys.counts,
            sells.heaviest(n_sold) - net_weight_bounds[0],
            key=buys.lightest,
        )
        return (
            (n_sold, n_bought)
            for n_bought in range(
                max(first, n_sold - net_lot_bounds[1]),
                min(stop, n_sold - net_lot_bounds[0] + 1),
            )
        )

    if net_weight_bounds[0] > net_weight_bounds[1]:
        return None
    for n_sold, n_bought in heapq.merge(
        *map(iter_candidate_counts, suffix_sides[0][0].counts), key=sum
    ):
        if (plan := allocate_lots(0, n_sold, n_bought, *net_weight_bounds)) is not None:
            return list(plan)
    return None
