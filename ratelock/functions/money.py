"""Exact decimal arithmetic for monetary amounts.

Prices are points of par, so dollars = principal * points / 100. Dollar amounts are computed at full
precision and rounded once, to cents, with ties away from zero. Only ratios are floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from ratelock.functions.nulls import null_to_zero

USD = "decimal(18,2)"
POINTS = "decimal(12,6)"
PROBABILITY = "decimal(8,6)"
DURATION = "decimal(8,4)"

# Spark reduces a product's scale if its precision exceeds 38. These types are lossless and stay within that limit.
_USD_PER_POINT = "decimal(24,10)"
_POINT_SPAN = "decimal(13,6)"

_PERCENT = Decimal("0.01")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def usd(amount: Column | str) -> Column:
    """Round to cents."""
    return _to_column(amount).cast(USD)


def total(amount: Column | str) -> Column:
    """Sum dollar amounts, ignoring nulls. Return 0 if there are no values."""
    return usd(null_to_zero(F.sum(amount)))


def totals(*names: str) -> list[Column]:
    """Return the `total` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def sparse_sum(amount: Column | str) -> Column:
    """Like `total`, for whole-cent amounts that are mostly null. Summing integers avoids overhead on nulls."""
    cents = F.sum((_to_column(amount) * 100).cast("long"))
    return usd(null_to_zero(cents) * _PERCENT)


def points_to_usd(
    upb: Column | str, points: Column | str, weight: Column | str | None = None
) -> Column:
    """Convert points on a principal balance to dollars, optionally weighted by a probability."""
    per_point = _to_column(upb) * _PERCENT
    if weight is not None:
        per_point = (per_point * _to_column(weight)).cast(_USD_PER_POINT)
    return usd(per_point * _to_column(points).cast(_POINT_SPAN))


def dv01(
    upb: Column | str, duration: Column | str, weight: Column | str | None = None
) -> Column:
    """Return the dollar loss when yields rise one basis point, which lowers the price by duration / 100 points."""
    return points_to_usd(upb, _to_column(duration) * _PERCENT, weight)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero.

    Dollars are scaled to whole cents, which doubles represent exactly, so a ratio that is exactly at a
    threshold compares equal to that threshold.
    """
    return try_divide(
        (_to_column(numerator) * 100).cast("double"),
        (_to_column(denominator) * 100).cast("double"),
    )


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Compute the weighted mean over rows where both value and weight are non-null."""
    value = _to_column(value)
    weight = _to_column(weight)
    return safe_divide(F.sum(weight * value), F.sum(when(value.isNotNull(), weight)))


def clip(value: Column, low: Decimal, high: Decimal) -> Column:
    """Clamp a value to [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
