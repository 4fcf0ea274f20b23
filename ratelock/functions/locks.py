"""Row-level expressions for lock prices and coupons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract, when

from ratelock.codes import ITM_BUCKETS, ITM_UPPER_BOUNDS
from ratelock.functions.money import POINTS

# Standard coupon code format: agency family, term in years and rate in percent, e.g. UMBS_30_6.0.
_COUPON_CODE_PATTERN = r"\A([A-Z]+)_([0-9]{1,2})_([0-9]{1,2}(?:\.[0-9]{1,3})?)\z"


def current_price() -> Column:
    """Return the current investor price, falling back to the lock price if the lock was never repriced."""
    return coalesce("net_price_current", "lock_net_price")


def price_move() -> Column:
    """Return the price change since lock, in points. A rally is positive and increases fallout risk."""
    return (current_price() - col("lock_net_price")).cast(POINTS)


def locked_margin() -> Column:
    """Return the investor price at lock minus the price promised to the borrower, in points."""
    return (col("lock_net_price") - col("borrower_buy_price")).cast(POINTS)


def itm_bucket(move: Column) -> Column:
    """Map a price move to its moneyness bucket. Null maps to the most conservative bucket."""
    bucket_cases = [
        when(move <= bound, bucket)
        for bucket, bound in zip(ITM_BUCKETS, ITM_UPPER_BOUNDS)
    ]
    return coalesce(*bucket_cases, lit(ITM_BUCKETS[-1]))


def parse_coupon_code(code: str) -> dict[str, Column]:
    """Parse a coupon code into agency family, term and rate. All are null for a nonstandard code."""
    family, years, rate = (
        nullif(regexp_extract(code, _COUPON_CODE_PATTERN, group), lit(""))
        for group in (1, 2, 3)
    )
    return {
        "agency_family": family,
        "term_months": 12 * years.cast("int"),
        "coupon_rate": rate.cast("decimal(6,3)"),
    }
