"""Position balances and coverage ratios for the book (locks and unsold loans) and its hedge lots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from ratelock.functions.money import safe_divide, total, totals, usd, weighted_mean
from ratelock.settings import HedgePolicy

# Balances are semi-additive: sum them within a date or print, never across dates or prints.
BALANCES = (
    "locked_upb_gross",
    "locked_ptwlv",
    "hfs_upb",
    "hedgeable_upb",
    "econ_usd",
    "book_mtm_usd",
    "book_dv01_usd",
    "tba_short_upb",
    "hedge_mtm_usd",
    "hedge_dv01_usd",
    "net_mtm_usd",
)
_BOOK_VALUE_COLUMNS = (
    "econ_usd",
    "book_mtm_usd",
    "book_dv01_usd",
    "expected_lock_margin_usd",
)
_LOT_COLUMN_ALIASES = {
    "short_upb": "tba_short_upb",
    "mtm_usd": "hedge_mtm_usd",
    "dv01_usd": "hedge_dv01_usd",
}


def book_volume_aggregates() -> list[Column]:
    """Return aggregate expressions for a valued book's gross open, weighted open and held-for-sale volume."""
    is_funded = col("is_funded")
    return [
        total(when(~is_funded, col("current_upb"))).alias("locked_upb_gross"),
        total(when(~is_funded, col("pt_weighted_upb"))).alias("locked_ptwlv"),
        total(when(is_funded, col("current_upb"))).alias("hfs_upb"),
    ]


def aggregate_book(book: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate valued book rows by `group_keys` and hedge coupon."""
    return book.groupBy(
        *group_keys, col("hedge_coupon_bucket").alias("coupon_bucket")
    ).agg(
        *book_volume_aggregates(),
        *totals(*_BOOK_VALUE_COLUMNS),
        weighted_mean("locked_margin_pts", "current_upb").alias(
            "wavg_locked_margin_pts"
        ),
    )


def aggregate_hedge(lots: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate hedge lots by `group_keys` and coupon. Lots not marked to market yield only the short balance."""
    sum_exprs = [
        total(name).alias(alias)
        for name, alias in _LOT_COLUMN_ALIASES.items()
        if name in lots.columns
    ]
    return lots.groupBy(*group_keys, "coupon_bucket").agg(*sum_exprs)


def combine_book_and_hedge(
    book: DataFrame, hedge: DataFrame, group_key: str
) -> DataFrame:
    """Combine book and hedge totals into one row per `group_key` and coupon, zero-filling a missing side."""
    combined = book.unionByName(hedge, allowMissingColumns=True)
    sum_columns = [
        name
        for name in (*BALANCES, "expected_lock_margin_usd")
        if name in combined.columns
    ]
    mean_exprs = [
        F.max(name).alias(name)
        for name in ("wavg_locked_margin_pts",)
        if name in combined.columns
    ]
    position = (
        combined.groupBy(group_key, "coupon_bucket")
        .agg(*totals(*sum_columns), *mean_exprs)
        .withColumn("hedgeable_upb", usd(col("locked_ptwlv") + col("hfs_upb")))
    )
    if "hedge_mtm_usd" not in sum_columns:
        return position
    return position.withColumn(
        "net_mtm_usd", usd(col("book_mtm_usd") + col("hedge_mtm_usd"))
    )


def compute_coupon_position(
    book: DataFrame, lots: DataFrame, group_key: str = "as_of_date"
) -> DataFrame:
    """Compute the position per hedge coupon and `group_key`, which must be a column of both inputs."""
    return combine_book_and_hedge(
        aggregate_book(book, [group_key]), aggregate_hedge(lots, [group_key]), group_key
    )


def pt_coverage() -> Column:
    """Return the TBA short as a share of hedgeable volume (the volume expected to be sold)."""
    return safe_divide("tba_short_upb", "hedgeable_upb").alias("pt_coverage")


def duration_coverage() -> Column:
    """Return hedge DV01 as a share of book DV01."""
    return safe_divide("hedge_dv01_usd", "book_dv01_usd").alias("duration_coverage")


def net_dv01_share() -> Column:
    """Return the unhedged share of book DV01."""
    return safe_divide(
        col("book_dv01_usd") - col("hedge_dv01_usd"), "book_dv01_usd"
    ).alias("net_dv01_pct")


def compute_desk_position(
    position: DataFrame, group_key: str = "as_of_date"
) -> DataFrame:
    """Sum balances across coupons and compute the ratios from those totals."""
    desk_totals = position.groupBy(group_key).agg(*totals(*BALANCES))
    return desk_totals.select("*", pt_coverage(), duration_coverage(), net_dv01_share())


def compute_hedge_targets(
    position: DataFrame, target_coverage: Decimal = Decimal(1)
) -> DataFrame:
    """Compute the short each coupon needs to reach `target_coverage`. A positive gap is the amount left to sell."""
    target_short = usd(col("hedgeable_upb") * target_coverage)
    return position.select(
        "as_of_date",
        "coupon_bucket",
        "hedgeable_upb",
        "tba_short_upb",
        target_short.alias("target_short_upb"),
        usd(target_short - col("tba_short_upb")).alias("gap_upb"),
    )


def flag_policy_breaches(
    desk_position: DataFrame, policies: Mapping[date, HedgePolicy]
) -> DataFrame:
    """Flag breaches of the policy in effect on each date. `policies` is keyed by effective date."""
    breach_flags = lit(None).cast(
        "struct<policy_as_of: date, coverage_breach: boolean, dv01_breach: boolean>"
    )
    for effective_date, policy in sorted(policies.items()):
        policy_flags = struct(
            lit(effective_date).alias("policy_as_of"),
            is_coverage_breach(policy).alias("coverage_breach"),
            is_dv01_breach(policy).alias("dv01_breach"),
        )
        breach_flags = when(
            col("as_of_date") >= effective_date, policy_flags
        ).otherwise(breach_flags)
    return desk_position.withColumn("verdict", breach_flags).select(
        "as_of_date",
        "verdict.policy_as_of",
        safe_divide("tba_short_upb", col("locked_upb_gross") + col("hfs_upb")).alias(
            "gross_coverage"
        ),
        "pt_coverage",
        "duration_coverage",
        "net_dv01_pct",
        "verdict.coverage_breach",
        "verdict.dv01_breach",
    )


def is_coverage_breach(
    policy: HedgePolicy, coverage_col: str = "pt_coverage"
) -> Column:
    """Return whether coverage is outside the policy band. The band includes its bounds."""
    return ~col(coverage_col).between(
        float(policy.coverage_low), float(policy.coverage_high)
    )


def is_dv01_breach(policy: HedgePolicy) -> Column:
    """Return whether the absolute net DV01 share exceeds the policy limit."""
    return F.abs("net_dv01_pct") > float(policy.max_net_dv01)
