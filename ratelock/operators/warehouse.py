"""Warehouse credit facilities that finance loans from funding to sale: interest, terms and balances."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    datediff,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from ratelock.functions.money import usd
from ratelock.functions.nulls import null_to_zero
from ratelock.functions.times import DateRange
from ratelock.operators.skew import lookup_join
from ratelock.operators.timeline import (
    forward_fill,
    explode_range,
    latest_per_key,
    versions,
)
from ratelock.settings import AGED_DAYS

FACILITY_TERMS = ("committed_capacity", "advance_rate", "spread_bps")

_DAYS_PER_YEAR = 360
_FACILITY_DAY_KEYS = ["as_of_date", "facility_code"]


def with_draw_carry(
    draws: DataFrame, fundings: DataFrame, as_of_date: date
) -> DataFrame:
    """Add each draw's interest cost and net interest margin, accrued until repayment, or `as_of_date` if unpaid."""
    accrual_days = greatest(
        datediff(coalesce("repay_date", lit(as_of_date)), "fund_date"), lit(0)
    )
    warehouse_rate = col("warehouse_rate")
    net_rate = col("note_rate") - warehouse_rate

    def accrue_usd(rate: Column) -> Column:
        # The narrow cast leaves the quotient with 12 decimal places, enough to round half cents exactly.
        return usd(
            (col("draw_upb") * (rate * accrual_days).cast("decimal(15,6)"))
            / _DAYS_PER_YEAR
        )

    def accrue_points(rate: Column) -> Column:
        return (rate * accrual_days * 100).cast("double") / _DAYS_PER_YEAR

    return lookup_join(
        draws, fundings.select("loan_id", "note_rate").distinct(), "loan_id", "left"
    ).withColumns(
        {
            "days_on_line": accrual_days,
            "carry_usd": accrue_usd(warehouse_rate),
            "nim_usd": accrue_usd(net_rate),
            "carry_pts": accrue_points(warehouse_rate),
            "nim_pts": accrue_points(net_rate),
        }
    )


def get_loan_facility_by_day(draws: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the facility financing each loan on each day, using the latest draw where several overlap."""
    start_date = greatest("fund_date", lit(date_range.first))
    end_date = least(col("repay_date") - 1, lit(date_range.last))
    daily_draws = draws.select(
        "loan_id",
        explode_range(start_date, end_date).alias("as_of_date"),
        "fund_date",
        "draw_id",
        "facility_code",
    )
    return latest_per_key(
        daily_draws, ["loan_id", "as_of_date"], ["fund_date", "draw_id"]
    ).drop("fund_date", "draw_id")


def with_facility(
    book: DataFrame, loans: DataFrame, draws: DataFrame, date_range: DateRange
) -> DataFrame:
    """Add to each funded row the `facility_code` of the facility financing its loan on that date.

    `loans` holds the `lock_id` and `loan_id` of every funded row. It is used to aggregate facilities into one row per
    lock, with at most one map entry per loan and day, so a book already partitioned by lock is not reshuffled.
    """

    def collect_map(key: str, value: str) -> Column:
        return map_from_entries(collect_list(struct(key, value)))

    facilities_by_lock = (
        get_loan_facility_by_day(draws, date_range)
        .groupBy("loan_id")
        .agg(collect_map("as_of_date", "facility_code").alias("lines_by_day"))
        .join(loans.select("lock_id", "loan_id").distinct(), "loan_id")
        .groupBy("lock_id")
        .agg(collect_map("loan_id", "lines_by_day").alias("lines_by_loan"))
    )
    facility_code = try_element_at(
        try_element_at("lines_by_loan", "loan_id"), "as_of_date"
    )
    return (
        book.join(facilities_by_lock.hint("merge"), "lock_id", "left")
        .withColumn("facility_code", when(col("is_funded"), facility_code))
        .drop("lines_by_loan")
    )


def build_facility_versions(draws: DataFrame) -> DataFrame:
    """Build SCD Type 2 history of each facility's terms from each day's last draw with complete terms."""
    complete_draws = draws.dropna(subset=list(FACILITY_TERMS)).select(
        "facility_code",
        col("fund_date").alias("effective_from"),
        "draw_id",
        *FACILITY_TERMS,
    )
    daily_terms = latest_per_key(
        complete_draws, ["facility_code", "effective_from"], ["draw_id"]
    )
    return versions(daily_terms, "facility_code", FACILITY_TERMS)


def forward_fill_facility_terms(
    facilities: DataFrame, end_date: date, *terms: str
) -> DataFrame:
    """Forward-fill the given terms of each facility for every day from its first version through `end_date`."""
    term_versions = facilities.select(
        col("effective_from").alias("as_of_date"), "facility_code", *terms
    )
    return forward_fill(term_versions, ["facility_code"], "as_of_date", end_date)


def _compute_outstanding_totals(
    draws: DataFrame,
    date_range: DateRange,
    amounts: Mapping[str, Column],
    aged_amounts: Mapping[str, Column],
    aged_days: int,
) -> DataFrame:
    """Sum `amounts` over outstanding draws and `aged_amounts` over aged ones, per facility and day since its first draw.

    A draw changes its facility's balances at most three times: when it funds, ages and is repaid. These deltas are
    summed per facility and day, and the balances are their running totals, so draws are never exploded into daily rows.
    """
    fund_date = col("fund_date")
    repay_date = col("repay_date")
    aged_date = fund_date + aged_days
    aged_amounts = {
        name: when(repay_date.isNull() | (repay_date > aged_date), amount)
        for name, amount in aged_amounts.items()
    }
    all_amounts = {**amounts, **aged_amounts}

    def build_delta(event_date: Column, changes: Mapping[str, Column]) -> Column:
        return struct(
            event_date.alias("moved_on"),
            *[usd(lit(changes.get(name))).alias(name) for name in all_amounts],
        )

    repayment = {name: -amount for name, amount in all_amounts.items()}
    deltas = array(
        build_delta(fund_date, amounts),
        build_delta(aged_date, aged_amounts),
        build_delta(
            when(repay_date.isNotNull(), greatest(repay_date, fund_date)), repayment
        ),
    )
    cumulative_window = Window.partitionBy("facility_code").orderBy("as_of_date")
    balances = (
        draws.select("facility_code", inline(deltas))
        .where(col("moved_on") <= date_range.last)
        .withColumn("as_of_date", greatest("moved_on", lit(date_range.first)))
        .groupBy(*_FACILITY_DAY_KEYS)
        .agg(
            *[
                usd(null_to_zero(F.sum(F.sum(name)).over(cumulative_window))).alias(
                    name
                )
                for name in all_amounts
            ]
        )
    )
    return forward_fill(balances, ["facility_code"], "as_of_date", date_range.last)


def compute_daily_balances(
    draws: DataFrame, facilities: DataFrame, date_range: DateRange
) -> DataFrame:
    """Compute each facility's outstanding, aged and available amounts for every day since its first draw."""
    amounts = {"n_draws": lit(1), "outstanding": col("draw_upb")}
    return (
        _compute_outstanding_totals(
            draws, date_range, amounts, {"aging_30plus_upb": col("draw_upb")}, AGED_DAYS
        )
        .join(
            forward_fill_facility_terms(
                facilities, date_range.last, "committed_capacity"
            ),
            _FACILITY_DAY_KEYS,
            "left",
        )
        .select(
            *_FACILITY_DAY_KEYS,
            col("n_draws").cast("long"),
            "committed_capacity",
            "outstanding",
            usd(col("committed_capacity") - col("outstanding")).alias("available"),
            "aging_30plus_upb",
        )
    )


def borrowing_base(
    draws: DataFrame,
    fundings: DataFrame,
    facilities: DataFrame,
    date_range: DateRange,
    aged_days: int = AGED_DAYS,
) -> DataFrame:
    """Compute the lender's own cash, the borrowing base and the shortfall (draws above the base) per facility and day.

    A draw's collateral is its loan's funded balance, and own cash is the portion not covered by the draw.
    The borrowing base is the day's advance rate times the non-aged collateral. A draw with no amount or no collateral
    is counted in `n_unknown` and adds nothing to the base. If facility terms are missing, base and shortfall are null.
    """
    own_cash = col("funded_upb") - col("draw_upb")
    collateral = when(own_cash.isNotNull(), col("funded_upb"))
    amounts = {
        "n_unknown": own_cash.isNull().cast("int"),
        "outstanding": col("draw_upb"),
        "collateral_upb": collateral,
        "own_cash_usd": own_cash,
    }
    draws_with_collateral = lookup_join(
        draws, fundings.select("loan_id", "funded_upb").distinct(), "loan_id", "left"
    )
    base = usd(col("eligible_upb") * col("advance_rate"))
    excess = col("outstanding") - base
    return (
        _compute_outstanding_totals(
            draws_with_collateral,
            date_range,
            amounts,
            {"aged_upb": collateral},
            max(aged_days, 0),
        )
        .withColumn("eligible_upb", usd(col("collateral_upb") - col("aged_upb")))
        .join(
            forward_fill_facility_terms(facilities, date_range.last, "advance_rate"),
            _FACILITY_DAY_KEYS,
            "left",
        )
        .withColumn("n_unknown", col("n_unknown").cast("long"))
        .withColumns(
            {
                "borrowing_base_usd": base,
                "shortfall_usd": usd(when(excess < 0, 0).otherwise(excess)),
            }
        )
    )
