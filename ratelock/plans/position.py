"""Position and hedge queries: coupon and desk positions, policy checks and what-if scenarios."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ratelock.functions.times import DateRange
from ratelock.jobs.hedge import load_trades, publish_lots, publish_marks
from ratelock.jobs.snapshot import publish_positions
from ratelock.mart import tables
from ratelock.mart.store import Mart
from ratelock.operators import reports, scenarios
from ratelock.operators.book import daily_book
from ratelock.operators.demand import estimate_lock_response
from ratelock.operators.hedge import (
    daily_pairoff_cash,
    marked_lots_by_day,
    open_lots_by_day,
)
from ratelock.operators.metrics import position_metrics
from ratelock.operators.position import (
    flag_policy_breaches,
    compute_coupon_position,
    compute_desk_position,
    compute_hedge_targets,
)
from ratelock.plans.book import build_valued_book
from ratelock.plans.defaults import (
    HISTORY,
    LAST_CLOSE,
    POLICIES,
    PRICE_SHOCKS,
    SHEET_MOVES,
)
from ratelock.settings import VOLUME_RESPONSE, HedgePolicy, VolumeResponse
from ratelock.sources.feeds import Feeds


def _build_coupon_position(feeds: Feeds, days: DateRange) -> DataFrame:
    return compute_coupon_position(
        build_valued_book(feeds, days),
        marked_lots_by_day(feeds.trades, feeds.marks, days),
    )


def position_by_coupon(
    spark: SparkSession, folder: str, *, days: DateRange = HISTORY
) -> DataFrame:
    """Publish and return the book and hedge positions by day and coupon."""
    feeds = Feeds(spark, folder)
    mart = Mart.scratch(spark)
    publish_positions(feeds, mart, days, build_valued_book(feeds, days))
    return mart.read(tables.POSITION)


def daily_position(
    spark: SparkSession, folder: str, *, days: DateRange = HISTORY
) -> DataFrame:
    """Return the daily desk-level position and hedge coverage."""
    return compute_desk_position(_build_coupon_position(Feeds(spark, folder), days))


def morning_sheet(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Return a single-row morning summary of book size and hedge coverage."""
    return reports.morning_sheet(
        _build_coupon_position(Feeds(spark, folder), DateRange.ending(day)), day
    )


def coupon_drill(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Rank coupons by the DV01 gap between the hedge and the book on `day`."""
    return reports.coupon_drill(
        _build_coupon_position(Feeds(spark, folder), DateRange.ending(day)), day
    )


def coverage_policy_check(
    spark: SparkSession,
    folder: str,
    *,
    days: DateRange = HISTORY,
    policies: Mapping[date, HedgePolicy] = POLICIES,
) -> DataFrame:
    """Check daily hedge ratios against the policy in effect on each date."""
    return flag_policy_breaches(daily_position(spark, folder, days=days), policies)


def hedge_target(
    spark: SparkSession,
    folder: str,
    *,
    days: DateRange = HISTORY,
    coverage: Decimal = Decimal(1),
) -> DataFrame:
    """Compute the target short position and its gap to the actual position by day and coupon."""
    feeds = Feeds(spark, folder)
    return compute_hedge_targets(
        compute_coupon_position(
            build_valued_book(feeds, days), open_lots_by_day(feeds.trades, days)
        ),
        coverage,
    )


def metrics_position(
    spark: SparkSession,
    folder: str,
    *,
    days: DateRange = HISTORY,
    grains: Sequence[str] = ("day", "month", "all"),
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate the governed position measures at the requested grains."""
    return position_metrics(daily_position(spark, folder, days=days), grains, measures)


def hedge_lot_snapshot(
    spark: SparkSession, folder: str, *, days: DateRange = HISTORY
) -> DataFrame:
    """Publish and return the daily snapshot of open hedge lots, marked to market."""
    mart = Mart.scratch(spark)
    publish_lots(Feeds(spark, folder), mart, days)
    return mart.read(tables.HEDGE_LOT).drop("contract_key")


def hedge_pairoff_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Load the trade blotter and compute the daily cash realized from pair-offs."""
    mart = Mart.scratch(spark)
    load_trades(Feeds(spark, folder), mart)
    return daily_pairoff_cash(mart.read(tables.HEDGE_TRADE))


def tba_mark_path(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return each coupon's TBA price history at print and daily grain."""
    mart = Mart.scratch(spark)
    publish_marks(Feeds(spark, folder), mart)
    return mart.read(tables.MARK).drop("period_date")


def what_if_coverage(
    spark: SparkSession,
    folder: str,
    *,
    day: date = LAST_CLOSE,
    shocks: Sequence[Decimal] = PRICE_SHOCKS,
) -> DataFrame:
    """Simulate coverage and net value per coupon on `day` under each price shock."""
    feeds = Feeds(spark, folder)
    days = DateRange.ending(day)
    lots = marked_lots_by_day(feeds.trades, feeds.marks, days)
    return scenarios.simulate_price_shocks(
        daily_book(feeds.locks, feeds.history, days), lots, feeds.grids, day, shocks
    )


def rate_sheet_response(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Estimate how each channel's application-to-lock rate responds to rate sheet pricing relative to competitors."""
    feeds = Feeds(spark, folder)
    return estimate_lock_response(feeds.sheet_views, feeds.sheets, day).drop(
        "edge_squares"
    )


def what_if_rate_sheet(
    spark: SparkSession,
    folder: str,
    *,
    day: date = LAST_CLOSE,
    moves: Sequence[Decimal] = SHEET_MOVES,
    run_rate_days: int = 90,
    prior: VolumeResponse = VOLUME_RESPONSE,
) -> DataFrame:
    """Simulate lock volume, margin and fallout by channel for each rate sheet move.

    Volume uses the response estimated from applications, relying on `prior` where there is too little data.
    """
    feeds = Feeds(spark, folder)
    run_rates = scenarios.compute_lock_run_rates(
        feeds.locks, feeds.marks, DateRange.ending(day, run_rate_days - 1), prior
    )
    if feeds.has("sheet_views") and feeds.has("rate_sheets"):
        measured_response = estimate_lock_response(feeds.sheet_views, feeds.sheets, day)
        run_rates = scenarios.with_measured_response(
            run_rates, measured_response, prior
        )
    book = daily_book(feeds.locks, feeds.history, DateRange.ending(day))
    return scenarios.simulate_sheet_moves(book, run_rates, feeds.grids, day, moves)
