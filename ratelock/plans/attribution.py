"""P&L attribution queries: drivers of change in book value and the offsetting hedge P&L."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratelock.functions.times import DateRange
from ratelock.jobs.attribution import publish_attribution, add_hedge_attribution
from ratelock.mart.store import Mart
from ratelock.operators import reports
from ratelock.operators.attribution import (
    PNL_COMPONENTS_WITH_SALE,
    WATERFALL,
    channel_waterfall,
    lock_bridge,
    period_rollup,
)
from ratelock.operators.basis import compute_basis_risk
from ratelock.operators.book import (
    build_book_intervals,
    daily_membership,
    interval_dates,
    explode_intervals,
)
from ratelock.operators.hedge import (
    daily_hedge_mark,
    daily_hedge_pnl,
    marked_lots_by_day,
)
from ratelock.operators.metrics import attribution_metrics
from ratelock.operators.skew import spread
from ratelock.operators.valuation import value_daily
from ratelock.plans.book import build_valued_book
from ratelock.plans.defaults import HISTORY, LIVE_DAY
from ratelock.sources.feeds import Feeds
from ratelock.sources.files import materialize


def _build_channel_waterfall(feeds: Feeds, days: DateRange) -> DataFrame:
    return channel_waterfall(build_valued_book(feeds, days), feeds.fundings, days)


def _build_book_and_dates(feeds: Feeds, days: DateRange) -> tuple[DataFrame, DataFrame]:
    """Build the valued book and its position dates from a single scan of the status history."""
    intervals = materialize(build_book_intervals(feeds.locks, feeds.history, days))
    return value_daily(
        explode_intervals(spread(intervals, "lock_id")), feeds.grids, days
    ), interval_dates(intervals)


def _window_before(report_date: date, n_days: int) -> DateRange:
    return DateRange.ending(report_date - timedelta(days=1), n_days - 1)


def _build_recent_waterfall(feeds: Feeds, window: DateRange) -> DataFrame:
    """Build the window's waterfall with a one-day lookback, or from the full history if that day has no rows."""
    lookback_range = DateRange.ending(window.last, len(window))
    waterfall = _build_channel_waterfall(feeds, lookback_range)
    if (
        HISTORY.first < lookback_range.first
        and waterfall.where(col("as_of_date") == lookback_range.first).isEmpty()
    ):
        waterfall = _build_channel_waterfall(
            feeds, DateRange(HISTORY.first, window.last)
        )
    return reports.build_waterfall_report(waterfall, window)


def pnl_lock_bridge(
    spark: SparkSession, folder: str, *, days: DateRange = HISTORY
) -> DataFrame:
    """Break down each lock's daily change in value by P&L component."""
    feeds = Feeds(spark, folder)
    book, dates = _build_book_and_dates(feeds, days)
    bridge = lock_bridge(book, feeds.fundings, dates)
    return bridge.select(
        "as_of_date", "lock_id", "channel", "bucket", "econ_0", "econ_1", *WATERFALL
    )


def pnl_attribution_channel(
    spark: SparkSession, folder: str, *, days: DateRange = HISTORY
) -> DataFrame:
    """Return the daily P&L waterfall by channel."""
    waterfall = _build_channel_waterfall(Feeds(spark, folder), days)
    return waterfall.select("as_of_date", "channel", "econ_sod", "econ_eod", *WATERFALL)


def pnl_attribution_with_sales(
    spark: SparkSession, folder: str, *, days: DateRange = HISTORY
) -> DataFrame:
    """Return the daily P&L waterfall by channel, splitting out loan sales so fallout reflects only losses."""
    feeds = Feeds(spark, folder)
    book = value_daily(
        explode_intervals(build_book_intervals(feeds.locks, feeds.history, days)),
        feeds.grids,
        days,
    )
    waterfall = channel_waterfall(book, feeds.fundings, days, split_sales=True)
    return waterfall.select(
        "as_of_date",
        "channel",
        "econ_sod",
        "econ_eod",
        "d_econ",
        *PNL_COMPONENTS_WITH_SALE,
        "pnl_residual",
    )


def pnl_hedge_daily(
    spark: SparkSession, folder: str, *, days: DateRange = HISTORY
) -> DataFrame:
    """Compute hedge P&L per position date as the mark-to-market change plus pair-off cash."""
    feeds = Feeds(spark, folder)
    lots = marked_lots_by_day(feeds.trades, feeds.marks, days)
    return daily_hedge_pnl(
        daily_hedge_mark(lots, daily_membership(feeds.locks, feeds.history, days)),
        feeds.trades,
    )


def hedge_basis_risk(
    spark: SparkSession, folder: str, *, days: DateRange = HISTORY
) -> DataFrame:
    """Compute the basis risk between loan and forward prices, and its cost, by month and hedge coupon."""
    feeds = Feeds(spark, folder)
    return compute_basis_risk(*_build_book_and_dates(feeds, days), feeds.marks, days)


def pnl_attribution_job(
    spark: SparkSession, folder: str, *, days: DateRange = HISTORY
) -> DataFrame:
    """Run the attribution job and return the daily desk-level waterfall, including hedge P&L."""
    feeds = Feeds(spark, folder)
    return publish_attribution(
        feeds, Mart.scratch(spark), build_valued_book(feeds, days), days, days
    )


def metrics_attribution(
    spark: SparkSession,
    folder: str,
    *,
    days: DateRange = HISTORY,
    grains: Sequence[str] = ("day", "month", "all"),
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate the governed P&L measures at the requested grains."""
    feeds = Feeds(spark, folder)
    return attribution_metrics(
        add_hedge_attribution(feeds, _build_channel_waterfall(feeds, days), days),
        grains,
        measures,
    )


def period_book_rollup(
    spark: SparkSession, folder: str, *, days: DateRange = HISTORY
) -> DataFrame:
    """Roll up each channel's closing balances and total flows by week, month and quarter."""
    feeds = Feeds(spark, folder)
    return period_rollup(build_valued_book(feeds, days), feeds.fundings, days)


def attribution_window(
    spark: SparkSession, folder: str, *, report_date: date = LIVE_DAY, n_days: int = 10
) -> DataFrame:
    """Return the daily waterfall and unexplained P&L share for the `n_days` before `report_date`."""
    return _build_recent_waterfall(
        Feeds(spark, folder), _window_before(report_date, n_days)
    )


def hedge_offset_window(
    spark: SparkSession, folder: str, *, report_date: date = LIVE_DAY, n_days: int = 10
) -> DataFrame:
    """Measure how much market P&L was offset by hedge mark-to-market in the `n_days` before `report_date`."""
    feeds = Feeds(spark, folder)
    window = _window_before(report_date, n_days)
    waterfall = _build_recent_waterfall(feeds, window)
    lots = marked_lots_by_day(feeds.trades, feeds.marks, window)
    return reports.compute_hedge_mark_offset(
        waterfall, daily_hedge_mark(lots, waterfall)
    )
