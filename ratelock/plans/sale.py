"""Query plans from funding to sale: warehouse carry and capacity, gain on sale, and best execution."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratelock.functions.times import DateRange
from ratelock.jobs.gains import gains_from, load_gains
from ratelock.jobs.warehouse import (
    publish_balances,
    publish_borrowing_base,
    publish_draws,
    publish_facility_terms,
)
from ratelock.mart import tables, views
from ratelock.mart.store import Mart
from ratelock.operators import reports, sale
from ratelock.operators.metrics import LOAN_DIMENSIONS, loan_metrics
from ratelock.operators.warehouse import compute_daily_balances, build_facility_versions
from ratelock.plans.defaults import HISTORY, LAST_CLOSE, LIVE_DAY
from ratelock.settings import AGED_DAYS
from ratelock.sources.feeds import Feeds


def _load_gains(spark: SparkSession, folder: str, day: date) -> DataFrame:
    return gains_from(Feeds(spark, folder), day)


def hfs_carry(spark: SparkSession, folder: str, *, day: date = LAST_CLOSE) -> DataFrame:
    """Return the published warehouse draws with the interest paid and net interest earned on each."""
    mart = Mart.scratch(spark)
    publish_draws(Feeds(spark, folder), mart, day)
    return mart.read(tables.DRAW).drop(
        "fund_month", "fund_date", "repay_date", "draw_upb", "warehouse_rate"
    )


def facility_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published version history of each warehouse facility's terms."""
    mart = Mart.scratch(spark)
    publish_facility_terms(Feeds(spark, folder), mart)
    return mart.read(tables.FACILITY_VERSION)


def warehouse_balance_daily(
    spark: SparkSession, folder: str, *, days: DateRange = HISTORY
) -> DataFrame:
    """Return the published daily balances for each warehouse facility."""
    mart = Mart.scratch(spark)
    publish_balances(Feeds(spark, folder), mart, days)
    return mart.read(tables.LINE_BALANCE)


def warehouse_borrowing_base(
    spark: SparkSession,
    folder: str,
    *,
    days: DateRange = HISTORY,
    aged_days: int = AGED_DAYS,
) -> DataFrame:
    """Return the published borrowing base per facility and day, including lender equity and over-advances."""
    mart = Mart.scratch(spark)
    publish_borrowing_base(Feeds(spark, folder), mart, days, aged_days)
    return mart.read(tables.BORROWING_BASE)


def warehouse_utilization(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Return each warehouse facility's utilization on `day`."""
    draws = Feeds(spark, folder).draws
    facilities = build_facility_versions(draws)
    return reports.line_utilization(
        compute_daily_balances(draws, facilities, DateRange.ending(day)),
        facilities,
        day,
    )


def gos_load_job(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Run the gain-on-sale load job and return the gain and slippage it writes for each sold loan."""
    mart = Mart.scratch(spark)
    load_gains(Feeds(spark, folder), mart, day)
    return mart.read(tables.GAIN_ON_SALE).select(
        "loan_id",
        "sale_id",
        "channel",
        "product",
        "purpose",
        "sale_date",
        "lock_date",
        "sold_upb",
        "carry_usd",
        "nim_usd",
        "gos_usd",
        "slippage_usd",
        "locked_margin_pts",
        "gos_pts",
        "slippage_pts",
    )


def gos_by_month_channel(
    spark: SparkSession,
    folder: str,
    *,
    day: date = LAST_CLOSE,
    report_date: date = LIVE_DAY,
    months: int = 6,
) -> DataFrame:
    """Summarize recent sold volume, gain, margin and slippage by month and channel."""
    return reports.summarize_gain_by_month_and_channel(
        _load_gains(spark, folder, day), report_date, months
    )


def gos_by_execution(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Compare published gain on sale by investor, route, facility and coupon to find each month's best."""
    mart = Mart.scratch(spark)
    load_gains(Feeds(spark, folder), mart, day)
    return sale.gain_by_execution(views.flat_gains(mart))


def loan_cost_variance(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Return booked versus planned costs per sold loan, with gain and slippage adjusted for the variance."""
    return sale.cost_variance(
        _load_gains(spark, folder, day), Feeds(spark, folder).costs
    )


def gos_slippage_waterfall(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Break down the difference between realized gain and planned margin per sale month and channel."""
    return sale.slippage_waterfall(_load_gains(spark, folder, day))


def gos_quantiles(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Return gain and slippage quantiles per quarter and channel."""
    return sale.gain_quantiles(_load_gains(spark, folder, day))


def gos_economic_bridge(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Reconcile reported gain to economic gain, which values retained servicing and charges interest once."""
    return sale.economic_gain(_load_gains(spark, folder, day))


def metrics_loan_economics(
    spark: SparkSession,
    folder: str,
    *,
    day: date = LAST_CLOSE,
    dimensions: Sequence[str] = LOAN_DIMENSIONS,
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate the governed gain-on-sale measures over every subset of `dimensions`."""
    return loan_metrics(
        _load_gains(spark, folder, day), dimensions, measures, subtotals=True
    )


def best_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's highest-priced route and the price gap to the executed route."""
    feeds = Feeds(spark, folder)
    return sale.best_routes(feeds.quotes, feeds.advices).select(
        "loan_id",
        "n_routes",
        "best_route",
        "taken_route",
        "best_price_pts",
        "taken_price_pts",
        "gap_pts",
        "gap_usd",
    )


def best_execution_after_carry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each loan's best route net of warehouse interest, both with retained servicing value and cash-only."""
    feeds = Feeds(spark, folder)
    return sale.best_routes_after_carry(
        feeds.quotes, feeds.advices, feeds.fundings, feeds.draws
    )


def route_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return best-bid frequency, cost of missed best bids and no-bid frequency per month and route."""
    feeds = Feeds(spark, folder)
    return sale.execution_scorecard(feeds.quotes, feeds.advices)
