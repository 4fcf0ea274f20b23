"""Lock book queries: point-in-time and daily status, pull-through forecasts and valuation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from ratelock.functions.times import DateRange
from ratelock.jobs.close import run_nightly_closes, get_run_start_time
from ratelock.jobs.nightly import run_nightly, get_run_summary
from ratelock.jobs.snapshot import backfill_snapshot, publish_positions
from ratelock.mart import tables
from ratelock.mart.dimensions import build_seeded_dimensions
from ratelock.mart.store import Mart
from ratelock.operators import reports
from ratelock.operators.book import (
    LOCK_CODES,
    daily_book,
    daily_membership,
    estimate_distinct_loans,
    lock_states,
)
from ratelock.operators.eligibility import DECODED, with_note
from ratelock.operators.hedge import open_lots_by_day
from ratelock.operators.position import aggregate_hedge
from ratelock.operators.quality import run_gates
from ratelock.operators.restatement import compute_restatements
from ratelock.operators.valuation import refine_durations, value_daily, with_day_marks
from ratelock.plans.defaults import DURATIONS, HISTORY, LAST_CLOSE, NIGHTLY_CLOSE_DATES
from ratelock.settings import RESTATE_DAYS
from ratelock.sources.feeds import Feeds
from ratelock.sources.literals import create_literal_table

_RISK_COLUMNS = (
    *LOCK_CODES,
    "status_asof",
    "rate_itm_bucket",
    "pt_source",
    "is_funded",
    "pt_forecast",
    "pt_n",
    "pt_grid_date",
    "lock_net_price",
    "borrower_buy_price",
    "net_price_current",
    "price_move_pts",
    "locked_margin_pts",
    "current_margin_pts",
    "tba_price_pts",
    "loan_eff_duration",
    "tba_eff_duration",
    "current_upb",
    "pt_weighted_upb",
    "expected_lock_margin_usd",
    "book_mtm_usd",
    "econ_usd",
    "book_dv01_usd",
)


def build_valued_book(feeds: Feeds, days: DateRange) -> DataFrame:
    """Build and value the daily book for a date range directly from the source feeds."""
    return value_daily(daily_book(feeds.locks, feeds.history, days), feeds.grids, days)


def _build_book_with_note(feeds: Feeds, days: DateRange) -> DataFrame:
    return with_note(
        build_valued_book(feeds, days),
        feeds.eligibility,
        build_seeded_dimensions(feeds.spark, *DECODED),
    )


def lock_asof(spark: SparkSession, folder: str, *, day: date = LAST_CLOSE) -> DataFrame:
    """Return each lock's state as of the end of `day`, derived from its status history."""
    feeds = Feeds(spark, folder)
    return lock_states(feeds.locks, feeds.history, day).select(
        "lock_id",
        "as_of_date",
        *LOCK_CODES,
        "status_asof",
        "current_upb",
        "lock_net_price",
        "borrower_buy_price",
        "net_price_current",
        "days_to_expire",
        "is_funded",
        "is_fallout",
        "is_terminal",
    )


def lock_pt_live(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Return the pull-through forecast and source grid cell for each lock in the book on `day`."""
    return build_valued_book(Feeds(spark, folder), DateRange.ending(day)).select(
        "lock_id",
        "status_asof",
        "rate_itm_bucket",
        "pt_source",
        "price_move_pts",
        "pt_forecast",
        "pt_n",
        "pt_grid_date",
    )


def lock_risk_asof(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Return pull-through-weighted volume, margin, mark-to-market and DV01 for each lock in the book on `day`."""
    feeds = Feeds(spark, folder)
    days = DateRange.ending(day)
    return with_day_marks(build_valued_book(feeds, days), feeds.marks, days).select(
        "lock_id", "as_of_date", *_RISK_COLUMNS
    )


def duration_lookup(
    spark: SparkSession,
    folder: str,
    *,
    day: date = LAST_CLOSE,
    durations: Sequence[tuple] = DURATIONS,
) -> DataFrame:
    """Recompute each lock's DV01 using durations by product and coupon instead of the default."""
    book = build_valued_book(Feeds(spark, folder), DateRange.ending(day))
    return refine_durations(
        book, create_literal_table(spark, durations, tables.PRODUCT_DURATION.columns)
    )


def snapshot_backfill(
    spark: SparkSession, folder: str, *, days: DateRange = HISTORY
) -> DataFrame:
    """Run the backfill job and return the lock snapshot table."""
    mart = Mart.scratch(spark)
    backfill_snapshot(Feeds(spark, folder), mart, days)
    return mart.read(tables.LOCK_SNAPSHOT).select(
        "as_of_date", "lock_id", *_RISK_COLUMNS
    )


def nightly_snapshot_job(
    spark: SparkSession,
    folder: str,
    *,
    days: DateRange = HISTORY,
    restate_days: int = RESTATE_DAYS,
) -> DataFrame:
    """Backfill a new mart, run the nightly job for the last day and return a summary per date."""
    feeds = Feeds(spark, folder)
    mart = Mart.scratch(spark)
    backfill_range = DateRange(days.first, days.last - timedelta(days=1))
    backfill_snapshot(feeds, mart, backfill_range)
    publish_positions(feeds, mart, backfill_range)
    run_id = run_nightly(feeds, mart, days.last, restate_days)
    return get_run_summary(mart, run_id, DateRange.ending(days.last, restate_days))


def nightly_close_job(
    spark: SparkSession,
    folder: str,
    *,
    nights: Sequence[date] = NIGHTLY_CLOSE_DATES,
    first_day: date = HISTORY.first,
    restate_days: int = RESTATE_DAYS,
) -> DataFrame:
    """Run the nightly closes and return each run's published values and revisions per restated date.

    Earlier dates are backfilled first, using the data available when the first run started.
    """
    feeds = Feeds(spark, folder)
    mart = Mart.scratch(spark)
    backfill_range = DateRange(first_day, min(nights) - timedelta(days=1))
    backfill_snapshot(
        feeds.as_known_before(get_run_start_time(min(nights))), mart, backfill_range
    )
    publish_positions(feeds, mart, backfill_range)
    run_nightly_closes(feeds, mart, nights, restate_days)
    return mart.read(tables.PUBLISHED_CLOSE).drop("run_id")


def restatement_audit(
    spark: SparkSession,
    folder: str,
    *,
    days: DateRange = HISTORY,
    restate_days: int = RESTATE_DAYS,
) -> DataFrame:
    """Measure the impact of late-arriving history on each day's book after first publication and after its freeze."""
    feeds = Feeds(spark, folder)
    return compute_restatements(
        feeds.locks, feeds.history, feeds.grids, days, restate_days
    )


def quality_gates(
    spark: SparkSession, folder: str, *, days: DateRange = HISTORY
) -> DataFrame:
    """Return the result and observed value of each data quality gate per day."""
    feeds = Feeds(spark, folder)
    return run_gates(
        build_valued_book(feeds, days),
        aggregate_hedge(open_lots_by_day(feeds.trades, days), ["as_of_date"]),
        days,
    )


def snapshot_with_note(
    spark: SparkSession, folder: str, *, days: DateRange = HISTORY
) -> DataFrame:
    """Enrich the daily book with point-in-time note structure, property type and occupancy."""
    return _build_book_with_note(Feeds(spark, folder), days).select(
        "as_of_date",
        "lock_id",
        "channel",
        "note_structure_code",
        "amortization_type",
        "arm_index",
        "buydown_type",
        "property_type_code",
        "occupancy_code",
        "io_flag",
        "io_term_months",
        "current_upb",
        "pt_weighted_upb",
        "econ_usd",
    )


def open_book_by_note_itm(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Summarize the book on `day` by channel, note structure and moneyness."""
    return reports.summarize_book_by_note_and_moneyness(
        _build_book_with_note(Feeds(spark, folder), DateRange.ending(day)), day
    )


def default_pt_leak(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Summarize the book on `day` by pull-through source to show how much falls back to the default."""
    return reports.book_by_forecast_source(
        build_valued_book(Feeds(spark, folder), DateRange.ending(day)), day
    )


def book_distinct_loans(
    spark: SparkSession, folder: str, *, days: DateRange = HISTORY
) -> DataFrame:
    """Return the approximate distinct count of loans in the book by period and channel."""
    feeds = Feeds(spark, folder)
    return estimate_distinct_loans(daily_membership(feeds.locks, feeds.history, days))
