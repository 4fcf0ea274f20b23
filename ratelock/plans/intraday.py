"""Intraday queries: streaming job outputs and desk analytics for each print (intraday snapshot)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratelock.functions.times import DateRange, PrintSchedule
from ratelock.jobs.desk_card import publish_cards
from ratelock.jobs.live_day import (
    LiveDay,
    log_decisions,
    get_effective_policy,
    upsert_policies,
)
from ratelock.jobs.market_days import run_market_days
from ratelock.mart import tables
from ratelock.mart.store import Mart
from ratelock.operators import decisions, intraday
from ratelock.operators.book import daily_book
from ratelock.operators.hedge import (
    marked_lots_at,
    marked_lots_by_print,
    open_lots_by_day,
    open_lots_by_print,
)
from ratelock.operators.placement import build_closing_placements
from ratelock.operators.position import compute_coupon_position, aggregate_hedge
from ratelock.operators.reports import compare_print_to_close
from ratelock.operators.valuation import value_daily
from ratelock.operators.warehouse import compute_daily_balances, build_facility_versions
from ratelock.plans.defaults import (
    DESK_POLICIES,
    LAST_CLOSE,
    MARKET_DAYS,
    OVERLAY_MINIMUMS,
    PRINTS,
    WEEKDAYS,
)
from ratelock.settings import POLICY, PRINT_LIMITS, HedgePolicy, PrintLimits
from ratelock.sources.feeds import Feeds
from ratelock.sources.files import materialize
from ratelock.streaming.change_log import ChangeLog
from ratelock.streaming.current_book import keep_current_book
from ratelock.streaming.event_log import log_events
from ratelock.streaming.prints import run_prints


def _build_book_spans(feeds: Feeds, schedule: PrintSchedule) -> DataFrame:
    return intraday.book_spans(feeds.locks, feeds.history, feeds.grids, schedule)


def _replay_live_day(
    feeds: Feeds, schedule: PrintSchedule, policy: HedgePolicy, limits: PrintLimits
) -> LiveDay:
    return LiveDay.replayed(feeds, feeds.history, schedule, policy, limits)


def _build_prints_and_closes(
    feeds: Feeds, schedule: PrintSchedule, close_dates: DateRange
) -> tuple[DataFrame, DataFrame]:
    """Build unmarked print positions and the valued book for `close_dates` from one scan of the status history."""
    history = materialize(intraday.compact_history(feeds.history, schedule))
    spans = intraday.book_spans(feeds.locks, history, feeds.grids, schedule)
    positions = intraday.print_positions(
        spans, open_lots_by_print(feeds.trades, schedule), schedule
    )
    return positions, value_daily(
        daily_book(feeds.locks, history, close_dates), feeds.grids, close_dates
    )


def stream_event_prints(spark: SparkSession, folder: str) -> DataFrame:
    """Process all available events in the stream and return the print event log."""
    mart = Mart.scratch(spark)
    log_events(Feeds(spark, folder), mart, count_flows=False)
    return mart.read(tables.PRINT_EVENT).drop("print_date")


def stream_tape_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Process all available events and return new locks, fallout, fundings and renegotiations per print."""
    mart = Mart.scratch(spark)
    log_events(Feeds(spark, folder), mart)
    return mart.read(tables.PRINT_FLOW).drop("print_date")


def stream_lock_now(
    spark: SparkSession, folder: str, *, last_close: date = LAST_CLOSE
) -> DataFrame:
    """Process all available status updates in the stream and return the current book."""
    mart = Mart.scratch(spark)
    keep_current_book(Feeds(spark, folder), mart, last_close)
    return mart.read(tables.CURRENT_BOOK).drop(
        "product", "purpose", "hedge_coupon_bucket", "lock_net_price"
    )


def intraday_print_job(
    spark: SparkSession, folder: str, *, schedule: PrintSchedule = PRINTS
) -> DataFrame:
    """Run the market-hours job and return the day's stored print positions."""
    mart = Mart.scratch(spark)
    run_prints(Feeds(spark, folder), mart, schedule)
    return mart.read(tables.PRINT_POSITION).drop(
        "print_no", "prints_in_day", "print_date"
    )


def print_change_job(
    spark: SparkSession, folder: str, *, schedule: PrintSchedule = PRINTS
) -> DataFrame:
    """Return the day's signed change log: retractions and insertions for the locks that changed at each print."""
    change_log = ChangeLog(Feeds(spark, folder), Mart.scratch(spark), schedule)
    change_log.advance()
    return change_log.changes().drop("print_no", "print_key")


def hedge_book_now(
    spark: SparkSession, folder: str, *, schedule: PrintSchedule = PRINTS
) -> DataFrame:
    """Return the open lots available for pair-off at the day's last print, marked to market."""
    feeds = Feeds(spark, folder)
    return marked_lots_at(feeds.trades, feeds.marks, schedule, schedule.last).select(
        "trade_id",
        "coupon_bucket",
        "side",
        "short_upb",
        "mtm_usd",
        "dv01_usd",
        "price_pts",
        "mark_price_pts",
    )


def intraday_attribution(
    spark: SparkSession,
    folder: str,
    *,
    schedule: PrintSchedule = PRINTS,
    limits: PrintLimits = PRINT_LIMITS,
) -> DataFrame:
    """Compute each print's P&L waterfall since the previous print and since the start of day."""
    feeds = Feeds(spark, folder)
    hedge = aggregate_hedge(
        marked_lots_by_print(feeds.trades, feeds.marks, schedule), ["print_no"]
    )
    return intraday.print_attribution(
        _build_book_spans(feeds, schedule), hedge, feeds.trades, schedule, limits
    )


def intraday_reconcile(
    spark: SparkSession,
    folder: str,
    *,
    schedule: PrintSchedule = PRINTS,
    limits: PrintLimits = PRINT_LIMITS,
) -> DataFrame:
    """Reconcile the day's prints against the close-to-close change for each coupon."""
    positions, closing_book = _build_prints_and_closes(
        Feeds(spark, folder), schedule, DateRange.ending(schedule.day, 1)
    )
    return intraday.reconcile(positions, closing_book, schedule, limits)


def print_vs_sod(
    spark: SparkSession, folder: str, *, schedule: PrintSchedule = PRINTS
) -> DataFrame:
    """Compare each coupon's latest print with the previous close."""
    feeds = Feeds(spark, folder)
    close_dates = DateRange.ending(schedule.previous_day)
    positions, closing_book = _build_prints_and_closes(feeds, schedule, close_dates)
    return compare_print_to_close(
        positions,
        compute_coupon_position(
            closing_book, open_lots_by_day(feeds.trades, close_dates)
        ),
        close_dates.last,
    )


def print_status(
    spark: SparkSession,
    folder: str,
    *,
    schedule: PrintSchedule = PRINTS,
    policy: HedgePolicy = POLICY,
    limits: PrintLimits = PRINT_LIMITS,
) -> DataFrame:
    """Return each print's status (OK, WARN or FAIL) and the reasons for it."""
    return _replay_live_day(Feeds(spark, folder), schedule, policy, limits).status()


def hedge_rebalance(
    spark: SparkSession,
    folder: str,
    *,
    schedule: PrintSchedule = PRINTS,
    policy: HedgePolicy = POLICY,
    limits: PrintLimits = PRINT_LIMITS,
) -> DataFrame:
    """Generate a draft trade ticket for each print and coupon whose hedge breaches policy."""
    return _replay_live_day(Feeds(spark, folder), schedule, policy, limits).tickets()


def desk_rebalance(
    spark: SparkSession,
    folder: str,
    *,
    schedule: PrintSchedule = PRINTS,
    policy: HedgePolicy = POLICY,
) -> DataFrame:
    """Compute the fewest lots needed to satisfy both desk-level limits at each print, allocated by coupon."""
    return _replay_live_day(
        Feeds(spark, folder), schedule, policy, PRINT_LIMITS
    ).desk_plans()


def overlay_coverage(
    spark: SparkSession,
    folder: str,
    *,
    schedule: PrintSchedule = PRINTS,
    minimums: Sequence[int] = OVERLAY_MINIMUMS,
) -> DataFrame:
    """Compute weighted volume, DV01 and coverage per print with the same-day pull-through overlay applied."""
    return _replay_live_day(
        Feeds(spark, folder), schedule, POLICY, PRINT_LIMITS
    ).overlaid(minimums)


def decision_record(
    spark: SparkSession,
    folder: str,
    *,
    schedule: PrintSchedule = PRINTS,
    policy: HedgePolicy = POLICY,
    limits: PrintLimits = PRINT_LIMITS,
) -> DataFrame:
    """Replay a day and return its decision log, with one JSON object per print."""
    mart = Mart.scratch(spark)
    log_decisions(
        _replay_live_day(Feeds(spark, folder), schedule, policy, limits), mart
    )
    return mart.read(tables.DECISION).drop("print_date")


def trust_gate_job(
    spark: SparkSession,
    folder: str,
    *,
    days: Sequence[date] = MARKET_DAYS,
    policies: Mapping[date, HedgePolicy] = DESK_POLICIES,
    interval_minutes: int = 15,
) -> DataFrame:
    """Run the given market days and return each ticket with its disposition and that morning's trust gate result."""
    mart = Mart.scratch(spark)
    upsert_policies(mart, policies)
    run_market_days(Feeds(spark, folder), mart, days, interval_minutes)
    gate_results = mart.read(tables.TRUST_VERDICT).withColumnRenamed(
        "market_day", "print_date"
    )
    return (
        mart.read(tables.TICKET)
        .join(gate_results, "print_date")
        .select(
            "print_ts",
            "coupon_bucket",
            "reason",
            "ticket_action",
            "ticket_notional",
            "tested_day",
            "gap_usd",
            "tolerance_usd",
            "disposition",
        )
    )


def desk_card_job(
    spark: SparkSession,
    folder: str,
    *,
    schedule: PrintSchedule = PRINTS,
    limits: PrintLimits = PRINT_LIMITS,
) -> DataFrame:
    """Publish and return the day's desk cards, with one row per print for each of the six desk workflows."""
    mart = Mart.scratch(spark)
    publish_cards(
        _replay_live_day(
            Feeds(spark, folder),
            schedule,
            get_effective_policy(mart, schedule.day),
            limits,
        ),
        mart,
    )
    return mart.read(tables.DESK_CARD).drop("print_date")


def rate_sheet_exposure(
    spark: SparkSession,
    folder: str,
    *,
    schedule: PrintSchedule = PRINTS,
    limits: PrintLimits = PRINT_LIMITS,
) -> DataFrame:
    """Return the margin at risk and rate sheet adjustment for coupons whose price has moved a full increment."""
    feeds = Feeds(spark, folder)
    return decisions.sheet_exposure(
        _build_book_spans(feeds, schedule), feeds.marks, schedule, limits
    )


def warehouse_headroom(
    spark: SparkSession, folder: str, *, schedule: PrintSchedule = PRINTS
) -> DataFrame:
    """Compare each warehouse line's available capacity per print with the closings due within four hours."""
    feeds = Feeds(spark, folder)
    balances = compute_daily_balances(
        feeds.draws,
        build_facility_versions(feeds.draws),
        DateRange.ending(schedule.previous_day),
    )
    return decisions.line_headroom(balances, feeds.fundings, feeds.events, schedule)


def warehouse_placement(
    spark: SparkSession,
    folder: str,
    *,
    days: Sequence[date] = WEEKDAYS,
    interval_minutes: int = 15,
) -> DataFrame:
    """Assign each due closing a warehouse line per print: its own, else the cheapest with capacity, else none."""
    feeds = Feeds(spark, folder)
    return build_closing_placements(
        feeds.events, feeds.draws, feeds.fundings, days, interval_minutes
    )
