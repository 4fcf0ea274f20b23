"""Run the desk over a series of market days, gating each day's tickets on the previous day's reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratelock.functions.money import totals
from ratelock.functions.times import DateRange, PrintSchedule
from ratelock.jobs.live_day import LiveDay, get_effective_policy
from ratelock.mart import tables
from ratelock.mart.store import Mart, Table
from ratelock.operators import intraday
from ratelock.operators.book import daily_book
from ratelock.operators.decisions import with_disposition
from ratelock.operators.valuation import value_daily
from ratelock.session import run_concurrently
from ratelock.sources.feeds import Feeds
from ratelock.sources.files import materialize
from ratelock.sources.literals import create_literal_table


def _reconcile_day(
    mart: Mart, closes: DataFrame, tested_day: date | None, market_day: date
) -> tuple:
    if tested_day is None:
        return market_day, None, None, None, False
    positions = mart.read(tables.PRINT_POSITION).where(col("print_date") == tested_day)
    reconciled = intraday.reconcile(positions, closes, PrintSchedule(tested_day))
    gap, tolerance = reconciled.agg(*totals("gap_usd", "tolerance_usd")).first()
    return market_day, tested_day, gap, tolerance, abs(gap) <= tolerance


def reconcile_previous_days(
    mart: Mart, closes: DataFrame, day_pairs: Sequence[tuple[date | None, date]]
) -> list[bool]:
    """For each (previous market day, market day) pair, return whether the previous day's stored prints reconcile.

    They reconcile if their desk-wide total matches the change between the valued `closes` within tolerance. A day
    with no previous day is untrusted. The results are upserted into `trust_verdict`.
    """
    results = run_concurrently(
        mart.spark, [partial(_reconcile_day, mart, closes, *pair) for pair in day_pairs]
    )
    mart.table(tables.TRUST_VERDICT).upsert(
        create_literal_table(mart.spark, results, tables.TRUST_VERDICT.columns)
    )
    return [is_trusted for *_, is_trusted in results]


def get_previous_market_day(mart: Mart, day: date) -> date | None:
    """Return the latest date before `day` with logged decisions, or None if there is none."""
    return max(
        (
            logged_day
            for logged_day in mart.table(tables.DECISION).partitions()
            if logged_day < day
        ),
        default=None,
    )


def _run_day_batch(
    feeds: Feeds,
    mart: Mart,
    day_pairs: Sequence[tuple[date | None, date]],
    interval_minutes: int,
) -> None:
    schedules = [PrintSchedule(day, interval_minutes) for _, day in day_pairs]
    earliest_schedule = PrintSchedule(
        day_pairs[0][0] or day_pairs[0][1], interval_minutes
    )
    history = materialize(intraday.compact_history(feeds.history, earliest_schedule))
    batch_dates = create_literal_table(
        mart.spark, [(day,) for _, day in day_pairs], "print_date date"
    )

    def replay_day(schedule: PrintSchedule) -> LiveDay:
        return LiveDay.replayed(
            feeds, history, schedule, get_effective_policy(mart, schedule.day)
        )

    def compute_and_merge(table: Table, tasks: Sequence) -> None:
        dfs = run_concurrently(mart.spark, tasks)
        mart.table(table).merge(
            reduce(DataFrame.unionByName, dfs), replacing=batch_dates
        )

    days = run_concurrently(
        mart.spark, [partial(replay_day, schedule) for schedule in schedules]
    )
    compute_and_merge(
        tables.PRINT_POSITION, [lambda day=day: day.due(day.positions) for day in days]
    )

    close_dates = DateRange(earliest_schedule.previous_day, schedules[-1].day)
    books = value_daily(
        daily_book(feeds.locks, history, close_dates), feeds.grids, close_dates
    )
    closes = materialize(
        books.groupBy("as_of_date", "hedge_coupon_bucket").agg(*totals("econ_usd"))
    )
    for day, is_trusted in zip(days, reconcile_previous_days(mart, closes, day_pairs)):
        day.is_trusted = is_trusted
    compute_and_merge(
        tables.TICKET,
        [
            lambda day=day: day.due(with_disposition(day.tickets(), day.is_trusted))
            for day in days
        ],
    )
    compute_and_merge(
        tables.DECISION,
        [lambda day=day: materialize(day.due(day.records())) for day in days],
    )


def run_market_days(
    feeds: Feeds,
    mart: Mart,
    days: Sequence[date],
    interval_minutes: int = 15,
    batch_size: int = 10,
) -> None:
    """Compute each day's prints, reconcile the previous day, and write tickets and decisions under the effective policy.

    Tickets never affect later prints, so the days in a batch run concurrently from a single scan of the history.
    Decisions are written last and days that already have them are skipped, so an interrupted run can resume.
    """
    feeds.require(
        "rate_locks", "lock_status_hist", "hedge_trades", "tba_marks", "pt_grids"
    )
    sorted_days = sorted(set(days))
    completed_days = mart.table(tables.DECISION).partitions()
    prior_logged_day = (
        get_previous_market_day(mart, sorted_days[0]) if sorted_days else None
    )
    day_pairs = [
        (prev, day)
        for prev, day in pairwise([prior_logged_day, *sorted_days])
        if day not in completed_days
    ]
    for start in range(0, len(day_pairs), batch_size):
        _run_day_batch(
            feeds, mart, day_pairs[start : start + batch_size], interval_minutes
        )
