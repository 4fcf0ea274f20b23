"""Nightly job: refit pull-through, restate recent days, evaluate the quality gates and write the audit log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from ratelock.functions.money import USD
from ratelock.functions.nulls import null_to_zero
from ratelock.functions.times import DateRange
from ratelock.jobs.audit import AuditTrail
from ratelock.jobs.history import refresh_digest
from ratelock.jobs.pullthrough import fitted_grids, refit_from_sums
from ratelock.jobs.snapshot import MERGE_ACTIONS, publish_positions, restate_snapshot
from ratelock.mart import tables
from ratelock.mart.store import Mart
from ratelock.operators.book import daily_book
from ratelock.operators.digest import digest_to_history, digest_to_locks
from ratelock.operators.position import compute_desk_position
from ratelock.operators.quality import (
    GATE_VOLUMES,
    SNAPSHOT_STEP,
    gate_aggregates,
    evaluate_gate_metrics,
    summarize_run_status,
)
from ratelock.operators.tally import WriteMetrics
from ratelock.operators.valuation import value_on, with_day_marks
from ratelock.settings import GATES, MODEL, RESTATE_DAYS, GateLimits, PullThroughModel
from ratelock.sources.feeds import Feeds
from ratelock.sources.literals import create_literal_table

NIGHTLY_FEEDS = (
    "rate_locks",
    "lock_status_hist",
    "funded_loans",
    "hedge_trades",
    "tba_marks",
)


def _sum_for_date(day: date, col_name: str) -> Column:
    return F.sum(when(col("as_of_date") == day, col(col_name)))


def _restate_book(
    mart: Mart, book: DataFrame, days: DateRange, limits: GateLimits, audit: AuditTrail
) -> dict:
    """Merge the book into the snapshot and return the last day's counts for the quality gates."""
    action = col("merge_action")
    count_exprs = gate_aggregates(
        (col("as_of_date") == days.last) & (action != "deleted"), limits
    )
    write_metrics = WriteMetrics(
        **count_exprs, **{name: count_if(action == name) for name in MERGE_ACTIONS}
    )
    restate_snapshot(mart, book, days, write_metrics)
    observed = write_metrics.figures
    notes = ", ".join(f"{observed[name]} {name}" for name in MERGE_ACTIONS)
    audit.step(SNAPSHOT_STEP, observed["updated"] + observed["inserted"], notes)
    return {name: observed[name] for name in count_exprs}


def _restate_positions(
    feeds: Feeds, mart: Mart, days: DateRange, audit: AuditTrail
) -> dict:
    """Overwrite the positions for `days` and return the last day's volumes for the quality gates."""
    prev_day = days.last - timedelta(days=1)
    prev_ptwlv = _sum_for_date(prev_day, "locked_ptwlv")
    volume_exprs = {name: _sum_for_date(days.last, name) for name in GATE_VOLUMES} | {
        "previous_ptwlv": prev_ptwlv
    }
    write_metrics = WriteMetrics(n_rows=count("*"), **volume_exprs)
    publish_positions(feeds, mart, days, tally=write_metrics)
    observed = write_metrics.figures
    audit.step("position", observed.pop("n_rows"))
    if prev_day not in days:
        prev_positions = mart.read(tables.POSITION).where(col("as_of_date") == prev_day)
        (observed["previous_ptwlv"],) = prev_positions.agg(prev_ptwlv).first()
    return observed


def run_nightly(
    feeds: Feeds,
    mart: Mart,
    day: date,
    restate_days: int = RESTATE_DAYS,
    model: PullThroughModel = MODEL,
    limits: GateLimits = GATES,
    audit: AuditTrail | None = None,
) -> str:
    """Run the close for `day` and return the run ID to pass to `check_run`.

    The day and the preceding `restate_days` are rebuilt using the newly fitted grid, which picks up
    late-arriving history. Older dates keep their stored pull-through. Every step overwrites its
    output, so an interrupted run can safely be rerun. Audit and quality gate metrics are collected
    during the writes, which avoids reading the output back.
    """
    feeds.require(*NIGHTLY_FEEDS)
    days = DateRange.ending(day, restate_days)
    audit = audit or AuditTrail(mart, day)
    # Log this first so that a run that crashes early is still the latest run, and fails for missing gate results.
    audit.step("start", None, f"restating from {days.first}")

    unsettled = refresh_digest(feeds, mart, days)
    audit.step("grid", refit_from_sums(mart, day, model))

    grid = fitted_grids(mart).where(col("as_of_date") == day)
    book = value_on(
        daily_book(digest_to_locks(unsettled), digest_to_history(unsettled), days),
        grid,
        day,
        model,
    )
    counts = _restate_book(
        mart, with_day_marks(book, feeds.marks, days), days, limits, audit
    )
    volumes = _restate_positions(feeds, mart, days, audit)

    column_defs = [
        "as_of_date date",
        *[f"{name} bigint" for name in counts],
        *[f"{name} {USD}" for name in volumes],
    ]
    metrics = create_literal_table(
        mart.spark, [(day, *counts.values(), *volumes.values())], ", ".join(column_defs)
    )
    audit.gates(evaluate_gate_metrics(metrics, limits))
    return audit.run_id


def get_run_summary(mart: Mart, run_id: str, restated_range: DateRange) -> DataFrame:
    """Return the stored desk position per date, with its lock count, a restated flag and the run's verdict."""
    desk_position = compute_desk_position(mart.read(tables.POSITION))
    lock_counts = mart.read(tables.LOCK_SNAPSHOT).groupBy("as_of_date").count()
    run_status = summarize_run_status(
        mart.read(tables.AUDIT).where(col("run_id") == run_id)
    ).select("as_of_date", "verdict")
    return (
        desk_position.join(lock_counts, "as_of_date", "left")
        .join(run_status, "as_of_date", "left")
        .select(
            "as_of_date",
            restated_range.covers("as_of_date").alias("restated"),
            null_to_zero("count").alias("n_locks"),
            *desk_position.columns[1:],
            "verdict",
        )
    )
