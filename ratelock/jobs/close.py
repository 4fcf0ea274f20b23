"""Run nightly closes in sequence on point-in-time history, and store each run's published figures."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ratelock.functions.money import total, usd
from ratelock.functions.times import DateRange, end_of_day_exclusive
from ratelock.jobs.attribution import attribute_snapshot
from ratelock.jobs.audit import AuditTrail, get_watermark, save_watermark
from ratelock.jobs.nightly import NIGHTLY_FEEDS, run_nightly, get_run_summary
from ratelock.mart import tables
from ratelock.mart.store import Mart
from ratelock.settings import (
    GATES,
    MODEL,
    NIGHTLY_RUN_OFFSET,
    NIGHTLY_RUN_TIMEZONE,
    RESTATE_DAYS,
    GateLimits,
    PullThroughModel,
)
from ratelock.sources.feeds import Feeds
from ratelock.sources.files import scratch_scope
from ratelock.sources.literals import date_spine

_JOB_NAME = "close"


def get_run_start_time(run_day: date) -> datetime:
    """Return the UTC start time of a day's close, which runs the next morning in the desk's time zone."""
    midnight = datetime.combine(
        run_day + timedelta(days=1), time.min, ZoneInfo(NIGHTLY_RUN_TIMEZONE)
    )
    return (midnight + NIGHTLY_RUN_OFFSET).astimezone(UTC)


def _start_nightly_run(mart: Mart, days: DateRange) -> str:
    """Generate a run ID and store it with each date's economic value before restatement."""
    run_id = uuid.uuid4().hex
    snapshot = mart.table(tables.LOCK_SNAPSHOT).read().where(days.covers("as_of_date"))
    daily_totals = snapshot.groupBy("as_of_date").agg(
        total("econ_usd").alias("econ_before")
    )
    baseline = date_spine(mart.spark, days).join(daily_totals, "as_of_date", "left")
    run_baseline = baseline.withColumns(
        {"run_day": lit(days.last), "run_id": lit(run_id)}
    )
    mart.table(tables.NIGHT_OPENING).replace_dates(
        run_baseline, DateRange.ending(days.last)
    )
    return run_id


def _get_restated_metrics(mart: Mart, run_id: str, days: DateRange) -> DataFrame:
    """Return the current metrics and value revision for each restated date with at least one lock."""
    return (
        get_run_summary(mart, run_id, days)
        .where(days.covers("as_of_date") & (col("n_locks") > 0))
        .join(mart.read(tables.DESK_ATTRIBUTION), "as_of_date")
        .join(
            mart.read(tables.NIGHT_OPENING).where(col("run_day") == days.last),
            "as_of_date",
            "left",
        )
        .withColumn("econ_revision_usd", usd(col("econ_eod") - col("econ_before")))
        .withColumns({"run_day": lit(days.last), "run_id": lit(run_id)})
    )


def run_nightly_closes(
    feeds: Feeds,
    mart: Mart,
    run_days: Iterable[date],
    restate_days: int = RESTATE_DAYS,
    model: PullThroughModel = MODEL,
    limits: GateLimits = GATES,
) -> dict[date, str]:
    """Close each day in order, regardless of quality gate results, and return the run IDs for `check_run`.

    Each close refits and restates via `run_nightly`, computes attribution for the restated dates from the stored
    snapshot, and writes its metrics and revisions to `published_close`. Completed closes are skipped and interrupted
    ones resume under their original run ID. Backfilling a day before the latest completed close raises ValueError,
    because it would restate dates using less history than they were published with.
    """
    feeds.require(*NIGHTLY_FEEDS)
    run_days, watermark = sorted(set(run_days)), get_watermark(mart, _JOB_NAME)
    started_runs = (
        mart.table(tables.NIGHT_OPENING).read().where(col("run_day").isin(run_days))
    )
    run_ids = dict(started_runs.select("run_day", "run_id").distinct().collect())
    for run_day in run_days:
        if watermark and end_of_day_exclusive(run_day) <= watermark:
            if run_day not in run_ids:
                raise ValueError(
                    f"{run_day} cannot be closed any more, since a later night is"
                )
            continue
        days = DateRange.ending(run_day, restate_days)
        is_resumed = run_day in run_ids
        with scratch_scope():
            run_id = run_ids[run_day] = (
                run_ids[run_day] if is_resumed else _start_nightly_run(mart, days)
            )
            audit = AuditTrail(mart, run_day, run_id, is_resumed)
            run_nightly(
                feeds.as_known_before(get_run_start_time(run_day)),
                mart,
                run_day,
                restate_days,
                model,
                limits,
                audit,
            )
            attribute_snapshot(feeds, mart, days)
            audit.step("attribution", None, f"explained from {days.first}")
            mart.table(tables.PUBLISHED_CLOSE).replace_dates(
                _get_restated_metrics(mart, run_id, days), DateRange.ending(run_day)
            )
            audit.step("publish", None)
            save_watermark(mart, _JOB_NAME, end_of_day_exclusive(run_day))
    return {run_day: run_ids[run_day] for run_day in run_days}
