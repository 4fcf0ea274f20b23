"""Publish each print's hedge plan, credit line placements for closings, and overlay positions."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ratelock.functions.times import start_of
from ratelock.jobs.audit import get_watermark, save_watermark
from ratelock.jobs.live_day import LiveDay
from ratelock.mart import tables
from ratelock.mart.store import Mart, Table
from ratelock.operators.intraday import print_spine
from ratelock.operators.placement import (
    get_due_closings,
    compute_facility_headroom,
    place_closings,
)
from ratelock.session import run_concurrently
from ratelock.settings import MIN_OVERLAY_OUTCOMES
from ratelock.sources.files import materialize


def publish_plans(
    day: LiveDay,
    mart: Mart,
    through: time = time.max,
    grids: DataFrame | None = None,
    min_outcomes: int = MIN_OVERLAY_OUTCOMES,
) -> None:
    """Compute and write plans only for the due prints after the job's watermark.

    Published plans are never overwritten, since they record what the desk was told at the time. On an untrusted day,
    the hedge plan is still written but is flagged as withheld.
    """
    feeds = day.feeds
    schedule = day.schedule
    job = f"plans {day.schedule.day}"
    is_new = col("print_ts") > (get_watermark(mart, job) or start_of(schedule.day))
    pending = (
        day.due(print_spine(mart.spark, schedule), through)
        .where(is_new)
        .drop("print_no")
    )
    if pending.isEmpty():
        return

    def filter_pending(df: DataFrame) -> DataFrame:
        return day.due(df.where(is_new), through).drop("print_date")

    def build_placements() -> DataFrame:
        closings = get_due_closings(
            feeds.events, schedule.days, schedule.interval_minutes
        )
        headroom = compute_facility_headroom(
            feeds.draws, feeds.fundings, [schedule.day], schedule.interval_minutes
        )
        return place_closings(filter_pending(closings), filter_pending(headroom))

    day = replace(day, positions=filter_pending(day.positions))
    builders = {
        tables.DESK_PLAN: lambda: day.desk_plans().withColumn(
            "is_withheld", lit(not day.is_trusted)
        ),
        tables.CLOSING_PLACEMENT: build_placements,
        tables.OVERLAY_POSITION: partial(day.overlaid, [min_outcomes], grids),
    }

    def publish_table(table: Table) -> None:
        mart.table(table).merge(
            materialize(builders[table]().join(pending, "print_ts")), replacing=pending
        )

    run_concurrently(mart.spark, [partial(publish_table, table) for table in builders])
    save_watermark(mart, job, datetime.combine(schedule.day, through, UTC))
