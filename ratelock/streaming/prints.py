"""Market-hours job that ingests the status stream and writes position prints per coupon.

The job runs once per print interval and then exits, because marks keep moving and a print is due even
when no new data has arrived. It writes only the live day's tables.
"""

from __future__ import annotations

import logging
from datetime import time
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ratelock.functions.times import PrintSchedule
from ratelock.jobs.live_day import LiveDay, get_effective_policy
from ratelock.mart import tables
from ratelock.mart.store import Mart, StoredTable
from ratelock.operators.intraday import positions_from_totals
from ratelock.operators.overlay import build_incremental_terms
from ratelock.operators.skew import KeySet
from ratelock.session import run_concurrently
from ratelock.settings import MODEL, PullThroughModel
from ratelock.sources.feeds import Feeds
from ratelock.sources.files import materialize
from ratelock.streaming.change_log import ChangeLog
from ratelock.streaming.current_book import keep_current_book
from ratelock.streaming.hedge_totals import HedgeTotals

logger = logging.getLogger(__name__)


def _write_prints(
    table: StoredTable, positions: DataFrame, schedule: PrintSchedule
) -> DataFrame:
    """Append new prints and return all of the day's prints. Restate the day only if a stored print has changed."""
    is_today = col("print_date") == schedule.day
    stored = table.read().where(is_today)
    prints = positions.withColumn("print_date", lit(schedule.day)).select(
        *stored.columns
    )
    last_written = (
        stored.agg(F.max("print_no")).first()[0]
        if schedule.day in table.partitions()
        else None
    )
    recomputed = prints.where(col("print_no") <= last_written)
    if last_written is None:
        table.replace_dates(prints, schedule.days)
    elif stored.subtract(recomputed).union(recomputed.subtract(stored)).isEmpty():
        table.append(prints.where(col("print_no") > last_written))
    else:
        logger.warning(
            "Input dated before a stored print has changed; restating the prints of %s",
            schedule.day,
        )
        table.replace_dates(prints, schedule.days)
    return table.read().where(is_today).drop("print_date")


def run_prints(
    feeds: Feeds,
    mart: Mart,
    schedule: PrintSchedule,
    through: time = time.max,
    grids: DataFrame | None = None,
    model: PullThroughModel = MODEL,
    files_per_batch: int | None = None,
    with_book: bool = True,
) -> LiveDay:
    """Write the prints due by the time of day `through` and return the day so far under the effective policy.

    Book totals come from the change log, so each print values only the locks that changed. Hedge lots are marked
    only for new prints and for prints affected by a late fill, pair-off or mark.
    `with_book` also drains the current book stream. Disable it while that stream is running separately.
    """
    feeds.require("rate_locks", "lock_status_hist", "hedge_trades", "tba_marks")

    def update_change_log() -> tuple[ChangeLog, int]:
        log = ChangeLog(feeds, mart, schedule, grids, model, files_per_batch)
        return log, log.advance(through)

    def update_hedge_totals() -> HedgeTotals:
        hedge = HedgeTotals(feeds, mart, schedule)
        hedge.through(schedule.due_by(through))
        return hedge

    steps = [update_change_log, update_hedge_totals]
    if with_book:
        steps.append(
            partial(
                keep_current_book,
                feeds,
                mart,
                schedule.previous_day,
                grids,
                model,
                files_per_batch,
            )
        )
    (log, last_print), hedge, *_ = run_concurrently(mart.spark, steps)
    positions = positions_from_totals(log.totals(), hedge.through(last_print), schedule)
    get_changed_spans = cache(
        lambda: materialize(log.spans(KeySet("lock_id", log.history_after(0))))
    )
    return LiveDay(
        feeds,
        schedule,
        _write_prints(mart.table(tables.PRINT_POSITION), positions, schedule),
        open_terms=lambda: build_incremental_terms(
            log.opening_terms(), get_changed_spans(), schedule
        ),
        moved_spans=get_changed_spans,
        opening_shoppers=log.opening_shoppers,
        policy=get_effective_policy(mart, schedule.day),
    )
