"""Compact the status stream to the rows one day's prints need: the opening book and that day's changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ratelock.codes import BOOK_STATUSES
from ratelock.functions.times import PrintSchedule, start_of
from ratelock.jobs.arrivals import FileSource
from ratelock.jobs.audit import get_min_timestamp
from ratelock.mart import tables
from ratelock.mart.store import Mart, StoredTable
from ratelock.operators import intraday
from ratelock.operators.skew import KeySet
from ratelock.sources.feeds import Feeds
from ratelock.sources.files import materialize
from ratelock.streaming.runner import run_stream


def _initialize_day(
    history: StoredTable,
    retired: StoredTable,
    previous: DataFrame,
    schedule: PrintSchedule,
) -> None:
    """Seed a day from the previous one, compacted to one row per lock. Permanently retire locks that left the book."""
    compacted = materialize(intraday.compact_history(previous, schedule))
    is_retired = (intraday.first_effective_print("status_ts", schedule) == 0) & ~col(
        "status"
    ).isin(*BOOK_STATUSES)
    retired.append(compacted.where(is_retired))
    history.replace_dates(
        compacted.where(~is_retired).withColumn("print_date", lit(schedule.day)),
        schedule.days,
    )


def _with_superseding_retired_states(
    changes: DataFrame, retired: StoredTable, schedule: PrintSchedule
) -> DataFrame:
    """Add superseding retired states so late rows cannot reactivate a lock. Only recent files can contain them."""
    if retired.is_new():
        return changes
    changes = materialize(changes)
    late_rows = changes.where(col("status_ts") <= start_of(schedule.day))
    min_ts = get_min_timestamp(late_rows, "status_ts")
    if min_ts is None:
        return changes
    return changes.unionByName(
        KeySet("lock_id", late_rows).select(
            retired.read().where(col("status_ts") >= min_ts)
        )
    )


def ingest_history(
    feeds: Feeds, mart: Mart, schedule: PrintSchedule, files_per_batch: int | None
) -> FileSource:
    """Append new status rows to the day's compacted history and return that history.

    After the mart's first day, it contains the opening book and the day's changes. Replaying a batch writes
    duplicate rows, which do not affect results.
    """
    history = mart.table(tables.PRINT_HISTORY)
    retired = mart.table(tables.RETIRED_STATE)

    def write_batch(changes: DataFrame) -> None:
        compacted = _with_superseding_retired_states(
            intraday.compact_history(changes, schedule), retired, schedule
        )
        history.append(compacted.withColumn("print_date", lit(schedule.day)))

    stored_days = history.partitions()
    latest_day = max(stored_days, default=schedule.day)
    if latest_day < schedule.day:
        _initialize_day(
            history,
            retired,
            history.read().where(col("print_date") == latest_day),
            schedule,
        )
    if latest_day <= schedule.day:
        run_stream(
            feeds.stream("lock_status_hist", files_per_batch),
            mart,
            "prints",
            write_batch,
        )
    elif schedule.day not in stored_days:
        raise ValueError(
            f"The stream has moved on to {latest_day}; {schedule.day} was never printed here"
        )
    day_history = (
        history.read().where(col("print_date") == schedule.day).drop("print_date")
    )
    return FileSource(
        f"{history.path}/print_date={schedule.day}", day_history, ["lock_id"]
    )
