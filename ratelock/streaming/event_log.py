"""Maintain the append-only log that assigns each lock event to a print, and the flows aggregated from it.

Events can arrive late or be redelivered after any delay, and none may be dropped. A watermark would
drop some, and streaming state without one would be unbounded, so each batch is deduplicated against
the log itself. A hash-bucketed index of event IDs identifies which dates to scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from ratelock.mart import tables
from ratelock.mart.store import Mart, StoredTable
from ratelock.operators.intraday import assign_prints, print_flows
from ratelock.sources.feeds import Feeds
from ratelock.sources.files import materialize
from ratelock.sources.literals import create_literal_table
from ratelock.streaming.runner import run_stream

_LOG_COLUMNS = ("event_id", "ingested_ts", "lock_id", "event_type", "event_ts", "upb")


def _index_batch(index: StoredTable, events: DataFrame) -> list[date]:
    """Index a batch and return its print dates, plus any dates on which its events may already be logged.

    The index is written before the log, so an interrupted run at worst leaves extra index entries.
    """
    buckets, dates, min_id, max_id = events.agg(
        collect_set("bucket"),
        collect_set("print_date"),
        F.min("event_id"),
        F.max("event_id"),
    ).first()
    if not index.is_new():
        # When IDs increase over time, the range filter lets Parquet skip nearly all of a bucket.
        candidates = index.read().where(
            col("bucket").isin(buckets) & col("event_id").between(min_id, max_id)
        )
        dates += (
            candidates.join(events, "event_id", "left_semi")
            .agg(collect_set("print_date"))
            .first()[0]
        )
    index.append(events)
    return sorted(set(dates))


def _merge_batch_into_log(
    log: StoredTable, events: DataFrame, dates: list[date]
) -> None:
    if log.is_new():
        log.append(events)
        return
    pruned_log = log.read().where(col("print_date").isin(dates))
    logged = pruned_log.select(
        "event_id", struct("ingested_ts", "print_date").alias("logged")
    )
    joined = materialize(events.join(logged, "event_id", "left"))
    log.append(joined.where(col("logged").isNull()))

    # A delivery can predate the logged one only when files are read out of arrival order.
    earlier_deliveries = joined.where(col("ingested_ts") < col("logged.ingested_ts"))
    if not earlier_deliveries.isEmpty():
        log.merge(
            earlier_deliveries,
            replacing=earlier_deliveries.select("event_id", "logged.print_date"),
        )


def log_events(
    feeds: Feeds,
    mart: Mart,
    count_flows: bool = True,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> None:
    """Deduplicate incoming events, append them to the print log, and recompute flows for the affected dates."""
    log, index, flows = map(
        mart.table, (tables.PRINT_EVENT, tables.EVENT_INDEX, tables.PRINT_FLOW)
    )
    if index.is_new() and not log.is_new():
        index.append(mart.with_bucket(log.read(), "event_id"))

    def write_batch(deliveries: DataFrame) -> None:
        events = materialize(mart.with_bucket(assign_prints(deliveries), "event_id"))
        dates = _index_batch(index, events)
        _merge_batch_into_log(log, events, dates)
        if count_flows and dates:
            affected_dates = create_literal_table(
                mart.spark, [(day,) for day in dates], "print_date date"
            )
            flows.merge(
                print_flows(log.read().where(col("print_date").isin(dates))),
                replacing=affected_dates,
            )

    deliveries = feeds.stream("lock_events", files_per_batch).select(*_LOG_COLUMNS)
    run_stream(
        deliveries,
        mart,
        "event_flows" if count_flows else "event_log",
        write_batch,
        every=every,
    )
