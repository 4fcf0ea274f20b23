"""Incrementally maintain the book's signed change log and the per-print coupon totals derived from it.

The first run of a day values the opening book. Later runs value only locks with new history or a new lock row,
append their changes, and apply them to the stored totals. The log is partitioned by print, so late-arriving input
rewrites only the affected prints.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit

from ratelock.functions.money import DURATION, USD
from ratelock.functions.times import PrintSchedule
from ratelock.jobs.arrivals import FileChangeTracker, FileSource
from ratelock.jobs.memo import JobStateCache
from ratelock.mart import tables
from ratelock.mart.store import Mart
from ratelock.operators.decisions import shoppers_at_opening
from ratelock.operators.intraday import book_spans, first_effective_print
from ratelock.operators.overlay import aggregate_opening_terms
from ratelock.operators.print_changes import (
    accumulate_coupon_totals,
    compute_signed_changes,
)
from ratelock.operators.scoring import compute_scoring_fingerprint
from ratelock.operators.skew import KeySet, unmatched
from ratelock.session import run_concurrently
from ratelock.settings import MODEL, PullThroughModel
from ratelock.sources.feeds import Feeds
from ratelock.sources.files import materialize
from ratelock.streaming.day_history import ingest_history

logger = logging.getLogger(__name__)

_JOB_NAME = "print_changes"
_CHANGE_KEYS = ["print_key", "lock_id"]
_RATE_SHOPPER_SCHEMA = f"coupon_bucket string, n_locks bigint, current_upb {USD}, expected_lock_margin_usd {USD}"
_OVERLAY_TERMS_SCHEMA = f"""status_asof string, channel string, purpose string, product string, hedge_coupon_bucket string,
    current_upb {USD}, loan_eff_duration {DURATION}, n_locks bigint, pt_weighted_upb {USD}, book_dv01_usd {USD}"""


class ChangeLog:
    """Manages one day of `fact_print_change` and `fact_print_total`. The constructor drains the status stream."""

    def __init__(
        self,
        feeds: Feeds,
        mart: Mart,
        schedule: PrintSchedule,
        grids: DataFrame | None = None,
        model: PullThroughModel = MODEL,
        files_per_batch: int | None = None,
    ) -> None:
        feeds.require("rate_locks", "lock_status_hist")
        self._mart = mart
        self._schedule = schedule
        self._model = model
        self._grids = feeds.grids if grids is None else grids
        self._locks = FileSource.of_feed(feeds, "rate_locks", ["lock_id"])
        steps = [
            partial(ingest_history, feeds, mart, schedule, files_per_batch),
            partial(
                compute_scoring_fingerprint, self._grids, schedule.previous_day, model
            ),
        ]
        self._history, scoring_fingerprint = run_concurrently(mart.spark, steps)
        self._basis = f"{schedule} {scoring_fingerprint}"
        self._opening = JobStateCache(mart, "opening_book")
        self._arrivals = FileChangeTracker(
            mart, _JOB_NAME, {"locks": self._locks, "history": self._history}
        )
        self._log = mart.table(tables.PRINT_CHANGE)
        self._totals = mart.table(tables.PRINT_TOTAL)

    def spans(self, locks: KeySet | None = None) -> DataFrame:
        """Return the day's valued spans for the given locks, or for the whole book by default."""
        if locks is None:
            inputs = self._locks.rows, self._history.rows
        else:
            inputs = self._arrivals.select("locks", locks), self._arrivals.select(
                "history", locks
            )
        return book_spans(*inputs, self._grids, self._schedule, self._model)

    def history_after(self, print_no: int) -> DataFrame:
        """Return history that takes effect after `print_no`. Parquet predicate pushdown can skip the opening book."""
        print_ts = self._schedule.time_of(lit(print_no))
        return self._history.rows.where(
            (col("status_ts") > print_ts) | (col("ingested_ts") > print_ts)
        )

    def changes(self, since: int = 0) -> DataFrame:
        """Return the day's stored changes from print `since` onward."""
        return self._log.read().where(self._schedule.covers_keys(since))

    def totals(self) -> DataFrame:
        """Return the stored totals for the day's prints."""
        return (
            self._totals.read()
            .where(col("print_date") == self._schedule.day)
            .drop("print_date")
        )

    def opening_shoppers(self) -> DataFrame:
        """Return the cached result of `shoppers_at_opening` for the whole book."""
        return self._at_opening(
            "opening_shoppers", _RATE_SHOPPER_SCHEMA, shoppers_at_opening
        )

    def opening_terms(self) -> DataFrame:
        """Return the cached result of `aggregate_opening_terms` for the whole book."""
        return self._at_opening(
            "opening_terms", _OVERLAY_TERMS_SCHEMA, aggregate_opening_terms
        )

    def _at_opening(
        self, name: str, columns: str, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return an aggregate of the opening book, cached until `advance` finds late input for that book."""
        table = self._mart.working_table(name, columns)
        if self._opening.facts.get(name) != self._basis:
            with self._opening.changing_to(**self._opening.facts | {name: self._basis}):
                table.replace(aggregate_fn(self.spans()))
        return table.read()

    def advance(self, through: time = time.max) -> int:
        """Write the prints due by `through` and return the last stored print number.

        A changed grid, model or interval, a rewritten lock feed, or an interrupted write makes the next run recompute
        the whole day. That run rewrites only the prints that differ.
        """
        schedule = self._schedule
        fingerprint = self._basis
        state = JobStateCache(self._mart, _JOB_NAME)
        is_incremental = (
            state.facts.get("basis") == fingerprint
            and not self._arrivals.need_full_load
        )
        last_written = (
            state.facts["last_print"] if is_incremental else self._last_stored()
        )
        last = min(max(schedule.due_by(through), last_written), schedule.last)
        if is_incremental and last == last_written and not self._arrivals:
            return last

        with state.changing_to(basis=fingerprint, last_print=last):
            since = (
                self._log_news(last_written, last)
                if is_incremental
                else self._log_whole_day(last)
            )
            run_concurrently(
                self._mart.spark,
                [partial(self._write_totals, since, last), self._arrivals.commit],
            )
        return last

    def _last_stored(self) -> int:
        if self._totals.is_new():
            return 0
        (last_print_time,) = (
            self.totals().agg(date_format(F.max("print_ts"), "HH:mm")).first()
        )
        return self._schedule.due_by(time.fromisoformat(last_print_time or "00:00"))

    def _changes_of(self, locks: KeySet | None, last: int) -> DataFrame:
        changes = compute_signed_changes(self.spans(locks), self._schedule).where(
            col("print_no") <= last
        )
        return self._log.conform(
            changes.withColumn("print_key", self._schedule.key_of(col("print_no")))
        )

    def _log_whole_day(self, last: int) -> int:
        self._opening.note()
        if any(key in self._schedule.keys() for key in self._log.partitions()):
            self._correct(self.changes(), materialize(self._changes_of(None, last)))
        else:
            self._log.append(self._changes_of(None, last))
        return 0

    def _log_news(self, last_written: int, last: int) -> int:
        """Log changes for locks with input not reflected as of `last_written`, and return the first affected print."""
        print_no = col("print_no")
        history = self.history_after(last_written).union(self._arrivals.rows("history"))
        if self._arrivals.paths("locks"):
            history = history.union(
                self._arrivals.select(
                    "history", KeySet("lock_id", self._arrivals.rows("locks"))
                )
            )
        updates = history.select(
            "lock_id",
            first_effective_print("status_ts", self._schedule).alias("print_no"),
        )
        locks, late_locks = (
            KeySet("lock_id", updates.where(print_no <= bound))
            for bound in (last, last_written)
        )
        changes = self._changes_of(locks, last)
        first_corrected = None
        if not late_locks.keys.isEmpty():
            if self._opening.facts and not updates.where(print_no == 0).isEmpty():
                self._opening.note()
            changes = materialize(changes)
            stored = self._log.select(late_locks).where(self._schedule.covers_keys())
            first_corrected = self._correct(
                stored, late_locks.select(changes.where(print_no <= last_written))
            )
        self._log.append(changes.where(print_no > last_written))
        return last_written + 1 if first_corrected is None else first_corrected

    def _correct(self, stored: DataFrame, changes: DataFrame) -> int | None:
        """Replace `stored` rows with `changes` where they differ, and return the first corrected print, if any."""
        diff_keys = materialize(
            unmatched(changes, stored).select(*_CHANGE_KEYS, "print_no").distinct()
        )
        (first_corrected,) = diff_keys.agg(F.min("print_no")).first()
        if first_corrected is not None:
            logger.info(
                "Correcting the changes of %s from print %d on",
                self._schedule.day,
                first_corrected,
            )
            self._log.merge(
                changes.join(diff_keys, _CHANGE_KEYS, "left_semi"),
                replacing=diff_keys.select(*_CHANGE_KEYS),
            )
        return first_corrected

    def _write_totals(self, since: int, last: int) -> None:
        print_no = col("print_no")
        unchanged = self.totals().where(print_no < since).drop("print_ts")
        updated = accumulate_coupon_totals(
            unchanged.where(print_no == since - 1), self.changes(since), last
        ).where(print_no >= since)
        time_columns = {
            "print_ts": self._schedule.time_of(print_no),
            "print_date": lit(self._schedule.day),
        }
        totals = unchanged.unionByName(updated).withColumns(time_columns)
        self._totals.replace_dates(
            materialize(totals) if since else totals, self._schedule.days
        )
