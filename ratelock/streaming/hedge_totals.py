"""Maintain hedge totals per print and coupon, so each print marks the open lots once rather than for the whole day.

A pair-off updates its lot's row, so the blotter is rewritten all day and file changes do not reliably identify new data.
Instead, each print records a digest of the input that takes effect at that print. Stored prints remain valid up to the
first one whose digest has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratelock.functions.money import USD
from ratelock.functions.times import PrintSchedule
from ratelock.jobs.memo import JobStateCache
from ratelock.mart.store import Mart
from ratelock.operators.hedge import input_digests, marked_lots_by_print
from ratelock.operators.position import aggregate_hedge
from ratelock.sources.feeds import Feeds

_JOB = "hedge_by_print"
_TOTALS_SCHEMA = f"print_no int not null, coupon_bucket string, tba_short_upb {USD}, hedge_mtm_usd {USD}, hedge_dv01_usd {USD}"


class HedgeTotals:
    """Hedge totals for one day's prints, based on the blotter and marks as of construction."""

    def __init__(self, feeds: Feeds, mart: Mart, schedule: PrintSchedule) -> None:
        self._trades = feeds.trades
        self._marks = feeds.marks
        self._schedule = schedule
        self._table = mart.working_table(_JOB, _TOTALS_SCHEMA)
        self._memo = JobStateCache(mart, _JOB)
        digests = dict(input_digests(self._trades, self._marks, schedule).collect())
        self._digests = [
            digests.get(print_no, "") for print_no in range(schedule.last + 1)
        ]

    def through(self, last: int) -> DataFrame:
        """Return totals through print `last`, first computing any prints that are missing or stale.

        A different day or interval, or an interrupted write, triggers a recompute from the start of day.
        """
        fingerprint = str(self._schedule)
        print_no = col("print_no")
        stored_digests = (
            self._memo.facts["digests"]
            if self._memo.facts.get("basis") == fingerprint
            else []
        )
        since = next(
            (
                i
                for i, digest in enumerate(stored_digests)
                if digest != self._digests[i]
            ),
            len(stored_digests),
        )
        if since <= last:
            lots = marked_lots_by_print(
                self._trades, self._marks, self._schedule, range(since, last + 1)
            )
            totals = aggregate_hedge(lots, ["print_no"])
            with self._memo.changing_to(
                basis=fingerprint, digests=self._digests[: last + 1]
            ):
                if stored_digests and since == len(stored_digests):
                    self._table.append(totals)
                else:
                    self._table.replace(
                        self._table.read().where(print_no < since).unionByName(totals)
                    )
        return self._table.read().where(print_no <= last)
