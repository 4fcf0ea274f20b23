"""Derive the desk's per-print views from a day's book, and log the resulting decisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass
from datetime import date, time
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ratelock.functions.times import PrintSchedule
from ratelock.mart import tables
from ratelock.mart.store import Mart
from ratelock.operators import alerts, decisions, intraday
from ratelock.operators.desk_plan import desk_plans
from ratelock.operators.hedge import marked_lots_by_print
from ratelock.operators.marks import forward_fill_marks_by_print
from ratelock.operators.overlay import compute_overlay_positions, get_overlay_terms
from ratelock.settings import POLICY, PRINT_LIMITS, HedgePolicy, PrintLimits
from ratelock.sources.feeds import Feeds
from ratelock.sources.files import materialize
from ratelock.sources.literals import create_literal_table


def get_effective_policy(mart: Mart, day: date) -> HedgePolicy:
    """Return the latest stored hedge policy effective on or before `day`, falling back to the default policy."""
    if not mart.has(tables.HEDGE_POLICY):
        return POLICY
    versions = mart.read(tables.HEDGE_POLICY).where(col("policy_as_of") <= day)
    (latest,) = versions.agg(F.max(struct(*versions.columns))).first()
    return HedgePolicy(*latest[1:]) if latest else POLICY


def upsert_policies(mart: Mart, policies: Mapping[date, HedgePolicy]) -> None:
    """Upsert hedge policy versions, keyed by effective date."""
    versions = [
        (effective_date, *astuple(policy))
        for effective_date, policy in policies.items()
    ]
    mart.table(tables.HEDGE_POLICY).upsert(
        create_literal_table(mart.spark, versions, tables.HEDGE_POLICY.columns)
    )


@dataclass
class LiveDay:
    """Intraday views derived from a day's book and its stored `positions` per print and coupon.

    The book is valued lazily. `moved_spans` must return at least the locks that changed during the day. Those are
    sufficient for P&L attribution and, together with `opening_shoppers`, for rate sheet exposure. `open_terms`
    represents all open locks in the overlay. No tickets are recommended when `is_trusted` is false.
    """

    feeds: Feeds
    schedule: PrintSchedule
    positions: DataFrame
    open_terms: Callable[[], DataFrame]
    moved_spans: Callable[[], DataFrame]
    opening_shoppers: Callable[[], DataFrame]
    policy: HedgePolicy = POLICY
    limits: PrintLimits = PRINT_LIMITS
    is_trusted: bool = True

    @classmethod
    def replayed(
        cls,
        feeds: Feeds,
        history: DataFrame,
        schedule: PrintSchedule,
        policy: HedgePolicy = POLICY,
        limits: PrintLimits = PRINT_LIMITS,
    ) -> LiveDay:
        """Build a full day in one batch by replaying its history, without a mart."""
        spans = materialize(
            intraday.book_spans(feeds.locks, history, feeds.grids, schedule)
        )
        lots = marked_lots_by_print(feeds.trades, feeds.marks, schedule)
        positions = materialize(intraday.print_positions(spans, lots, schedule))
        get_terms = partial(get_overlay_terms, spans)
        get_shoppers = partial(decisions.shoppers_at_opening, spans)
        return cls(
            feeds,
            schedule,
            positions,
            get_terms,
            lambda: spans,
            get_shoppers,
            policy,
            limits,
        )

    @cached_property
    def attribution(self) -> DataFrame:
        """P&L attribution for each print, since the previous print and since the start of day."""
        spans = self.moved_spans()
        trades = self.feeds.trades
        return materialize(
            intraday.print_attribution(
                spans, self.positions, trades, self.schedule, self.limits
            )
        )

    def status(self) -> DataFrame:
        """Return the flash status for each print."""
        events = intraday.get_events_for_day(self.feeds.events, self.schedule)
        return decisions.flash_status(
            self.positions,
            self.attribution,
            self.feeds.marks,
            events,
            self.schedule,
            self.policy,
            self.limits,
        )

    def tickets(self) -> DataFrame:
        """Return the draft hedge tickets for each print."""
        return decisions.draft_tickets(self.positions, self.attribution, self.policy)

    def sheet_exposure(self) -> DataFrame:
        """Return each print's margin at risk for coupons that have moved by a full increment."""
        shoppers = decisions.incremental_shoppers(
            self.opening_shoppers(), self.moved_spans(), self.schedule
        )
        return decisions.sheet_exposure_from_totals(
            shoppers, self.feeds.marks, self.schedule, self.limits
        )

    def desk_plans(self) -> DataFrame:
        """Return the smallest set of lots that brings the whole desk within policy at each print."""
        return desk_plans(
            self.positions,
            forward_fill_marks_by_print(self.feeds.marks, self.schedule),
            self.policy,
        )

    def overlaid(
        self, minimums: Sequence[int], grids: DataFrame | None = None
    ) -> DataFrame:
        """Return positions using the live funding rates as of each print, for each minimum outcome count."""
        grids = self.feeds.grids if grids is None else grids
        changes = alerts.changes_by_print(
            self.feeds.events, self.schedule, self.schedule.day
        )
        rates = alerts.overlay_by_print(changes, grids, self.schedule, min(minimums))
        return compute_overlay_positions(
            self.positions, self.open_terms(), rates, self.schedule, minimums
        )

    def records(self) -> DataFrame:
        """Return the decision record for each print."""
        tickets = self.tickets().where(lit(self.is_trusted))
        return decisions.build_decision_records(
            self.status(), self.positions, self.attribution, tickets, self.schedule
        )

    def due(self, df: DataFrame, through: time = time.max) -> DataFrame:
        """Filter to the prints due by `through` and add the `print_date` column."""
        last_due_ts = self.schedule.time_of(lit(self.schedule.due_by(through)))
        return df.where(col("print_ts") <= last_due_ts).withColumn(
            "print_date", lit(self.schedule.day)
        )


def log_decisions(day: LiveDay, mart: Mart, through: time = time.max) -> None:
    """Insert missing decision records for due prints. Existing ones are kept to show what the desk was told."""
    mart.table(tables.DECISION).insert_missing(day.due(day.records(), through))
