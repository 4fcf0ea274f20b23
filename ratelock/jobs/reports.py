"""Desk reports built on the mart tables. Each report reads only the dates it displays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, desc, lit, trunc

from ratelock.functions.times import DateRange, PrintSchedule
from ratelock.jobs.audit import read_command_log
from ratelock.mart import tables, views
from ratelock.mart.dimensions import DIMENSIONS
from ratelock.mart.store import Mart, Table
from ratelock.operators import events, metrics, reports, sale
from ratelock.operators.eligibility import DECODED, lock_records, with_note
from ratelock.operators.intraday import reconcile
from ratelock.operators.macro import desk_rates
from ratelock.operators.outcome_sums import compute_rolling_rates
from ratelock.operators.position import (
    flag_policy_breaches,
    compute_desk_position,
    compute_hedge_targets,
)
from ratelock.operators.valuation import refine_durations
from ratelock.settings import LEAKAGE_BUDGET_BPS, TREND_WINDOWS, HedgePolicy


@dataclass(frozen=True)
class DeskReports:
    """Desk reports as of the morning of `report_date`, with the previous day as the last close."""

    mart: Mart
    report_date: date

    @property
    def _close(self) -> date:
        return self.report_date - timedelta(days=1)

    def _recent(self, table: Table, n_days: int) -> DataFrame:
        return self.mart.read(table).where(
            DateRange.ending(self._close, n_days - 1).covers("as_of_date")
        )

    def _dimensions(self, *names: str) -> dict[str, DataFrame]:
        return {name: self.mart.read(DIMENSIONS[name].table) for name in names}

    def _events_this_month(self) -> DataFrame:
        date_range = DateRange(self._close.replace(day=1), self.report_date)
        return self.mart.read(tables.LOCK_EVENT).where(date_range.covers("event_date"))

    def morning_sheet(self) -> DataFrame:
        """Return a one-row summary of the book, its value and its hedge coverage."""
        return reports.morning_sheet(self.mart.read(tables.POSITION), self._close)

    def coupon_drill(self) -> DataFrame:
        """Return hedge coverage by coupon, largest mismatch first."""
        return reports.coupon_drill(self.mart.read(tables.POSITION), self._close)

    def hedge_gaps(self, target_coverage: Decimal = Decimal(1)) -> DataFrame:
        """Return the target short position and the remaining amount to sell for each coupon."""
        return compute_hedge_targets(self._recent(tables.POSITION, 1), target_coverage)

    def policy_check(self, n_days: int = 10) -> DataFrame:
        """Check recent daily ratios against the stored hedge policy versions."""
        versions = (
            self.mart.read(tables.HEDGE_POLICY)
            .dropDuplicates(["policy_as_of"])
            .collect()
        )
        policies = {
            effective_date: HedgePolicy(*limits) for effective_date, *limits in versions
        }
        return flag_policy_breaches(
            compute_desk_position(self._recent(tables.POSITION, n_days)), policies
        ).orderBy("as_of_date")

    def book_by_note(self) -> DataFrame:
        """Summarize the book by channel, note structure and moneyness."""
        book = self._recent(tables.LOCK_SNAPSHOT, 1)
        enriched_book = with_note(
            book, views.flat_eligibility(self.mart), self._dimensions(*DECODED)
        )
        return reports.summarize_book_by_note_and_moneyness(enriched_book, self._close)

    def book_by_forecast_source(self) -> DataFrame:
        """Summarize the book by the type of grid cell used to score each lock."""
        return reports.book_by_forecast_source(
            self.mart.read(tables.LOCK_SNAPSHOT), self._close
        )

    def durations(self) -> DataFrame:
        """Compute each lock's rate sensitivity from the product duration table."""
        return refine_durations(
            self._recent(tables.LOCK_SNAPSHOT, 1),
            self.mart.read(tables.PRODUCT_DURATION),
        )

    def waterfall(self, n_days: int = 10) -> DataFrame:
        """Return the attribution of daily changes in the book's value over the last `n_days`."""
        date_range = DateRange.ending(self._close, n_days - 1)
        return reports.build_waterfall_report(
            self.mart.read(tables.CHANNEL_ATTRIBUTION), date_range
        ).orderBy("as_of_date")

    def hedge_offset(self, n_days: int = 10) -> DataFrame:
        """Compute how much of each recent market move was offset by the hedge's mark-to-market."""
        return reports.compute_hedge_mark_offset(
            self.waterfall(n_days),
            compute_desk_position(self._recent(tables.POSITION, n_days)),
        )

    def gain_on_sale(self, months: int = 6) -> DataFrame:
        """Summarize recent sold volume, gain on sale and slippage by month and channel."""
        gains = reports.summarize_gain_by_month_and_channel(
            self.mart.read(tables.GAIN_ON_SALE), self.report_date, months
        )
        return gains.orderBy("sale_month", "channel")

    def gain_by_execution(self, months: int = 6) -> DataFrame:
        """Summarize recent monthly gain on sale by investor, route, credit line and coupon, highest first."""
        start_month = trunc(add_months(lit(self.report_date), -months), "month")
        gains = views.flat_gains(self.mart).where(col("sale_date") >= start_month)
        return sale.gain_by_execution(gains).orderBy(
            "sale_month", "dimension", desc("gos_bps")
        )

    def slippage(self) -> DataFrame:
        """Return the waterfall from planned margin to realized gain."""
        return sale.slippage_waterfall(self.mart.read(tables.GAIN_ON_SALE)).orderBy(
            "sale_month", "channel", "step_no"
        )

    def vintages(self, months: int = 12) -> DataFrame:
        """Return realized lock-to-fund rates for recent vintages."""
        dimensions = self._dimensions("channel", "purpose")
        return reports.get_recent_vintages(
            self.mart.read(tables.VINTAGE), dimensions, self.report_date, months
        )

    def survival(self, months: int = 3) -> DataFrame:
        """Return the funded, fallout and open shares of recent vintages by lock age."""
        start_month = trunc(add_months(lit(self.report_date), -months), "month")
        curves = self.mart.read(tables.VINTAGE_SURVIVAL).where(
            col("lock_month") >= start_month
        )
        return curves.orderBy(*tables.VINTAGE_SURVIVAL.key)

    def pull_through_trend(
        self, n_days: int = 30, windows: Sequence[int] = TREND_WINDOWS
    ) -> DataFrame:
        """Compute rolling pull-through and price slope by channel from the stored nightly aggregates."""
        date_range = DateRange.ending(self._close, n_days - 1)
        return compute_rolling_rates(
            self.mart.read(tables.OUTCOME_SUM), date_range, windows
        ).orderBy(desc("as_of_date"), "channel")

    def revisions(self, n_days: int = 10) -> DataFrame:
        """Return the values each recent nightly run published for the dates it restated."""
        published_closes = self.mart.read(tables.PUBLISHED_CLOSE)
        recent_closes = published_closes.where(
            DateRange.ending(self._close, n_days - 1).covers("run_day")
        )
        return recent_closes.orderBy("as_of_date", "run_day")

    def borrowing_base(self) -> DataFrame:
        """Return the borrowing base and the lender's cash contribution per credit line, largest shortfall first."""
        return self._recent(tables.BORROWING_BASE, 1).orderBy(desc("shortfall_usd"))

    def pricing_replay(self, n_days: int = 30) -> DataFrame:
        """Compare the credit attributes used to price recent locks with their current values."""
        records = lock_records(
            views.flat_eligibility(self.mart), self._dimensions(*DECODED)
        )
        current_loans = self.mart.read(tables.LOAN_VERSION).where("is_current")
        return reports.build_pricing_replay(
            records, current_loans, self.report_date - timedelta(days=n_days)
        )

    def line_utilization(self) -> DataFrame:
        """Return the utilization of each credit line."""
        balances = self.mart.read(tables.LINE_BALANCE)
        facilities = self.mart.read(tables.FACILITY_VERSION)
        return reports.line_utilization(balances, facilities, self._close)

    def latest_print(self) -> DataFrame:
        """Compare each coupon's latest intraday print on the report date with the last close."""
        prints = self._today(tables.PRINT_POSITION)
        return reports.compare_print_to_close(
            prints, self.mart.read(tables.POSITION), self._close
        )

    def print_changes(self) -> DataFrame:
        """Return the lock-level changes to coupon totals since the start of the report date, latest first."""
        changes = self.mart.read(tables.PRINT_CHANGE).where(
            PrintSchedule(self.report_date).covers_keys(since=1)
        )
        return changes.drop("print_key").orderBy(
            desc("print_ts"), "lock_id", "change_sign"
        )

    def _today(self, table: Table) -> DataFrame:
        return (
            self.mart.read(table)
            .where(col("print_date") == self.report_date)
            .orderBy(desc("print_ts"))
        )

    def card(self) -> DataFrame:
        """Return the desk cards for the report date, latest first."""
        return self._today(tables.DESK_CARD)

    def alerts(self, workflow: str | None = None) -> DataFrame:
        """Return the alerts underlying the report date's desk cards, optionally filtered by workflow."""
        alerts = self._today(tables.DESK_ALERT)
        return alerts.where(col("workflow") == workflow) if workflow else alerts

    def tickets(self) -> DataFrame:
        """Return the report date's tickets with their status: drafted, frozen or withheld."""
        return self._today(tables.TICKET)

    def desk_plan(self) -> DataFrame:
        """Return the minimal hedge plans for the report date, latest first."""
        return self._today(tables.DESK_PLAN)

    def placement(self) -> DataFrame:
        """Return the report date's closings that their assigned credit line could not fund, latest print first."""
        return self._today(tables.CLOSING_PLACEMENT).where(col("outcome") != "kept")

    def overlay(self) -> DataFrame:
        """Return the report date's positions adjusted for live funding rates, latest first."""
        return self._today(tables.OVERLAY_POSITION)

    def trust_test(self) -> DataFrame:
        """Reconcile the last closed day's intraday prints against that day's change in the stored snapshot."""
        prints = self.mart.read(tables.PRINT_POSITION).where(
            col("print_date") == self._close
        )
        return reconcile(
            prints, self.mart.read(tables.LOCK_SNAPSHOT), PrintSchedule(self._close)
        )

    def concessions(self) -> DataFrame:
        """Return renegotiations, relocks and extensions with their flags, from the start of the last close's month."""
        return events.concessions(self._events_this_month())

    def leakage(self, budget_bps: Decimal = LEAKAGE_BUDGET_BPS) -> DataFrame:
        """Compare concession costs with the budget, from the start of the last close's month."""
        return events.desk_leakage(self._events_this_month(), budget_bps).orderBy(
            "event_date", "channel"
        )

    def commands(self) -> DataFrame:
        """Return the audit log of commands run against this mart, latest first."""
        return read_command_log(self.mart).orderBy(desc("called_ts"))

    def market_rates(self) -> DataFrame:
        """Return the daily market rates tracked by the desk, latest first."""
        return desk_rates(self.mart.read(tables.RATE_DAILY)).orderBy(
            desc("calendar_date")
        )

    def position_metrics(
        self, grains: Sequence[str] = ("month",), measures: Sequence[str] | None = None
    ) -> DataFrame:
        """Aggregate the governed position metrics at the given grains."""
        return metrics.position_metrics(
            compute_desk_position(self.mart.read(tables.POSITION)), grains, measures
        )

    def attribution_metrics(
        self, grains: Sequence[str] = ("month",), measures: Sequence[str] | None = None
    ) -> DataFrame:
        """Aggregate the governed P&L metrics at the given grains."""
        return metrics.attribution_metrics(
            self.mart.read(tables.DESK_ATTRIBUTION), grains, measures
        )

    def loan_metrics(
        self,
        dimensions: Sequence[str] = ("channel",),
        measures: Sequence[str] | None = None,
    ) -> DataFrame:
        """Aggregate the governed gain-on-sale metrics by the given dimensions."""
        return metrics.loan_metrics(
            self.mart.read(tables.GAIN_ON_SALE), dimensions, measures
        )
