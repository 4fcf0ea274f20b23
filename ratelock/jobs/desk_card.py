"""Run the desk's six workflows at every print and publish the resulting alerts and cards."""

from __future__ import annotations

from datetime import time
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ratelock.functions.times import DateRange
from ratelock.jobs.live_day import LiveDay
from ratelock.mart import tables
from ratelock.mart.store import Mart
from ratelock.operators import alerts, decisions
from ratelock.operators.warehouse import compute_daily_balances, build_facility_versions
from ratelock.session import run_concurrently
from ratelock.settings import LEAKAGE_BUDGET_BPS, MIN_OVERLAY_OUTCOMES
from ratelock.sources.files import materialize


def _build_alerts(
    day: LiveDay, grids: DataFrame, budget_bps: Decimal, min_outcomes: int
) -> DataFrame:
    feeds, schedule = day.feeds, day.schedule
    get_mtd_changes = partial(
        alerts.changes_by_print, feeds.events, schedule, schedule.day.replace(day=1)
    )
    changes, tickets, exposure = run_concurrently(
        feeds.spark, [get_mtd_changes, day.tickets, day.sheet_exposure]
    )
    balances = compute_daily_balances(
        feeds.draws,
        build_facility_versions(feeds.draws),
        DateRange.ending(schedule.previous_day),
    )
    headroom = decisions.line_headroom(balances, feeds.fundings, feeds.events, schedule)
    overlay = alerts.overlay_by_print(changes, grids, schedule, min_outcomes)
    leakage = alerts.leakage_by_print(changes, schedule, budget_bps)
    return alerts.union_alerts(
        {
            "hedge": (tickets.where(decisions.is_actionable()), col("ticket_notional")),
            "rate_sheet": (exposure, col("margin_at_risk_usd")),
            "warehouse": (headroom.where("is_short"), -col("headroom_usd")),
            "pnl": (
                decisions.attribution_since_last_print(day.attribution).where(
                    "is_dirty"
                ),
                col("pnl_residual"),
            ),
            "live_pt": (overlay.dropna(subset="overlay_pt"), lit(None)),
            "leakage": (
                leakage.where("over_budget"),
                col("mtd_leakage_usd") - col("mtd_budget_usd"),
            ),
        }
    )


def publish_cards(
    day: LiveDay,
    mart: Mart,
    through: time = time.max,
    grids: DataFrame | None = None,
    budget_bps: Decimal = LEAKAGE_BUDGET_BPS,
    min_outcomes: int = MIN_OVERLAY_OUTCOMES,
) -> None:
    """Write the alerts, then the card, for each due print without a card. Published cards are never overwritten."""
    alert_table = mart.table(tables.DESK_ALERT)
    card_table = mart.table(tables.DESK_CARD)
    published = card_table.read().where(col("print_date") == day.schedule.day)
    pending = materialize(
        day.due(day.status(), through).join(published, "print_ts", "left_anti")
    )
    if pending.isEmpty():
        return
    print_keys = pending.select("print_ts", "print_date")
    alerts_df = _build_alerts(
        day, day.feeds.grids if grids is None else grids, budget_bps, min_outcomes
    )
    alerts_df = materialize(alerts_df).join(print_keys, "print_ts")
    alert_table.merge(alerts_df, replacing=print_keys)
    card_table.append(day.due(alerts.cards(pending, alerts_df), through))
