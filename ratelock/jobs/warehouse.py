"""Jobs that publish warehouse credit line draws, terms and daily balances."""

from __future__ import annotations

from datetime import date

from ratelock.functions.times import DateRange, truncate_to_month
from ratelock.mart import tables
from ratelock.mart.store import Mart
from ratelock.operators.warehouse import (
    borrowing_base,
    compute_daily_balances,
    with_draw_carry,
    build_facility_versions,
)
from ratelock.settings import AGED_DAYS
from ratelock.sources.feeds import Feeds
from ratelock.sources.literals import date_spine


def publish_draws(feeds: Feeds, mart: Mart, day: date) -> None:
    """Sync draws with days outstanding and interest accrued through `day`. Settled months are not rewritten."""
    draws = with_draw_carry(feeds.draws, feeds.fundings, day)
    mart.table(tables.DRAW).sync(
        draws.withColumn("fund_month", truncate_to_month("fund_date"))
    )


def publish_facility_terms(feeds: Feeds, mart: Mart) -> None:
    """Overwrite the version history of each credit line's terms."""
    mart.table(tables.FACILITY_VERSION).replace(build_facility_versions(feeds.draws))


def publish_balances(feeds: Feeds, mart: Mart, date_range: DateRange) -> None:
    """Overwrite each credit line's daily balances for `date_range`."""
    balances = compute_daily_balances(
        feeds.draws, build_facility_versions(feeds.draws), date_range
    )
    mart.table(tables.LINE_BALANCE).replace_dates(balances, date_range)


def publish_borrowing_base(
    feeds: Feeds, mart: Mart, date_range: DateRange, aged_days: int = AGED_DAYS
) -> None:
    """Overwrite each credit line's collateral, cash contribution, borrowing base and shortfall for `date_range`."""
    daily_base = borrowing_base(
        feeds.draws,
        feeds.fundings,
        build_facility_versions(feeds.draws),
        date_range,
        aged_days,
    )
    mart.table(tables.BORROWING_BASE).merge(
        daily_base, replacing=date_spine(mart.spark, date_range)
    )
