"""Publish the daily P&L attribution waterfall."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratelock.functions.times import DateRange
from ratelock.mart import tables, views
from ratelock.mart.store import Mart, StoredTable
from ratelock.operators.attribution import channel_waterfall, desk_waterfall
from ratelock.operators.hedge import (
    daily_hedge_mark,
    daily_hedge_pnl,
    marked_lots_by_day,
)
from ratelock.session import run_concurrently
from ratelock.sources.feeds import Feeds
from ratelock.sources.literals import date_spine


def add_hedge_attribution(
    feeds: Feeds, channel_df: DataFrame, days: DateRange
) -> DataFrame:
    """Build the desk waterfall for `days` from the channel waterfalls and the hedge blotter."""
    lots = marked_lots_by_day(feeds.trades, feeds.marks, days)
    return desk_waterfall(
        channel_df, daily_hedge_pnl(daily_hedge_mark(lots, channel_df), feeds.trades)
    )


def publish_attribution(
    feeds: Feeds, mart: Mart, book: DataFrame, book_range: DateRange, days: DateRange
) -> DataFrame:
    """Compute a valued book's P&L attribution for `days`, overwrite those dates and return the published view.

    The book spans `book_range`, which extends back to the baseline date that the first day is compared with.
    """
    channel_df = channel_waterfall(book, feeds.fundings, book_range)
    date_filter = days.covers("as_of_date")
    channel_table = mart.table(tables.CHANNEL_ATTRIBUTION)
    desk_table = mart.table(tables.DESK_ATTRIBUTION)
    writes = [
        lambda: channel_table.replace_dates(channel_df.where(date_filter), days),
        lambda: desk_table.merge(
            add_hedge_attribution(feeds, channel_df, book_range).where(date_filter),
            date_spine(mart.spark, days),
        ),
    ]
    run_concurrently(mart.spark, writes)
    return views.daily_attribution(mart)


def _get_previous_date(table: StoredTable, day: date) -> date:
    """Return the latest non-empty partition date before `day`, or `day` itself if there is none."""
    for partition_date in sorted(
        (partition for partition in table.partitions() if partition < day), reverse=True
    ):
        if not table.read().where(col("as_of_date") == partition_date).isEmpty():
            return partition_date
    return day


def attribute_snapshot(feeds: Feeds, mart: Mart, days: DateRange) -> DataFrame:
    """Publish the waterfall for `days` from the stored snapshot, reading one earlier date as the baseline."""
    feeds.require("funded_loans", "hedge_trades", "tba_marks")
    snapshot = mart.read(tables.LOCK_SNAPSHOT)
    baseline_dates = [
        _get_previous_date(mart.table(table), days.first)
        for table in (tables.LOCK_SNAPSHOT, tables.POSITION)
    ]
    book_range = DateRange(min(baseline_dates), days.last)
    return publish_attribution(
        feeds, mart, snapshot.where(book_range.covers("as_of_date")), book_range, days
    )
