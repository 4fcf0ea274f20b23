"""Lock desk queries: events, relock chains, concessions and concession costs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ratelock.jobs.events import load_events
from ratelock.mart import tables
from ratelock.mart.store import Mart
from ratelock.operators import events
from ratelock.settings import LEAKAGE_BUDGET_BPS
from ratelock.sources.feeds import Feeds


def lock_event_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the event load job and return the lock event table."""
    mart = Mart.scratch(spark)
    load_events(Feeds(spark, folder), mart)
    return mart.read(tables.LOCK_EVENT).drop(
        "event_date",
        "loan_id",
        "coupon_bucket",
        "net_price_current",
        "extension_days",
        "fee_policy_usd",
        "fee_charged_usd",
    )


def relock_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Map each event to the original lock in its relock chain."""
    feeds = Feeds(spark, folder)
    return events.lock_chains(feeds.events, feeds.locks)


def soft_fallout(spark: SparkSession, folder: str) -> DataFrame:
    """Return renegotiations, relocks and extensions, flagging those where the desk paid to retain the loan."""
    return events.with_concession_counts(
        events.concessions(events.event_changes(Feeds(spark, folder).events))
    )


def lock_desk_leakage(
    spark: SparkSession, folder: str, *, budget_bps: Decimal = LEAKAGE_BUDGET_BPS
) -> DataFrame:
    """Compute daily concession costs by channel and compare them with the month-to-date budget."""
    return events.desk_leakage(
        events.event_changes(Feeds(spark, folder).events, "channel"), budget_bps
    )
