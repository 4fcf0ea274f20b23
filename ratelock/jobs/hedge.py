"""Load the hedge book into the mart: trades, daily open lots and market marks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from ratelock.functions.times import DateRange
from ratelock.jobs.deploy import describe_codes, load_dimensions
from ratelock.mart import tables
from ratelock.mart.dimensions import DIMENSIONS, ROLES
from ratelock.mart.store import Mart
from ratelock.operators.hedge import (
    marked_lots_by_day,
    traded_contracts,
    with_pairoff_cash,
)
from ratelock.operators.marks import build_mark_path
from ratelock.operators.skew import broadcast_if_small
from ratelock.operators.star import (
    assign_surrogate_keys,
    with_dimension_keys,
    with_stored_key,
)
from ratelock.sources.feeds import Feeds


def load_contracts(feeds: Feeds, mart: Mart) -> DataFrame:
    """Upsert the forward contract dimension, preserving surrogate keys, and return the trades with `contract_key`."""
    dimensions = load_dimensions(feeds, mart, ["coupon_bucket"])
    contracts = with_dimension_keys(
        traded_contracts(feeds.trades),
        dimensions,
        {name: ROLES[name] for name in dimensions},
    )
    table = mart.table(tables.HEDGE_CONTRACT)
    table.upsert(
        assign_surrogate_keys(contracts, table.read(), table.key, "contract_key")
    )
    return with_stored_key(feeds.trades, table.read(), table.key, "contract_key")


def load_trades(feeds: Feeds, mart: Mart) -> None:
    """Upsert the trade blotter with each lot's contract key and realized pair-off cash."""
    mart.table(tables.HEDGE_TRADE).upsert(
        with_pairoff_cash(load_contracts(feeds, mart))
    )
    describe_codes(mart, "coupon_bucket")


def get_enriched_trades(mart: Mart) -> DataFrame:
    """Return the stored trades joined to the contract and coupon bucket dimensions."""
    return (
        mart.read(tables.HEDGE_TRADE)
        .drop(*tables.HEDGE_CONTRACT.key)
        .join(broadcast_if_small(mart.read(tables.HEDGE_CONTRACT)), "contract_key")
        .join(
            broadcast_if_small(mart.read(DIMENSIONS["coupon_bucket"].table)),
            "coupon_bucket_key",
            "left",
        )
    )


def publish_lots(feeds: Feeds, mart: Mart, days: DateRange) -> None:
    """Overwrite the marked-to-market open lots for `days`, including their contract keys."""
    lots = marked_lots_by_day(load_contracts(feeds, mart), feeds.marks, days)
    mart.table(tables.HEDGE_LOT).replace_dates(lots, days)


def publish_marks(feeds: Feeds, mart: Mart) -> None:
    """Overwrite the mark table with the per-print and daily price series."""
    mart.table(tables.MARK).replace(
        build_mark_path(feeds.marks).withColumn("period_date", to_date("period_ts"))
    )
