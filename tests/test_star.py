from datetime import date
from decimal import Decimal

from ratelock.functions.times import DateRange
from ratelock.jobs.hedge import (
    get_enriched_trades,
    load_contracts,
    load_trades,
    publish_lots,
)
from ratelock.mart import tables
from tests.made_up import make_trade
from tests.support import index_rows_by_key


def test_contract_key_is_stable_across_loads(deliver, mart):
    def load_and_read_contracts(*trades: dict) -> dict:
        load_contracts(deliver(hedge_trades=list(trades)), mart)
        return index_rows_by_key(mart.read(tables.HEDGE_CONTRACT), "settle_month")

    first = load_and_read_contracts(
        make_trade("1", "2026-06-01 15:00:00", settle_month="202608"),
        make_trade("2", "2026-06-01 15:00:00"),
    )
    second = load_and_read_contracts(
        *[
            make_trade(month, "2026-06-09 15:00:00", settle_month=month)
            for month in ("202607", "202608")
        ]
    )
    assert (
        second["202608"].contract_key
        == first["202608"].contract_key
        < second["202607"].contract_key
    )
    assert (
        second["202608"].first_trade_date.day,
        second["202608"].last_trade_date.day,
    ) == (1, 9)


def test_trades_and_lots_share_contract_with_parsed_coupon_bucket(deliver, mart):
    contract_terms = {
        "a": ("UMBS_30_6.0", None),
        "b": ("UMBS_30_6.0", None),
        "c": ("G_5_10", "202608"),
        "d": ("G_5_10\n", None),
    }
    trades = [
        make_trade(
            trade_id, "2026-06-30 15:00:00", coupon_bucket=bucket, settle_month=month
        )
        for trade_id, (bucket, month) in contract_terms.items()
    ]
    feeds = deliver(hedge_trades=trades)
    load_trades(feeds, mart)
    publish_lots(feeds, mart, DateRange.ending(date(2026, 6, 30)))
    trades_by_id = index_rows_by_key(get_enriched_trades(mart), "trade_id")
    parsed_buckets = [
        (
            trades_by_id[trade_id].agency_family,
            trades_by_id[trade_id].term_months,
            trades_by_id[trade_id].coupon_rate,
        )
        for trade_id in "acd"
    ]
    assert parsed_buckets == [
        ("UMBS", 360, Decimal(6)),
        ("G", 60, Decimal(10)),
        (None, None, None),
    ]
    contract_keys = {
        trade_id: row.contract_key for trade_id, row in trades_by_id.items()
    }
    assert (
        contract_keys["a"] == contract_keys["b"]
        and len(set(contract_keys.values())) == 3
    )
    assert (
        dict(mart.read(tables.HEDGE_LOT).select("trade_id", "contract_key").collect())
        == contract_keys
    )
