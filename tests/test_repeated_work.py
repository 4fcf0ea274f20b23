"""Check that per-file and date-bounded computations do not run on every row."""

from datetime import date, timedelta

import pyarrow.parquet as pq

from ratelock.functions.times import DateRange
from ratelock.mart import tables
from ratelock.mart.store import Table
from ratelock.operators.attribution import channel_waterfall
from ratelock.plans.book import build_valued_book
from tests.made_up import make_status_change, make_funding, make_lock
from tests.support import index_rows_by_key, capture_write_plans

DAYS = DateRange(date(2026, 6, 29), date(2026, 6, 30))


def test_waterfall_pushes_date_filter_down_to_fundings_scan(deliver):
    feeds = deliver(
        rate_locks=[
            make_lock(lock_id, channel=lock_id)
            for lock_id in ("in_time", "later", "stays")
        ],
        lock_status_hist=[
            make_status_change(lock_id, f"{DAYS.last} 10:00:00", "sold")
            for lock_id in ("in_time", "later")
        ],
        funded_loans=[
            make_funding("in_time", f"{DAYS.last} 23:59:59"),
            make_funding("later", f"{DAYS.last + timedelta(days=1)} 00:00:00"),
        ],
    )
    with capture_write_plans() as plans:
        waterfall = index_rows_by_key(
            channel_waterfall(build_valued_book(feeds, DAYS), feeds.fundings, DAYS),
            "as_of_date",
            "channel",
        )
    assert "GreaterThanOrEqual(fund_ts" in plans[-1] and "LessThan(fund_ts" in plans[-1]
    assert [
        waterfall[DAYS.last, channel].pnl_fallout for channel in ("in_time", "later")
    ] == [0, -6_000]
