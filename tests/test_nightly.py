from datetime import date

import pytest

from ratelock.functions.times import DateRange
from ratelock.jobs import nightly
from ratelock.jobs.attribution import attribute_snapshot
from ratelock.mart import tables
from ratelock.plans import attribution, position
from ratelock.plans.defaults import LAST_CLOSE
from ratelock.sources.feeds import Feeds, MissingInputError
from tests.made_up import make_grid_cell, make_funding, make_lock, make_trade
from tests.support import index_rows_by_key

EARLIER_DAYS = DateRange(date(2026, 6, 27), date(2026, 6, 29))


@pytest.fixture
def feeds(deliver):
    """Return feeds with two under-hedged open locks, one funded lock, one expired lock and a 0.8 pull-through grid."""
    resolved_dates = {
        "lock_ts": "2026-05-01 10:00:00",
        "expire_ts": "2026-05-20 00:00:00",
    }
    return deliver(
        rate_locks=[
            make_lock(lock_id, lock_ts="2026-06-27 10:00:00")
            for lock_id in ("stays", "leaves")
        ]
        + [
            make_lock("won", status="sold", **resolved_dates),
            make_lock("lost", status="expired", **resolved_dates),
        ],
        funded_loans=[make_funding("won", "2026-05-10 10:00:00")],
        hedge_trades=[make_trade("t", "2026-06-27 15:00:00", notional=50_000)],
        pt_grids=[make_grid_cell("0.8")],
    )


def stored_forecasts(mart) -> dict:
    snapshots = index_rows_by_key(
        mart.read(tables.LOCK_SNAPSHOT), "as_of_date", "lock_id"
    )
    return {
        (day.day, lock_id): float(row.pt_forecast)
        for (day, lock_id), row in snapshots.items()
    }


def test_nightly_run_fails_on_missing_input_before_writing(spark, tmp_path, mart):
    with pytest.raises(
        MissingInputError, match="rate_locks, lock_status_hist, funded_loans"
    ):
        nightly.run_nightly(Feeds(spark, tmp_path / "nowhere"), mart, LAST_CLOSE)
    assert not (tmp_path / "mart").exists()
