"""Incremental hedge totals recompute only new or changed prints and always match a full-day recompute."""

import pytest
from pyspark.sql.functions import col

from ratelock import Feeds
from ratelock.functions.times import PrintSchedule
from ratelock.mart.store import StoredTable
from ratelock.operators.hedge import marked_lots_by_print
from ratelock.operators.position import aggregate_hedge
from ratelock.plans.defaults import PRINTS
from ratelock.streaming import hedge_totals
from ratelock.streaming.hedge_totals import HedgeTotals
from tests.made_up import make_mark, make_trade, write_feeds
from tests.support import InjectedFailure, assert_same_rows

TRADES = [
    make_trade("old", "2026-06-29 15:00:00"),
    make_trade("unpriced", "2026-07-01 13:10:00", price_pts=None),
]
MARKS = [
    make_mark("2026-06-30 21:00:00", 100),
    make_mark("2026-07-01 13:20:00", "100.5"),
]


@pytest.fixture
def prints_marked(mart, monkeypatch):
    """Return a helper that updates totals through a print, checks against a full recompute and lists the prints marked."""
    marked_prints = []

    def spy_marked_lots(trades, marks, schedule, prints):
        marked_prints.extend(prints)
        return marked_lots_by_print(trades, marks, schedule, prints)

    def update_and_verify(
        feeds: Feeds, last_print: int, schedule: PrintSchedule = PRINTS
    ) -> list[int]:
        marked_prints.clear()
        full_day_df = aggregate_hedge(
            marked_lots_by_print(feeds.trades, feeds.marks, schedule), ["print_no"]
        )
        assert_same_rows(
            HedgeTotals(feeds, mart, schedule).through(last_print),
            full_day_df.where(col("print_no") <= last_print),
        )
        return marked_prints

    monkeypatch.setattr(hedge_totals, "marked_lots_by_print", spy_marked_lots)
    return update_and_verify


def test_marks_only_new_prints_and_prints_affected_by_late_data(
    spark, deliver, prints_marked, tmp_path
):
    assert prints_marked(deliver(hedge_trades=TRADES, tba_marks=MARKS), 4) == [
        0,
        1,
        2,
        3,
        4,
    ]
    superseded_mark = make_mark("2026-06-01 21:00:00", 90)
    late_mark = make_mark("2026-07-01 13:40:00", 99)
    assert prints_marked(deliver(tba_marks=[superseded_mark, MARKS[1]]), 5) == [5]
    assert prints_marked(feeds := deliver(tba_marks=[late_mark]), 3) == []
    assert prints_marked(feeds, 6) == [4, 5, 6]

    updated_trades = [TRADES[0] | {"pairoff_ts": "2026-07-01 14:00:00"}, TRADES[1]]
    rewritten_feeds = Feeds(
        spark,
        write_feeds(
            tmp_path / "rewritten",
            hedge_trades=updated_trades,
            tba_marks=[*MARKS, late_mark],
        ),
    )
    assert prints_marked(rewritten_feeds, 6) == [5, 6]
    assert prints_marked(rewritten_feeds, 2, PrintSchedule(PRINTS.day, 480)) == [
        0,
        1,
        2,
    ]


def test_failure_after_append_does_not_duplicate_prints(
    deliver, prints_marked, monkeypatch
):
    feeds = deliver(hedge_trades=TRADES, tba_marks=MARKS)
    original_append = StoredTable.append

    def append_then_fail(table, df):
        original_append(table, df)
        raise InjectedFailure

    prints_marked(feeds, 1)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(StoredTable, "append", append_then_fail)
        prints_marked(feeds, 2)
    assert prints_marked(feeds, 2) == [0, 1, 2]
