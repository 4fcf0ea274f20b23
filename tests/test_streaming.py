"""Test that streaming output is independent of batch boundaries, file order and restarts."""

import json
from datetime import date, time

import pytest

from ratelock.functions.times import PrintSchedule
from ratelock.jobs.live_day import log_decisions
from ratelock.mart import tables
from ratelock.plans import intraday
from ratelock.plans.defaults import LAST_CLOSE, PRINTS
from ratelock.plans.sql import load_statements
from ratelock.streaming.prints import run_prints
from tests.made_up import (
    make_edge_case_feeds,
    make_status_change,
    make_lock_event,
    make_lock,
    make_mark,
    make_trade,
)
from tests.support import assert_same_rows, connect_duckdb, index_rows_by_key


@pytest.fixture
def expected(awkward_folder):
    """Return a function that runs a named SQL query in DuckDB against the full edge-case feeds."""
    return (
        lambda name: connect_duckdb(awkward_folder)
        .sql(load_statements()[name])
        .to_arrow_table()
    )


def assert_stored_rows_match(actual_df, expected_table) -> None:
    assert expected_table.num_rows
    assert_same_rows(actual_df.select(*expected_table.column_names), expected_table)


def deliver_in_batches(deliver, feed_name: str):
    """Yield the feeds twice: after delivering a third of one shuffled feed, then the rest in two more files."""
    rows_by_feed = make_edge_case_feeds()
    streamed_rows = rows_by_feed.pop(feed_name)
    yield deliver(**rows_by_feed, **{feed_name: streamed_rows[0::3]})
    deliver(**{feed_name: streamed_rows[1::3]})
    yield deliver(**{feed_name: streamed_rows[2::3]})


def test_event_ingested_after_its_scheduled_print_is_flagged_late(spark, deliver):
    events = [
        make_lock_event("punctual", "a", "2026-07-01 10:15:00"),
        make_lock_event(
            "punctual", "a", "2026-07-01 10:15:00", ingested_ts="2027-01-01 00:00:00"
        ),
        make_lock_event(
            "late", "a", "2026-07-01 10:14:00", ingested_ts="2026-07-01 10:16:00"
        ),
    ]
    event_prints_df = intraday.stream_event_prints(
        spark, deliver(lock_events=events).folder
    )
    assert sorted(
        event_prints_df.selectExpr(
            "event_id", "string(print_ts)", "late_arrival_ind"
        ).collect()
    ) == [
        ("late", "2026-07-01 10:30:00", True),
        ("punctual", "2026-07-01 10:15:00", False),
    ]


def test_new_day_carries_over_only_active_locks_and_ignores_stale_late_status(
    deliver, mart
):
    history = [
        make_status_change("live", "2026-06-29 10:00:00"),
        make_status_change("dead", "2026-06-30 15:00:00", "denied"),
    ]
    feeds = deliver(
        rate_locks=[make_lock("live"), make_lock("dead")], lock_status_hist=history
    )
    for schedule in (PrintSchedule(LAST_CLOSE), PRINTS):
        run_prints(feeds, mart, schedule, through=time(13), with_book=False)
    assert mart.read(tables.PRINT_HISTORY).where("print_date = '2026-07-01'").select(
        "lock_id"
    ).collect() == [("live",)]

    deliver(
        lock_status_hist=[
            make_status_change(
                "dead", "2026-06-30 14:00:00", ingested_ts="2026-07-01 13:05:00"
            )
        ]
    )
    day = run_prints(feeds, mart, PRINTS, with_book=False)
    assert day.positions.select("locked_upb_gross").distinct().collect() == [(400_000,)]


def test_prints_and_decisions_are_written_exactly_once(deliver, mart):
    feeds = deliver(
        rate_locks=[make_lock("a")],
        lock_status_hist=[make_status_change("a", "2026-06-30 10:00:00")],
    )
    log_decisions(
        run_prints(feeds, mart, PRINTS, through=time(13, 5)), mart, through=time(13, 5)
    )
    original_files = set(mart.read(tables.PRINT_POSITION).inputFiles())

    deliver(
        lock_status_hist=[
            make_status_change(
                "a", "2026-07-01 12:00:00", "funded", ingested_ts="2026-07-01 13:10:00"
            )
        ]
    )
    for _ in range(2):
        log_decisions(
            run_prints(feeds, mart, PRINTS, through=time(13, 30)),
            mart,
            through=time(13, 30),
        )

    prints = index_rows_by_key(mart.read(tables.PRINT_POSITION), "print_no")
    assert {print_no: row.hfs_upb for print_no, row in prints.items()} == {
        0: 0,
        1: 0,
        2: 400_000,
        3: 400_000,
    }
    assert original_files < set(mart.read(tables.PRINT_POSITION).inputFiles())
    assert len(index_rows_by_key(mart.read(tables.DECISION), "print_ts")) == 3


def test_hedge_tickets_are_rounded_to_whole_lots_and_capped(spark, deliver):
    coupons = {
        "bare": (90_000_000, 0),
        "over": (1_000_000, 1_749_999),
        "short": (3_000_000, 3_000_000),
        "fine": (9, 9),
    }
    feeds = deliver(
        rate_locks=[
            make_lock(name, coupon_bucket=name, original_upb=upb)
            for name, (upb, _) in coupons.items()
        ],
        lock_status_hist=[
            make_status_change(name, "2026-06-30 10:00:00", "funded")
            for name in coupons
        ],
        hedge_trades=[
            make_trade(name, "2026-06-30 10:00:00", coupon_bucket=name, notional=n)
            for name, (_, n) in coupons.items()
        ],
        tba_marks=[
            make_mark(
                "2026-06-30 21:00:00",
                101,
                coupon_bucket="short",
                tba_eff_duration="3.9",
            )
        ],
    )
    tickets_df = (
        intraday.hedge_rebalance(spark, feeds.folder)
        .drop("print_ts", "coverage_after", "frozen")
        .distinct()
    )
    assert sorted(tickets_df.collect()) == [
        ("bare", "COVERAGE", "SELL", 25_000_000),
        ("over", "COVERAGE", "PAIR_OFF", 500_000),
        ("short", "NET_DV01", "SELL", 1_000_000),
    ]


def test_decision_record_without_triggers_has_empty_lists(spark, deliver):
    record = json.loads(
        intraday.decision_record(spark, deliver().folder).first().record_json
    )
    assert (record["status"], record["trigger_codes"], record["recommendations"]) == (
        "OK",
        [],
        [],
    )
