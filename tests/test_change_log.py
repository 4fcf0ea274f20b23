"""Tests for the book's signed change log: rows written per print, and incremental updates matching a full rebuild."""

from datetime import time

import pytest

from ratelock.functions.times import PrintSchedule
from ratelock.jobs.reports import DeskReports
from ratelock.mart import tables
from ratelock.operators import overlay
from ratelock.plans.defaults import PRINTS
from ratelock.streaming import change_log
from ratelock.streaming.change_log import ChangeLog
from tests.made_up import make_grid_cell, make_status_change, make_lock, make_mark
from tests.support import list_parquet_files, count_parquet_rows


def collect_changes(log: ChangeLog, since: int = 0) -> list[tuple]:
    return sorted(
        log.changes(since)
        .select("print_no", "lock_id", "change_sign", "pt_weighted_upb")
        .collect()
    )


def test_print_revalues_and_writes_only_changed_locks(deliver, mart, monkeypatch):
    lock_ids = [f"lock{n}" for n in range(5_000)]
    history = [
        make_status_change(lock_id, "2026-06-30 10:00:00") for lock_id in lock_ids
    ]
    ChangeLog(
        deliver(rate_locks=list(map(make_lock, lock_ids)), lock_status_hist=history),
        mart,
        PRINTS,
    ).advance(time(13))
    table_path = mart.table(tables.PRINT_CHANGE).path
    initial_files = list_parquet_files(table_path)
    valued_lock_counts = []
    original_book_spans = change_log.book_spans

    def spy_book_spans(locks_df, history_df, *args):
        valued_lock_counts.append(history_df.select("lock_id").distinct().count())
        return original_book_spans(locks_df, history_df, *args)

    monkeypatch.setattr(change_log, "book_spans", spy_book_spans)
    feeds = deliver(
        lock_status_hist=[
            make_status_change(lock_id, "2026-07-01 13:05:00", "funded")
            for lock_id in lock_ids[:150]
        ]
    )
    log = ChangeLog(feeds, mart, PRINTS)
    assert log.advance(time(13, 30)) == 3

    assert valued_lock_counts == [150]
    assert (
        initial_files < list_parquet_files(table_path)
        and count_parquet_rows(list_parquet_files(table_path) - initial_files)
        == 2 * 150
    )
    assert DeskReports(mart, PRINTS.day).print_changes().count() == 2 * 150
    totals = sorted(
        log.totals().select("print_no", "n_locks", "locked_ptwlv", "hfs_upb").collect()
    )
    before = (5_000, 5_000 * 300_000, 0)
    after = (5_000, 4_850 * 300_000, 150 * 400_000)
    assert totals == [(0, *before), (1, *before), (2, *after), (3, *after)]


def test_logs_only_net_changes_and_late_data_restates_only_affected_prints(
    deliver, mart
):
    history = [
        make_status_change(lock_id, "2026-06-30 10:00:00")
        for lock_id in ("undone", "outranked", "leaves")
    ] + [
        make_status_change("undone", "2026-07-01 13:01:00", upb=1),
        make_status_change("undone", "2026-07-01 13:02:00"),
        make_status_change(
            "outranked",
            "2026-06-29 10:00:00",
            "denied",
            ingested_ts="2026-07-01 13:20:00",
        ),
        make_status_change("leaves", "2026-07-01 14:00:00", "denied"),
        make_status_change("unknown", "2026-07-01 13:20:00"),
    ]
    feeds = deliver(
        rate_locks=list(map(make_lock, ("undone", "outranked", "leaves"))),
        lock_status_hist=history,
    )
    (log := ChangeLog(feeds, mart, PRINTS)).advance(time(15))
    assert collect_changes(log, since=1) == [(5, "leaves", -1, 300_000)]
    opening_print_files = list_parquet_files(
        f"{mart.table(tables.PRINT_CHANGE).path}/print_key={PRINTS.keys()[0]}"
    )

    late_change = make_status_change("leaves", "2026-07-01 13:40:00", upb=100)
    deliver(
        rate_locks=[make_lock("unknown")], lock_status_hist=[late_change, history[0]]
    )
    (log := ChangeLog(feeds, mart, PRINTS)).advance(time(15))
    expected = [
        (3, "unknown", 1, 300_000),
        (4, "leaves", -1, 300_000),
        (4, "leaves", 1, 75),
        (5, "leaves", -1, 75),
    ]
    assert collect_changes(log, since=1) == expected
    assert opening_print_files and all(path.exists() for path in opening_print_files)
    assert [row.n_locks for row in log.totals().orderBy("print_no").collect()] == [
        3,
        3,
        3,
        4,
        4,
        3,
        3,
        3,
        3,
        3,
    ]

    # Changing the grid and the print interval triggers a full revaluation of the day.
    (
        log := ChangeLog(
            deliver(pt_grids=[make_grid_cell("0.5")]),
            mart,
            PrintSchedule(PRINTS.day, 480),
        )
    ).advance()
    assert collect_changes(log, since=1) == [
        (2, "leaves", -1, 200_000),
        (2, "unknown", 1, 200_000),
    ]
    assert [row.locked_ptwlv for row in log.totals().collect()] == [600_000] * 3
