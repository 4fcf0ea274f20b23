"""Tests for successive nightly closes: the digest and outcome sums match the feeds, and each run's results persist."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from ratelock import Feeds
from ratelock.cli import main
from ratelock.functions.times import DateRange
from ratelock.jobs import close, nightly
from ratelock.jobs.history import refresh_digest
from ratelock.jobs.pullthrough import get_training_locks
from ratelock.jobs.reports import DeskReports
from ratelock.mart import tables
from ratelock.mart.latest_rows import LatestRows
from ratelock.operators.book import daily_book
from ratelock.operators.digest import digest_to_history, digest_to_locks
from ratelock.operators.outcome_sums import fit_grid_from_sums, fit_slopes_from_sums
from ratelock.operators.pullthrough import fit_channel_slopes, fit_grid
from ratelock.operators.quality import run_gates
from ratelock.plans.defaults import LAST_CLOSE, LIVE_DAY
from ratelock.plans.sql import load_statements
from ratelock.settings import PullThroughModel
from ratelock.sources.files import materialize
from tests.made_up import (
    make_edge_case_feeds,
    make_status_change,
    make_funding,
    make_lock,
    write_feeds,
)
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    list_parquet_files,
    connect_duckdb,
    index_rows_by_key,
    inject_failure,
    make_unreadable,
)

ONE_MONTH_MODEL = PullThroughModel(lookback_months=1)


def assert_sums_match_full_refit(feeds, mart, as_of_date: date) -> None:
    sums_df = mart.read(tables.OUTCOME_SUM)
    training_df = materialize(get_training_locks(feeds, as_of_date, ONE_MONTH_MODEL))
    assert_same_rows(
        fit_grid_from_sums(sums_df, as_of_date, ONE_MONTH_MODEL),
        fit_grid(training_df, ONE_MONTH_MODEL),
    )
    assert_same_rows(
        fit_slopes_from_sums(sums_df, as_of_date, ONE_MONTH_MODEL),
        fit_channel_slopes(training_df),
    )


def test_digest_and_sums_handle_late_data_advancing_dates_and_rewritten_feed(
    spark, deliver, mart, tmp_path
):
    def refresh_and_verify(feeds: Feeds, as_of_date: date) -> None:
        digest_df = refresh_digest(
            feeds, mart, date_range := DateRange.ending(as_of_date, 3)
        )
        expected_df = daily_book(feeds.locks, feeds.history, date_range)
        assert_same_rows(
            daily_book(
                digest_to_locks(digest_df), digest_to_history(digest_df), date_range
            ),
            expected_df,
        )
        assert_sums_match_full_refit(feeds, mart, as_of_date)

    feed_rows = make_edge_case_feeds()
    late_feeds = ("lock_status_hist", "funded_loans", "rate_locks")
    feeds = deliver(**feed_rows | {feed: feed_rows[feed][::2] for feed in late_feeds})
    refresh_digest(feeds, mart, DateRange.ending(date(2026, 5, 28)))
    refresh_and_verify(
        deliver(lock_status_hist=feed_rows["lock_status_hist"][1::4]), date(2026, 6, 26)
    )
    feeds = deliver(**{feed: feed_rows[feed][1::2] for feed in late_feeds})
    refresh_and_verify(feeds, date(2026, 6, 27))
    refresh_and_verify(feeds, LAST_CLOSE)
    assert (
        digest_to_history(mart.read(tables.LOCK_DIGEST)).count()
        < feeds.history.distinct().count()
    )

    # The loan system overwrites its first file: some locks are deleted, and the rest expired long ago.
    expired_locks = [
        row | {"expire_ts": "2026-06-01 13:00:00"}
        for row in feed_rows["rate_locks"][::4]
    ]
    write_feeds(tmp_path / "other", rate_locks=expired_locks)
    relative_path = "rate_locks.parquet/part-0.parquet"
    (tmp_path / "feeds" / relative_path).write_bytes(
        (tmp_path / "other" / relative_path).read_bytes()
    )
    refresh_and_verify(feeds, LIVE_DAY)


def test_incremental_refresh_reads_and_writes_only_changed_locks(
    deliver, filtered_mart, monkeypatch
):
    mart = filtered_mart
    settled_ids = [f"old{n}" for n in range(200)]
    feeds = deliver(
        rate_locks=[
            make_lock(
                lock_id, lock_ts="2026-05-01 10:00:00", expire_ts="2026-05-30 00:00:00"
            )
            for lock_id in settled_ids
        ],
        lock_status_hist=[
            make_status_change(lock_id, "2026-05-30 10:00:00", "sold")
            for lock_id in settled_ids
        ],
        funded_loans=[
            make_funding(lock_id, f"2026-05-{29 + n % 2} 10:00:00")
            for n, lock_id in enumerate(settled_ids[:150])
        ],
    )
    old_files = list_parquet_files(feeds.folder)
    deliver(
        rate_locks=[make_lock("a"), make_lock("b")],
        lock_status_hist=[
            make_status_change(lock_id, "2026-06-28 15:00:00") for lock_id in "ab"
        ],
    )
    refresh_digest(feeds, mart, DateRange.ending(date(2026, 6, 29), 5))

    digest_table = mart.table(tables.LOCK_DIGEST)
    deliver(funded_loans=[make_funding("a", "2026-06-30 10:00:00")])
    with make_unreadable(
        old_files
        | list_parquet_files(f"{digest_table.compacted.path}/settled_month=2026-05-01")
    ):
        assert refresh_digest(feeds, mart, DateRange.ending(LAST_CLOSE, 5)).count() == 2
    assert digest_table.changes.read().select("lock_id").collect() == [("a",)]
    # The one-month lookback window now excludes the 29 May fundings and includes one new funding.
    assert (
        fit_slopes_from_sums(mart.read(tables.OUTCOME_SUM), LAST_CLOSE, ONE_MONTH_MODEL)
        .first()
        .n_locks
        == 200 - 75 + 1
    )

    deliver(funded_loans=[make_funding("b", "2026-06-30 10:00:00")])
    inject_failure(monkeypatch, LatestRows, "put")
    with pytest.raises(InjectedFailure):
        refresh_digest(feeds, mart, DateRange.ending(LAST_CLOSE, 5))
    refresh_digest(feeds, mart, DateRange.ending(LAST_CLOSE, 5))
    assert_sums_match_full_refit(feeds, mart, LAST_CLOSE)


def test_refresh_rereads_only_files_with_deferred_history_rows(deliver, filtered_mart):
    def refresh_and_get_statuses(close_date: date) -> set[str]:
        as_of_feeds = deliver().as_known_before(close.get_run_start_time(close_date))
        digest_df = refresh_digest(
            as_of_feeds, filtered_mart, DateRange.ending(close_date, 5)
        )
        return {
            row.status
            for row in digest_to_history(digest_df).where("lock_id = 'a'").collect()
        }

    feeds = deliver(
        rate_locks=[make_lock("a"), make_lock("b")],
        lock_status_hist=[make_status_change("b", "2026-06-28 15:00:00")],
    )
    fully_processed_files = list_parquet_files(feeds.path("lock_status_hist"))
    deliver(
        lock_status_hist=[
            make_status_change("a", "2026-06-28 15:00:00"),
            make_status_change("a", "2026-06-30 15:00:00", "approved"),
        ]
    )
    assert refresh_and_get_statuses(date(2026, 6, 28)) == {"locked"}
    with make_unreadable(fully_processed_files):
        assert refresh_and_get_statuses(date(2026, 6, 29)) == {"locked"}
        assert refresh_and_get_statuses(LAST_CLOSE) == {"locked", "approved"}
    with make_unreadable(list_parquet_files(feeds.path("lock_status_hist"))):
        assert refresh_and_get_statuses(LIVE_DAY) == {"locked", "approved"}


def test_metrics_observed_during_write_match_stored_data(awkward, mart):
    for restate_days in (2, 0):
        run_id = nightly.run_nightly(awkward, mart, LAST_CLOSE, restate_days)
        date_range = DateRange.ending(LAST_CLOSE, restate_days)
        audit = index_rows_by_key(
            mart.read(tables.AUDIT).where(col("run_id") == run_id), "step"
        )
        tables_by_step = {
            "grid": tables.GRID,
            "snapshot": tables.LOCK_SNAPSHOT,
            "position": tables.POSITION,
        }
        for step, table in tables_by_step.items():
            assert (
                audit[step].row_count
                == mart.read(table).where(date_range.covers("as_of_date")).count()
                > 0
            )
        gates_df = run_gates(
            mart.read(tables.LOCK_SNAPSHOT),
            mart.read(tables.POSITION),
            DateRange.ending(LAST_CLOSE, 1),
        )
        for gate in gates_df.where(col("as_of_date") == LAST_CLOSE).collect():
            assert (
                audit[gate.gate].status,
                float(audit[gate.gate].notes.split()[1]),
            ) == (gate.status, gate.observed)


def replay_nights_in_duckdb(folder: str, overrides_dir, close_dates: list[date]):
    """Replay each close in DuckDB: fully refit on data known at run time and build the waterfall from stored books."""

    def render_sql(query_name: str, **step_overrides: str) -> str:
        (query_dir := overrides_dir / str(len(list(overrides_dir.iterdir())))).mkdir()
        for step, sql_text in step_overrides.items():
            (query_dir / f"{step}.sql").write_text(sql_text)
        return load_statements(query_dir)[query_name]

    db, result_queries = connect_duckdb(folder), []
    db.execute("CREATE TABLE whole AS FROM lock_status_hist")
    for index, close_date in enumerate(close_dates):
        run_start_ts = f"TIMESTAMPTZ '{close_date + timedelta(days=1)} 07:15:00 America/Los_Angeles'"
        restatement_filter = (
            f"as_of_date BETWEEN '{close_date - timedelta(days=5)}' AND '{close_date}'"
        )
        db.execute(
            f"CREATE OR REPLACE VIEW lock_status_hist AS FROM whole WHERE ingested_ts < {run_start_ts}"
        )
        db.execute(
            f"CREATE TABLE IF NOT EXISTS stored AS FROM ({render_sql('closed_book')}) WHERE as_of_date < '{close_date}'"
        )
        cells_sql = render_sql("fitted_cells").replace(
            "last_day(s.as_of_date)", f"DATE '{close_date}'"
        )
        db.execute(
            f"""CREATE TABLE grid{index} AS
                SELECT *, DATE '2025-01-01' AS as_of_date, rate AS pt_forecast, 0 AS n_locks, 5.2 AS eff_duration
                FROM ({cells_sql});
            CREATE OR REPLACE VIEW pt_grids AS FROM grid{index};
            CREATE OR REPLACE TABLE earlier AS
                SELECT as_of_date, coalesce(sum(econ_usd), 0) AS econ FROM stored GROUP BY ALL;
            DELETE FROM stored WHERE {restatement_filter};
            INSERT INTO stored BY NAME FROM ({render_sql("closed_book")}) WHERE {restatement_filter}"""
        )
        waterfall_sql, position_sql, gates_sql = (
            render_sql(query_name, closed_book="FROM stored")
            for query_name in ("pnl_attribution_job", "daily_position", "quality_gates")
        )
        db.execute(f"""CREATE TABLE night{index} AS
            SELECT DATE '{close_date}' AS run_day, as_of_date, n_locks, locked_ptwlv, econ_sod, econ_eod, pt_coverage,
                econ_eod - earlier.econ AS econ_revision_usd, COLUMNS('^pnl_'), net_desk_pnl,
                (SELECT first(status ORDER BY status = 'PASS', status) FROM ({gates_sql}) g
                    WHERE g.as_of_date = w.as_of_date AND g.as_of_date = '{close_date}') AS verdict
            FROM ({waterfall_sql}) w JOIN ({position_sql}) USING (as_of_date) LEFT JOIN earlier USING (as_of_date)
            JOIN (SELECT as_of_date, count(*) AS n_locks FROM stored GROUP BY ALL) USING (as_of_date)
            WHERE {restatement_filter}""")
        result_queries.append(f"FROM night{index}")
    return db.sql(" UNION ALL ".join(result_queries)).to_arrow_table()


def test_close_resumes_with_same_run_id_and_continues_after_gate_failure(
    deliver, mart, monkeypatch, caplog
):
    # The 29 June repricing misses the ingestion cutoff for that night's run by one second.
    late_repricing = make_status_change(
        "a",
        "2026-06-29 20:00:00",
        net_price_current=103,
        ingested_ts="2026-06-30 14:15:00",
    )
    feeds = deliver(
        rate_locks=[make_lock("a")],
        lock_status_hist=[
            make_status_change("a", "2026-06-28 15:00:00"),
            late_repricing,
        ],
    )
    path_args = f"--feeds {feeds.folder} --mart {mart.location}"
    command = f"close --first 2026-06-29 --last 2026-06-30 --restate-days 1 {path_args}"
    inject_failure(monkeypatch, close, "attribute_snapshot", call_number=2)
    with pytest.raises(InjectedFailure):
        main(command.split())
    assert main(command.split()) == 1
    assert caplog.text.count("failed: gate_default_share") == 2

    revisions = DeskReports(mart, LIVE_DAY).revisions().collect()
    assert [
        (row.run_day.day, row.as_of_date.day, row.econ_eod, row.econ_revision_usd)
        for row in revisions
    ] == [
        (29, 28, 6_000, None),
        (29, 29, 6_000, None),
        (30, 29, 9_000, 3_000),
        (30, 30, 9_000, None),
    ]
    audit_steps = index_rows_by_key(mart.read(tables.AUDIT), "as_of_date", "step")
    assert len({row.run_id for row in audit_steps.values()}) == 2

    files_before = list_parquet_files(mart.location)
    assert close.run_nightly_closes(feeds, mart, [LAST_CLOSE]) == {
        LAST_CLOSE: revisions[-1].run_id
    }
    with pytest.raises(ValueError, match="cannot be closed any more"):
        close.run_nightly_closes(feeds, mart, [date(2026, 6, 28)])
    assert list_parquet_files(mart.location) == files_before


def test_deferred_rows_in_single_file_history_load_on_next_run(spark, mart, tmp_path):
    late_change = make_status_change(
        "a", "2026-06-29 10:00:00", "approved", ingested_ts="2026-06-30 20:00:00"
    )
    history = [make_status_change("a", "2026-06-28 15:00:00"), late_change]
    write_feeds(
        tmp_path / "folders", rate_locks=[make_lock("a")], lock_status_hist=history
    )
    for feed_dir in (tmp_path / "folders").iterdir():
        (tmp_path / feed_dir.name).write_bytes(
            (feed_dir / "part-0.parquet").read_bytes()
        )

    def refresh_and_get_statuses(close_date: date) -> set[str]:
        feeds = Feeds(spark, tmp_path).as_known_before(
            close.get_run_start_time(close_date)
        )
        return {
            row.status
            for row in digest_to_history(
                refresh_digest(feeds, mart, DateRange.ending(close_date, 5))
            ).collect()
        }

    assert refresh_and_get_statuses(date(2026, 6, 29)) == {"locked"}
    assert refresh_and_get_statuses(date(2026, 6, 30)) == {"locked", "approved"}
