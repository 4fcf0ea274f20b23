"""Tests that reports from a mart built entirely through the CLI match direct queries on the feeds."""

import json
from datetime import timedelta
from functools import partial

import pytest

from ratelock import Mart
from ratelock.cli import main
from ratelock.jobs.reports import DeskReports
from ratelock.mart import tables
from ratelock.plans import (
    attribution,
    book,
    events,
    intraday,
    position,
    pullthrough,
    sale,
)
from ratelock.plans.defaults import DURATIONS, LIVE_DAY
from tests.made_up import (
    EVENT_HEADER,
    TAPE_HEADER,
    make_status_change,
    make_lock,
    make_series_response,
)
from tests.support import assert_same_rows, get_single_row, physical_plan

RANGE = "--first 2026-05-01 --last 2026-06-30"


def run(command: str, **paths) -> int:
    return main(
        [
            *command.split(),
            *[f"--{name.replace('_', '-')}={path}" for name, path in paths.items()],
        ]
    )


@pytest.fixture(scope="module")
def reports(spark, awkward_folder, tmp_path_factory) -> DeskReports:
    base_dir = tmp_path_factory.mktemp("desk")
    for command in (
        "deploy --buckets 4",
        f"backfill {RANGE}",
        f"attribute {RANGE}",
        f"load-star {RANGE} --holidays 2026-05-25",
        f"load-hedge {RANGE}",
        f"load-warehouse {RANGE}",
        "load-gains --day 2026-06-30",
        "load-events",
        "review-grid --day 2026-06-30 --holdout-from 2026-06-15",
        "stream-events",
        "stream-book --day 2026-07-01",
        "print --day 2026-07-01 --through 15:20 --plans",
        "print --day 2026-07-01 --through 21:00 --plans",
    ):
        assert run(command, feeds=awkward_folder, mart=base_dir / "mart") == 0
    assert run("compact", mart=base_dir / "mart") == 0

    reference_tables = {
        "product_duration": [
            "product,coupon_bucket,eff_duration",
            *[",".join(map(str, row)) for row in DURATIONS],
        ],
        "hedge_policy": [
            "policy_as_of,coverage_low,coverage_high,max_net_dv01,lot_size,max_ticket",
            "2026-01-01,0.7,1.2,0.05,250000,25000000",
        ],
    }
    for table, lines in reference_tables.items():
        (base_dir / table).write_text("\n".join(lines))
        assert (
            run(
                f"import-csv --table {table}",
                path=base_dir / table,
                mart=base_dir / "mart",
            )
            == 0
        )
    return DeskReports(Mart(spark, str(base_dir / "mart")), LIVE_DAY)


@pytest.mark.parametrize(
    ("report", "query"),
    [
        (DeskReports.morning_sheet, position.morning_sheet),
        (DeskReports.coupon_drill, position.coupon_drill),
        (DeskReports.book_by_note, book.open_book_by_note_itm),
        (DeskReports.book_by_forecast_source, book.default_pt_leak),
        (DeskReports.durations, book.duration_lookup),
        (DeskReports.waterfall, attribution.attribution_window),
        (DeskReports.hedge_offset, attribution.hedge_offset_window),
        (DeskReports.gain_on_sale, sale.gos_by_month_channel),
        (DeskReports.slippage, sale.gos_slippage_waterfall),
        (DeskReports.line_utilization, sale.warehouse_utilization),
        (DeskReports.vintages, pullthrough.realized_l2f_report),
        (DeskReports.latest_print, intraday.print_vs_sod),
        (DeskReports.survival, pullthrough.vintage_survival),
        (
            lambda desk: desk.desk_plan().drop("is_withheld", "print_date"),
            intraday.desk_rebalance,
        ),
        (
            lambda desk: desk.overlay().drop("print_date"),
            partial(intraday.overlay_coverage, minimums=[3]),
        ),
        (lambda desk: desk.policy_check(n_days=90), position.coverage_policy_check),
        (
            lambda desk: desk.position_metrics(["day", "month", "all"]),
            position.metrics_position,
        ),
        (
            lambda desk: desk.attribution_metrics(["day", "month", "all"]),
            attribution.metrics_attribution,
        ),
    ],
)
def test_stored_report_matches_direct_feed_query(
    spark, awkward_folder, reports, report, query
):
    assert_same_rows(report(reports), query(spark, awkward_folder))


def test_recent_reports_match_filtered_full_history(spark, awkward_folder, reports):
    leakage_df = events.lock_desk_leakage(spark, awkward_folder)
    assert_same_rows(reports.leakage(), leakage_df.where("event_date >= '2026-06-01'"))
    concessions_df = events.soft_fallout(spark, awkward_folder).drop("n_concessions")
    assert_same_rows(
        reports.concessions(), concessions_df.where("event_ts >= '2026-06-01'")
    )
    targets_df = position.hedge_target(spark, awkward_folder)
    assert_same_rows(
        reports.hedge_gaps(), targets_df.where("as_of_date = '2026-06-30'")
    )
    borrowing_base_df = sale.warehouse_borrowing_base(spark, awkward_folder)
    assert_same_rows(
        reports.borrowing_base(), borrowing_base_df.where("as_of_date = '2026-06-30'")
    )
    placement_df = intraday.warehouse_placement(spark, awkward_folder, days=[LIVE_DAY])
    assert_same_rows(
        reports.placement().drop("print_date"), placement_df.where("outcome != 'kept'")
    )
    cube_df = sale.metrics_loan_economics(spark, awkward_folder, dimensions=["channel"])
    assert_same_rows(
        reports.loan_metrics(),
        cube_df.where("grouped_by = 'channel'").drop("grouped_by"),
    )


@pytest.mark.parametrize("minutes", [5, 15, 30])
def test_next_day_reconciliation_of_stored_prints_matches_direct_query(
    spark, awkward_folder, mart, minutes
):
    print_command = (
        f"print --day 2026-07-01 --through 21:00 --interval {minutes} --without-book"
    )
    for command in (print_command, "backfill --first 2026-06-30 --last 2026-07-01"):
        assert run(command, feeds=awkward_folder, mart=mart.location) == 0
    next_day_reports = DeskReports(mart, LIVE_DAY + timedelta(days=1))
    assert_same_rows(
        next_day_reports.trust_test(),
        intraday.intraday_reconcile(spark, awkward_folder),
    )


def test_print_applies_stored_policy_and_withholds_recommendations_when_untrusted(
    deliver, mart, tmp_path
):
    feeds = deliver(
        rate_locks=[make_lock("a", original_upb=90_000_000)],
        lock_status_hist=[make_status_change("a", "2026-06-29 10:00:00")],
    )
    policy_lines = [
        "policy_as_of,coverage_low,coverage_high,max_net_dv01,lot_size,max_ticket"
    ]
    policy_lines += [
        "2026-01-01,0.7,1.2,0.05,2000000,5000000",
        "2026-07-02,0.7,1.2,0.05,1,1",
    ]
    (tmp_path / "policy.csv").write_text("\n".join(policy_lines))
    assert (
        run(
            "import-csv --table hedge_policy",
            path=tmp_path / "policy.csv",
            mart=mart.location,
        )
        == 0
    )
    mart.table(tables.LOCK_SNAPSHOT)
    for options in ("--through 13:00", "--through 13:15 --require-trust"):
        assert (
            run(
                f"print --day 2026-07-01 --without-book {options}",
                feeds=feeds.folder,
                mart=mart.location,
            )
            == 0
        )

    records = [
        json.loads(row.record_json)
        for row in mart.read(tables.DECISION).orderBy("print_ts").collect()
    ]
    assert [
        [ticket["ticket_notional"] for ticket in record["recommendations"]]
        for record in records
    ] == [[4e6], []]
    invocations = DeskReports(mart, LIVE_DAY).commands().collect()
    assert [invocation.arguments[0] for invocation in invocations] == [
        "print",
        "print",
        "import-csv",
    ]


def test_show_exports_analysis_to_parquet(spark, awkward_folder, mart, tmp_path):
    paths = {
        "feeds": awkward_folder,
        "mart": mart.location,
        "output": tmp_path / "lots",
    }
    assert run("show open_lots --day 2026-07-01", **paths) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "lots")),
        intraday.hedge_book_now(spark, awkward_folder),
    )


def test_morning_sheet_prunes_partitions_and_exports_to_parquet(
    spark, reports, tmp_path
):
    partition_filters = [
        line
        for line in physical_plan(reports.morning_sheet()).splitlines()
        if "PartitionFilters" in line
    ]
    assert "= 2026-06-30" in partition_filters[0]
    assert (
        run(
            "report morning_sheet --day 2026-07-01",
            mart=reports.mart.location,
            output=tmp_path / "sheet",
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "sheet")), reports.morning_sheet()
    )


def test_exit_code_distinguishes_gate_failure_from_missing_input(
    deliver, mart, tmp_path, caplog
):
    feeds = deliver(rate_locks=[make_lock("a", original_upb=0)])
    assert run("nightly --day 2026-06-30", feeds=feeds.folder, mart=mart.location) == 1
    assert "failed: gate_default_share, gate_upb" in caplog.text
    assert run("check-run", mart=mart.location) == 1
    assert run("check-run --run-id unheard-of", mart=mart.location) == 1
    assert (
        run("nightly --day 2026-06-30", feeds=tmp_path / "nowhere", mart=mart.location)
        == 2
    )


def test_loads_landing_directory_with_csv_grid(mart, tmp_path):
    files = {
        "lock_tape/tape.csv": [
            TAPE_HEADER,
            "A1,P1,2026-06-01,locked,retail,CONV_30,purchase,C,400000,102,100,102,0.5,",
        ],
        "tape_events/log.csv": [EVENT_HEADER, "V1,P1,2026-06-01 10:00:00,lock,400000,"],
        "macro/pull.jsonl": [make_series_response("SOFR", {"2026-06-01": "4.3"})],
        "grid.csv": [
            "status,channel,purpose,product,rate_itm_bucket,pt_forecast",
            "locked,retail,purchase,CONV_30,atm,0.6",
        ],
    }
    for relative_path, lines in files.items():
        (tmp_path / relative_path).parent.mkdir(exist_ok=True)
        (tmp_path / relative_path).write_text("\n".join(lines))

    paths = {"landing": tmp_path, "mart": mart.location}
    assert (
        run("report-tape --day 2026-06-30", grid_csv=tmp_path / "grid.csv", **paths)
        == 0
    )
    assert run("load-tape-events", **paths) == 0
    assert run("load-rates", **paths) == 0

    assert (
        get_single_row(
            mart.read(tables.TAPE_REPORT).where("is_total")
        ).assumed_short_upb
        == 240_000
    )
    assert get_single_row(mart.read(tables.TAPE_MISMATCH)).application_id == "A1"
    assert get_single_row(mart.read(tables.TAPE_EVENT)).application_id == "A1"
    assert get_single_row(DeskReports(mart, LIVE_DAY).market_rates()).sofr == 4.3
