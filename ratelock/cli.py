"""Spark jobs and reports for a lender's capital markets desk."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ratelock.functions.times import DateRange, PrintSchedule, start_of
from ratelock.jobs import (
    attribution,
    events,
    gains,
    hedge,
    landing,
    nightly,
    pullthrough,
    snapshot,
    star,
    warehouse,
)
from ratelock.jobs.audit import QualityGateError, check_run, check_runs, log_command
from ratelock.jobs.close import run_nightly_closes
from ratelock.jobs.deploy import deploy
from ratelock.jobs.desk_card import publish_cards
from ratelock.jobs.desk_plans import publish_plans
from ratelock.jobs.live_day import log_decisions, get_effective_policy
from ratelock.jobs.market_days import (
    reconcile_previous_days,
    get_previous_market_day,
    run_market_days,
)
from ratelock.jobs.refresh import refresh_mart
from ratelock.jobs.reports import DeskReports
from ratelock.mart import tables
from ratelock.mart.store import Mart, Table
from ratelock.operators.alerts import WORKFLOWS
from ratelock.plans.intraday import (
    desk_rebalance,
    hedge_book_now,
    overlay_coverage,
    warehouse_placement,
)
from ratelock.plans.position import what_if_coverage, what_if_rate_sheet
from ratelock.plans.pullthrough import pt_calibration
from ratelock.plans.sale import best_execution, best_execution_after_carry
from ratelock.session import build_session
from ratelock.settings import MODEL, RESTATE_DAYS, PullThroughModel
from ratelock.sources.feeds import Feeds, MissingInputError
from ratelock.sources.landing import read_csv, read_grid_csv, read_landing_folder
from ratelock.streaming.current_book import keep_current_book
from ratelock.streaming.event_log import log_events
from ratelock.streaming.prints import run_prints

logger = logging.getLogger("ratelock")

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_REPORT_NAMES = [
    name
    for name, _ in inspect.getmembers(DeskReports, inspect.isfunction)
    if not name.startswith("_")
]
_IMPORTABLE_TABLES = {
    table.name: table for table in (tables.HEDGE_POLICY, tables.PRODUCT_DURATION)
}

# Ad hoc analyses computed directly from the feeds.
_ANALYSES: dict[str, Callable[[Arguments], DataFrame]] = {
    "open_lots": lambda args: hedge_book_now(
        args.spark, args.feeds, schedule=PrintSchedule(args.day)
    ),
    "desk_plan": lambda args: desk_rebalance(
        args.spark,
        args.feeds,
        schedule=PrintSchedule(args.day),
        policy=get_effective_policy(args.target, args.day),
    ),
    "overlay": lambda args: overlay_coverage(
        args.spark, args.feeds, schedule=PrintSchedule(args.day)
    ),
    "placement": lambda args: warehouse_placement(
        args.spark, args.feeds, days=[args.day]
    ),
    "what_if_coverage": lambda args: what_if_coverage(
        args.spark, args.feeds, day=args.day
    ),
    "what_if_rate_sheet": lambda args: what_if_rate_sheet(
        args.spark, args.feeds, day=args.day
    ),
    "calibration": lambda args: pt_calibration(args.spark, args.feeds, day=args.day),
    "best_execution": lambda args: best_execution(args.spark, args.feeds),
    "best_execution_after_carry": lambda args: best_execution_after_carry(
        args.spark, args.feeds
    ),
}

_OPTIONS = {
    "--feeds": {
        "required": True,
        "help": "folder of the Parquet feeds, or catalog:<namespace> for tables",
    },
    "--day": {**_DATE_ARG_KWARGS, "required": True, "help": "the business date"},
    "--first": {
        **_DATE_ARG_KWARGS,
        "required": True,
        "help": "first date of the range",
    },
    "--last": {**_DATE_ARG_KWARGS, "required": True, "help": "last date of the range"},
    "--restate-days": {
        "type": int,
        "default": RESTATE_DAYS,
        "help": "earlier days to rebuild",
    },
    "--days-per-step": {
        "type": int,
        "help": "store the range in steps of this many days",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the steps that an earlier run finished",
    },
    "--buckets": {
        "type": int,
        "help": "hash buckets of a new mart's tables that are rewritten by key",
    },
    "--min-filtered-bytes": {
        "type": int,
        "help": "size from which a new mart keeps key filters of a table or feed",
    },
    "--run-id": {"help": "the run to check; by default the latest"},
    "--lookback-months": {
        "type": int,
        "default": MODEL.lookback_months,
        "help": "months of locks to fit on",
    },
    "--shrinkage": {
        "type": float,
        "default": MODEL.shrinkage,
        "help": "weight of a cell's parent, in locks",
    },
    "--floor": {"type": Decimal, "default": MODEL.floor, "help": "lowest forecast"},
    "--cap": {"type": Decimal, "default": MODEL.cap, "help": "highest forecast"},
    "--holdout-from": {
        **_DATE_ARG_KWARGS,
        "required": True,
        "help": "test on the locks resolved from this date",
    },
    "--reload": {
        "action": "store_true",
        "help": "recompute every loan, not only those that new files touch",
    },
    "--holidays": {
        **_DATE_ARG_KWARGS,
        "nargs": "*",
        "default": (),
        "help": "weekdays that are not business days",
    },
    "--landing": {
        "required": True,
        "help": "landing folder, with a subfolder per feed",
    },
    "--grid-csv": {"help": "score on this grid instead of those fitted in the mart"},
    "--fitted-grids": {
        "action": "store_true",
        "help": "score on the grids fitted in the mart, not the feed's",
    },
    "--interval": {"type": int, "default": 15, "help": "minutes between prints"},
    "--through": {
        "type": time.fromisoformat,
        "metavar": "HH:MM",
        "help": "print up to this UTC time; by default now",
    },
    "--every": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--path": {"required": True, "help": "CSV file with a header"},
    "--table": {
        "required": True,
        "help": f"{', '.join(_IMPORTABLE_TABLES)}, or a new name for a raw table",
    },
    "--output": {
        "help": "write Parquet to this new folder instead of showing the first rows"
    },
    "--market-days": {
        **_DATE_ARG_KWARGS,
        "nargs": "+",
        "required": True,
        "help": "the days on which the desk trades",
    },
    "--require-trust": {
        "action": "store_true",
        "help": "recommend no tickets unless the last market day reconciles",
    },
    "--without-book": {
        "action": "store_true",
        "help": "leave the current book to a stream-book that is running",
    },
    "--cards": {
        "action": "store_true",
        "help": "also run the desk's six workflows and post each print's card",
    },
    "--plans": {
        "action": "store_true",
        "help": "also store each print's hedge plan, closings' lines and overlay",
    },
    "--workflow": {"choices": WORKFLOWS, "help": "show only this workflow's alerts"},
    "name": {"choices": _REPORT_NAMES},
    "analysis": {"choices": _ANALYSES},
}
_DATE_RANGE_OPTIONS = ("--first", "--last")
_MODEL_OPTIONS = ("--lookback-months", "--shrinkage", "--floor", "--cap")
_PRINT_FLAGS = (
    "--fitted-grids",
    "--require-trust",
    "--without-book",
    "--cards",
    "--plans",
)

_COMMANDS: dict[str, tuple[Callable[[Arguments], None], tuple[str, ...]]] = {}


class Arguments(argparse.Namespace):
    """Parsed CLI options and the objects derived from them."""

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def source(self) -> Feeds:
        return Feeds(self.spark, self.feeds)

    @cached_property
    def target(self) -> Mart:
        return Mart(self.spark, self.mart, self.mart_name)

    @property
    def days(self) -> DateRange:
        return DateRange(self.first, self.last)

    @property
    def model(self) -> PullThroughModel:
        return PullThroughModel(
            self.lookback_months, self.shrinkage, self.floor, self.cap
        )

    @property
    def grids(self) -> DataFrame:
        return (
            pullthrough.fitted_grids(self.target)
            if self.fitted_grids
            else self.source.grids
        )

    def lines(self, feed: str) -> DataFrame:
        return read_landing_folder(self.spark, self.landing, feed)

    def show(self, df: DataFrame) -> None:
        if self.output:
            df.write.parquet(self.output)
        else:
            df.show(100, truncate=False)


def _command(name: str, *options: str) -> Callable:
    def register(handler: Callable[[Arguments], None]) -> Callable:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_command("deploy", "--feeds", "--buckets", "--min-filtered-bytes")
def _deploy(args: Arguments) -> None:
    """Create or update the mart's namespaces, tables, dimensions and views."""
    overrides = {
        "n_buckets": args.buckets,
        "min_filtered_bytes": args.min_filtered_bytes,
    }
    args.target.store_layout(
        replace(
            args.target.layout, **{k: v for k, v in overrides.items() if v is not None}
        )
    )
    deploy(args.source, args.target)


@_command("backfill", "--feeds", *_DATE_RANGE_OPTIONS, "--days-per-step", "--resume")
def _backfill(args: Arguments) -> None:
    """Backfill daily snapshots and positions using the grid effective on each date."""
    snapshot.backfill_snapshot(
        args.source, args.target, args.days, args.days_per_step, args.resume
    )
    snapshot.publish_positions(args.source, args.target, args.days)


@_command("nightly", "--feeds", "--day", "--restate-days", *_MODEL_OPTIONS)
def _nightly(args: Arguments) -> None:
    """Run the nightly close for one day. Report quality gate warnings, and fail if any gate fails."""
    check_run(
        args.target,
        nightly.run_nightly(
            args.source, args.target, args.day, args.restate_days, args.model
        ),
    )


@_command("close", "--feeds", *_DATE_RANGE_OPTIONS, "--restate-days", *_MODEL_OPTIONS)
def _close(args: Arguments) -> None:
    """Run each night's close and attribution on the data received by then. Fail at the end if any gate failed."""
    close_dates = [args.first + timedelta(days=n) for n in range(len(args.days))]
    check_runs(
        args.target,
        run_nightly_closes(
            args.source, args.target, close_dates, args.restate_days, args.model
        ).values(),
    )


@_command("compact")
def _compact(args: Arguments) -> None:
    """Compact appended changes into their base tables without waiting for the compaction threshold."""
    for table in tables.ALL:
        if table.by_changes and args.target.has(table):
            args.target.table(table).compact()


@_command("check-run", "--run-id")
def _check_run(args: Arguments) -> None:
    """Check a run's quality gates and fail if it cannot be published."""
    check_run(args.target, args.run_id)


@_command("rebuild-grid", "--feeds", "--day", *_MODEL_OPTIONS)
def _rebuild_grid(args: Arguments) -> None:
    """Fit and publish a day's pull-through grid and channel slopes."""
    pullthrough.rebuild_grid(args.source, args.target, args.day, args.model)


@_command("review-grid", "--feeds", "--day", "--holdout-from", *_MODEL_OPTIONS)
def _review_grid(args: Arguments) -> None:
    """Publish grid diagnostics: vintages, survival curves, the grid excluding saves, and the challenger model."""
    pullthrough.publish_vintages(args.source, args.target, args.day)
    pullthrough.publish_survival(args.source, args.target, args.day)
    pullthrough.rebuild_grid_without_saves(
        args.source, args.target, args.day, args.model
    )
    pullthrough.train_challenger(
        args.source, args.target, args.day, args.holdout_from, args.model
    )


@_command("attribute", "--feeds", *_DATE_RANGE_OPTIONS)
def _run_attribution(args: Arguments) -> None:
    """Compute daily P&L attribution from the stored snapshot."""
    attribution.attribute_snapshot(args.source, args.target, args.days)


@_command("refresh", "--feeds", "--day")
def _refresh(args: Arguments) -> None:
    """Refresh the event, funding, sale and gain facts and the current book, and log control totals."""
    logger.info(
        "Refresh %d is complete", refresh_mart(args.source, args.target, args.day)
    )


@_command("load-gains", "--feeds", "--day", "--reload")
def _load_gains(args: Arguments) -> None:
    """Compute gain on sale for the loans whose inputs changed since the last run."""
    gains.load_gains(args.source, args.target, args.day, args.reload)


@_command("load-events", "--feeds")
def _load_events(args: Arguments) -> None:
    """Load the lock desk's event log and update the relock chains."""
    events.load_events_with_chains(args.source, args.target)


@_command("load-star", "--feeds", *_DATE_RANGE_OPTIONS, "--holidays")
def _load_star(args: Arguments) -> None:
    """Load the calendar, versioned loan dimension and fact tables. The date range applies only to the snapshot."""
    star.load_calendar(args.source, args.target, args.holidays)
    star.load_loan_dimension(args.source, args.target)
    star.load_eligibility(args.source, args.target)
    star.load_fundings(args.source, args.target)
    star.load_quotes(args.source, args.target)
    star.load_sales(args.source, args.target)
    events.load_event_fact(args.source, args.target)
    star.load_snapshot_with_credit(args.source, args.target, args.days)


@_command("load-hedge", "--feeds", *_DATE_RANGE_OPTIONS)
def _load_hedge(args: Arguments) -> None:
    """Load trades, contracts and marks, plus open lots for the date range."""
    hedge.load_trades(args.source, args.target)
    hedge.publish_marks(args.source, args.target)
    hedge.publish_lots(args.source, args.target, args.days)


@_command("load-warehouse", "--feeds", *_DATE_RANGE_OPTIONS)
def _load_warehouse(args: Arguments) -> None:
    """Load warehouse line draws and terms, plus balances and borrowing base for the date range."""
    warehouse.publish_draws(args.source, args.target, args.last)
    warehouse.publish_facility_terms(args.source, args.target)
    warehouse.publish_balances(args.source, args.target, args.days)
    warehouse.publish_borrowing_base(args.source, args.target, args.days)


@_command("load-rates", "--landing")
def _load_rates(args: Arguments) -> None:
    """Merge rate series extracts from the landing folder and rebuild the daily series."""
    landing.load_rates(args.lines("macro"), args.target)


@_command("report-tape", "--landing", "--day", "--grid-csv")
def _report_tape(args: Arguments) -> None:
    """Load a lock tape from the landing folder, validate it against the grid and report it by coupon."""
    if args.grid_csv:
        grids = read_grid_csv(args.spark, args.grid_csv, args.day)
    else:
        grids = pullthrough.fitted_grids(args.target)
    landing.report_tape(args.lines("lock_tape"), grids, args.target, args.day).show(
        truncate=False
    )


@_command("load-tape-events", "--landing")
def _load_tape_events(args: Arguments) -> None:
    """Load a tape's event log from the landing folder and join it to the stored tape."""
    landing.load_tape_events(args.lines("tape_events"), args.target)


@_command("import-csv", "--path", "--table")
def _import_csv(args: Arguments) -> None:
    """Overwrite a manually maintained table from a CSV file. The schema of a new raw table is inferred."""
    table_def = _IMPORTABLE_TABLES.get(args.table)
    df = read_csv(args.spark, args.path, table_def and table_def.columns)
    args.target.table(
        table_def or Table("raw", f"imported_{args.table}", df.schema.toDDL())
    ).replace(df)


@_command("print", "--feeds", "--day", "--interval", "--through", *_PRINT_FLAGS)
def _publish_prints(args: Arguments) -> None:
    """Ingest the status stream, write the intraday prints that are due and log their decisions."""
    now = max(datetime.now(UTC), start_of(args.day))
    cutoff_time = args.through or (now.time() if now.date() == args.day else time.max)
    mart = args.target
    schedule = PrintSchedule(args.day, args.interval)
    live_day = run_prints(
        args.source,
        mart,
        schedule,
        cutoff_time,
        args.grids,
        with_book=not args.without_book,
    )
    if args.require_trust:
        date_pair = (get_previous_market_day(mart, args.day), args.day)
        (live_day.is_trusted,) = reconcile_previous_days(
            mart, mart.read(tables.LOCK_SNAPSHOT), [date_pair]
        )
    log_decisions(live_day, mart, cutoff_time)
    if args.cards:
        publish_cards(live_day, mart, cutoff_time, args.grids)
    if args.plans:
        publish_plans(live_day, mart, cutoff_time, args.grids)


@_command("run-days", "--feeds", "--market-days", "--interval")
def _run_market_days(args: Arguments) -> None:
    """Run full market days, drafting tickets only if the previous day's prints pass morning reconciliation."""
    run_market_days(args.source, args.target, args.market_days, args.interval)


@_command("stream-book", "--feeds", "--day", "--fitted-grids", "--every")
def _stream_book(args: Arguments) -> None:
    """Stream updates to the current book between intraday prints."""
    keep_current_book(
        args.source,
        args.target,
        PrintSchedule(args.day).previous_day,
        args.grids,
        every=args.every,
    )


@_command("stream-events", "--feeds", "--every")
def _stream_events(args: Arguments) -> None:
    """Assign incoming lock events to their print windows and count the flows."""
    log_events(args.source, args.target, every=args.every)


@_command("report", "name", "--day", "--output")
def _show_report(args: Arguments) -> None:
    """Read a report from the mart as of the morning of the given day."""
    args.show(getattr(DeskReports(args.target, args.day), args.name)())


@_command("alerts", "--day", "--workflow", "--output")
def _show_alerts(args: Arguments) -> None:
    """Show the stored alerts for a day's desk cards."""
    args.show(DeskReports(args.target, args.day).alerts(args.workflow))


@_command("show", "analysis", "--feeds", "--day", "--output")
def _show_analysis(args: Arguments) -> None:
    """Show an ad hoc analysis for a day, computed from the feeds and not stored in the mart."""
    args.show(_ANALYSES[args.analysis](args))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratelock", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--mart",
            required=True,
            help="location of the mart, on storage that all executors reach",
        )
        subparser.add_argument(
            "--mart-name", help="prefix of the mart's namespaces in the catalog"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Log and run one command. The exit status is 1 for a failed quality gate and 2 for a missing input."""
    args = _build_parser().parse_args(argv, Arguments())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    log_command(args.target, list(sys.argv[1:] if argv is None else argv))
    try:
        args.run(args)
    except (QualityGateError, MissingInputError) as exc:
        logger.error("%s", exc)
        return 1 if isinstance(exc, QualityGateError) else 2
    return 0
