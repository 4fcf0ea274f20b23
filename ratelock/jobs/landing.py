"""Load raw text from the landing zone: an affiliate's tape, its event log, and rate series pulls."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, trunc

from ratelock.functions.times import DateRange
from ratelock.mart import tables
from ratelock.mart.store import Mart, Table
from ratelock.operators import macro, tape
from ratelock.settings import MODEL, PullThroughModel
from ratelock.sources.files import materialize
from ratelock.sources.landing import LINE_ORDER, filter_rejected

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LineCounts:
    """Counts of a feed's record lines by load outcome. Duplicate lines are counted once."""

    accepted: int
    superseded: int
    rejected: int


def _quarantine_rejects(mart: Mart, parsed: DataFrame) -> DataFrame:
    """Quarantine rejected records and return all records, materialized so that parsing runs only once."""
    records = materialize(parsed)
    mart.table(tables.QUARANTINE).insert_missing(filter_rejected(records))
    return records


def _overwrite_and_count(
    mart: Mart, table: Table, accepted: DataFrame, all_records: DataFrame
) -> LineCounts:
    mart.table(table).replace(accepted)
    n_accepted = mart.read(table).count()
    n_lines, n_rejected = all_records.agg(count("*"), count("reject_reason")).first()
    counts = LineCounts(n_accepted, n_lines - n_rejected - n_accepted, n_rejected)
    logger.info("%s: %s", table.name, counts)
    return counts


def load_tape(lines: DataFrame, mart: Mart) -> LineCounts:
    """Overwrite the typed tape table from raw lines, applying corrections and quarantining invalid lines."""
    records = _quarantine_rejects(mart, tape.parse_tape(lines))
    return _overwrite_and_count(
        mart, tables.LOCK_TAPE, tape.get_current_tape(records), records
    )


def load_tape_events(
    lines: DataFrame,
    mart: Mart,
    applications: DataFrame | None = None,
    fields: str | None = tape.TAPE_EVENT_SCHEMA,
) -> LineCounts:
    """Overwrite the typed event log, matching events to `applications` (default: the stored tape)."""
    applications = mart.read(tables.LOCK_TAPE) if applications is None else applications
    records = _quarantine_rejects(mart, tape.parse_tape_events(lines, fields))
    counts = _overwrite_and_count(
        mart,
        tables.TAPE_EVENT,
        tape.match_events_to_applications(records, applications),
        records,
    )
    n_unmatched = (
        mart.read(tables.TAPE_EVENT).where(col("application_id").isNull()).count()
    )
    if n_unmatched:
        logger.warning(
            "%d events have no lock on the tape; they are stored without an application",
            n_unmatched,
        )
    return counts


def report_tape(
    lines: DataFrame,
    grids: DataFrame,
    mart: Mart,
    day: date,
    model: PullThroughModel = MODEL,
) -> DataFrame:
    """Load the tape, record pull-through mismatches against the grid, and write and return the coupon report."""
    load_tape(lines, mart)
    classified = tape.classify_applications(
        mart.read(tables.LOCK_TAPE), grids, day, model
    )

    mismatch_table = mart.table(tables.TAPE_MISMATCH)
    mismatch_table.replace(
        tape.check_against_grid(classified).where(col("outcome") == "mismatch")
    )
    n_mismatches = mismatch_table.read().count()
    if n_mismatches:
        logger.warning(
            "%d open locks differ from their grid cell; see %s",
            n_mismatches,
            mismatch_table.name,
        )

    report_table = mart.table(tables.TAPE_REPORT)
    report_table.replace_dates(
        tape.build_coupon_report(classified).withColumn("as_of_date", lit(day)),
        DateRange.ending(day),
    )
    return report_table.read().where(col("as_of_date") == day).drop("as_of_date")


def merge_rate_pulls(lines: DataFrame, mart: Mart) -> None:
    """Upsert raw rate pulls into the series and observation tables. The result is independent of load order."""
    pulls = _quarantine_rejects(mart, macro.parse_pulls(lines))
    observations = macro.latest_observations(pulls).withColumn(
        "obs_quarter", trunc("obs_date", "quarter")
    )
    mart.table(tables.RATE_OBSERVATION).upsert(observations, newest=macro.ENTRY_ORDER)
    mart.table(tables.RATE_SERIES).upsert(macro.latest_series(pulls), newest=LINE_ORDER)


def load_rates(lines: DataFrame, mart: Mart) -> None:
    """Upsert raw rate pulls, then rebuild the daily table, since a revision also affects the surrounding days."""
    merge_rate_pulls(lines, mart)
    daily_rates = macro.daily_series(
        mart.read(tables.RATE_OBSERVATION), mart.read(tables.RATE_SERIES)
    )
    mart.table(tables.RATE_DAILY).replace(daily_rates)
