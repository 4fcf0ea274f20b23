"""Job audit logging, progress watermarks and the quality gate checks that control publishing."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from ratelock.mart import tables
from ratelock.mart.store import Mart
from ratelock.operators.quality import FAIL, PASS, summarize_run_status
from ratelock.sources.files import make_folder, write_text
from ratelock.sources.literals import create_literal_table

logger = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """Raised when a run has not passed its quality gates and must not be published."""


class AuditTrail:
    """Appends the steps and quality gate results of one run to the audit table as they finish.

    If `is_resumed` is set, existing rows for the run ID are deleted first to avoid duplicate or stale entries.
    """

    def __init__(
        self, mart: Mart, day: date, run_id: str | None = None, is_resumed: bool = False
    ) -> None:
        self.run_id = run_id or uuid.uuid4().hex
        self._table = mart.table(tables.AUDIT)
        self._day = day
        if is_resumed:
            self._table.replace(self._table.read().where(col("run_id") != self.run_id))
            self.step("resume", None, "an earlier attempt stopped")

    def step(
        self,
        name: str,
        row_count: int | None,
        notes: str | None = None,
        status: str = PASS,
    ) -> None:
        """Append an audit row for one step."""
        schema = "step string, status string, row_count bigint, notes string"
        self._append(
            create_literal_table(
                self._table.spark, [(name, status, row_count, notes)], schema
            )
        )

    def gates(self, results: DataFrame) -> None:
        """Append one audit row per quality gate, including its observed value."""
        notes = concat(lit("observed "), col("observed").cast("string"))
        self._append(
            results.withColumns(
                {"step": col("gate"), "row_count": lit(None), "notes": notes}
            )
        )

    def _append(self, steps: DataFrame) -> None:
        metadata = {
            "run_id": lit(self.run_id),
            "as_of_date": lit(self._day),
            "logged_ts": lit(datetime.now(UTC)),
        }
        self._table.append(steps.withColumns(metadata))


def check_run(mart: Mart, run_id: str | None = None) -> Row:
    """Return a run's status (default: the latest run). Log gate warnings and raise if it failed or is missing."""
    statuses = summarize_run_status(mart.read(tables.AUDIT))
    run = statuses.where(
        col("run_id") == run_id if run_id else col("is_latest")
    ).first()
    if run is None:
        raise QualityGateError(
            f"The audit log has no run {run_id}" if run_id else "The audit log is empty"
        )
    label = f"Run {run.run_id} for {run.as_of_date}"
    if run.warned_gates:
        logger.warning("%s has warnings: %s", label, ", ".join(run.warned_gates))
    if run.verdict == FAIL:
        raise QualityGateError(
            f"{label} failed: {', '.join(run.failed_gates) or 'it stopped before its gates'}"
        )
    logger.info("%s may be published: %s", label, run.verdict)
    return run


def check_runs(mart: Mart, run_ids: Iterable[str]) -> None:
    """Check all the given runs, then raise a single error listing any failures."""
    failures = []
    for run_id in run_ids:
        try:
            check_run(mart, run_id)
        except QualityGateError as error:
            failures.append(str(error))
    if failures:
        raise QualityGateError("; ".join(failures))


def get_min_timestamp(df: DataFrame, timestamp_col: str) -> datetime | None:
    """Return the minimum of a timestamp column in UTC, regardless of the local time zone."""
    min_ts_str = df.agg(F.min(timestamp_col).cast("string")).first()[0]
    return min_ts_str and datetime.fromisoformat(min_ts_str).replace(tzinfo=UTC)


def get_watermark(mart: Mart, job: str) -> datetime | None:
    """Return the job's last saved watermark, or None if it has none."""
    progress = mart.table(tables.PROGRESS)
    return (
        None
        if progress.is_new()
        else get_min_timestamp(progress.read().where(col("job") == job), "done_through")
    )


def save_watermark(mart: Mart, job: str, watermark: datetime) -> None:
    """Save the job's watermark. Call this after all other writes, so that interrupted work is reprocessed."""
    progress = create_literal_table(
        mart.spark, [(job, watermark)], tables.PROGRESS.columns
    )
    mart.table(tables.PROGRESS).merge(progress, replacing=progress.select("job"))


def log_command(mart: Mart, arguments: Sequence[str]) -> None:
    """Log a CLI invocation. Each one is written to its own file because commands can run concurrently."""
    invocation = {
        "called_ts": datetime.now(UTC).isoformat(),
        "user": mart.spark.sparkContext.sparkUser(),
        "arguments": arguments,
    }
    write_text(
        mart.spark,
        mart.path("command_log", f"{uuid.uuid4().hex}.json"),
        json.dumps(invocation),
    )


def read_command_log(mart: Mart) -> DataFrame:
    """Read the CLI invocations recorded by `log_command`."""
    make_folder(mart.spark, mart.path("command_log"))
    return mart.spark.read.json(
        mart.path("command_log"),
        "called_ts timestamp, user string, arguments array<string>",
    )
