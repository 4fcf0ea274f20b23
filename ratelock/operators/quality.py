"""Run data-quality gates on the daily book and derive run status from audit rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from ratelock.functions.money import safe_divide, totals
from ratelock.functions.times import DateRange
from ratelock.operators.position import book_volume_aggregates
from ratelock.settings import GATES, GateLimits
from ratelock.sources.literals import date_spine

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
GATE_PREFIX = "gate_"
SNAPSHOT_STEP = "snapshot"
GATE_VOLUMES = ("locked_ptwlv", "hfs_upb", "tba_short_upb")


def gate_aggregates(
    row_filter: Column, limits: GateLimits = GATES
) -> dict[str, Column]:
    """Return the count aggregates used by the gates, restricted to book rows matching `row_filter`."""
    conditions = {
        "n_rows": lit(True),
        "n_bad_upb": col("current_upb") <= 0,
        "n_bad_pt": ~col("pt_forecast").between(limits.min_pull_through, 1),
        "n_default": col("pt_source") == "default",
    }
    return {
        name: count_if(row_filter & condition) for name, condition in conditions.items()
    }


def run_gates(
    book: DataFrame, shorts: DataFrame, days: DateRange, limits: GateLimits = GATES
) -> DataFrame:
    """Return one row per gate and calendar day, with the observed metric and its status.

    `shorts` holds `tba_short_upb` by date. Changes are measured day over day, so the change is
    null for the first date in `days`. A gate passes if its metric cannot be computed.
    """
    count_exprs = gate_aggregates(lit(True), limits)
    metrics = (
        book.groupBy("as_of_date")
        .agg(
            *book_volume_aggregates(),
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
        .unionByName(
            shorts.select("as_of_date", "tba_short_upb"), allowMissingColumns=True
        )
        .groupBy("as_of_date")
        .agg(*totals(*GATE_VOLUMES), *[F.sum(name).alias(name) for name in count_exprs])
    )
    daily_metrics = (
        date_spine(book.sparkSession, days)
        .join(metrics, "as_of_date", "left")
        .fillna(0, list(count_exprs))
        .withColumn(
            "previous_ptwlv", lag("locked_ptwlv").over(Window.orderBy("as_of_date"))
        )
    )
    return evaluate_gate_metrics(daily_metrics, limits)


def evaluate_gate_metrics(metrics: DataFrame, limits: GateLimits = GATES) -> DataFrame:
    """Evaluate the gates for each `as_of_date` from its `gate_aggregates`, `GATE_VOLUMES` and `previous_ptwlv`."""
    default_share = safe_divide("n_default", "n_rows")
    shock = F.abs(
        safe_divide(col("locked_ptwlv") - col("previous_ptwlv"), "previous_ptwlv")
    )
    coverage = safe_divide("tba_short_upb", col("locked_ptwlv") + col("hfs_upb"))

    def build_gate(
        name: str, observed: Column, is_violated: Column, severity: str = FAIL
    ) -> Column:
        return struct(
            lit(GATE_PREFIX + name).alias("gate"),
            observed.cast("double").alias("observed"),
            when(is_violated, severity).otherwise(PASS).alias("status"),
        )

    gates = array(
        build_gate("row_count", col("n_rows"), col("n_rows") == 0),
        build_gate("upb", col("n_bad_upb"), col("n_bad_upb") > 0),
        build_gate("pt_range", col("n_bad_pt"), col("n_bad_pt") > 0),
        build_gate(
            "default_share", default_share, default_share > limits.max_default_share
        ),
        build_gate("ptwlv_shock", shock, shock > limits.max_ptwlv_shock),
        build_gate(
            "coverage",
            coverage,
            ~coverage.between(limits.coverage_low, limits.coverage_high),
            WARN,
        ),
    )
    return metrics.select("as_of_date", inline(gates))


def summarize_run_status(audit: DataFrame) -> DataFrame:
    """Return one row per run with its most severe gate status. Runs with no gate results count as failed."""
    step = col("step")
    is_gate = step.startswith(GATE_PREFIX)

    def collect_gate_names(status: str) -> Column:
        return sort_array(collect_set(when(is_gate & (col("status") == status), step)))

    run_status = (
        when((col("n_gates") == 0) | (size("failed_gates") > 0), FAIL)
        .when(size("warned_gates") > 0, WARN)
        .otherwise(PASS)
    )
    latest_run_id = audit.agg(F.max(struct("logged_ts", "run_id"))["run_id"]).scalar()
    return (
        audit.groupBy("as_of_date", "run_id")
        .agg(
            F.max(when(step == SNAPSHOT_STEP, col("row_count"))).alias("row_count"),
            count_if(is_gate).alias("n_gates"),
            collect_gate_names(FAIL).alias("failed_gates"),
            collect_gate_names(WARN).alias("warned_gates"),
        )
        .withColumns(
            {"verdict": run_status, "is_latest": col("run_id") == latest_run_id}
        )
    )
