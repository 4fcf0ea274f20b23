"""Measure how late-arriving history changed each day's book after it was published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    from_utc_timestamp,
    greatest,
    lead,
    least,
    lit,
    struct,
    to_date,
    to_utc_timestamp,
    when,
)

from ratelock.codes import BOOK_STATUSES
from ratelock.functions.money import total, usd
from ratelock.functions.nulls import null_to_zero
from ratelock.functions.times import DateRange
from ratelock.operators.book import (
    CHANGE_ORDER,
    STATE_VALUES,
    resolve_state,
    status_as_of,
)
from ratelock.operators.skew import estimate_sort_partitions
from ratelock.operators.timeline import explode_range
from ratelock.operators.valuation import value_daily
from ratelock.settings import NIGHTLY_RUN_OFFSET, NIGHTLY_RUN_TIMEZONE, RESTATE_DAYS
from ratelock.sources.literals import date_spine

_FINAL_VERSION = "final"


def _run_timestamp(run_date: Column) -> Column:
    return to_utc_timestamp(
        run_date.cast("timestamp") + NIGHTLY_RUN_OFFSET, NIGHTLY_RUN_TIMEZONE
    )


def _next_run_date(timestamp_col: str) -> Column:
    return (
        to_date(
            from_utc_timestamp(timestamp_col, NIGHTLY_RUN_TIMEZONE) - NIGHTLY_RUN_OFFSET
        )
        + 1
    )


def _states_by_run_date(
    history: DataFrame, days: DateRange, lags: dict[str, int]
) -> DataFrame:
    """Return each `state` and its first `run_date`, once per `as_of_date` on which it takes effect in any version.

    History is first deduplicated to one row per lock, change date and run date. An on-time change has the same
    effective date in all versions, so it stays one row. Rows with a null state only mark that the lock has history.
    """
    start_date = lit(days.first)
    change_date = greatest(to_date("status_ts"), start_date)
    run_date = greatest(_next_run_date("ingested_ts"), start_date)
    states = history.groupBy(
        "lock_id", change_date.alias("change_date"), run_date.alias("run_date")
    ).agg(F.max(struct(*CHANGE_ORDER, *STATE_VALUES)).alias("state"))
    first_seen = history.groupBy("lock_id").agg(
        start_date.alias("change_date"), F.min(run_date).alias("run_date")
    )
    effective_dates = array(
        "change_date",
        *[greatest("change_date", col("run_date") - lag) for lag in lags.values()],
    )
    return (
        states.unionByName(first_seen, allowMissingColumns=True)
        .select(
            "lock_id",
            explode(array_distinct(effective_dates)).alias("as_of_date"),
            "run_date",
            "state",
        )
        .where(col("as_of_date") <= days.last)
    )


def _build_versioned_book(
    locks: DataFrame, history: DataFrame, days: DateRange, lags: dict[str, int]
) -> DataFrame:
    """Build daily book rows, deduplicated across versions and tagged with the `versions` that contain them."""
    versions = [*lags, _FINAL_VERSION]
    lock_window = Window.partitionBy("lock_id").orderBy("as_of_date")
    running_window = lock_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def is_visible(version: str, run_date: Column) -> Column:
        return (
            run_date.isNotNull()
            if version == _FINAL_VERSION
            else run_date <= col("as_of_date") + lags[version]
        )

    def build_snapshot(version: str) -> Column:
        status = status_as_of(
            col(f"{version}.status"), is_visible(version, col("first_run_date"))
        )
        return when(
            status.isin(*BOOK_STATUSES),
            struct(col(version).alias("state"), status.alias("status_asof")),
        )

    def latest_visible_state(version: str) -> Column:
        return (
            F.max(when(is_visible(version, col("run_date")), col("state")))
            .over(running_window)
            .alias(version)
        )

    seed_rows = locks.select("lock_id", lit(days.first).alias("as_of_date"))
    matching_versions = array(
        *[when(col(name) == col("view"), name) for name in versions]
    )
    return (
        _states_by_run_date(history, days, lags)
        .unionByName(seed_rows, allowMissingColumns=True)
        .repartition(estimate_sort_partitions(history), "lock_id")
        .select(
            "lock_id",
            "as_of_date",
            *map(latest_visible_state, versions),
            F.min("run_date").over(running_window).alias("first_run_date"),
            least(lead("as_of_date").over(lock_window) - 1, lit(days.last)).alias(
                "last_day"
            ),
        )
        # Keep the last row per lock and date, whose running window covers all of that date's rows.
        .where(col("as_of_date") <= col("last_day"))
        .hint("merge")
        .join(locks, "lock_id")
        .withColumns({name: build_snapshot(name) for name in versions})
        .withColumn("view", explode(array_distinct(array_compact(array(*versions)))))
        .select(
            explode_range(
                greatest("as_of_date", to_date("lock_ts")), col("last_day")
            ).alias("as_of_date"),
            matching_versions.alias("versions"),
            *resolve_state(col("view.state"), col("view.status_asof")),
        )
    )


def compute_restatements(
    locks: DataFrame,
    history: DataFrame,
    grids: DataFrame,
    days: DateRange,
    restate_days: int = RESTATE_DAYS,
) -> DataFrame:
    """Compare each day's originally published (`first`) and last restated (`frozen`) books with the final book.

    All three versions come from one pass over the states, and a lock is revalued only on days when they differ.
    """
    lags = {"first": 1, "frozen": 1 + restate_days}
    lock_values = struct("status_asof", "current_upb", "econ_usd")
    published = col("then")
    final = col(_FINAL_VERSION)
    metrics = {
        "n_locks": count(published),
        "n_missing": count_if(published.isNull() & final.isNotNull()),
        "n_stale": count_if(published.isNotNull() & final.isNull()),
        "n_changed": count_if(published != final),
        "econ_usd": total(published.econ_usd),
        "econ_gap_usd": usd(total(final.econ_usd) - total(published.econ_usd)),
    }
    comparison = (
        value_daily(_build_versioned_book(locks, history, days, lags), grids, days)
        .groupBy("lock_id", "as_of_date")
        .agg(
            *[
                F.max(when(array_contains("versions", name), lock_values)).alias(name)
                for name in (*lags, _FINAL_VERSION)
            ]
        )
        .unpivot(["as_of_date", _FINAL_VERSION], list(lags), "version", "then")
        .groupBy("as_of_date", "version")
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    run_timestamps = date_spine(locks.sparkSession, days).withColumns(
        {
            version: _run_timestamp(col("as_of_date") + lag)
            for version, lag in lags.items()
        }
    )
    return (
        run_timestamps.unpivot("as_of_date", list(lags), "version", "known_ts")
        .join(comparison, ["as_of_date", "version"], "left")
        .withColumns({name: null_to_zero(name) for name in metrics})
    )
