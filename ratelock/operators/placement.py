"""Allocate due closings to credit facilities with enough headroom, at every print of one or more days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from ratelock.codes import CLOSING_STATUSES
from ratelock.functions.money import totals, usd
from ratelock.functions.nulls import null_to_zero
from ratelock.functions.times import DateRange, PrintSchedule, ceil_to_print_time
from ratelock.operators.events import EVENT_ORDER, events_closing_within
from ratelock.operators.first_fit import first_fit, remaining_capacity
from ratelock.operators.warehouse import (
    compute_daily_balances,
    build_facility_versions,
    forward_fill_facility_terms,
)
from ratelock.settings import CLOSING_HORIZON
from ratelock.sources.files import materialize

_PLACEMENT_ORDER = ("expected_fund_ts", "lock_id")


def _explode_print_times(
    start_ts: Column, end_ts: Column, interval_minutes: int
) -> Column:
    """Generate one row per print time from `start_ts` to `end_ts`, inclusive."""
    first_print_ts = ceil_to_print_time(start_ts, interval_minutes)
    return explode(
        when(
            first_print_ts <= end_ts,
            sequence(first_print_ts, end_ts, lit(timedelta(minutes=interval_minutes))),
        )
    )


def _floor_at_zero(amount: Column | str) -> Column:
    return usd(greatest(amount, lit(0)))


def compute_facility_headroom(
    draws: DataFrame,
    fundings: DataFrame,
    days: Sequence[date],
    interval_minutes: int = 15,
) -> DataFrame:
    """Compute headroom (`room`) and the previous day's `spread_bps` per market-hours print and facility.

    Headroom is the previous close's available balance minus the day's cumulative fundings, or 0 if null or negative.
    """
    balance_dates = DateRange(min(days) - timedelta(days=1), max(days))
    facilities = build_facility_versions(draws)
    day = col("day")

    def timestamp_at(time_of_day: time) -> Column:
        return day.cast("timestamp") + timedelta(
            hours=time_of_day.hour, minutes=time_of_day.minute
        )

    fundings_by_print = (
        fundings.distinct()
        .withColumn("day", to_date("fund_ts"))
        .groupBy(
            ceil_to_print_time(
                greatest("fund_ts", timestamp_at(PrintSchedule.opens)), interval_minutes
            ).alias("print_ts"),
            "facility_code",
        )
        .agg(*totals("funded_upb"))
    )
    cumulative_funded = null_to_zero(
        F.sum("funded_upb").over(
            Window.partitionBy("day", "facility_code").orderBy("print_ts")
        )
    )
    return (
        compute_daily_balances(draws, facilities, balance_dates)
        .join(
            forward_fill_facility_terms(facilities, balance_dates.last, "spread_bps"),
            ["as_of_date", "facility_code"],
            "left",
        )
        .withColumn("day", col("as_of_date") + 1)
        .where(day.isin(list(days)))
        .withColumn(
            "print_ts",
            _explode_print_times(
                timestamp_at(PrintSchedule.opens),
                timestamp_at(PrintSchedule.closes),
                interval_minutes,
            ),
        )
        .join(fundings_by_print, ["print_ts", "facility_code"], "left")
        .select(
            "print_ts",
            "facility_code",
            "spread_bps",
            _floor_at_zero(col("available") - cumulative_funded).alias("room"),
        )
    )


def get_due_closings(
    raw_events: DataFrame,
    date_range: DateRange,
    interval_minutes: int = 15,
    horizon: timedelta = CLOSING_HORIZON,
) -> DataFrame:
    """Return, for each print in `date_range`, the locks whose latest known event expects funding within `horizon`.

    Each state is exploded only over the prints in its horizon, so one pass covers all days and scales with event count.
    """
    state_columns = ("status", "facility_code", "expected_fund_ts", "upb")
    arrival_window = Window.partitionBy("lock_id").orderBy("known_ts")
    expected_fund_ts = col("expected_fund_ts")
    valid_until = least("next_known_ts", expected_fund_ts) - timedelta(microseconds=1)
    return (
        events_closing_within(
            raw_events, date_range, horizon, "event_ts", *state_columns
        )
        .groupBy(
            "lock_id",
            ceil_to_print_time(
                greatest("event_ts", "ingested_ts"), interval_minutes
            ).alias("known_ts"),
        )
        .agg(F.max(struct(*EVENT_ORDER, *state_columns)).alias("state"))
        .withColumns(
            {
                "state": F.max("state").over(arrival_window),
                "next_known_ts": lead("known_ts").over(arrival_window),
            }
        )
        .select("lock_id", "known_ts", "next_known_ts", "state.*")
        .where(col("status").isin(*CLOSING_STATUSES) & expected_fund_ts.isNotNull())
        .withColumn(
            "print_ts",
            _explode_print_times(
                greatest("known_ts", expected_fund_ts - horizon),
                valid_until,
                interval_minutes,
            ),
        )
        .where(to_date("print_ts").between(date_range.first, date_range.last))
        .select("print_ts", "lock_id", "facility_code", "expected_fund_ts", "upb")
    )


def place_closings(due_closings: DataFrame, headroom: DataFrame) -> DataFrame:
    """Allocate each due lock with a known facility at each print, labeling it `kept`, `moved` or `unplaced`.

    Prints are allocated independently, earliest funding first. Locks that fit their current facility stay on it. The rest
    go to the cheapest facility with enough headroom. Amounts are never split and facilities are never overdrawn.
    """
    facilities = materialize(headroom.withColumn("bin", col("facility_code")))
    locks = due_closings.select(
        "print_ts",
        "facility_code",
        *_PLACEMENT_ORDER,
        _floor_at_zero("upb").alias("need"),
    )
    first_pass = materialize(
        first_fit(
            locks, facilities, ["print_ts", "facility_code"], _PLACEMENT_ORDER, ["bin"]
        )
    )
    retained_locks = first_pass.dropna(subset="bin")
    overflow_locks = first_pass.where(isnull("bin")).drop("bin")
    spread_order = [asc_nulls_last("spread_bps"), "bin"]
    second_pass = first_fit(
        overflow_locks,
        remaining_capacity(facilities, retained_locks, ["print_ts"]),
        ["print_ts"],
        _PLACEMENT_ORDER,
        spread_order,
    )
    is_same_facility = col("bin") == col("facility_code")
    return retained_locks.unionByName(second_pass).select(
        "print_ts",
        "lock_id",
        col("facility_code").alias("from_facility"),
        col("bin").alias("to_facility"),
        when(is_same_facility, "kept")
        .when(~is_same_facility, "moved")
        .otherwise("unplaced")
        .alias("outcome"),
        col("need").alias("need_usd"),
    )


def build_closing_placements(
    raw_events: DataFrame,
    draws: DataFrame,
    fundings: DataFrame,
    days: Sequence[date],
    interval_minutes: int = 15,
) -> DataFrame:
    """Run `place_closings` at every print of `days`, using the lock event log and facility draws and fundings."""
    due_closings = get_due_closings(
        raw_events, DateRange(min(days), max(days)), interval_minutes
    )
    return place_closings(
        due_closings, compute_facility_headroom(draws, fundings, days, interval_minutes)
    )
