"""Alerts and summary cards for the desk's six workflows, based on the data available at each print."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from ratelock.functions.money import total, totals, usd
from ratelock.functions.nulls import null_to_false
from ratelock.functions.times import PrintSchedule, start_of
from ratelock.operators.events import (
    EVENT_FIELDS,
    desk_leakage,
    event_changes,
    get_lock_events,
)
from ratelock.operators.intraday import first_effective_print, explode_spans
from ratelock.operators.pullthrough import compute_live_overlay
from ratelock.operators.skew import KeySet, lookup_join
from ratelock.operators.timeline import latest_per_key
from ratelock.sources.files import materialize

WORKFLOWS = ("hedge", "rate_sheet", "warehouse", "pnl", "live_pt", "leakage")

_CODES = ("channel", "purpose", "product")


def _event_intervals(
    events: DataFrame, relock_links: DataFrame, schedule: PrintSchedule
) -> DataFrame:
    """Return each lock's print intervals, split wherever an event arrives for the lock or for one it replaces."""
    arrivals = events.select("lock_id", "arrival").distinct()
    inherited = (
        arrivals.toDF("prior_lock_id", "arrival")
        .join(relock_links, "prior_lock_id")
        .select(*arrivals.columns)
    )
    starts = (
        arrivals.union(inherited)
        .groupBy("lock_id")
        .agg(sort_array(collect_set("arrival")).alias("starts"))
    )

    def build_interval(start: Column, index: Column) -> Column:
        end = coalesce(get("starts", index + 1) - 1, lit(schedule.last))
        return struct(start.alias("print_no"), end.alias("last_print_no"))

    return starts.select(
        "lock_id", explode(transform("starts", build_interval)).alias("stretch")
    )


def _recent_lock_keys(deliveries: DataFrame, since: date) -> KeySet:
    """Return the keys of locks with an event on or after `since`, plus the locks they replace.

    The timestamp filter is pushed down to Parquet.
    """
    recent_locks = KeySet(
        "lock_id", deliveries.where(col("event_ts") >= start_of(since))
    )
    relocks = recent_locks.select(deliveries.where(col("prior_lock_id").isNotNull()))
    return KeySet(
        "lock_id",
        recent_locks.keys,
        relocks.select(col("prior_lock_id").alias("lock_id")),
    )


def changes_by_print(
    deliveries: DataFrame, schedule: PrintSchedule, since: date
) -> DataFrame:
    """Return point-in-time `event_changes` on or after `since`, each valid from `print_no` to `last_print_no`.

    Each print interval uses only the events that had arrived by then. A lock's events are replicated per interval
    with interval-prefixed IDs, so all intervals are computed in one pass. A lock with no arrivals during the day
    has a single interval.
    """
    lock_events = get_lock_events(
        deliveries, _recent_lock_keys(deliveries, since), *EVENT_FIELDS, *_CODES
    )
    with_arrival = lock_events.withColumn(
        "arrival", greatest(first_effective_print("event_ts", schedule), lit(1))
    )
    events = materialize(with_arrival.where(col("arrival") <= schedule.last))
    active_events = KeySet(
        "lock_id", events.where(col("event_ts") >= start_of(since))
    ).select(events)
    relock_links = materialize(
        active_events.select("lock_id", "prior_lock_id").dropna().distinct()
    )

    # A replaced lock is also replicated for its relock's intervals, only to supply the pre-relock values.
    own_intervals = materialize(
        _event_intervals(events, relock_links, schedule).join(
            active_events.select("lock_id").distinct(), "lock_id"
        )
    )
    prior_lock_intervals = own_intervals.join(relock_links, "lock_id").select(
        "prior_lock_id", "stretch", lit(False)
    )
    intervals_by_lock = (
        own_intervals.withColumn("is_own", lit(True))
        .union(prior_lock_intervals)
        .groupBy("lock_id", "stretch")
        .agg(F.max("is_own").alias("is_own"))
        .groupBy("lock_id")
        .agg(collect_list(struct("stretch.*", "is_own")).alias("copies"))
    )
    interval_prefix = concat_ws("-", "print_no", "last_print_no", lit(""))
    replicated_events = (
        lookup_join(events, materialize(intervals_by_lock), "lock_id")
        .select("*", inline("copies"))
        .where(col("arrival") <= col("print_no"))
        .withColumns(
            {
                name: concat(interval_prefix, name)
                for name in ("event_id", "lock_id", "prior_lock_id")
            }
        )
    )
    changes = event_changes(
        replicated_events, *_CODES, "print_no", "last_print_no", "is_own"
    )
    return materialize(changes.where(col("is_own") & (col("event_date") >= since)))


def _explode_to_prints(df: DataFrame, schedule: PrintSchedule) -> DataFrame:
    return explode_spans(df, schedule).withColumn(
        "print_ts", schedule.time_of(col("print_no"))
    )


def leakage_by_print(
    changes: DataFrame, schedule: PrintSchedule, budget_bps: Decimal
) -> DataFrame:
    """Return the latest leakage row per print and channel, given the output of `changes_by_print`."""
    interval_totals = changes.groupBy(
        "print_no", "last_print_no", "event_date", "channel", "event_type"
    ).agg(*totals("extension_giveaway_usd", "renego_cost_usd", "upb_after"))
    return latest_per_key(
        desk_leakage(
            _explode_to_prints(interval_totals, schedule), budget_bps, "print_ts"
        ),
        ["print_ts", "channel"],
        ["event_date"],
    )


def overlay_by_print(
    changes: DataFrame, grids: DataFrame, schedule: PrintSchedule, min_outcomes: int
) -> DataFrame:
    """Compute the day's live pull-through rates at each print, given the output of `changes_by_print`."""
    intraday_changes = _explode_to_prints(
        changes.where(col("event_date") == schedule.day), schedule
    )
    return compute_live_overlay(
        intraday_changes, grids, min_outcomes, within=["print_ts"]
    )


def union_alerts(
    flagged_by_workflow: Mapping[str, tuple[DataFrame, Column]],
) -> DataFrame:
    """Union each workflow's flagged rows and amounts, serializing the source columns as JSON in `details`."""
    alerts = [
        df.select(
            "print_ts",
            lit(workflow).alias("workflow"),
            usd(amount).alias("amount_usd"),
            to_json(struct(*df.drop("print_ts").columns)).alias("details"),
        )
        for workflow, (df, amount) in flagged_by_workflow.items()
    ]
    return reduce(DataFrame.union, alerts)


def cards(status: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize alerts into one row per print and workflow.

    A `pnl` alert (an unexplained P&L move) freezes every workflow except `hedge` and `pnl`.
    """

    def summarize_workflow(workflow: str) -> Column:
        matches_workflow = col("workflow") == workflow
        amount = (
            lit(None)
            if workflow == "live_pt"
            else total(when(matches_workflow, col("amount_usd")))
        )
        is_frozen = null_to_false(bool_or(col("workflow") == "pnl")) & lit(
            workflow not in ("hedge", "pnl")
        )
        fields = {
            "workflow": lit(workflow),
            "n_alerts": count_if(matches_workflow),
            "amount_usd": usd(amount),
            "frozen": is_frozen,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    group_keys = ("print_ts", "status", "provisional")
    summaries = (
        status.join(alerts, "print_ts", "left")
        .groupBy(*group_keys)
        .agg(array(*map(summarize_workflow, WORKFLOWS)).alias("lines"))
    )
    return summaries.select(*group_keys, inline("lines"))
