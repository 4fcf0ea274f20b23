"""Point-in-time lock state and the daily book of open or funded locks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    struct,
    to_date,
    when,
)

from ratelock.codes import (
    BOOK_STATUSES,
    FALLOUT_STATUSES,
    FUNDED,
    LOCKED,
    TERMINAL_STATUSES,
)
from ratelock.functions.nulls import null_to_false
from ratelock.functions.times import (
    DateRange,
    explode_periods,
    end_of_day_exclusive,
    truncate_to_month,
)
from ratelock.operators.skew import find_hot_keys
from ratelock.operators.timeline import explode_range, latest_per_key

# History rows are ordered by event time, with the source's change sequence number as the tiebreaker.
CHANGE_ORDER = ("status_ts", "change_seq")
STATE_VALUES = (
    "status",
    "upb",
    "net_price_current",
    "lock_net_price",
    "borrower_buy_price",
)
LOCK_CODES = ("loan_id", "channel", "product", "purpose", "coupon_bucket")

# An HLL sketch with 2^14 registers estimates a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


def resolve_state(state: Column, status: Column) -> list[Column]:
    """Return the book columns for a lock joined to a history `state`, falling back to the lock row for nulls."""
    return [
        *map(col, ("lock_id", *LOCK_CODES)),
        coalesce("hedge_coupon_bucket", "coupon_bucket").alias("hedge_coupon_bucket"),
        status.alias("status_asof"),
        (status == FUNDED).alias("is_funded"),
        coalesce(state["upb"], "original_upb").alias("current_upb"),
        coalesce(state["lock_net_price"], "lock_net_price").alias("lock_net_price"),
        coalesce(state["borrower_buy_price"], "borrower_buy_price").alias(
            "borrower_buy_price"
        ),
        state["net_price_current"].alias("net_price_current"),
    ]


def status_as_of(known_status: Column, has_history: Column) -> Column:
    """Return the known status, else LOCKED if the history starts later, or the lock row's status if it has none."""
    return coalesce(known_status, when(has_history, LOCKED), "status")


def _states_as_of(
    locks: DataFrame, history: DataFrame, day: date, *extra_cols: str
) -> DataFrame:
    cutoff = end_of_day_exclusive(day)
    change = when(
        col("status_ts") < cutoff, struct(*CHANGE_ORDER, *STATE_VALUES, *extra_cols)
    )
    states = history.groupBy("lock_id").agg(
        F.max(change).alias("state"), lit(True).alias("has_history")
    )
    state = col("state")
    return (
        locks.where(col("lock_ts") < cutoff)
        .join(states.hint("merge"), "lock_id", "left")
        .select(
            lit(day).alias("as_of_date"),
            *resolve_state(state, status_as_of(state["status"], col("has_history"))),
            *[state[name].alias(name) for name in extra_cols],
        )
    )


def lock_states(locks: DataFrame, history: DataFrame, day: date) -> DataFrame:
    """Return the end-of-day state of every lock, including inactive ones."""
    status = col("status_asof")
    return _states_as_of(locks, history, day, "days_to_expire").withColumns(
        {
            "is_fallout": status.isin(*FALLOUT_STATUSES),
            "is_terminal": status.isin(*TERMINAL_STATUSES),
        }
    )


def _change_date(days: DateRange) -> Column:
    return least(
        greatest(to_date("status_ts"), lit(days.first)),
        lit(days.last + timedelta(days=1)),
    )


def _latest_per_lock_and_day(
    history: DataFrame, days: DateRange, hot_key_threshold: int
) -> DataFrame:
    """Return the latest row per lock and `change_date`, shuffling and sorting most rows only once.

    A lock changes about once a day, so pre-aggregating before the shuffle would save little. Only rows outside
    the range and locks with more than `hot_key_threshold` rows inside it are pre-aggregated.
    """
    order_cols = (*CHANGE_ORDER, *STATE_VALUES)
    status_ts = col("status_ts")
    day = col("change_date")
    changes = history.select("lock_id", *order_cols)
    is_sparse = (status_ts >= end_of_day_exclusive(days.first)) & (
        status_ts < end_of_day_exclusive(days.last)
    )
    is_sparse &= ~null_to_false(
        col("lock_id").isin(
            find_hot_keys(changes.where(is_sparse), "lock_id", hot_key_threshold)
        )
    )
    dense_changes = changes.where(~null_to_false(is_sparse)).withColumn(
        "change_date", _change_date(days)
    )
    return (
        changes.where(is_sparse)
        .unionByName(
            latest_per_key(dense_changes, ["lock_id", "change_date"], order_cols).drop(
                "change_date"
            )
        )
        .repartition("lock_id")
        .withColumn("change_date", _change_date(days))
        .withColumn(
            "is_last",
            ~day.eqNullSafe(
                lead(day).over(Window.partitionBy("lock_id").orderBy(*order_cols))
            ),
        )
        .where("is_last")
    )


def _closing_states(
    history: DataFrame, days: DateRange, hot_key_threshold: int | None
) -> DataFrame:
    """Return each lock's end-of-day state for every day it changed, with the date of its next change.

    Earlier history is clamped to the first day of the range and later history to the day after it,
    so a short range shuffles little data regardless of the history's length.
    """
    state = struct(*CHANGE_ORDER, *STATE_VALUES)
    lock_window = Window.partitionBy("lock_id")
    if hot_key_threshold is None:
        eod_states = history.groupBy(
            "lock_id", _change_date(days).alias("change_date")
        ).agg(F.max(state).alias("state"))
        date_window = lock_window.orderBy("change_date")
    else:
        eod_states = _latest_per_lock_and_day(
            history, days, hot_key_threshold
        ).withColumn("state", state)
        # Reuse the existing sort order, which is also date order.
        date_window = lock_window.orderBy(*CHANGE_ORDER, *STATE_VALUES)
    return eod_states.select(
        "lock_id",
        "change_date",
        col("state").dropFields(*CHANGE_ORDER).alias("state"),
        lag("change_date").over(date_window).isNotNull().alias("has_earlier"),
        lead("change_date").over(date_window).alias("next_change_date"),
        lead("state.status").over(date_window).alias("next_status"),
    )


def build_book_intervals(
    locks: DataFrame,
    history: DataFrame,
    days: DateRange,
    hot_key_threshold: int | None = None,
) -> DataFrame:
    """Join locks to their end-of-day states and add each state's interval in the book, `first_day` to `last_day`."""
    # A lock's first row also covers the days between the lock date and its first recorded change.
    change_date = col("change_date")
    first_day = greatest(
        to_date("lock_ts"), lit(days.first), when(col("has_earlier"), change_date)
    )
    last_day = when(
        coalesce("state.status", "status").isin(*BOOK_STATUSES),
        least(col("next_change_date") - 1, lit(days.last)),
    ).otherwise(change_date - 1)
    return (
        locks.where(col("lock_ts") < end_of_day_exclusive(days.last))
        .join(
            _closing_states(history, days, hot_key_threshold).hint("merge"),
            "lock_id",
            "left",
        )
        .withColumns({"first_day": first_day, "last_day": last_day})
    )


def explode_intervals(intervals: DataFrame) -> DataFrame:
    """Explode `build_book_intervals` output into daily rows; `next_status` is the lock's next end-of-day status."""
    has_changed = col("as_of_date") >= col("change_date")
    state = when(has_changed, col("state"))
    return intervals.withColumn(
        "as_of_date", explode_range(col("first_day"), col("last_day"))
    ).select(
        "as_of_date",
        *resolve_state(
            state, status_as_of(state["status"], col("change_date").isNotNull())
        ),
        when(has_changed, col("next_status"))
        .otherwise(col("state.status"))
        .alias("next_status"),
    )


def interval_dates(intervals: DataFrame) -> DataFrame:
    """Return the distinct dates covered by `build_book_intervals` output, without exploding every lock."""
    ranges = intervals.select("first_day", "last_day").distinct()
    return ranges.select(
        explode_range(col("first_day"), col("last_day")).alias("as_of_date")
    ).distinct()


def daily_book(
    locks: DataFrame,
    history: DataFrame,
    days: DateRange,
    hot_key_threshold: int | None = None,
) -> DataFrame:
    """Return one row per day for each lock that is open or funded at end of day, partitioned by lock.

    Each state is exploded over its validity interval, so cost scales with the history and output sizes,
    never their product with the calendar. Setting `hot_key_threshold` first detects the locks with more
    rows than that, which costs two extra scans of the history but saves one shuffle of it.
    """
    if len(days) == 1:
        return _states_as_of(locks, history, days.last).where(
            col("status_asof").isin(*BOOK_STATUSES)
        )
    return explode_intervals(
        build_book_intervals(locks, history, days, hot_key_threshold)
    ).drop("next_status")


def daily_membership(
    locks: DataFrame, history: DataFrame, days: DateRange
) -> DataFrame:
    """Return the locks in the book on each day, without reading the history's amount and price columns."""
    null_cols = {
        name: lit(None).cast(history.schema[name].dataType)
        for name in STATE_VALUES
        if name != "status"
    }
    return daily_book(locks, history.withColumns(null_cols), days).select(
        "as_of_date", "lock_id", *LOCK_CODES
    )


def estimate_distinct_loans(book: DataFrame) -> DataFrame:
    """Return lock-days and approximate distinct loan counts per channel by month, quarter and all time.

    Monthly HLL sketches are rolled up, so the book is read once and no loan id is shuffled twice.
    """
    monthly = (
        book.groupBy(
            "lock_id",
            "loan_id",
            "channel",
            truncate_to_month("as_of_date").alias("month"),
        )
        .count()
        .groupBy("month", "channel")
        .agg(
            F.sum("count").alias("lock_days"),
            hll_sketch_agg("loan_id", _SKETCH_BITS).alias("loans"),
        )
    )
    return (
        monthly.select(
            explode_periods("month", ("month", "quarter", "all")),
            "channel",
            "lock_days",
            "loans",
        )
        .groupBy("grain", "period_start", "channel")
        .agg(
            F.sum("lock_days").alias("lock_days"),
            hll_sketch_estimate(hll_union_agg("loans")).alias("approx_loans"),
        )
    )
