"""Intraday book, positions, flows and P&L attribution for each print (scheduled snapshot).

The book is stored as spans: one row per lock and range of prints, `print_no` to `last_print_no`, over
which its state is unchanged. A lock that does not change all day is one row, valued once. Spans are
aggregated before they are exploded into prints, so the book is never duplicated per print.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    to_date,
    when,
)

from ratelock.codes import BOOK_STATUSES, SOLD
from ratelock.functions.money import total, totals, usd
from ratelock.functions.nulls import null_to_zero
from ratelock.functions.times import (
    PrintSchedule,
    end_of_day_exclusive,
    ceil_to_print_time,
    start_of,
)
from ratelock.operators.attribution import (
    PNL_COMPONENTS_WITH_SALE,
    holding_struct,
    sum_pnl_components,
    with_pnl_components,
)
from ratelock.operators.book import CHANGE_ORDER, STATE_VALUES, resolve_state
from ratelock.operators.events import deduplicate_deliveries
from ratelock.operators.hedge import with_pairoff_cash
from ratelock.operators.position import (
    aggregate_book,
    combine_book_and_hedge,
    aggregate_hedge,
    pt_coverage,
)
from ratelock.operators.skew import KeySet
from ratelock.operators.timeline import explode_range, latest_per_key
from ratelock.operators.valuation import value_on
from ratelock.settings import MODEL, PRINT_LIMITS, PrintLimits, PullThroughModel

# Maps each event type that counts as a flow to its flow category.
FLOWS = {
    "lock": "lock",
    "relock": "lock",
    "fallout": "fallout",
    "fund": "fund",
    "renegotiate": "renegotiate",
}

PRINT_WATERFALL = (
    "d_econ",
    *PNL_COMPONENTS_WITH_SALE,
    "pnl_residual",
    "hedge_pnl",
    "net_pnl",
)


def is_in_book() -> Column:
    """Return whether a lock's status is open or funded."""
    return col("status_asof").isin(*BOOK_STATUSES)


def first_effective_print(timestamp_column: str, schedule: PrintSchedule) -> Column:
    """Return the first print that includes a row, based on the later of its event time and ingestion time."""
    return schedule.number_of(greatest(timestamp_column, "ingested_ts"))


def state_spans(
    changes: DataFrame,
    order_columns: Sequence[str],
    value_columns: Sequence[str],
    schedule: PrintSchedule,
) -> DataFrame:
    """Return each lock's `state` with the range of prints for which it is valid.

    The state is the latest known row by `order_columns`, so a late-arriving older row never overwrites
    a newer one. A lock's final span runs through print `schedule.last` + 1, which represents the present.
    """
    by_print = Window.partitionBy("lock_id").orderBy("print_no")
    return (
        changes.groupBy(
            "lock_id",
            first_effective_print(order_columns[0], schedule).alias("print_no"),
        )
        .agg(F.max(struct(*order_columns, *value_columns)).alias("state"))
        .select(
            "lock_id",
            "print_no",
            (lead("print_no", default=schedule.last + 2).over(by_print) - 1).alias(
                "last_print_no"
            ),
            F.max("state").over(by_print).alias("state"),
        )
    )


def compact_history(history: DataFrame, schedule: PrintSchedule) -> DataFrame:
    """Keep only the history rows that can affect a print or a daily close, from the previous close onward.

    These are each lock's latest row per print and side of midnight, plus every row after the last print.
    """
    print_no = first_effective_print("status_ts", schedule)
    group_keys = {
        "print_no": print_no,
        "is_closed": col("status_ts") < start_of(schedule.day),
        "pending_seq": when(print_no > schedule.last, col("change_seq")),
    }
    keyed_history = history.select(
        "lock_id", *CHANGE_ORDER, "ingested_ts", *STATE_VALUES
    ).withColumns(group_keys)
    return latest_per_key(keyed_history, ["lock_id", *group_keys], CHANGE_ORDER).drop(
        *group_keys
    )


def with_lock_terms(states: DataFrame, locks: DataFrame, *columns: str) -> DataFrame:
    """Join each history `state` to its lock and derive the book columns. States with no matching lock are dropped."""
    state = col("state")
    return states.join(locks, "lock_id").select(
        *columns,
        state["status_ts"].alias("as_of_ts"),
        *resolve_state(state, state["status"]),
    )


def book_spans(
    locks: DataFrame,
    history: DataFrame,
    grids: DataFrame,
    schedule: PrintSchedule,
    model: PullThroughModel = MODEL,
) -> DataFrame:
    """Build the day's book as spans, valued on the previous day's grid. Includes locks that left the book today."""
    spans = state_spans(history, CHANGE_ORDER, STATE_VALUES, schedule)
    relevant_spans = spans.where(
        col("state.status").isin(*BOOK_STATUSES) | (col("print_no") > 0)
    )
    book = with_lock_terms(
        relevant_spans.hint("merge"), locks, "print_no", "last_print_no"
    )
    return value_on(book, grids, schedule.previous_day, model)


def explode_spans(spans: DataFrame, schedule: PrintSchedule) -> DataFrame:
    """Explode each span into one row per print that it covers."""
    last_print = least("last_print_no", lit(schedule.last))
    return spans.withColumn(
        "print_no", explode_range(col("print_no"), last_print)
    ).drop("last_print_no")


def print_spine(spark: SparkSession, schedule: PrintSchedule) -> DataFrame:
    """Return one row per print, including the start of day."""
    print_no = col("id").cast("int")
    return spark.range(0, schedule.last + 1, 1, 1).select(
        print_no.alias("print_no"), schedule.time_of(print_no).alias("print_ts")
    )


def positions_from_totals(
    book: DataFrame, hedge: DataFrame, schedule: PrintSchedule
) -> DataFrame:
    """Compute positions from book and hedge totals, both aggregated by print and coupon."""
    schedule_columns = {
        "print_ts": schedule.time_of(col("print_no")),
        "prints_in_day": lit(schedule.last),
    }
    return (
        combine_book_and_hedge(book, hedge, "print_no")
        .withColumns(schedule_columns)
        .select("*", pt_coverage())
    )


def print_positions(
    spans: DataFrame, lots: DataFrame, schedule: PrintSchedule
) -> DataFrame:
    """Compute the position per print and coupon, including prints with no activity."""
    book = aggregate_book(
        spans.where(is_in_book()), ["print_no", "last_print_no"]
    ).drop("wavg_locked_margin_pts")
    return positions_from_totals(
        explode_spans(book, schedule), aggregate_hedge(lots, ["print_no"]), schedule
    )


def _book_pnl(spans: DataFrame, schedule: PrintSchedule) -> DataFrame:
    """Compute the book's P&L waterfall per print and basis. Only locks that changed today contribute."""
    by_print = Window.partitionBy("lock_id").orderBy("print_no")
    holding = when(is_in_book(), holding_struct())

    def build_basis(name: str, baseline_column: str, end_print_column: str) -> Column:
        return struct(
            lit(name).alias("basis"),
            col(baseline_column).alias("before"),
            col(end_print_column).alias("through"),
        )

    bases = array(
        build_basis("last_print", "previous", "print_no"),
        build_basis("sod", "opening", "last_print_no"),
    )
    holding_pairs = (
        spans.select(
            "print_no",
            "last_print_no",
            "status_asof",
            holding.alias("after"),
            lag(holding).over(by_print).alias("previous"),
            first(when(col("print_no") == 0, holding)).over(by_print).alias("opening"),
        )
        .where(col("print_no") > 0)
        .select("*", inline(bases))
    )
    span_pnl = (
        with_pnl_components(
            holding_pairs, when(col("status_asof") == SOLD, "sale").otherwise("fallout")
        )
        .groupBy("basis", "print_no", col("through").alias("last_print_no"))
        .agg(*totals("econ_0", "econ_1", *PNL_COMPONENTS_WITH_SALE))
    )
    return sum_pnl_components(explode_spans(span_pnl, schedule), ["print_no", "basis"])


def _hedge_pnl(
    positions: DataFrame, trades: DataFrame, schedule: PrintSchedule
) -> DataFrame:
    """Compute hedge P&L per print and basis: the change in mark-to-market value and in the day's cumulative cash."""
    marks = positions.groupBy("print_no").agg(F.sum("hedge_mtm_usd").alias("mark"))
    cash = (
        with_pairoff_cash(trades)
        .groupBy(schedule.number_of("pairoff_ts").alias("print_no"))
        .agg(F.sum("realized_pairoff_usd").alias("cash"))
        .where(col("print_no").between(1, schedule.last))
    )
    by_print = Window.orderBy("print_no")
    snapshot = struct("print_ts", "result")

    def build_basis(name: str, baseline_column: str) -> Column:
        return struct(
            lit(name).alias("basis"),
            col(f"{baseline_column}.print_ts").alias("from_ts"),
            usd(col("result") - col(f"{baseline_column}.result")).alias("hedge_pnl"),
        )

    return (
        print_spine(trades.sparkSession, schedule)
        .join(marks, "print_no", "left")
        .join(cash, "print_no", "left")
        .withColumn(
            "result", null_to_zero("mark") + null_to_zero(F.sum("cash").over(by_print))
        )
        .withColumns(
            {
                "previous": lag(snapshot).over(by_print),
                "opening": first(snapshot).over(by_print),
            }
        )
        .where(col("print_no") > 0)
        .select(
            "print_no",
            "print_ts",
            inline(
                array(
                    build_basis("last_print", "previous"), build_basis("sod", "opening")
                )
            ),
        )
    )


def print_attribution(
    spans: DataFrame,
    positions: DataFrame,
    trades: DataFrame,
    schedule: PrintSchedule,
    limits: PrintLimits = PRINT_LIMITS,
) -> DataFrame:
    """Attribute each print's P&L since the previous print (`last_print`) and since the start of day (`sod`).

    `positions` supplies `hedge_mtm_usd` by print. `is_dirty` flags prints whose residual share exceeds the limit.
    """
    book_pnl_columns = ("d_econ", *PNL_COMPONENTS_WITH_SALE, "pnl_residual")
    is_dirty = F.abs("pnl_residual") > F.abs("d_econ") * limits.max_residual_share
    return (
        _hedge_pnl(positions, trades, schedule)
        .join(_book_pnl(spans, schedule), ["print_no", "basis"], "left")
        .withColumns({name: null_to_zero(name) for name in book_pnl_columns})
        .withColumn("net_pnl", usd(col("d_econ") + col("hedge_pnl")))
        .select(
            "print_ts", "basis", "from_ts", *PRINT_WATERFALL, is_dirty.alias("is_dirty")
        )
    )


def reconcile(
    positions: DataFrame,
    daily_books: DataFrame,
    schedule: PrintSchedule,
    limits: PrintLimits = PRINT_LIMITS,
) -> DataFrame:
    """Reconcile each coupon's intraday change in value against its close-to-close change.

    Only the total is compared, as its components are path-dependent. Late-arriving rows can cause a small gap.
    The last print is read from the positions' `prints_in_day`, so any print interval is supported.
    """

    def get_value_when(name: str, condition: Column) -> Column:
        return when(condition, col("econ_usd")).alias(name)

    print_values = positions.select(
        "coupon_bucket",
        get_value_when("first_print", col("print_no") == 0),
        get_value_when(
            "last_print",
            col("print_no") == coalesce("prints_in_day", lit(schedule.last)),
        ),
    )
    close_values = daily_books.where(
        col("as_of_date").between(schedule.previous_day, schedule.day)
    ).select(
        col("hedge_coupon_bucket").alias("coupon_bucket"),
        get_value_when("first_close", col("as_of_date") == schedule.previous_day),
        get_value_when("last_close", col("as_of_date") == schedule.day),
    )
    intraday_change = total("last_print") - total("first_print")
    daily_change = total("last_close") - total("first_close")
    return (
        print_values.unionByName(close_values, allowMissingColumns=True)
        .groupBy("coupon_bucket")
        .agg(
            usd(intraday_change).alias("intraday_d_econ"),
            usd(daily_change).alias("daily_d_econ"),
            usd(daily_change - intraday_change).alias("gap_usd"),
            usd(F.abs(total("first_close")) * limits.reconcile_tolerance).alias(
                "tolerance_usd"
            ),
        )
        .withColumn("reconciled", F.abs("gap_usd") <= col("tolerance_usd"))
    )


def _arrival_print(interval_minutes: int) -> Column:
    return ceil_to_print_time(greatest("event_ts", "ingested_ts"), interval_minutes)


def is_late_arrival(interval_minutes: int = 15) -> Column:
    """Return whether an event was ingested after the print that covers its event time."""
    return _arrival_print(interval_minutes) > ceil_to_print_time(
        "event_ts", interval_minutes
    )


def assign_prints(deliveries: DataFrame, interval_minutes: int = 15) -> DataFrame:
    """Assign each event to the first print at or after both its event and ingestion times, and flag late arrivals."""
    print_ts = _arrival_print(interval_minutes)
    return deduplicate_deliveries(
        deliveries, "lock_id", "event_type", "event_ts", "upb"
    ).withColumns(
        {
            "print_ts": print_ts,
            "print_date": to_date(print_ts),
            "late_arrival_ind": is_late_arrival(interval_minutes),
        }
    )


def get_events_for_day(deliveries: DataFrame, schedule: PrintSchedule) -> DataFrame:
    """Return the events assigned to a day's prints.

    Timestamp range filters find the day's deliveries, and an event ID range filter finds their earlier duplicates,
    so Parquet predicate pushdown can skip the rest of the log in both scans.
    """
    start_ts = start_of(schedule.day) - timedelta(minutes=schedule.interval_minutes)
    ingested = deliveries.where(col("ingested_ts") < end_of_day_exclusive(schedule.day))
    event_keys = KeySet(
        "event_id",
        ingested.where((col("event_ts") > start_ts) | (col("ingested_ts") > start_ts)),
    )
    min_id, max_id = event_keys.keys.agg(F.min("event_id"), F.max("event_id")).first()
    candidates = event_keys.select(
        ingested.where(col("event_id").between(min_id, max_id))
    )
    return assign_prints(candidates, schedule.interval_minutes).where(
        col("print_date") == schedule.day
    )


def print_flows(assigned_events: DataFrame) -> DataFrame:
    """Aggregate event count and volume by flow and print, with running totals for each day."""
    flow = coalesce(
        *[
            when(col("event_type") == event_type, name)
            for event_type, name in FLOWS.items()
        ]
    )
    day_to_date = Window.partitionBy("print_date", "flow").orderBy("print_ts")
    return (
        assigned_events.where(col("event_type").isin(*FLOWS))
        .groupBy("print_date", "print_ts", flow.alias("flow"))
        .agg(
            count("*").alias("n_events"),
            count_if("late_arrival_ind").alias("n_late"),
            *totals("upb"),
        )
        .withColumns(
            {
                "n_events_today": F.sum("n_events").over(day_to_date),
                "upb_today": usd(F.sum("upb").over(day_to_date)),
            }
        )
    )
