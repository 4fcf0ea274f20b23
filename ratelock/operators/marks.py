"""Market prices of the hedge instrument, at daily and intraday print grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    date_trunc,
    explode,
    greatest,
    lag,
    lit,
    struct,
    to_date,
)

from ratelock.functions.money import POINTS
from ratelock.functions.times import (
    DateRange,
    PrintSchedule,
    end_of_day_exclusive,
    ceil_to_print_time,
)
from ratelock.operators.timeline import forward_fill, latest_per_key

_MARK_COLUMNS = ("mark_ts", "tba_price_pts", "tba_eff_duration")


def _latest_mark_per_step(
    marks: DataFrame, step_col: str, step_expr: Column
) -> DataFrame:
    marks_with_step = marks.select(
        "coupon_bucket", step_expr.alias(step_col), *_MARK_COLUMNS
    )
    return latest_per_key(
        marks_with_step, ["coupon_bucket", step_col], ["mark_ts"]
    ).drop("mark_ts")


def get_closing_marks(marks: DataFrame) -> DataFrame:
    """Return the last mark per coupon for each day on which it was quoted."""
    return _latest_mark_per_step(marks, "as_of_date", to_date("mark_ts"))


def forward_fill_marks_by_day(marks: DataFrame, date_range: DateRange) -> DataFrame:
    """Forward-fill each coupon's end-of-day mark with no staleness limit, so weekends use Friday's mark."""
    eligible_marks = marks.where(col("mark_ts") < end_of_day_exclusive(date_range.last))
    closing_marks = _latest_mark_per_step(
        eligible_marks,
        "as_of_date",
        greatest(to_date("mark_ts"), lit(date_range.first)),
    )
    return forward_fill(closing_marks, ["coupon_bucket"], "as_of_date", date_range.last)


def forward_fill_marks_by_print(marks: DataFrame, schedule: PrintSchedule) -> DataFrame:
    """Return each coupon's latest mark at or before every print of a day."""
    print_marks = _latest_mark_per_step(
        marks, "print_no", schedule.number_of("mark_ts")
    )
    return forward_fill(print_marks, ["coupon_bucket"], "print_no", schedule.last)


def get_marks_at_print(
    marks: DataFrame, schedule: PrintSchedule, print_no: int
) -> DataFrame:
    """Return each coupon's latest mark at or before the given print."""
    return _latest_mark_per_step(
        marks.where(col("mark_ts") <= schedule.time_of(lit(print_no))),
        "print_no",
        lit(print_no),
    )


def build_mark_path(marks: DataFrame, interval_minutes: int = 15) -> DataFrame:
    """Return the last mark per coupon at print and day grain, with the price change from the previous period."""
    period_by_grain = create_map(
        lit("print"),
        ceil_to_print_time("mark_ts", interval_minutes),
        lit("day"),
        date_trunc("day", "mark_ts"),
    )
    price = col("last.tba_price_pts")
    previous_price = lag(price).over(
        Window.partitionBy("grain", "coupon_bucket").orderBy("period_ts")
    )
    return (
        marks.select("coupon_bucket", *_MARK_COLUMNS)
        .distinct()
        .select("*", explode(period_by_grain).alias("grain", "period_ts"))
        .groupBy("grain", "coupon_bucket", "period_ts")
        .agg(count("*").alias("n_marks"), F.max(struct(*_MARK_COLUMNS)).alias("last"))
        .select(
            "grain",
            "coupon_bucket",
            "period_ts",
            "last.mark_ts",
            "n_marks",
            price,
            (price - previous_price).cast(POINTS).alias("change_pts"),
            "last.tba_eff_duration",
        )
    )
