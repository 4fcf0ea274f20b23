"""Sufficient statistics of resolved locks, per resolution date and leaf cell.

The statistics are exact counts and decimal sums, so a lock can be added and later retracted without drift. They are
enough to fit the grid and slopes for any date window, and their row count is bounded by dates and code combinations.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    create_map,
    explode,
    greatest,
    lit,
    to_date,
    try_divide,
    when,
)

from ratelock.functions.money import safe_divide, usd
from ratelock.functions.nulls import null_to_zero
from ratelock.functions.times import DateRange
from ratelock.operators.pullthrough import (
    CELL_CODES,
    MIN_VARIANCE,
    fit_grid_from_cells,
    roll_up_cells,
)
from ratelock.operators.timeline import forward_fill
from ratelock.settings import MODEL, PullThroughModel

_GROUP_KEYS = ("resolve_date", *CELL_CODES)


def _sum_input_exprs() -> dict[str, Column]:
    price_move = col("price_move_pts")
    upb = col("original_upb")
    is_funded = col("funded_ind") == 1
    return {
        "n_locks": lit(1),
        "n_funded": col("funded_ind"),
        "locked_upb": upb,
        "funded_upb": when(is_funded, upb),
        "n_moves": price_move.isNotNull().cast("int"),
        "moves": price_move,
        "funded_moves": when(is_funded, price_move),
        "squared_moves": price_move * price_move,
    }


def _sum_aggregates(*names: str) -> list[Column]:
    return [
        null_to_zero(F.sum(name)).alias(name) for name in names or _sum_input_exprs()
    ]


def aggregate_outcomes(
    resolved: DataFrame, is_retracted: Column | None = None
) -> DataFrame:
    """Aggregate resolved locks into outcome sums, subtracting rows that match `is_retracted`."""
    should_negate = lit(False) if is_retracted is None else is_retracted
    signed_exprs = {
        name: when(should_negate, -expr).otherwise(expr)
        for name, expr in _sum_input_exprs().items()
    }
    key_exprs = {
        "resolve_date": to_date("resolve_ts"),
        "status": col("last_open_status"),
    }
    return (
        resolved.withColumns(key_exprs | signed_exprs)
        .groupBy(*_GROUP_KEYS)
        .agg(*_sum_aggregates())
    )


def merge_outcome_sums(sums: DataFrame, other_sums: DataFrame) -> DataFrame:
    """Merge two tables of outcome sums, dropping cells whose lock count nets to zero."""
    return (
        sums.unionByName(other_sums)
        .groupBy(*_GROUP_KEYS)
        .agg(*_sum_aggregates())
        .where(col("n_locks") != 0)
    )


def _filter_lookback_window(
    sums: DataFrame, as_of_date: date, model: PullThroughModel
) -> DataFrame:
    window_start = add_months(lit(as_of_date), -model.lookback_months)
    return sums.where(col("resolve_date") >= window_start).withColumn(
        "as_of_date", lit(as_of_date)
    )


def fit_grid_from_sums(
    sums: DataFrame, as_of_date: date, model: PullThroughModel = MODEL
) -> DataFrame:
    """Fit the pull-through grid as of a date. Equivalent to `fit_grid` on the underlying locks."""
    leaf_groups = _filter_lookback_window(sums, as_of_date, model).groupBy(
        "as_of_date", *CELL_CODES
    )
    return fit_grid_from_cells(
        roll_up_cells(
            leaf_groups.agg(*_sum_aggregates("n_locks", "locked_upb", "funded_upb"))
        ),
        model,
    )


def _rate_and_slope_columns() -> list[Column]:
    mean_x, mean_xy, mean_xx = (
        try_divide(col(name).cast("double"), "n_moves")
        for name in ("moves", "funded_moves", "squared_moves")
    )
    mean_y = col("n_funded") / col("n_locks")
    variance = mean_xx - mean_x * mean_x
    return [
        col("n_locks"),
        usd("locked_upb").alias("locked_upb"),
        mean_y.alias("pt_uncond"),
        mean_x.alias("avg_price_move"),
        when(variance < MIN_VARIANCE, 0.0)
        .otherwise(try_divide(mean_xy - mean_x * mean_y, variance))
        .alias("pt_beta_per_point"),
    ]


def fit_slopes_from_sums(
    sums: DataFrame, as_of_date: date, model: PullThroughModel = MODEL
) -> DataFrame:
    """Fit per-channel slopes as of a date. Equivalent to `fit_channel_slopes` on the underlying locks."""
    group_keys = ("channel", "as_of_date")
    return (
        _filter_lookback_window(sums, as_of_date, model)
        .groupBy(*group_keys)
        .agg(*_sum_aggregates())
        .select(*group_keys, *_rate_and_slope_columns())
    )


def compute_rolling_rates(
    sums: DataFrame, date_range: DateRange, window_lengths: Sequence[int]
) -> DataFrame:
    """Compute trailing-window rates and slopes of resolved locks per window length (in days), date and channel.

    Each day's sums are added on entering a window and subtracted on leaving it, so cost is independent of window length.
    Outcomes reflect what was known when the sums were computed. Empty windows produce no row.
    """
    resolve_date = col("resolve_date")
    window_days = col("window_days")
    group_keys = ["window_days", "channel"]
    window_events = (
        sums.groupBy("resolve_date", "channel")
        .agg(*_sum_aggregates())
        .withColumn("window_days", explode(lit(sorted(set(window_lengths)))))
        .select(
            "*",
            explode(
                create_map(
                    lit(True), resolve_date, lit(False), resolve_date + window_days
                )
            ).alias("enters", "moved_on"),
        )
        .withColumn("as_of_date", greatest("moved_on", lit(date_range.first)))
    )

    def rolling_sum(name: str) -> Column:
        delta = when(col("enters"), col(name)).otherwise(-col(name))
        return (
            F.sum(F.sum(delta))
            .over(Window.partitionBy(*group_keys).orderBy("as_of_date"))
            .alias(name)
        )

    rolling_totals = window_events.groupBy(*group_keys, "as_of_date").agg(
        *map(rolling_sum, _sum_input_exprs())
    )
    return (
        forward_fill(rolling_totals, group_keys, "as_of_date", date_range.last)
        .where(col("n_locks") > 0)
        .select(
            window_days,
            "as_of_date",
            "channel",
            *_rate_and_slope_columns(),
            safe_divide("funded_upb", "locked_upb").alias("pt_vol"),
        )
    )
