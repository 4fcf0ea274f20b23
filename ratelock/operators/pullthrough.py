"""Fit pull-through grids on resolved locks and backtest them against realized outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    least,
    lit,
    try_divide,
    var_pop,
    when,
)

from ratelock.codes import OPEN_STATUSES
from ratelock.functions.money import (
    DURATION,
    PROBABILITY,
    clip,
    safe_divide,
    total,
    usd,
)
from ratelock.functions.times import truncate_to_month
from ratelock.operators.outcomes import sum_funded_volume, sum_volume_where
from ratelock.operators.scoring import build_grid_calendar, score, score_on
from ratelock.settings import MODEL, PullThroughModel

CELL_CODES = ("status", "channel", "purpose", "product", "rate_itm_bucket")

# Hierarchy levels, finest first, mapped to the number of leading `CELL_CODES` each one groups by.
LEVELS = {"leaf": 5, "no_itm": 4, "status_channel": 2, "status": 1, "book": 0}

# Resolved-lock columns required by `run_walk_forward_backtest`.
BACKTEST_COLUMNS = (
    "as_of_date",
    "lock_date",
    "last_open_status",
    *CELL_CODES[1:],
    "funded_ind",
    "original_upb",
)

# Below this variance, price moves are nearly constant and a slope cannot be estimated.
MIN_VARIANCE = 1e-8


def compute_cell_rates(resolved_locks: DataFrame, **extra_sums: Column) -> DataFrame:
    """Compute realized pull-through for every cell at every hierarchy level, per `as_of_date`.

    Locks are aggregated once, at leaf level. Coarser levels are rolled up from that much smaller result.
    """
    sums = {
        "n_locks": count("*"),
        "locked_upb": total("original_upb"),
        "funded_upb": sum_funded_volume(),
        **extra_sums,
    }
    leaf_cells = (
        resolved_locks.withColumnRenamed("last_open_status", "status")
        .groupBy("as_of_date", *CELL_CODES)
        .agg(*[expr.alias(name) for name, expr in sums.items()])
    )
    return roll_up_cells(leaf_cells)


def roll_up_cells(leaf_cells: DataFrame) -> DataFrame:
    """Roll leaf cells up to every hierarchy level. All non-key columns must be additive."""
    sum_cols = leaf_cells.drop("as_of_date", *CELL_CODES).columns
    grouping_depth = len(CELL_CODES) - sum(grouping(code) for code in CELL_CODES)
    level = coalesce(
        *[when(grouping_depth == depth, name) for name, depth in LEVELS.items()]
    )
    grouping_sets = [["as_of_date", *CELL_CODES[:depth]] for depth in LEVELS.values()]
    return (
        leaf_cells.groupingSets(grouping_sets, "as_of_date", *CELL_CODES)
        .agg(level.alias("level_name"), *[F.sum(name).alias(name) for name in sum_cols])
        .withColumns({"locked_upb": usd("locked_upb"), "funded_upb": usd("funded_upb")})
        .withColumn("pt_vol", safe_divide("funded_upb", "locked_upb"))
    )


def compute_realized_cell_rates(resolved_locks: DataFrame) -> DataFrame:
    """Extend `compute_cell_rates` with pull-through by count as well as by volume."""
    cells = compute_cell_rates(resolved_locks, n_funded=F.sum("funded_ind"))
    return cells.withColumn("pt_count", safe_divide("n_funded", "n_locks"))


def _parent_rate(rate_col: str) -> Column:
    """Return the nearest non-null ancestor rate for a leaf, or the cell's own rate otherwise.

    Ancestors with a null grouping key are skipped.
    """

    def rate_at_level(level: str) -> Column:
        group_keys = CELL_CODES[: LEVELS[level]]
        is_level_cell = col("level_name") == level
        for key in group_keys:
            is_level_cell &= col(key).isNotNull()
        return F.max(when(is_level_cell, col(rate_col))).over(
            Window.partitionBy("as_of_date", *group_keys)
        )

    ancestor_rate = coalesce(
        *[rate_at_level(level) for level in LEVELS if level != "leaf"]
    )
    return when(col("level_name") == "leaf", ancestor_rate).otherwise(col(rate_col))


def _forecast(rate_col: str, parent_col: str, model: PullThroughModel) -> Column:
    """Shrink leaf rates toward the parent rate, with `shrinkage` as the pseudo-count, and clip them.

    Non-leaf cells keep their own rate.
    """
    n, k = col("n_locks"), float(model.shrinkage)
    shrunk_rate = coalesce(
        (n * col(rate_col) + k * col(parent_col)) / (n + k), parent_col
    )
    return when(
        col("level_name") == "leaf", clip(shrunk_rate, model.floor, model.cap)
    ).otherwise(col(rate_col))


def _build_grid_rows(cells: DataFrame, **parent_rates: Column) -> DataFrame:
    # The code lists bound each version's size, so one partition can serve all of its parent lookups.
    with_parents = cells.repartition("as_of_date").withColumns(parent_rates)
    return with_parents.where(col("level_name").isin("leaf", "no_itm"))


def fit_grid(resolved_locks: DataFrame, model: PullThroughModel = MODEL) -> DataFrame:
    """Fit one grid per `as_of_date`, with shrunk leaf cells and fallback parent cells. Rates are unrounded."""
    return fit_grid_from_cells(compute_cell_rates(resolved_locks), model)


def fit_grid_from_cells(cells: DataFrame, model: PullThroughModel = MODEL) -> DataFrame:
    """Fit grids from the output of `compute_cell_rates`."""
    return _build_grid_rows(cells, pt_parent=_parent_rate("pt_vol")).select(
        "level_name",
        *CELL_CODES,
        "as_of_date",
        "n_locks",
        col("pt_vol").alias("pt_raw"),
        "pt_parent",
        _forecast("pt_vol", "pt_parent", model).alias("pt_forecast"),
    )


def fit_grid_without_saves(
    flagged_locks: DataFrame, model: PullThroughModel = MODEL
) -> DataFrame:
    """Fit the standard forecast alongside one that treats every saved lock (`is_save`) as fallout."""
    cells = compute_cell_rates(
        flagged_locks,
        n_saves=count_if("is_save"),
        saved_upb=sum_volume_where(col("is_save")),
    )
    cells = cells.withColumn(
        "unaided", safe_divide(col("funded_upb") - col("saved_upb"), "locked_upb")
    )
    return _build_grid_rows(
        cells, pt_parent=_parent_rate("pt_vol"), unaided_parent=_parent_rate("unaided")
    ).select(
        "level_name",
        *CELL_CODES,
        "as_of_date",
        "n_locks",
        "n_saves",
        _forecast("pt_vol", "pt_parent", model).alias("pt_forecast"),
        _forecast("unaided", "unaided_parent", model).alias("pt_forecast_ex_save"),
    )


def to_scoring_grid(fitted_grids: DataFrame) -> DataFrame:
    """Convert fitted grids to the scoring schema, with forecasts rounded to six decimals and null durations."""
    # The first cast removes floating-point noise, so that an exact half rounds up.
    forecast = col("pt_forecast").try_cast("decimal(16,14)").try_cast(PROBABILITY)
    return fitted_grids.select(
        "as_of_date",
        *CELL_CODES,
        "n_locks",
        forecast.alias("pt_forecast"),
        lit(None).cast(DURATION).alias("eff_duration"),
    )


def fit_channel_slopes(resolved_locks: DataFrame) -> DataFrame:
    """Estimate each channel's change in funding probability per point of price move.

    Locks with a null price move still count toward the funding rate; `regr_slope` would drop them.
    """
    x = col("price_move_pts").cast("double")
    y = col("funded_ind")
    variance = var_pop(x)
    slope = when(variance < MIN_VARIANCE, 0.0).otherwise(
        try_divide(avg(x * y) - avg(x) * avg(y), variance)
    )
    return resolved_locks.groupBy("channel", "as_of_date").agg(
        count("*").alias("n_locks"),
        total("original_upb").alias("locked_upb"),
        avg(y).alias("pt_uncond"),
        avg(x).alias("avg_price_move"),
        slope.alias("pt_beta_per_point"),
    )


def _as_open_locks(resolved_locks: DataFrame) -> DataFrame:
    return resolved_locks.withColumnRenamed("last_open_status", "status_asof")


def compute_calibration(
    resolved_locks: DataFrame,
    grids: DataFrame,
    day: date,
    model: PullThroughModel = MODEL,
) -> DataFrame:
    """Compare funded volume with the forecast from the grid effective on `day`, per lock month and channel."""
    return (
        score_on(_as_open_locks(resolved_locks), grids, day, model)
        .groupBy(truncate_to_month("lock_date").alias("lock_month"), "channel")
        .agg(
            count("*").alias("n_locks"),
            count_if(col("pt_source") == "default").alias("n_default"),
            total("original_upb").alias("locked_upb"),
            sum_funded_volume().alias("funded_upb"),
            total(col("original_upb") * col("pt_forecast")).alias("expected_upb"),
        )
        .withColumns(
            {
                "pt_realized": safe_divide("funded_upb", "locked_upb"),
                "pt_expected": safe_divide("expected_upb", "locked_upb"),
                "pt_gap": safe_divide(
                    col("funded_upb") - col("expected_upb"), "locked_upb"
                ),
            }
        )
    )


def run_walk_forward_backtest(
    training_locks: DataFrame,
    outcomes: DataFrame,
    fit_dates: Sequence[date],
    model: PullThroughModel = MODEL,
) -> DataFrame:
    """Fit a grid at each month end and score the following month's locks out of sample.

    `training_locks` holds the locks resolved as of each fit date; `outcomes` holds those resolved as of today.
    `brier` is the mean squared error of the forecasts, and `brier_default` is the default-rate baseline.
    """
    grids = to_scoring_grid(fit_grid(training_locks, model))
    fit_date = truncate_to_month("lock_date") - 1
    test_locks = (
        _as_open_locks(outcomes)
        .withColumn("pt_grid_date", fit_date)
        .where(fit_date.isin(*fit_dates))
    )
    outcome = col("funded_ind")
    forecast = col("pt_forecast").cast("double")
    return (
        score(test_locks, grids, model)
        .groupBy(col("pt_grid_date").alias("fit_date"), "pt_source")
        .agg(
            count("*").alias("n_locks"),
            avg(outcome).alias("pt_realized"),
            avg(forecast).alias("pt_expected"),
            avg((outcome - forecast) ** 2).alias("brier"),
            avg((outcome - float(model.default_rate)) ** 2).alias("brier_default"),
        )
    )


def compute_live_overlay(
    events: DataFrame,
    grids: DataFrame,
    min_outcomes: int,
    model: PullThroughModel = MODEL,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compare each day's funding rate per parent cell with the previous night's forecast.

    Cells with at least `min_outcomes` outcomes expose the live rate as an overlay for that day only.
    """
    parent_keys = list(CELL_CODES[: LEVELS["no_itm"]])
    outcomes = (
        events.where(
            col("event_type").isin("fund", "fallout")
            & col("status_before").isin(*OPEN_STATUSES)
        )
        .withColumn("status", col("status_before"))
        .groupBy(*within, "event_date", *parent_keys)
        .agg(
            count("*").alias("n_outcomes"),
            count_if(col("event_type") == "fund").alias("n_funded"),
        )
    )
    latest_grid_date = lit(grids.agg(F.max("as_of_date")).first()[0]).cast("date")
    parent_cells = (
        grids.where(col("rate_itm_bucket").isNull())
        .groupBy(col("as_of_date").alias("pt_grid_date"), *parent_keys)
        .agg(F.max("pt_forecast").alias("parent_pt"))
    )
    grid_forecast = coalesce("parent_pt", lit(model.default_rate))
    live_rate = safe_divide("n_funded", "n_outcomes")
    return (
        outcomes.withColumn(
            "as_of_date", least(col("event_date") - 1, latest_grid_date)
        )
        .join(build_grid_calendar(grids, latest_grid_date), "as_of_date", "left")
        .join(parent_cells, ["pt_grid_date", *parent_keys], "left")
        .select(
            *within,
            "event_date",
            *parent_keys,
            "n_outcomes",
            "n_funded",
            clip(grid_forecast, model.floor, model.cap)
            .cast(PROBABILITY)
            .alias("pt_grid"),
            live_rate.alias("pt_live"),
            when(
                col("n_outcomes") >= min_outcomes,
                clip(live_rate, model.floor, model.cap),
            ).alias("overlay_pt"),
        )
    )
