"""Scenario analysis on one day's book: price shocks and rate sheet moves."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lag,
    lit,
    log,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    to_date,
    try_divide,
    when,
)

from ratelock.functions.locks import (
    current_price,
    itm_bucket,
    locked_margin,
    price_move,
)
from ratelock.functions.money import (
    POINTS,
    safe_divide,
    total,
    totals,
    usd,
    weighted_mean,
)
from ratelock.functions.nulls import null_to_zero
from ratelock.functions.times import DateRange, end_of_day_exclusive, start_of
from ratelock.operators.hedge import value_lots
from ratelock.operators.marks import get_closing_marks
from ratelock.operators.position import compute_coupon_position, pt_coverage
from ratelock.operators.scoring import score_on
from ratelock.operators.valuation import value, value_on
from ratelock.settings import MODEL, VOLUME_RESPONSE, PullThroughModel, VolumeResponse


def _explode_with_base_case(moves: Sequence[Decimal]) -> Column:
    return explode(
        array(*[lit(move).cast(POINTS) for move in sorted({Decimal(0), *moves})])
    )


def _change_from_base(amount: Column, move_col: str, partition_col: str) -> Column:
    return usd(
        amount
        - F.max(when(col(move_col) == 0, amount)).over(
            Window.partitionBy(partition_col)
        )
    )


def simulate_price_shocks(
    book: DataFrame,
    lots: DataFrame,
    grids: DataFrame,
    day: date,
    shocks: Sequence[Decimal],
    model: PullThroughModel = MODEL,
) -> DataFrame:
    """Compute the day's position per coupon under each parallel price shock, given in points.

    `book` is passed unscored and is scored under each shock, so pull-through responds through the grid.
    """
    shock = col("shock_pts")
    shocked_book = book.withColumn(
        "shock_pts", _explode_with_base_case(shocks)
    ).withColumn("net_price_current", (current_price() + shock).cast(POINTS))
    shocked_lots = lots.withColumn(
        "shock_pts", _explode_with_base_case(shocks)
    ).withColumn("mark_price_pts", (col("mark_price_pts") + shock).cast(POINTS))
    valued_book = value_on(shocked_book, grids, day, model)
    net_value = col("econ_usd") + col("hedge_mtm_usd")
    return (
        compute_coupon_position(valued_book, value_lots(shocked_lots), "shock_pts")
        .select(
            "shock_pts",
            "coupon_bucket",
            "locked_ptwlv",
            "hedgeable_upb",
            "econ_usd",
            "book_dv01_usd",
            "tba_short_upb",
            "hedge_mtm_usd",
            _change_from_base(net_value, "shock_pts", "coupon_bucket").alias(
                "net_change_usd"
            ),
            pt_coverage(),
        )
        .where(shock.isin(*shocks))
    )


def _shrink_slope_to_prior(y: Column, x: Column, prior: VolumeResponse) -> Column:
    """Return an aggregate for the regression slope of y on x, shrunk toward the prior according to its uncertainty."""
    sxx, sxy = regr_sxx(y, x), regr_sxy(y, x)
    residual_variance = try_divide(
        regr_syy(y, x) - try_divide(sxy * sxy, sxx), regr_count(y, x) - 2
    )
    prior_weight = residual_variance / prior.spread**2
    return coalesce(
        try_divide(sxy + prior_weight * prior.per_point, sxx + prior_weight),
        lit(prior.per_point),
    )


def compute_lock_run_rates(
    locks: DataFrame,
    marks: DataFrame,
    window: DateRange,
    prior: VolumeResponse = VOLUME_RESPONSE,
) -> DataFrame:
    """Compute each channel's daily lock volume, margin and volume sensitivity to price.

    The rate sheet tracks the market, so past market moves are a proxy for sheet moves. `volume_response` is
    the slope of log daily volume on the day's mean price change, shrunk toward the desk's prior and
    floored at 0.
    """
    price = col("tba_price_pts")
    market_changes = (
        get_closing_marks(marks)
        .withColumn(
            "change",
            price
            - lag(price).over(
                Window.partitionBy("coupon_bucket").orderBy("as_of_date")
            ),
        )
        .groupBy("as_of_date")
        .agg(avg("change").cast("double").alias("market_change"))
    )
    daily_volume = (
        locks.where(
            (col("lock_ts") >= start_of(window.first))
            & (col("lock_ts") < end_of_day_exclusive(window.last))
        )
        .groupBy("channel", to_date("lock_ts").alias("as_of_date"))
        .agg(
            total("original_upb").alias("upb"),
            weighted_mean(locked_margin(), "original_upb").alias("margin"),
        )
    )
    response = _shrink_slope_to_prior(log("upb"), col("market_change"), prior)
    return (
        daily_volume.join(market_changes, "as_of_date", "left")
        .groupBy("channel")
        .agg(
            (F.sum("upb") / len(window)).cast("double").alias("daily_upb"),
            weighted_mean("margin", "upb").alias("margin_pts"),
            greatest(response, lit(0.0)).alias("volume_response"),
            lit(0.0).alias("measured_share"),
        )
    )


def with_measured_response(
    run_rates: DataFrame, responses: DataFrame, prior: VolumeResponse
) -> DataFrame:
    """Blend each channel's `volume_response` with the response measured from applications and competitor prices.

    `responses` comes from `estimate_lock_response`; its slope divided by its lock rate is the change in log volume
    per point. That estimate is weighted by its precision relative to the prior's, and `measured_share` is its weight.
    """
    lock_rate = col("lock_rate")
    precision = null_to_zero(try_divide(col("edge_squares") * lock_rate, 1 - lock_rate))
    weight = precision * prior.spread**2 / (precision * prior.spread**2 + 1)
    measured_response = null_to_zero(try_divide("lock_beta_per_point", lock_rate))
    blended_response = greatest(
        weight * measured_response + (1 - weight) * col("volume_response"), lit(0.0)
    )
    channel_responses = responses.withColumnRenamed("channel", "measured_channel")
    return (
        run_rates.join(
            channel_responses,
            col("channel").eqNullSafe(col("measured_channel")),
            "left",
        )
        .withColumns({"volume_response": blended_response, "measured_share": weight})
        .select(*run_rates.columns)
    )


def simulate_sheet_moves(
    book: DataFrame,
    run_rates: DataFrame,
    grids: DataFrame,
    day: date,
    moves: Sequence[Decimal],
    model: PullThroughModel = MODEL,
) -> DataFrame:
    """Project daily new lock volume and the effect on open locks, per rate sheet move and channel.

    A positive move improves borrower pricing, which raises lock volume and lowers margin. It also makes
    existing locks less attractive, so they are rescored as if prices had rallied by the same amount, with
    their own prices unchanged. New locks are weighted by the open book's base-case pull-through.
    """
    move = col("sheet_move_pts")
    rebucketed_locks = (
        book.where(~col("is_funded"))
        .withColumn("sheet_move_pts", _explode_with_base_case(moves))
        .withColumns(
            {
                "price_move_pts": price_move(),
                "rate_itm_bucket": itm_bucket(price_move() + move),
            }
        )
    )
    open_locks = (
        value(score_on(rebucketed_locks, grids, day, model))
        .groupBy("sheet_move_pts", "channel")
        .agg(
            total("current_upb").alias("open_upb"),
            total("pt_weighted_upb").alias("ptwlv"),
            *totals("econ_usd"),
        )
    )
    new_locks = run_rates.withColumn("sheet_move_pts", _explode_with_base_case(moves))
    open_and_new_locks = open_locks.unionByName(new_locks, allowMissingColumns=True)
    scenario_totals = open_and_new_locks.groupBy("sheet_move_pts", "channel").agg(
        *totals("open_upb", "ptwlv", "econ_usd"),
        *[
            null_to_zero(F.max(name)).alias(name)
            for name in ("daily_upb", "volume_response", "measured_share")
        ],
        F.max("margin_pts").alias("margin_pts"),
    )
    base_pt = F.max(when(move == 0, safe_divide("ptwlv", "open_upb"))).over(
        Window.partitionBy("channel")
    )
    new_upb = col("daily_upb") * exp(col("volume_response") * move)
    new_margin = col("margin_pts") - move
    new_pt = coalesce(base_pt, lit(float(model.default_rate)))
    fallout = usd(col("open_upb") - col("ptwlv"))
    return scenario_totals.select(
        "sheet_move_pts",
        "channel",
        "volume_response",
        "measured_share",
        usd(new_upb).alias("daily_lock_upb"),
        new_margin.alias("new_margin_pts"),
        usd(new_upb * new_pt * new_margin / 100).alias("daily_margin_usd"),
        "open_upb",
        fallout.alias("expected_fallout_upb"),
        safe_divide(fallout, "open_upb").alias("fallout_rate"),
        _change_from_base(fallout, "sheet_move_pts", "channel").alias(
            "fallout_change_upb"
        ),
        _change_from_base(col("econ_usd"), "sheet_move_pts", "channel").alias(
            "open_econ_change_usd"
        ),
    ).where(move.isin(*moves))
