"""Book valuation: weighted volume, margin, mark to market and rate sensitivity per lock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from ratelock.functions.locks import current_price, locked_margin
from ratelock.functions.money import POINTS, dv01, points_to_usd, usd
from ratelock.functions.times import DateRange
from ratelock.operators.marks import get_closing_marks
from ratelock.operators.scoring import score_daily, score_on, with_moneyness
from ratelock.operators.skew import broadcast_if_small
from ratelock.settings import MODEL, PullThroughModel


def value(scored_df: DataFrame) -> DataFrame:
    """Add the dollar measures, each weighted by the pull-through probability.

    `econ_usd` is the current margin over the borrower's price. It decomposes into the margin expected at
    lock and the mark to market since then.
    """
    upb = col("current_upb")
    pt = col("pt_forecast")
    return scored_df.withColumns(
        {
            "locked_margin_pts": locked_margin(),
            "current_margin_pts": (current_price() - col("borrower_buy_price")).cast(
                POINTS
            ),
        }
    ).withColumns(
        {
            "pt_weighted_upb": usd(upb * pt),
            "expected_lock_margin_usd": points_to_usd(upb, "locked_margin_pts", pt),
            "book_mtm_usd": points_to_usd(upb, "price_move_pts", pt),
            "econ_usd": points_to_usd(upb, "current_margin_pts", pt),
            "book_dv01_usd": dv01(upb, "loan_eff_duration", pt),
        }
    )


def value_daily(
    book: DataFrame,
    grids: DataFrame,
    date_range: DateRange,
    model: PullThroughModel = MODEL,
) -> DataFrame:
    """Score and value a daily book using the grid in effect on each day."""
    return value(score_daily(with_moneyness(book), grids, date_range, model))


def value_on(
    book: DataFrame, grids: DataFrame, as_of_date: date, model: PullThroughModel = MODEL
) -> DataFrame:
    """Score and value all book rows using the grid in effect on `as_of_date`."""
    return value(score_on(with_moneyness(book), grids, as_of_date, model))


def with_day_marks(
    book: DataFrame, marks: DataFrame, date_range: DateRange
) -> DataFrame:
    """Add the same-day closing mark for each row's coupon, for reference. Marks are not forward-filled."""
    closing_marks = get_closing_marks(marks).where(date_range.covers("as_of_date"))
    return book.join(
        broadcast_if_small(closing_marks), ["as_of_date", "coupon_bucket"], "left"
    )


def refine_durations(book: DataFrame, durations: DataFrame) -> DataFrame:
    """Recompute DV01, falling back to durations by product and coupon where the grid has none."""
    product_durations = durations.groupBy("product", "coupon_bucket").agg(
        F.max("eff_duration").alias("table_duration")
    )
    duration_source = (
        when(col("cell_duration").isNotNull(), "grid")
        .when(col("table_duration").isNotNull(), "product")
        .otherwise("default")
    )
    duration = coalesce("cell_duration", "table_duration", "loan_eff_duration")
    sensitivity = dv01("current_upb", duration, "pt_forecast")
    return book.join(
        broadcast_if_small(product_durations), ["product", "coupon_bucket"], "left"
    ).select(
        "lock_id",
        "product",
        "coupon_bucket",
        duration_source.alias("duration_source"),
        duration.alias("eff_duration"),
        sensitivity.alias("dv01_usd"),
        usd(sensitivity - col("book_dv01_usd")).alias("dv01_change_usd"),
    )
