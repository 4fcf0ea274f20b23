"""Basis risk: the difference between a loan's price change and that of the TBA forward hedging it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, lag, sqrt, when

from ratelock.functions.money import points_to_usd, total, usd
from ratelock.functions.times import DateRange, truncate_to_month
from ratelock.operators.attribution import holding_struct, adjacent_dates
from ratelock.operators.marks import forward_fill_marks_by_day
from ratelock.operators.skew import broadcast_if_small
from ratelock.sources.files import materialize


def _forward_moves(
    marks: DataFrame, dates: DataFrame, date_range: DateRange
) -> DataFrame:
    """Compute each coupon's TBA price change between consecutive `dates`."""
    price = col("tba_price_pts")
    price_move = price - lag(price).over(
        Window.partitionBy("coupon_bucket").orderBy("as_of_date")
    )
    daily_marks = forward_fill_marks_by_day(marks, date_range).join(
        dates, "as_of_date", "left_semi"
    )
    return materialize(
        daily_marks.select("as_of_date", "coupon_bucket", price_move.alias("tba_move"))
    )


def compute_basis_risk(
    book: DataFrame, dates: DataFrame, marks: DataFrame, date_range: DateRange
) -> DataFrame:
    """Compare the book's market P&L with the P&L implied by TBA price changes, by month and hedge coupon.

    Only locks held on two consecutive `dates` are included. A lock-day counts as measured when its balance,
    both loan prices and the TBA price change are all non-null.
    """
    lock_window = Window.partitionBy("lock_id").orderBy("as_of_date")
    old = col("before")
    loan_move = col("after.price") - col("before.price")
    basis_move = when(old.upb.isNotNull(), loan_move - col("tba_move")).cast("double")
    pnl_aggs = [
        total(
            when(basis_move.isNotNull(), points_to_usd(old.upb, price_move, old.pt))
        ).alias(name)
        for name, price_move in (
            ("pnl_market", loan_move),
            ("pnl_tba", col("tba_move")),
        )
    ]
    return (
        book.select(
            "as_of_date",
            col("hedge_coupon_bucket").alias("coupon_bucket"),
            holding_struct().alias("after"),
            lag(holding_struct()).over(lock_window).alias("before"),
            lag("as_of_date").over(lock_window).alias("prev_date"),
        )
        .join(adjacent_dates(dates), ["as_of_date", "prev_date"], "left_semi")
        .join(
            broadcast_if_small(_forward_moves(marks, dates, date_range)),
            ["as_of_date", "coupon_bucket"],
            "left",
        )
        .groupBy(truncate_to_month("as_of_date").alias("month_start"), "coupon_bucket")
        .agg(
            count("*").alias("lock_days"),
            count(basis_move).alias("n_measured"),
            *pnl_aggs,
            usd(pnl_aggs[0] - pnl_aggs[1]).alias("pnl_basis"),
            sqrt(avg(basis_move * basis_move)).alias("basis_rms_pts"),
        )
    )
