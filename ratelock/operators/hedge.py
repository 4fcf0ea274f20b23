"""Mark-to-market values and realized cash for the hedge book: forward lots sold short against the locks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    to_date,
    when,
    xxhash64,
)

from ratelock.functions.money import dv01, points_to_usd, total, usd
from ratelock.functions.nulls import null_to_zero
from ratelock.functions.times import DateRange, PrintSchedule
from ratelock.operators.marks import (
    get_marks_at_print,
    forward_fill_marks_by_day,
    forward_fill_marks_by_print,
)
from ratelock.operators.skew import broadcast_if_small, spread
from ratelock.operators.timeline import explode_range
from ratelock.sources.files import materialize


def _short_upb() -> Column:
    return when(col("side") == "SELL", col("notional")).otherwise(-col("notional"))


def _open_lots(
    trades: DataFrame, period_column: str, first: Column, last: Column
) -> DataFrame:
    lots = spread(trades.where(first <= last), "trade_id")
    return lots.withColumn("short_upb", _short_upb()).withColumn(
        period_column, explode_range(first, last)
    )


def open_lots_by_day(trades: DataFrame, days: DateRange) -> DataFrame:
    """Return one row per day for each lot that is open (traded but not paired off) at the end of that day."""
    first = greatest(to_date("trade_ts"), lit(days.first))
    last = least(to_date("pairoff_ts") - 1, lit(days.last))
    return _open_lots(trades, "as_of_date", first, last)


def open_lots_by_print(
    trades: DataFrame, schedule: PrintSchedule, print_range: range | None = None
) -> DataFrame:
    """Return one row per print for each lot that is open at that print, optionally limited to `print_range`."""
    first = schedule.number_of("trade_ts")
    stop = schedule.number_of("pairoff_ts")
    if print_range is not None:
        first = greatest(first, lit(print_range.start))
        stop = least(stop, lit(print_range.stop))
    return _open_lots(trades, "print_no", first, stop - 1)


def value_lots(lots: DataFrame) -> DataFrame:
    """Add mark-to-market value and DV01 to lots that have a mark. A short position gains as prices fall."""
    return lots.withColumns(
        {
            "mtm_usd": points_to_usd(
                "short_upb", col("price_pts") - col("mark_price_pts")
            ),
            "dv01_usd": dv01("short_upb", "tba_eff_duration"),
        }
    )


def _mark_to_market(lots: DataFrame, marks: DataFrame, period_column: str) -> DataFrame:
    prices = materialize(marks.withColumnRenamed("tba_price_pts", "mark_price_pts"))
    return value_lots(
        lots.join(broadcast_if_small(prices), [period_column, "coupon_bucket"], "left")
    )


def marked_lots_by_day(
    trades: DataFrame, marks: DataFrame, days: DateRange
) -> DataFrame:
    """Value each day's open lots at their coupon's latest mark. Lots without a mark are kept with null values."""
    return _mark_to_market(
        open_lots_by_day(trades, days),
        forward_fill_marks_by_day(marks, days),
        "as_of_date",
    )


def marked_lots_by_print(
    trades: DataFrame,
    marks: DataFrame,
    schedule: PrintSchedule,
    print_range: range | None = None,
) -> DataFrame:
    """Value each print's open lots at their coupon's latest mark, optionally limited to `print_range`."""
    return _mark_to_market(
        open_lots_by_print(trades, schedule, print_range),
        forward_fill_marks_by_print(marks, schedule),
        "print_no",
    )


def input_digests(
    trades: DataFrame, marks: DataFrame, schedule: PrintSchedule
) -> DataFrame:
    """Compute a `digest` per print from its effective marks and the lots opened or closed since the previous print."""
    open_print = schedule.number_of("trade_ts")
    close_print = schedule.number_of("pairoff_ts")
    endpoints = posexplode(array(open_print, close_print)).alias(
        "is_closing", "print_no"
    )
    lots = trades.where(open_print < close_print).select(
        endpoints, "coupon_bucket", "side", "notional", "price_pts"
    )
    lot_hashes, mark_hashes = (
        df.select("print_no", xxhash64(*df.columns).cast("decimal(28,0)").alias("hash"))
        for df in (lots, forward_fill_marks_by_print(marks, schedule))
    )
    return (
        lot_hashes.union(mark_hashes)
        .groupBy("print_no")
        .agg(F.sum("hash").cast("string").alias("digest"))
    )


def marked_lots_at(
    trades: DataFrame, marks: DataFrame, schedule: PrintSchedule, print_no: int
) -> DataFrame:
    """Return the lots that are open at `print_no`, valued at their coupon's latest mark."""
    is_open = (schedule.number_of("trade_ts") <= print_no) & (
        schedule.number_of("pairoff_ts") > print_no
    )
    lots = trades.where(is_open).withColumns(
        {"print_no": lit(print_no), "short_upb": _short_upb()}
    )
    return _mark_to_market(
        lots, get_marks_at_print(marks, schedule, print_no), "print_no"
    )


def traded_contracts(trades: DataFrame) -> DataFrame:
    """Return the first and last trade date per coupon and settlement month. A null month forms its own group."""
    trade_date = to_date("trade_ts")
    return trades.groupBy("coupon_bucket", "settle_month").agg(
        F.min(trade_date).alias("first_trade_date"),
        F.max(trade_date).alias("last_trade_date"),
    )


def with_pairoff_cash(trades: DataFrame) -> DataFrame:
    """Add each lot's trade date, pair-off date and realized cash. The cash is null for open or unpriced lots."""
    cash = points_to_usd(_short_upb(), col("price_pts") - col("pairoff_price_pts"))
    return trades.withColumns(
        {
            "trade_date": to_date("trade_ts"),
            "pairoff_date": to_date("pairoff_ts"),
            "realized_pairoff_usd": when(col("pairoff_ts").isNotNull(), cash),
        }
    )


def daily_pairoff_cash(lots: DataFrame) -> DataFrame:
    """Aggregate the closed lots from `with_pairoff_cash` by pair-off date."""
    return (
        lots.where(col("pairoff_date").isNotNull())
        .groupBy("pairoff_date")
        .agg(
            count("*").alias("n_lots"),
            count_if(col("realized_pairoff_usd").isNull()).alias("n_unpriced"),
            total("notional").alias("notional_closed"),
            total("realized_pairoff_usd").alias("realized_pairoff_usd"),
        )
    )


def daily_hedge_mark(lots: DataFrame, book_dates: DataFrame) -> DataFrame:
    """Compute `hedge_mtm_usd` for every date in `lots` or `book_dates`, without valuing the lock book."""
    return (
        lots.select("as_of_date", "mtm_usd")
        .unionByName(
            book_dates.select("as_of_date").distinct(), allowMissingColumns=True
        )
        .groupBy("as_of_date")
        .agg(total("mtm_usd").alias("hedge_mtm_usd"))
    )


def daily_hedge_pnl(hedge_marks: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute daily hedge P&L: the mark-to-market change since the previous date plus the day's pair-off cash.

    `hedge_marks` has one `hedge_mtm_usd` per date. A closed lot moves from unrealized to realized P&L
    on the same day, so it is counted once. The first date is omitted because it has no previous mark.
    """
    by_date = Window.orderBy("as_of_date")
    cash = daily_pairoff_cash(with_pairoff_cash(trades)).withColumnRenamed(
        "pairoff_date", "as_of_date"
    )
    realized = null_to_zero("realized_pairoff_usd")
    return (
        hedge_marks.select(
            "as_of_date",
            lag("as_of_date").over(by_date).alias("prev_date"),
            usd(col("hedge_mtm_usd") - lag("hedge_mtm_usd").over(by_date)).alias(
                "d_hedge_mtm"
            ),
        )
        .where(col("prev_date").isNotNull())
        .join(cash, "as_of_date", "left")
        .select(
            "as_of_date",
            "prev_date",
            "d_hedge_mtm",
            realized.alias("realized_pairoff_usd"),
            usd(col("d_hedge_mtm") + realized).alias("hedge_pnl_total"),
        )
    )
