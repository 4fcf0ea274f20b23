"""Signed changelog of the book: at each print, a changed lock's old entry is retracted and its new entry inserted.

Summing the changelog through a print reconstructs the book at that print, so coupon totals can be updated
incrementally and every change can be traced to its locks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lit, struct, when

from ratelock.functions.money import usd
from ratelock.functions.nulls import null_to_zero
from ratelock.functions.times import PrintSchedule
from ratelock.operators.intraday import is_in_book
from ratelock.operators.timeline import forward_fill

_VALUE_COLUMNS = ("econ_usd", "book_mtm_usd", "book_dv01_usd")
ENTRY_USD_COLUMNS = ("current_upb", "pt_weighted_upb", *_VALUE_COLUMNS)
TOTAL_USD_COLUMNS = ("locked_upb_gross", "locked_ptwlv", "hfs_upb", *_VALUE_COLUMNS)


def compute_signed_changes(spans: DataFrame, schedule: PrintSchedule) -> DataFrame:
    """Emit the old entry (sign -1) and new entry (sign 1) for each lock that changed since the previous print.

    `spans` must contain all of the day's spans for each lock. The book is treated as empty before the start of day.
    """
    entry = struct(
        col("hedge_coupon_bucket").alias("coupon_bucket"),
        "is_funded",
        *ENTRY_USD_COLUMNS,
    )

    def signed_entry(sign: int, entry_col: str) -> Column:
        return struct(lit(sign).alias("change_sign"), col(entry_col).alias("entry"))

    return (
        spans.where(col("print_no") <= schedule.last)
        .withColumn("after", when(is_in_book(), entry))
        .withColumn(
            "before",
            lag("after").over(Window.partitionBy("lock_id").orderBy("print_no")),
        )
        .where(~col("after").eqNullSafe(col("before")))
        .select(
            "print_no",
            "lock_id",
            inline(array(signed_entry(-1, "before"), signed_entry(1, "after"))),
        )
        .where(col("entry").isNotNull())
        .select(
            "print_no",
            schedule.time_of(col("print_no")).alias("print_ts"),
            "lock_id",
            "change_sign",
            "entry.*",
        )
    )


def accumulate_coupon_totals(
    opening_totals: DataFrame, changes: DataFrame, last_print: int
) -> DataFrame:
    """Compute book totals per coupon and print through `last_print` by applying later `changes` to `opening_totals`.

    `n_locks` distinguishes a coupon whose totals net to zero from one that is no longer in the book.
    """
    is_funded = col("is_funded")
    sign = col("change_sign")
    amounts = {
        "n_locks": lit(1),
        "locked_upb_gross": when(~is_funded, col("current_upb")),
        "locked_ptwlv": when(~is_funded, col("pt_weighted_upb")),
        "hfs_upb": when(is_funded, col("current_upb")),
    } | {name: col(name) for name in _VALUE_COLUMNS}
    signed_amounts = [(sign * amount).alias(name) for name, amount in amounts.items()]
    deltas = changes.select("print_no", "coupon_bucket", *signed_amounts)

    def running_sum(name: str) -> Column:
        return null_to_zero(
            F.sum(F.sum(name)).over(
                Window.partitionBy("coupon_bucket").orderBy("print_no")
            )
        )

    running_totals = (
        deltas.union(opening_totals.select(*deltas.columns))
        .groupBy("print_no", "coupon_bucket")
        .agg(
            running_sum("n_locks").alias("n_locks"),
            *[usd(running_sum(name)).alias(name) for name in TOTAL_USD_COLUMNS],
        )
    )
    return forward_fill(
        running_totals, ["coupon_bucket"], "print_no", last_print
    ).where(col("n_locks") > 0)
