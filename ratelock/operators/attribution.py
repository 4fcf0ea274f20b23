"""P&L attribution for the book: a bridge per lock, and waterfalls by channel, day and period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    lag,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from ratelock.codes import SOLD
from ratelock.functions.locks import current_price
from ratelock.functions.money import (
    points_to_usd,
    safe_divide,
    sparse_sum,
    total,
    totals,
    usd,
)
from ratelock.functions.nulls import null_to_zero
from ratelock.functions.times import (
    DateRange,
    explode_periods,
    end_of_day_exclusive,
    start_of,
)
from ratelock.sources.files import materialize
from ratelock.sources.literals import date_spine

PNL_COMPONENTS = (
    "pnl_new_locks",
    "pnl_fallout",
    "pnl_fund_pt_stepup",
    "pnl_market",
    "pnl_pt_revision",
    "pnl_renego",
    "pnl_upb_change",
)
WATERFALL = ("d_econ", *PNL_COMPONENTS, "pnl_residual")

# Unless the caller splits out sales, they count as fallout and `pnl_sale` is 0.
PNL_COMPONENTS_WITH_SALE = ("pnl_sale", *PNL_COMPONENTS)


def holding_struct() -> Column:
    """Return a struct of the fields that the P&L bridge needs from a valued book row."""
    return struct(
        col("current_upb").alias("upb"),
        col("pt_forecast").alias("pt"),
        current_price().alias("price"),
        col("borrower_buy_price").alias("buy"),
        col("econ_usd").alias("econ"),
        col("is_funded").alias("funded"),
    )


def with_pnl_components(holding_pairs: DataFrame, exit_bucket: Column) -> DataFrame:
    """Classify each transition from a `before` to an `after` holding and split its value change into P&L components.

    A holding is null when the lock is not in the book. `exit_bucket` gives the exit reason: `fallout`
    and `sale` each have a component, and any other reason goes to the residual. Components that do not
    apply are null, which skips most of the arithmetic for most rows.
    """
    old = col("before")
    new = col("after")
    bucket = col("bucket")
    classified = holding_pairs.withColumn(
        "bucket",
        when(old.isNull(), when(new.funded, "new_hfs").otherwise("new_lock"))
        .when(new.isNull(), exit_bucket)
        .when(new.funded, when(old.funded, "hfs_continuing").otherwise("funded_stay"))
        .otherwise("lock_continuing"),
    )
    margin = new.price - new.buy
    return classified.withColumns(
        {
            "econ_0": old.econ,
            "econ_1": new.econ,
            "pnl_sale": when(bucket == "sale", -old.econ),
            "pnl_new_locks": when(old.isNull(), new.econ),
            "pnl_fallout": when(bucket == "fallout", -old.econ),
            "pnl_fund_pt_stepup": when(
                bucket == "funded_stay",
                points_to_usd(old.upb, old.price - old.buy, 1 - old.pt),
            ),
            "pnl_market": when(
                new.price != old.price,
                points_to_usd(old.upb, new.price - old.price, old.pt),
            ),
            "pnl_pt_revision": when(
                (new.pt != old.pt) & (bucket == "lock_continuing"),
                points_to_usd(old.upb, margin, new.pt - old.pt),
            ),
            "pnl_renego": when(
                new.buy != old.buy, points_to_usd(new.upb, old.buy - new.buy, new.pt)
            ),
            "pnl_upb_change": when(
                (new.upb != old.upb) & (bucket != "funded_stay"),
                points_to_usd(new.upb - old.upb, margin, new.pt),
            ),
        }
    )


def _with_residual(df: DataFrame, opening_col: str, closing_col: str) -> DataFrame:
    change = col(closing_col) - col(opening_col)
    return df.withColumns(
        {
            "d_econ": usd(change),
            "pnl_residual": usd(change - sum(map(col, PNL_COMPONENTS_WITH_SALE))),
        }
    )


def sum_pnl_components(
    changes: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate `with_pnl_components` rows into a waterfall whose components and residual sum exactly to `d_econ`."""
    source_cols = {
        "econ_sod": "econ_0",
        "econ_eod": "econ_1",
        **{name: name for name in PNL_COMPONENTS_WITH_SALE},
    }
    aggregated = changes.groupBy(*group_keys).agg(
        *[sparse_sum(source).alias(name) for name, source in source_cols.items()],
        *extra_aggs,
    )
    return _with_residual(aggregated, "econ_sod", "econ_eod")


def adjacent_dates(dates: DataFrame) -> DataFrame:
    """Return each `as_of_date` with its previous and next date.

    The result is broadcast because it has at most one row per calendar day.
    """
    date_window = Window.orderBy("as_of_date")
    return broadcast(
        dates.select(
            "as_of_date",
            lag("as_of_date").over(date_window).alias("prev_date"),
            lead("as_of_date").over(date_window).alias("next_date"),
        )
    )


def _daily_changes(
    book: DataFrame, fundings: DataFrame, dates: DataFrame, split_sales: bool
) -> DataFrame:
    """Pair each book row with its lock's row on the previous date in `dates`, add exit rows and attribute the P&L.

    Pairing uses a single window by lock, so a book already partitioned by lock is not shuffled again.
    With `split_sales`, the book must have `next_status`, and a lock that exits as sold is classified as a sale.
    """
    lock_window = Window.partitionBy("lock_id").orderBy("as_of_date")
    is_sold_next = (col("next_status") == SOLD if split_sales else lit(False)).alias(
        "is_sold_next"
    )
    fund_dates = fundings.groupBy("lock_id").agg(
        collect_set(to_date("fund_ts")).alias("fund_dates")
    )
    exits_next = col("next_date").isNotNull() & ~col("next_held").eqNullSafe(
        col("next_date")
    )
    is_exit = col("is_exit")
    holding_pairs = (
        book.select(
            "as_of_date",
            "lock_id",
            "channel",
            is_sold_next,
            holding_struct().alias("holding"),
        )
        .withColumns(
            {
                "last_holding": lag("holding").over(lock_window),
                "last_held": lag("as_of_date").over(lock_window),
                "next_held": lead("as_of_date").over(lock_window),
            }
        )
        .join(fund_dates, "lock_id", "left")
        .join(adjacent_dates(dates), "as_of_date")
        .withColumn(
            "is_exit",
            explode(when(exits_next, lit([False, True])).otherwise(lit([False]))),
        )
        .select(
            when(is_exit, col("next_date"))
            .otherwise(col("as_of_date"))
            .alias("as_of_date"),
            "lock_id",
            "channel",
            "fund_dates",
            "is_sold_next",
            when(is_exit, col("holding"))
            .when(col("last_held") == col("prev_date"), col("last_holding"))
            .alias("before"),
            when(~is_exit, col("holding")).alias("after"),
        )
    )
    if split_sales:
        return with_pnl_components(
            holding_pairs, when(col("is_sold_next"), "sale").otherwise("fallout")
        )
    is_funding_date = array_contains("fund_dates", col("as_of_date"))
    return with_pnl_components(
        holding_pairs, when(is_funding_date, "funded_out").otherwise("fallout")
    )


def lock_bridge(book: DataFrame, fundings: DataFrame, dates: DataFrame) -> DataFrame:
    """Break down each lock's value change since the previous book date in `dates` into P&L components."""
    changes = _daily_changes(book, fundings, dates, split_sales=False)
    amounts = [
        null_to_zero(name).alias(name)
        for name in ("econ_0", "econ_1", *PNL_COMPONENTS_WITH_SALE)
    ]
    return _with_residual(
        changes.select("as_of_date", "lock_id", "channel", "bucket", *amounts),
        "econ_0",
        "econ_1",
    )


def channel_waterfall(
    book: DataFrame,
    fundings: DataFrame,
    date_range: DateRange,
    *extra_aggs: Column,
    split_sales: bool = False,
) -> DataFrame:
    """Aggregate the book's P&L bridge over `date_range` by date and channel, and materialize the result.

    Finding the dates that have book rows would take an extra pass, so every date is assumed to have
    some. The aggregation is rerun only if its result shows a date on which the book became empty.
    """
    # Only fundings within the date range can explain an exit.
    fundings = fundings.where(
        (col("fund_ts") >= start_of(date_range.first))
        & (col("fund_ts") < end_of_day_exclusive(date_range.last))
    )

    def compute_waterfall(dates: DataFrame) -> DataFrame:
        changes = _daily_changes(book, fundings, dates, split_sales)
        return materialize(
            sum_pnl_components(
                changes,
                ["as_of_date", "channel"],
                count("after").alias("n_locks"),
                *extra_aggs,
            )
        )

    waterfall = compute_waterfall(date_spine(book.sparkSession, date_range))
    lock_counts = waterfall.groupBy("as_of_date").agg(F.sum("n_locks").alias("n_locks"))
    if lock_counts.where(col("n_locks") == 0).isEmpty():
        return waterfall
    return compute_waterfall(lock_counts.where(col("n_locks") > 0))


def daily_waterfall(channel_waterfalls: DataFrame) -> DataFrame:
    """Sum the channel waterfalls by date."""
    return channel_waterfalls.groupBy("as_of_date").agg(
        *totals("econ_sod", "econ_eod", *WATERFALL)
    )


def hedge_offset(hedge_pnl: Column, market_move: Column | None = None) -> Column:
    """Return the fraction of the book's market-driven P&L offset by the hedge; 1 is a perfect hedge."""
    if market_move is None:
        market_move = col("pnl_market") + col("pnl_pt_revision")
    return safe_divide(-hedge_pnl, market_move)


def desk_waterfall(channel_waterfalls: DataFrame, hedge_pnl: DataFrame) -> DataFrame:
    """Join the daily waterfall to the hedge P&L, and add the net desk P&L and hedge offset ratio."""
    return (
        daily_waterfall(channel_waterfalls)
        .join(hedge_pnl.drop("prev_date"), "as_of_date", "left")
        .withColumns(
            {
                "net_desk_pnl": usd(col("d_econ") + null_to_zero("hedge_pnl_total")),
                "hedge_offset_ratio": hedge_offset(col("hedge_pnl_total")),
            }
        )
    )


def period_rollup(
    book: DataFrame,
    fundings: DataFrame,
    date_range: DateRange,
    grains: Sequence[str] = ("week", "month", "quarter"),
) -> DataFrame:
    """Roll up the book by period and channel, taking balances from the period's last date and summing P&L flows."""
    holding = col("after")
    balances = {
        "locked_upb": when(~holding.funded, holding.upb),
        "ptwlv": when(~holding.funded, usd(holding.upb * holding.pt)),
        "hfs_upb": when(holding.funded, holding.upb),
        "econ_usd": holding.econ,
    }
    daily = channel_waterfall(
        book,
        fundings,
        date_range,
        *[F.sum(value).alias(name) for name, value in balances.items()],
    )
    is_last_date = col("as_of_date") == col("last_date")
    return (
        daily.select("*", explode_periods("as_of_date", grains))
        .withColumn(
            "last_date",
            F.max("as_of_date").over(Window.partitionBy("grain", "period_start")),
        )
        .groupBy("grain", "period_start", "channel", "last_date")
        .agg(
            *[total(when(is_last_date, col(name))).alias(name) for name in balances],
            *totals("d_econ", "pnl_new_locks", "pnl_fallout", "pnl_market"),
        )
        .withColumn("avg_pt", safe_divide("ptwlv", "locked_upb"))
    )
