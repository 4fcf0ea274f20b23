"""Utilities for time series and slowly changing data.

The common pattern is to deduplicate raw rows to one per key and step (a day or a print) with
`latest_per_key`, which partially aggregates before the shuffle, and only then apply a window function.
However skewed a key is, its window partition holds at most one row per step.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)

from ratelock.operators.skew import broadcast_if_small
from ratelock.sources.files import materialize


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    return (
        df.groupBy(*keys)
        .agg(agg_func(struct(*order, *other_columns)).alias("row"))
        .select(*keys, "row.*")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`. All columns are shuffled, so select the needed ones first."""
    return _pick_row_per_key(df, keys, order, F.max)


def earliest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by `order`."""
    return _pick_row_per_key(df, keys, order, F.min)


def explode_range(first: Column, last: Column) -> Column:
    """Generate one row per date or print number from `first` through `last`. An empty range yields no rows."""
    return explode(when(first <= last, sequence(first, last)))


def forward_fill(
    df: DataFrame, keys: Sequence[str], step: str, last: Column | date | int
) -> DataFrame:
    """Forward-fill each row, one copy per step, until the key's next row or through `last`."""
    next_step = lead(step).over(Window.partitionBy(*keys).orderBy(step))
    return (
        df.withColumn("last_step", least(next_step - 1, lit(last)))
        .withColumn(step, explode_range(col(step), col("last_step")))
        .drop("last_step")
    )


def versions(daily_df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 history from one row per key and `effective_from` date.

    A new version starts whenever an attribute differs from the previous row, using null-safe
    comparison. `effective_to` is exclusive, and null on the current version.
    """
    date_window = Window.partitionBy(key).orderBy("effective_from")
    tracked_attributes = struct(*attributes)
    return (
        daily_df.withColumn(
            "is_change",
            ~tracked_attributes.eqNullSafe(lag(tracked_attributes).over(date_window)),
        )
        .where("is_change")
        .withColumn("effective_to", lead("effective_from").over(date_window))
        .withColumn("is_current", col("effective_to").isNull())
        .select(key, "effective_from", "effective_to", "is_current", *attributes)
    )


def asof_join(
    df: DataFrame,
    quotes: DataFrame,
    key: str,
    ts_column: str,
    quote_ts_column: str,
    value: str,
    bucket_seconds: int = 6 * 3600,
) -> DataFrame:
    """Add to each row the `value` of its key's latest quote at or before the row's timestamp.

    A row is compared only with the quotes in its time bucket and the last quote before it, so the join is distributed
    over (key, bucket) even for low-cardinality keys. That last quote is carried forward only into buckets that
    contain rows, so long gaps between quotes add no cost. Null keys match no quote.
    """

    def to_time_bucket(column: str) -> Column:
        return floor(unix_seconds(column) / bucket_seconds)

    quotes = (
        quotes.select(key, quote_ts_column, value)
        .distinct()
        .withColumn("bucket", to_time_bucket(quote_ts_column))
    )
    closing_quotes = quotes.groupBy(key, "bucket").agg(
        F.max(struct(quote_ts_column, value)).alias("close")
    )
    required_buckets = df.select(
        key, to_time_bucket(ts_column).alias("bucket"), lit(True).alias("is_wanted")
    ).distinct()
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_quotes = (
        required_buckets.join(closing_quotes, [key, "bucket"], "full")
        .withColumn("close", F.last("close", ignorenulls=True).over(preceding_window))
        .where(col("is_wanted") & col("close").isNotNull())
        .select(key, "bucket", "close.*")
    )
    quote_intervals = quotes.unionByName(prior_quotes).select(
        col(key).alias("quote_key"),
        col("bucket").alias("quote_bucket"),
        col(quote_ts_column).alias("stands_from"),
        lead(quote_ts_column)
        .over(Window.partitionBy(key, "bucket").orderBy(quote_ts_column))
        .alias("stands_until"),
        value,
    )
    join_condition = (
        (col(key) == col("quote_key"))
        & (to_time_bucket(ts_column) == col("quote_bucket"))
        & (col("stands_from") <= col(ts_column))
        & (col("stands_until").isNull() | (col(ts_column) < col("stands_until")))
    )
    return df.join(
        broadcast_if_small(materialize(quote_intervals)), join_condition, "left"
    ).select(*df.columns, value)
