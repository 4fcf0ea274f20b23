"""Utilities for handling data skew, where one key or date holds a large share of the rows.

Intended for operations that cannot be pre-aggregated before the shuffle. Results never depend on which
keys are treated as hot, or on whether a table is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    trunc,
    when,
)

from ratelock.functions.nulls import null_to_zero
from ratelock.session import temporary_conf_default
from ratelock.sources.files import materialize

HOT_KEY_ROWS = 20_000

# A key outside the top 1,000 holds under 0.1% of the rows, so it is not treated as hot.
_MAX_HOT_KEYS = 1_000

# Dates are hashed into at least this many partitions, which AQE then coalesces into evenly sized tasks.
_MIN_DATE_PARTITIONS = 256

MAX_BROADCAST_BYTES = 10 * 2**20

# During a sort, rows take up tens of times their Parquet size in memory.
_FILE_BYTES_PER_SORT = 4 * 2**20
_MAX_SORT_PARTITIONS = 20_000
_SMALL_TASK_SIZE = "16m"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to full shuffle parallelism, for inputs whose size understates their processing cost."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def rebalance_by_date(df: DataFrame, date_column: str) -> DataFrame:
    """Rebalance by date so that each date is written as few files. A date too large for one task is split."""
    return df.hint(
        "rebalance", max(_MIN_DATE_PARTITIONS, get_shuffle_partitions(df)), date_column
    )


def rebalance_by_week(df: DataFrame, date_column: str) -> DataFrame:
    """Rebalance by week, for daily rows clustered by key. A key's days stay adjacent, so they compress well."""
    weekly_df = df.withColumn("gathered_week", trunc(date_column, "week"))
    return rebalance_by_date(weekly_df, "gathered_week").drop("gathered_week")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, which is derived from its file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _estimate_source_bytes(df: DataFrame) -> int:
    """Return the total estimated size of the query plan's leaf relations."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def estimate_sort_partitions(table: DataFrame, fan_out: int = 1) -> int:
    """Estimate the number of partitions needed to keep each task's sort small as a table grows.

    `fan_out` is the number of rows to be sorted per input row.
    """
    # Cap at the source size, because Spark estimates a join's size as the product of its inputs.
    n_bytes = min(estimate_size_bytes(table), _estimate_source_bytes(table)) * fan_out
    # Spark reports an estimate of exabytes when a table's size is unknown.
    n_partitions = (
        min(1 + n_bytes // _FILE_BYTES_PER_SORT, _MAX_SORT_PARTITIONS)
        if n_bytes < 2**50
        else 1
    )
    return max(n_partitions, get_shuffle_partitions(table))


def repartition_if_needed(df: DataFrame, width: int, *keys: str) -> DataFrame:
    """Repartition by key into `width` partitions if that exceeds the session's shuffle partition count."""
    return df.repartition(width, *keys) if width > get_shuffle_partitions(df) else df


@contextmanager
def limit_partition_size(table: DataFrame) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions for the block's largest table, so that sorts do not spill.

    AQE coalesces small shuffle partitions but does not split large ones for a sort, so the initial count must be
    high enough. Settings made explicitly on the session take precedence.
    """
    spark = table.sparkSession
    with (
        temporary_conf_default(
            spark,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            str(estimate_sort_partitions(table)),
        ),
        temporary_conf_default(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", _SMALL_TASK_SIZE
        ),
        temporary_conf_default(
            spark, "spark.sql.files.maxPartitionBytes", _SMALL_TASK_SIZE
        ),
    ):
        yield


def broadcast_if_small(lookup_df: DataFrame, fan_out: int = 1) -> DataFrame:
    """Broadcast a lookup table if its estimated size is within the threshold; otherwise the join shuffles.

    This matters most for low-cardinality join keys such as codes and dates, which would skew a shuffle. The estimate
    ignores generators: pass their maximum rows per input row as `fan_out`, or materialize the table first.
    """
    return (
        broadcast(lookup_df)
        if estimate_size_bytes(lookup_df) * fan_out <= MAX_BROADCAST_BYTES
        else lookup_df
    )


def find_hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list:
    """Return the keys, including null, with more than `min_rows` rows, using one pass over the key column."""
    counts = df.groupBy(key).count().where(col("count") > min_rows)
    return [row[key] for row in counts.orderBy(desc("count"), key).take(_MAX_HOT_KEYS)]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot: Sequence,
    how: str = "inner",
    width: int | None = None,
) -> DataFrame:
    """Inner or left join to a table with one row per key, salting hot keys across all partitions.

    `width` fixes the number of partitions, which Spark otherwise chooses from the compressed data size.
    """
    return salted_join_keep_salt(df, lookup_df, key, hot, how, width).drop("salt")


def salted_join_keep_salt(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot: Sequence,
    how: str = "inner",
    width: int | None = None,
) -> DataFrame:
    """Like `salted_join`, but keep the `salt` column, so that grouping by key and salt needs no further shuffle."""

    def repartition_and_join(
        left: DataFrame, right: DataFrame, *keys: str
    ) -> DataFrame:
        return (left.repartition(width, *keys) if width else left).join(
            right, list(keys), how
        )

    if not hot:
        return repartition_and_join(df, lookup_df, key).withColumn("salt", lit(0))
    n_salts = when(
        col(key).isNull() | col(key).isin(*hot), width or get_shuffle_partitions(df)
    ).otherwise(1)
    # The partition ID separates exact duplicates. The salt is deterministic, so a retried task produces the same values.
    salt = pmod(F.hash(*df.columns, spark_partition_id()), n_salts)
    replicated_df = lookup_df.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return repartition_and_join(
        df.withColumn("salt", when(n_salts > 1, salt).otherwise(0)),
        replicated_df,
        key,
        "salt",
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    width: int | None = None,
) -> DataFrame:
    """Inner or left join to a table with one row per key, broadcasting it if small and salting hot keys otherwise."""
    if estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, find_hot_keys(df, key), how, width)


def null_safe_filter_join(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Semi or anti join using null-safe equality on each key column."""
    other_keys = other_df.select(*[col(name).alias(f"other_{name}") for name in key])
    return df.join(
        other_keys, [col(name).eqNullSafe(col(f"other_{name}")) for name in key], how
    )


def unmatched(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the null-safe symmetric difference of two DataFrames over the columns of `left`."""
    differences = (
        null_safe_filter_join(a, b, left.columns, "left_anti").select(*left.columns)
        for a, b in ((left, right), (right, left))
    )
    return reduce(DataFrame.union, differences)


class KeySet:
    """The materialized, distinct non-null `keys` from one column of the sources, used to filter large tables."""

    def __init__(self, column: str, *sources: DataFrame) -> None:
        self.column = column
        self.keys = materialize(
            reduce(DataFrame.union, [df.select(column) for df in sources])
            .dropna()
            .distinct()
        )

    def select(self, df: DataFrame, key_column: str | None = None) -> DataFrame:
        """Filter to rows whose `key_column` (default: the set's column) is in the set. Small sets avoid a shuffle."""
        join_key = key_column or self.column
        return lookup_join(df, self.keys.toDF(join_key), join_key).select(*df.columns)


@dataclass(frozen=True)
class SkewAwareScan:
    """Computes skew-aware window aggregates over the preceding rows of each key.

    Rows with `hot` keys are range-partitioned in sort order, and each range is scanned independently. Its results
    are then combined with an aggregate of the preceding ranges. `width` raises the number of partitions.
    """

    key: str
    order: Sequence[str]
    hot: Sequence = ()
    width: int = 0

    def with_previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the last non-null `value` among each row's preceding rows."""
        last_value = max_by(value, when(value.isNotNull(), struct(*self.order)))
        return self._scan(
            df, name, value, partial(last, ignorenulls=True), last_value, coalesce
        )

    def with_earlier_count(
        self, df: DataFrame, name: str, condition: Column
    ) -> DataFrame:
        """Add the number of preceding rows that satisfy `condition`."""
        return self._scan(
            df,
            name,
            condition.cast("long"),
            F.sum,
            count_if(condition),
            lambda *counts: sum(map(null_to_zero, counts)),
        )

    def _scan(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        accumulate: Callable[[Column], Column],
        range_agg: Column,
        combine: Callable[..., Column],
    ) -> DataFrame:
        preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
        ordered_window = preceding_window.orderBy(*self.order)
        is_hot = col(self.key).isin(list(self.hot)).eqNullSafe(True)
        width = max(self.width, get_shuffle_partitions(df))
        non_hot_df = repartition_if_needed(df.where(~is_hot), width, self.key)
        non_hot_result = non_hot_df.withColumn(
            name, combine(accumulate(value).over(ordered_window.partitionBy(self.key)))
        )
        if not self.hot:
            return non_hot_result

        # Range bounds are sampled, so materialize to give both downstream reads and any retry the same ranges.
        hot_df = df.where(is_hot).repartitionByRange(width, self.key, *self.order)
        ranged_df = materialize(hot_df.withColumn("range_no", spark_partition_id()))
        range_keys = [self.key, "range_no"]
        prefix_agg = accumulate(range_agg).over(
            preceding_window.partitionBy(self.key).orderBy("range_no")
        )
        # Safe to broadcast: at most one row per range plus one per hot key.
        prefix_df = broadcast(
            ranged_df.groupBy(*range_keys).agg(prefix_agg.alias("carried"))
        )
        return non_hot_result.unionByName(
            ranged_df.repartitionById(width, "range_no")
            .withColumn(
                name, accumulate(value).over(ordered_window.partitionBy(*range_keys))
            )
            .join(prefix_df, range_keys)
            .select(*df.columns, combine(col(name), col("carried")).alias(name))
        )
