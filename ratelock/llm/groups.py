"""Salted joins that attach group aggregates to rows under heavy skew, such as a third of all rows in one group.

A window function would process the whole group in one task. Instead, the summary is partially aggregated before
the shuffle and records which of 64 salt buckets (`lanes`) contain the group's rows. It is then joined back on
group key and salt, so a large group is spread over 64 tasks (which adaptive query execution splits further),
while a small group's summary is not replicated to unused buckets. No extra pass is needed to detect hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    explode,
    getbit,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from ratelock.operators.skew import MAX_BROADCAST_BYTES, estimate_size_bytes
from ratelock.sources.files import materialize

_SALT_BUCKETS = 64


def _fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a table can be broadcast. Files may be compressed, so small ones also get their rows measured."""
    if estimate_size_bytes(materialized_df) > MAX_BROADCAST_BYTES:
        return False
    (size_bytes,) = materialized_df.select(
        F.sum(octet_length(to_json(struct("*"))))
    ).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


@dataclass(frozen=True)
class Groups:
    """A grouping by non-null `keys`. The `within` columns distinguish rows in a group and determine their salt."""

    keys: Sequence[str]
    within: Sequence[str]

    def _lane(self) -> Column:
        return pmod(xxhash64(*self.within), lit(_SALT_BUCKETS)).cast("int")

    def lane_bit(self) -> Column:
        """Return the bit for the row's salt bucket in its group's `lanes` bitmask."""
        return call_function("shiftleft", lit(1).cast("long"), self._lane())

    def summarize(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per group: keys, aggregates and the `lanes` bitmask, which is required to join back."""
        salt_mask = bit_or(self.lane_bit())
        return df.groupBy(*self.keys).agg(salt_mask.alias("lanes"), *aggregates)

    def join(
        self, df: DataFrame, summary_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows to their group's summary with a salted sort-merge join."""
        used_salts = F.filter(
            sequence(lit(0), lit(_SALT_BUCKETS - 1)),
            lambda salt: getbit("lanes", salt) == 1,
        )
        salted_df = (
            summary_df.withColumn("lane", explode(used_salts))
            .drop("lanes")
            .hint("merge")
        )
        return (
            df.withColumn("lane", self._lane())
            .join(salted_df, [*self.keys, "lane"], how)
            .drop("lane")
        )

    def attach(
        self, df: DataFrame, summary_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like `join`, but materialize the summaries first and broadcast them if small, to avoid shuffling `df`."""
        materialized_df = materialize(summary_df)
        if _fits_broadcast(materialized_df):
            return df.join(
                broadcast(materialized_df.drop("lanes")), list(self.keys), how
            )
        return self.join(df, materialized_df, how)

    def with_summary(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Add group-level aggregates to every row."""
        return self.join(df, self.summarize(df, *aggregates))
