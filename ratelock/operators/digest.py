"""Lock digest: one row per lock with the `terms` and compacted history `states` needed for books and model fits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from ratelock.codes import BOOK_STATUSES, OPEN_STATUSES
from ratelock.functions.nulls import null_to_false
from ratelock.functions.times import truncate_to_month
from ratelock.operators.book import CHANGE_ORDER, LOCK_CODES, STATE_VALUES
from ratelock.operators.outcomes import resolve_outcomes, with_first_funding
from ratelock.operators.skew import lookup_join

_TERM_COLUMNS = (
    "status",
    *LOCK_CODES,
    "hedge_coupon_bucket",
    "lock_ts",
    "expire_ts",
    "fund_ts",
    "original_upb",
    "lock_net_price",
    "borrower_buy_price",
)
_STATE_COLUMNS = (*CHANGE_ORDER, *STATE_VALUES, "days_to_expire")

# The two timestamps at which a lock may resolve.
_END_TS_COLUMNS = ("fund_ts", "expire_ts")

_FAR_FUTURE_DATE = date(9999, 12, 1)


def _open(states_col: str) -> Column:
    return F.filter(states_col, lambda state: state["status"].isin(*OPEN_STATUSES))


def lock_terms(locks: DataFrame, fundings: DataFrame) -> DataFrame:
    """Build each lock's `terms` struct from its loan system row and first funding timestamp."""
    return with_first_funding(locks, fundings).select(
        "lock_id", struct(*_TERM_COLUMNS).alias("terms")
    )


def build_lock_digest(
    terms: DataFrame,
    history: DataFrame,
    first_day: date,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build the digest for books and model fits dated `first_day` or later. A lock may have only terms or only states.

    History is split into intervals at funding, expiry and each end of day from `first_day`, keeping the latest row and
    latest open row of each. From the end of `settled_on`, the lock is out of the book and its outcome is final unless
    new data arrives. If `terms` is too large to broadcast, `num_partitions` sets how many tasks sort the history.
    """
    status_ts = col("status_ts")
    state = struct(*_STATE_COLUMNS)
    end_timestamps = terms.select(
        "lock_id", *[col("terms")[name].alias(name) for name in _END_TS_COLUMNS]
    )
    retained_states = array(
        F.max(state), F.max(when(col("status").isin(*OPEN_STATUSES), state))
    )
    interval_keys = [
        *[status_ts >= col(name) for name in _END_TS_COLUMNS],
        greatest(to_date(status_ts), lit(first_day)),
    ]
    states = (
        lookup_join(
            history.select("lock_id", *_STATE_COLUMNS),
            end_timestamps,
            "lock_id",
            "left",
            num_partitions,
        )
        .groupBy("lock_id", *interval_keys)
        .agg(array_distinct(array_compact(retained_states)).alias("kept"))
        .groupBy("lock_id")
        .agg(sort_array(flatten(collect_list("kept"))).alias("states"))
    )
    latest_state = array_max("states")
    is_in_book = col("terms").isNotNull() & coalesce(
        latest_state["status"], "terms.status"
    ).isin(*BOOK_STATUSES)
    latest_ts = greatest(
        latest_state["status_ts"],
        *[col("terms")[name] for name in ("lock_ts", *_END_TS_COLUMNS)],
    )
    return (
        terms.join(states, "lock_id", "full")
        .withColumn(
            "settled_on",
            when(is_in_book, _FAR_FUTURE_DATE).otherwise(to_date(latest_ts)),
        )
        .withColumn("settled_month", truncate_to_month("settled_on"))
    )


def filter_unsettled(digest: DataFrame, day: date) -> DataFrame:
    """Keep locks that are in the book on or after `day`, or whose outcome changes after it, with partition pruning."""
    return digest.where(
        (col("settled_month") >= day.replace(day=1)) & (col("settled_on") > day)
    )


def digest_to_locks(digest: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten the digest's terms into loan system rows."""
    return digest.where(col("terms").isNotNull()).select(
        "lock_id", "terms.*", *extra_cols
    )


def digest_to_history(digest: DataFrame) -> DataFrame:
    """Explode the digest's states into status history rows."""
    return digest.select("lock_id", inline("states"))


def digest_to_outcomes(digest: DataFrame, days: list[date]) -> DataFrame:
    """Return the resolved locks as of each date in `days`, without a shuffle."""
    return resolve_outcomes(
        digest_to_locks(digest, "states", _open("states").alias("open_states")), days
    )


def find_locks_to_backfill(digest: DataFrame, terms: DataFrame) -> DataFrame:
    """Find locks whose new `terms` move funding or expiry into compacted history, which may lack the required row."""
    last_open_ts = array_max(_open("states"))["status_ts"]
    old_terms = col("old_terms")
    new_terms = col("terms")
    funding_changed, expiry_changed = (
        null_to_false(
            ~new_terms[name].eqNullSafe(old_terms[name])
            & (new_terms[name] <= last_open_ts)
        )
        for name in _END_TS_COLUMNS
    )
    return (
        digest.withColumnRenamed("terms", "old_terms")
        .join(terms, "lock_id")
        .where(funding_changed | expiry_changed)
    )
