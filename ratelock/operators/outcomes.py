"""Lock outcomes: the resolved locks used to fit pull-through, and realized lock-to-fund rates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    least,
    lit,
    struct,
    to_date,
    when,
)

from ratelock.codes import FUNDED, LOCKED, OPEN_STATUSES, TERMINAL_STATUSES
from ratelock.functions.locks import locked_margin
from ratelock.functions.money import safe_divide, total, weighted_mean
from ratelock.functions.nulls import null_to_false
from ratelock.functions.times import end_of_day_exclusive, truncate_to_month
from ratelock.operators.book import CHANGE_ORDER, status_as_of
from ratelock.operators.scoring import with_moneyness
from ratelock.operators.skew import (
    HOT_KEY_ROWS,
    find_hot_keys,
    salted_join_keep_salt,
    estimate_sort_partitions,
    repartition_if_needed,
)

_DEFAULT_DAYS_TO_EXPIRE = 15


def with_first_funding(locks: DataFrame, fundings: DataFrame) -> DataFrame:
    """Add each lock's earliest `fund_ts`."""
    return locks.join(
        fundings.groupBy("lock_id").agg(F.min("fund_ts").alias("fund_ts")),
        "lock_id",
        "left",
    )


def _collect_relevant_states(
    history: DataFrame,
    end_times: DataFrame,
    as_of_dates: Sequence[date],
    hot_rows: int,
    num_partitions: int,
) -> DataFrame:
    """Collect each lock's history rows needed for any of `as_of_dates`, using `num_partitions` tasks.

    The end-of-day cutoffs, funding and expiry split a lock's history into at most len(as_of_dates) + 3
    segments. Only the last row and the last open row of each segment can be looked up. For hot keys,
    these rows are kept per salt bucket.
    """
    changes = history.select(
        "lock_id", *CHANGE_ORDER, "status", "days_to_expire", "net_price_current"
    )
    status_ts = col("status_ts")
    boundaries = [
        col("fund_ts"),
        col("expire_ts"),
        *[lit(end_of_day_exclusive(day)) for day in as_of_dates],
    ]
    segment_index = sum(
        null_to_false(status_ts >= boundary).cast("int") for boundary in boundaries
    )
    open_state = struct(*CHANGE_ORDER, "status", "days_to_expire", "net_price_current")
    segment_states = (
        salted_join_keep_salt(
            changes,
            end_times,
            "lock_id",
            find_hot_keys(history, "lock_id", hot_rows),
            width=estimate_sort_partitions(history),
        )
        .groupBy("lock_id", "salt", segment_index)
        .agg(
            F.max(struct(*CHANGE_ORDER, "status")).alias("state"),
            F.max(when(col("status").isin(*OPEN_STATUSES), open_state)).alias(
                "open_state"
            ),
        )
    )
    return (
        repartition_if_needed(
            segment_states.select("lock_id", "state", "open_state"),
            num_partitions,
            "lock_id",
        )
        .groupBy("lock_id")
        .agg(
            collect_list("state").alias("states"),
            collect_list("open_state").alias("open_states"),
        )
    )


def _latest_state_before(states_col: str, cutoff: Column) -> Column:
    return array_max(F.filter(states_col, lambda state: state["status_ts"] < cutoff))


def _is_within_lookback(
    timestamp: Column, as_of_date: Column, lookback_months: int | None
) -> Column:
    return (
        lit(True)
        if lookback_months is None
        else to_date(timestamp) >= add_months(as_of_date, -lookback_months)
    )


def resolved_locks(
    locks: DataFrame,
    history: DataFrame,
    fundings: DataFrame,
    as_of_dates: Sequence[date],
    lookback_months: int | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return one row per date in `as_of_dates` and lock whose outcome was known by the end of that date.

    A lock is resolved once it has funded, expired or reached a terminal status. `lookback_months` limits the
    result to locks resolved within that window. Features come from the last open state before resolution.
    Rows are point-in-time correct (no future data leakage), and all dates are computed in a single pass.
    """
    may_be_in_lookback = _is_within_lookback(
        greatest("fund_ts", "expire_ts"), lit(min(as_of_dates)), lookback_months
    )
    num_partitions = estimate_sort_partitions(locks, fan_out=len(as_of_dates) + 3)
    candidate_locks = with_first_funding(
        repartition_if_needed(locks, num_partitions, "lock_id"), fundings
    ).where(may_be_in_lookback)
    lock_states = _collect_relevant_states(
        history,
        candidate_locks.select("lock_id", "fund_ts", "expire_ts"),
        as_of_dates,
        hot_rows,
        num_partitions,
    )
    return resolve_outcomes(
        candidate_locks.join(lock_states.hint("merge"), "lock_id", "left"),
        as_of_dates,
        lookback_months,
    )


def is_resolved(status: Column, cutoff: Column) -> Column:
    """Return whether a lock funded, expired or reached a terminal status before `cutoff`. Requires `fund_ts`."""
    return (
        null_to_false(col("fund_ts") < cutoff)
        | (col("expire_ts") < cutoff)
        | status.isin(FUNDED, *TERMINAL_STATUSES)
    )


def resolve_outcomes(
    locks: DataFrame, as_of_dates: Sequence[date], lookback_months: int | None = None
) -> DataFrame:
    """Compute `resolved_locks` from lock rows that already have `fund_ts`, `states` and `open_states`."""
    cutoff = col("cutoff")
    date_cutoffs = [
        struct(
            lit(day).alias("as_of_date"), lit(end_of_day_exclusive(day)).alias("cutoff")
        )
        for day in as_of_dates
    ]
    is_funded = null_to_false(col("fund_ts") < cutoff)
    status = status_as_of(
        _latest_state_before("states", cutoff)["status"], col("states").isNotNull()
    )
    resolved = (
        locks.select("*", inline(array(*date_cutoffs)))
        .where(col("lock_ts") < cutoff)
        .where(is_resolved(status, cutoff))
        .withColumn(
            "resolve_ts", when(is_funded, col("fund_ts")).otherwise(col("expire_ts"))
        )
        .where(
            _is_within_lookback(col("resolve_ts"), col("as_of_date"), lookback_months)
        )
        .withColumn(
            "last_open",
            _latest_state_before("open_states", least("resolve_ts", cutoff)),
        )
        .withColumn("net_price_current", col("last_open.net_price_current"))
    )
    return with_moneyness(resolved).select(
        "as_of_date",
        "lock_id",
        to_date("lock_ts").alias("lock_date"),
        "resolve_ts",
        "channel",
        "product",
        "purpose",
        coalesce("last_open.status", lit(LOCKED)).alias("last_open_status"),
        "rate_itm_bucket",
        coalesce("last_open.days_to_expire", lit(_DEFAULT_DAYS_TO_EXPIRE)).alias(
            "days_to_expire"
        ),
        is_funded.cast("int").alias("funded_ind"),
        "original_upb",
        "price_move_pts",
        locked_margin().alias("locked_margin_pts"),
    )


def with_save_flag(resolved: DataFrame, concessions: DataFrame) -> DataFrame:
    """Add `is_save`, which is true for locks that funded only after a material margin concession."""
    first_concessions = (
        concessions.where("soft_fallout_econ_ind")
        .groupBy("lock_id")
        .agg(F.min("event_ts").alias("first_give_ts"))
    )
    is_save = null_to_false(
        (col("funded_ind") == 1) & (to_date("first_give_ts") <= col("as_of_date"))
    )
    return (
        resolved.join(first_concessions, "lock_id", "left")
        .withColumn("is_save", is_save)
        .drop("first_give_ts")
    )


def sum_volume_where(condition: Column) -> Column:
    """Sum the locked volume of resolved locks that match `condition`."""
    return total(when(condition, col("original_upb")))


def sum_funded_volume() -> Column:
    """Sum the locked volume of resolved locks that funded."""
    return sum_volume_where(col("funded_ind") == 1)


def vintages(resolved: DataFrame) -> DataFrame:
    """Compute realized lock-to-fund rates per lock month, channel, product and purpose."""
    is_funded = col("funded_ind") == 1
    volume_pull_through = safe_divide(sum_funded_volume(), total("original_upb"))
    return resolved.groupBy(
        truncate_to_month("lock_date").alias("lock_month"),
        "channel",
        "product",
        "purpose",
    ).agg(
        count("*").alias("lock_count"),
        count_if(is_funded).alias("funded_count"),
        total("original_upb").alias("locked_upb"),
        sum_funded_volume().alias("funded_upb"),
        avg("funded_ind").alias("pt_count"),
        volume_pull_through.alias("pt_vol"),
        (1 - volume_pull_through).alias("fallout_rate"),
        weighted_mean("locked_margin_pts", "original_upb").alias(
            "wavg_locked_margin_pts"
        ),
        avg(when(is_funded, datediff("resolve_ts", "lock_date"))).alias(
            "avg_lock_to_fund_days"
        ),
    )


def compare_vintages_without_saves(flagged_locks: DataFrame) -> DataFrame:
    """Compute lock-to-fund rates per lock month and channel, both as realized and with saves counted as fallout."""
    n_resolved = count("*")
    n_funded = count_if(col("funded_ind") == 1)
    n_saves = count_if("is_save")
    locked_upb = total("original_upb")
    return flagged_locks.groupBy(
        truncate_to_month("lock_date").alias("lock_month"), "channel"
    ).agg(
        n_resolved.alias("n_resolved"),
        n_funded.alias("n_funded"),
        n_saves.alias("n_saves"),
        safe_divide(n_funded, n_resolved).alias("l2f"),
        safe_divide(n_funded - n_saves, n_resolved).alias("l2f_ex_save"),
        safe_divide(sum_funded_volume(), locked_upb).alias("l2f_vol"),
        safe_divide(
            sum_funded_volume() - sum_volume_where(col("is_save")), locked_upb
        ).alias("l2f_vol_ex_save"),
    )
