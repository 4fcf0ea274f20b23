"""Competing-risks survival analysis of funding and fallout by lock age, including incomplete vintages.

Lock-to-fund on resolved locks alone is biased in a recent vintage, where only early outcomes have been observed. Here
an open lock is right-censored at its current age. The estimate is for reporting only and never feeds the grid.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    least,
    lit,
    product,
    struct,
    to_date,
    when,
)

from ratelock.codes import FALLOUT_STATUSES
from ratelock.functions.times import end_of_day_exclusive, truncate_to_month
from ratelock.operators.book import CHANGE_ORDER, status_as_of
from ratelock.operators.outcomes import is_resolved, with_first_funding

VINTAGE_KEYS = ("lock_month", "channel", "product", "purpose")

_COMPETING_RISKS = ("funded", "fallout")
_OUTCOME_TYPES = (*_COMPETING_RISKS, "censored")


def compute_lock_lifetimes(
    locks: DataFrame, history: DataFrame, fundings: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the outcome (`ending`: funded, fallout or censored) and `age_days` of each lock known by end of day.

    A resolved, unfunded lock falls out at the time of its fallout status, or otherwise at its expiry.
    Ages are capped at `as_of_date`.
    """
    cutoff = lit(end_of_day_exclusive(as_of_date))
    state = col("state")
    state_before_cutoff = when(
        col("status_ts") < cutoff, struct(*CHANGE_ORDER, "status")
    )
    latest_states = history.groupBy("lock_id").agg(
        F.max(state_before_cutoff).alias("state"), lit(True).alias("has_history")
    )
    is_funded = col("fund_ts") < cutoff
    is_lock_resolved = is_resolved(
        status_as_of(state["status"], col("has_history")), cutoff
    )
    fallout_ts = when(
        state["status"].isin(*FALLOUT_STATUSES), state["status_ts"]
    ).otherwise(col("expire_ts"))
    end_date = least(
        to_date(when(is_funded, col("fund_ts")).when(is_lock_resolved, fallout_ts)),
        lit(as_of_date),
    )
    return (
        with_first_funding(locks.where(col("lock_ts") < cutoff), fundings)
        .join(latest_states.hint("merge"), "lock_id", "left")
        .withColumn("lock_month", truncate_to_month("lock_ts"))
        .select(
            "lock_id",
            "lock_ts",
            *VINTAGE_KEYS,
            when(is_funded, "funded")
            .when(is_lock_resolved, "fallout")
            .otherwise("censored")
            .alias("ending"),
            greatest(datediff(end_date, "lock_ts"), lit(0)).alias("age_days"),
        )
    )


def estimate_cumulative_incidence(
    lifetimes: DataFrame, group_keys: Sequence[str] = VINTAGE_KEYS
) -> DataFrame:
    """Compute the Aalen-Johansen estimate per group, at each age where a lock resolves or is censored.

    `still_open`, `cum_funded` and `cum_fallout` are proportions of the group and sum to 1. Locks are aggregated by age
    before any window function runs, so even the largest window partition has at most one row per calendar day.
    """
    age_window = Window.partitionBy(*group_keys).orderBy("age_days")
    at_risk_window = age_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    outcome_counts = [
        count_if(col("ending") == outcome).alias(f"n_{outcome}")
        for outcome in _OUTCOME_TYPES
    ]
    n_at_risk = col("n_at_risk")
    conditional_survival = (n_at_risk - col("n_funded") - col("n_fallout")) / n_at_risk
    return (
        lifetimes.groupBy(*group_keys, "age_days")
        .agg(F.sum(count("*")).over(at_risk_window).alias("n_at_risk"), *outcome_counts)
        .withColumn("still_open", product(conditional_survival).over(age_window))
        .withColumn(
            "share_per_lock",
            lag("still_open", default=1.0).over(age_window) / n_at_risk,
        )
        .withColumns(
            {
                f"cum_{r}": F.sum(col("share_per_lock") * col(f"n_{r}")).over(
                    age_window
                )
                for r in _COMPETING_RISKS
            }
        )
        .drop("share_per_lock")
    )


def summarize_chain_outcomes(lifetimes: DataFrame, chains: DataFrame) -> DataFrame:
    """Compare lock-to-fund per relock chain (borrower) and per lock, by the month and channel of each chain's first lock.

    Per lock, a borrower who relocks and then funds counts as one fallout and one funding. A chain is included once it has
    funded or all its locks have resolved. A lock in a relock cycle is treated as its own chain.
    """
    outcome = col("ending")
    is_relocked = col("n_locks") > 1
    is_funded = col("n_funded") > 0
    return (
        lifetimes.join(chains.select("lock_id", "chain_id"), "lock_id", "left")
        .groupBy(coalesce("chain_id", "lock_id"))
        .agg(
            F.min(struct("lock_ts", "lock_id", "lock_month", "channel")).alias(
                "earliest"
            ),
            count("*").alias("n_locks"),
            count_if(outcome != "censored").alias("n_resolved"),
            count_if(outcome == "funded").alias("n_funded"),
        )
        .where(is_funded | (col("n_resolved") == col("n_locks")))
        .groupBy("earliest.lock_month", "earliest.channel")
        .agg(
            count("*").alias("n_chains"),
            count_if(is_relocked).alias("n_relocked"),
            count_if(is_funded).alias("n_funded_chains"),
            count_if(is_relocked & is_funded).alias("n_relocked_funded"),
            (F.sum("n_funded") / F.sum("n_resolved")).alias("l2f_by_lock"),
            (count_if(is_funded) / count("*")).alias("l2f_by_chain"),
        )
    )
