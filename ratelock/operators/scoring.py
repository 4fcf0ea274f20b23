"""Look up each lock's funding probability in a pull-through grid.

A grid has leaf cells keyed by status, channel, purpose, product and moneyness bucket, and parent cells
with a null bucket. Its size depends on the code lists and the number of versions, not on the size of the book.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from ratelock.codes import FUNDED, ITM_BUCKETS, OPEN_STATUSES
from ratelock.functions.locks import itm_bucket, price_move
from ratelock.functions.money import DURATION, PROBABILITY, clip
from ratelock.functions.nulls import null_to_zero
from ratelock.functions.times import DateRange
from ratelock.operators.skew import broadcast_if_small
from ratelock.operators.timeline import forward_fill, earliest
from ratelock.settings import MODEL, PullThroughModel

_CELL_KEYS = (
    "pt_grid_date",
    "status_asof",
    "channel",
    "purpose",
    "product",
    "rate_itm_bucket",
)


def with_moneyness(locks: DataFrame) -> DataFrame:
    """Add the price move since the lock and its moneyness bucket."""
    return locks.withColumn("price_move_pts", price_move()).withColumn(
        "rate_itm_bucket", itm_bucket(col("price_move_pts"))
    )


def get_effective_grid_date(grids: DataFrame, day: date) -> date | None:
    """Return the date of the latest grid version on or before `day`, or None if there is none."""
    return grids.where(col("as_of_date") <= day).agg(F.max("as_of_date")).first()[0]


def compute_scoring_fingerprint(
    grids: DataFrame, day: date, model: PullThroughModel = MODEL
) -> str:
    """Fingerprint the model and the effective grid's date and digest, to detect changes that affect scores on `day`."""
    digest = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(28,0)")).alias("digest")
    versions = grids.where(col("as_of_date") <= day).groupBy("as_of_date").agg(digest)
    return f"{model} {versions.orderBy(desc('as_of_date')).first()}"


def build_grid_calendar(grids: DataFrame, end_date: Column | date) -> DataFrame:
    """Map each `as_of_date` to its effective `pt_grid_date`, from the first version through `end_date`."""
    grid_dates = (
        grids.select("as_of_date")
        .distinct()
        .withColumn("pt_grid_date", col("as_of_date"))
    )
    return forward_fill(grid_dates, [], "as_of_date", end_date)


def _build_cell_lookup(grids: DataFrame) -> DataFrame:
    """Build a lookup table unique on `_CELL_KEYS`, falling back to the parent cell for each missing leaf."""
    is_parent = col("rate_itm_bucket").isNull()
    buckets = when(is_parent, lit(list(ITM_BUCKETS))).otherwise(
        array("rate_itm_bucket")
    )
    candidates = grids.where(
        col("status").isin(*OPEN_STATUSES) & col("pt_forecast").isNotNull()
    ).select(
        col("as_of_date").alias("pt_grid_date"),
        col("status").alias("status_asof"),
        "channel",
        "purpose",
        "product",
        explode(buckets).alias("rate_itm_bucket"),
        is_parent.alias("cell_is_parent"),
        col("pt_forecast").alias("cell_pt"),
        col("n_locks").alias("cell_locks"),
        col("eff_duration").alias("cell_duration"),
    )
    return earliest(candidates, _CELL_KEYS, ["cell_is_parent"])


def score(
    locks: DataFrame, grids: DataFrame, model: PullThroughModel = MODEL
) -> DataFrame:
    """Score each lock from its leaf cell, falling back to the parent cell and then the default rate.

    `locks` must include `rate_itm_bucket` and `pt_grid_date`. Funded loans get a probability of 1.
    `cell_pt` and `cell_duration` retain the cell's unclipped values.
    """
    is_funded = col("status_asof") == FUNDED
    is_parent = col("cell_is_parent")
    forecast = clip(
        coalesce("cell_pt", lit(model.default_rate)), model.floor, model.cap
    )
    source = (
        when(is_funded, "funded")
        .when(is_parent, "parent")
        .when(~is_parent, "leaf")
        .otherwise("default")
    )
    return (
        locks.join(
            broadcast_if_small(_build_cell_lookup(grids), fan_out=len(ITM_BUCKETS)),
            list(_CELL_KEYS),
            "left",
        )
        .withColumns(
            {
                "pt_forecast": when(is_funded, 1).otherwise(forecast).cast(PROBABILITY),
                "pt_source": source,
                "pt_n": null_to_zero("cell_locks"),
                "loan_eff_duration": coalesce(
                    "cell_duration", lit(model.default_duration)
                ).cast(DURATION),
            }
        )
        .drop("cell_is_parent", "cell_locks")
    )


def score_on(
    locks: DataFrame, grids: DataFrame, day: date, model: PullThroughModel = MODEL
) -> DataFrame:
    """Score all rows against the grid version effective on `day`, reading only that version."""
    grid_date = lit(get_effective_grid_date(grids, day)).cast("date")
    return score(
        locks.withColumn("pt_grid_date", grid_date),
        grids.where(col("as_of_date") == grid_date),
        model,
    )


def score_daily(
    book: DataFrame, grids: DataFrame, days: DateRange, model: PullThroughModel = MODEL
) -> DataFrame:
    """Score each row against the grid version effective on its `as_of_date`, with no look-ahead."""
    if len(days) == 1:
        return score_on(book, grids, days.last, model)
    # Safe to broadcast: at most one row per day in the range.
    calendar = broadcast(
        build_grid_calendar(grids, days.last).where(days.covers("as_of_date"))
    )
    return score(
        book.join(calendar, "as_of_date", "left"),
        grids.where(col("as_of_date") <= days.last),
        model,
    )
