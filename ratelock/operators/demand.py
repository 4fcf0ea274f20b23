"""Sensitivity of application-to-lock conversion to the price on the viewed rate sheet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    regr_slope,
    regr_sxx,
    struct,
    var_pop,
    when,
)

from ratelock.functions.times import end_of_day_exclusive
from ratelock.operators.pullthrough import MIN_VARIANCE
from ratelock.operators.timeline import asof_join, latest_per_key
from ratelock.sources.files import materialize


def select_decision_views(views: DataFrame) -> DataFrame:
    """Select each application's first view that led to a lock, or else its latest view, with a `locked` flag."""
    view = struct("viewed_ts", "view_id", "channel", "product")
    first_locked_view = F.min(when(col("lock_id").isNotNull(), view))
    return (
        views.groupBy("application_no")
        .agg(
            coalesce(first_locked_view, F.max(view)).alias("view"),
            first_locked_view.isNotNull().cast("int").alias("locked"),
        )
        .select("application_no", "view.*", "locked")
    )


def estimate_lock_response(
    views: DataFrame, rate_sheets: DataFrame, day: date
) -> DataFrame:
    """Estimate each channel's lock conversion rate as of the end of `day`, and its slope per point of `edge`.

    `edge` is the price advantage over competitors on the rate sheet in effect at the decision view. Its sum of
    squared deviations, `edge_squares`, indicates the precision of the slope estimate.
    """
    join_key = when(
        col("channel").isNotNull() & col("product").isNotNull(),
        struct("channel", "product"),
    )
    edge = (col("borrower_buy_price") - col("rival_buy_price")).cast("double")
    sheet_edges = rate_sheets.select(
        join_key.alias("codes"), "published_ts", "sheet_id", edge.alias("edge")
    )
    deduplicated_sheets = latest_per_key(
        sheet_edges, ["codes", "published_ts"], ["sheet_id"]
    )
    decision_views = materialize(
        select_decision_views(views.where(col("viewed_ts") < end_of_day_exclusive(day)))
    ).withColumn("codes", join_key)
    slope = when(var_pop("edge") < MIN_VARIANCE, 0.0).otherwise(
        regr_slope("locked", "edge")
    )
    return (
        asof_join(
            decision_views,
            deduplicated_sheets,
            "codes",
            "viewed_ts",
            "published_ts",
            "edge",
        )
        .groupBy("channel")
        .agg(
            count("*").alias("n_applications"),
            F.sum("locked").alias("n_locked"),
            count("edge").alias("n_priced"),
            avg("locked").alias("lock_rate"),
            slope.alias("lock_beta_per_point"),
            regr_sxx("locked", "edge").alias("edge_squares"),
        )
    )
