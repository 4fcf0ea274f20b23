"""Pull-through queries: training data, fitted grids and forecast evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratelock.functions.times import DateRange
from ratelock.jobs import pullthrough as jobs
from ratelock.jobs.events import load_events_with_chains
from ratelock.jobs.history import refresh_digest
from ratelock.mart import tables
from ratelock.mart.dimensions import build_seeded_dimensions
from ratelock.mart.store import Mart
from ratelock.operators import outcomes, pullthrough, reports
from ratelock.operators.events import concessions, event_changes
from ratelock.operators.outcome_sums import compute_rolling_rates
from ratelock.operators.survival import summarize_chain_outcomes, compute_lock_lifetimes
from ratelock.plans.defaults import HISTORY, HOLDOUT_FROM, LAST_CLOSE, LIVE_DAY
from ratelock.settings import (
    MIN_OVERLAY_OUTCOMES,
    MODEL,
    TREND_WINDOWS,
    PullThroughModel,
)
from ratelock.sources.feeds import Feeds
from ratelock.sources.files import materialize


def pt_resolved_locks(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Return the grid's training locks as of `day`, each with its last open state and outcome."""
    return jobs.get_training_locks(Feeds(spark, folder), day).drop(
        "as_of_date", "locked_margin_pts"
    )


def pt_cell_rates(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Compute realized pull-through at every level of the grid hierarchy."""
    return pullthrough.compute_realized_cell_rates(
        jobs.get_training_locks(Feeds(spark, folder), day)
    ).select(
        "level_name",
        *pullthrough.CELL_CODES,
        "n_locks",
        "locked_upb",
        "funded_upb",
        "pt_count",
        "pt_vol",
    )


def pt_grid_rebuild(
    spark: SparkSession,
    folder: str,
    *,
    day: date = LAST_CLOSE,
    model: PullThroughModel = MODEL,
) -> DataFrame:
    """Run the rebuild job and return the published pull-through grid."""
    mart = Mart.scratch(spark)
    jobs.rebuild_grid(Feeds(spark, folder), mart, day, model)
    return mart.read(tables.GRID)


def pt_grid_ex_save(
    spark: SparkSession,
    folder: str,
    *,
    day: date = LAST_CLOSE,
    model: PullThroughModel = MODEL,
) -> DataFrame:
    """Compare the grid with a counterfactual in which no loans were retained through concessions."""
    mart = Mart.scratch(spark)
    jobs.rebuild_grid_without_saves(Feeds(spark, folder), mart, day, model)
    return mart.read(tables.GRID_WITHOUT_SAVES).drop("as_of_date")


def pt_channel_beta(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Publish and return the slope of pull-through against price moves for each channel."""
    mart = Mart.scratch(spark)
    jobs.publish_slopes(mart, jobs.get_training_locks(Feeds(spark, folder), day))
    return mart.read(tables.SLOPE)


def pt_rolling_window(
    spark: SparkSession,
    folder: str,
    *,
    days: DateRange = HISTORY,
    windows: Sequence[int] = TREND_WINDOWS,
) -> DataFrame:
    """Compute rolling pull-through and price slope by day and channel from the stored outcome aggregates."""
    mart = Mart.scratch(spark)
    refresh_digest(Feeds(spark, folder), mart, DateRange.ending(days.last))
    return compute_rolling_rates(mart.read(tables.OUTCOME_SUM), days, windows)


def vintage_l2f(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Publish and return realized lock-to-fund rates by vintage (lock month), channel, product and purpose."""
    mart = Mart.scratch(spark)
    jobs.publish_vintages(Feeds(spark, folder), mart, day)
    return mart.read(tables.VINTAGE)


def vintage_survival(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Publish and return funded, fallout and open shares by vintage and lock age. Open locks are not fallout."""
    mart = Mart.scratch(spark)
    jobs.publish_survival(Feeds(spark, folder), mart, day)
    return mart.read(tables.VINTAGE_SURVIVAL)


def l2f_by_chain(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Compare the per-lock lock-to-fund rate with the rate when each relock chain is counted once."""
    feeds = Feeds(spark, folder)
    mart = Mart.scratch(spark)
    load_events_with_chains(feeds, mart)
    return summarize_chain_outcomes(
        compute_lock_lifetimes(feeds.locks, feeds.history, feeds.fundings, day),
        mart.read(tables.LOCK_CHAIN),
    )


def realized_l2f_report(
    spark: SparkSession, folder: str, *, report_date: date = LIVE_DAY, months: int = 12
) -> DataFrame:
    """Return lock-to-fund rates for recent vintages with their channel and purpose groups."""
    resolved_locks = jobs.get_resolved_locks(
        Feeds(spark, folder), report_date - timedelta(days=1)
    )
    return reports.get_recent_vintages(
        outcomes.vintages(resolved_locks),
        build_seeded_dimensions(spark, "channel", "purpose"),
        report_date,
        months,
    )


def l2f_ex_save(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Compare lock-to-fund rates with and without the loans retained through concessions."""
    feeds = Feeds(spark, folder)
    flagged_locks = outcomes.with_save_flag(
        jobs.get_resolved_locks(feeds, day), concessions(event_changes(feeds.events))
    )
    return outcomes.compare_vintages_without_saves(flagged_locks)


def pt_calibration(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Compare the active grid's forecast with actual fundings for each completed vintage."""
    feeds = Feeds(spark, folder)
    return pullthrough.compute_calibration(
        jobs.get_training_locks(feeds, day), feeds.grids, day
    )


def pt_walk_forward_backtest(
    spark: SparkSession,
    folder: str,
    *,
    day: date = LAST_CLOSE,
    months: int = 12,
    model: PullThroughModel = MODEL,
) -> DataFrame:
    """Compute the out-of-sample error of grids refitted at each of the last `months` month ends before `day`."""
    feeds = Feeds(spark, folder)
    as_of_dates = [day]
    for _ in range(months):
        as_of_dates.append(as_of_dates[-1].replace(day=1) - timedelta(days=1))
    resolved_locks = outcomes.resolved_locks(
        feeds.locks, feeds.history, feeds.fundings, as_of_dates, model.lookback_months
    )
    backtest_locks = materialize(resolved_locks.select(*pullthrough.BACKTEST_COLUMNS))
    is_eval_date = col("as_of_date") == day
    return pullthrough.run_walk_forward_backtest(
        backtest_locks.where(~is_eval_date),
        backtest_locks.where(is_eval_date),
        as_of_dates[1:],
        model,
    )


def pt_challenger_model(
    spark: SparkSession,
    folder: str,
    *,
    day: date = LAST_CLOSE,
    holdout_from: date = HOLDOUT_FROM,
) -> DataFrame:
    """Train the challenger model and return each holdout lock's predicted funding probability and actual outcome."""
    mart = Mart.scratch(spark)
    jobs.train_challenger(Feeds(spark, folder), mart, day, holdout_from)
    return mart.read(tables.CHALLENGER_SCORE)


def pt_overlay(
    spark: SparkSession, folder: str, *, min_outcomes: int = MIN_OVERLAY_OUTCOMES
) -> DataFrame:
    """Compute the live funding rate by day and grid cell, and the resulting same-day pull-through overlay."""
    feeds = Feeds(spark, folder)
    changes = event_changes(feeds.events, "channel", "purpose", "product")
    return pullthrough.compute_live_overlay(changes, feeds.grids, min_outcomes)
