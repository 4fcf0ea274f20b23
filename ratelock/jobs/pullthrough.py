"""Jobs that fit and publish the pull-through models."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit

from ratelock.functions.times import DateRange, start_of
from ratelock.mart import tables
from ratelock.mart.store import Mart
from ratelock.operators import challenger
from ratelock.operators.events import concessions, event_changes
from ratelock.operators.outcome_sums import fit_grid_from_sums, fit_slopes_from_sums
from ratelock.operators.outcomes import resolved_locks, vintages, with_save_flag
from ratelock.operators.pullthrough import (
    fit_channel_slopes,
    fit_grid,
    fit_grid_without_saves,
    to_scoring_grid,
)
from ratelock.operators.survival import (
    estimate_cumulative_incidence,
    compute_lock_lifetimes,
)
from ratelock.operators.tally import WriteMetrics
from ratelock.session import run_concurrently
from ratelock.settings import MODEL, PullThroughModel
from ratelock.sources.feeds import Feeds
from ratelock.sources.files import ManagedFolder, materialize

logger = logging.getLogger(__name__)


def get_resolved_locks(feeds: Feeds, day: date) -> DataFrame:
    """Return all locks whose outcome was known by the end of `day`."""
    return resolved_locks(feeds.locks, feeds.history, feeds.fundings, [day])


def get_training_locks(
    feeds: Feeds, day: date, model: PullThroughModel = MODEL
) -> DataFrame:
    """Return the resolved locks in the model's lookback window as of `day`."""
    return resolved_locks(
        feeds.locks, feeds.history, feeds.fundings, [day], model.lookback_months
    )


def fitted_grids(mart: Mart) -> DataFrame:
    """Return all fitted grid versions in the mart, in scoring format."""
    return to_scoring_grid(mart.read(tables.GRID))


def publish_slopes(mart: Mart, training_locks: DataFrame) -> None:
    """Fit the channel slopes and overwrite the slope table."""
    mart.table(tables.SLOPE).replace(fit_channel_slopes(training_locks))


def rebuild_grid(
    feeds: Feeds, mart: Mart, day: date, model: PullThroughModel = MODEL
) -> None:
    """Refit the grid and slopes for `day` from the feeds. Grids for other dates are preserved."""
    training_locks = materialize(get_training_locks(feeds, day, model).drop("lock_id"))
    mart.table(tables.GRID).replace_dates(
        fit_grid(training_locks, model), DateRange.ending(day)
    )
    publish_slopes(mart, training_locks)


def refit_from_sums(mart: Mart, day: date, model: PullThroughModel = MODEL) -> int:
    """Refit the grid and slopes from stored aggregates and return the number of grid cells.

    Unlike `rebuild_grid`, this reads no lock-level data. The aggregates must be current as of `day`.
    """
    outcome_sums = mart.read(tables.OUTCOME_SUM)
    write_metrics = WriteMetrics(n_cells=count("*"))
    grid_table = mart.table(tables.GRID)
    slope_table = mart.table(tables.SLOPE)
    writes = [
        lambda: grid_table.replace_dates(
            fit_grid_from_sums(outcome_sums, day, model),
            DateRange.ending(day),
            tally=write_metrics,
        ),
        lambda: slope_table.replace(fit_slopes_from_sums(outcome_sums, day, model)),
    ]
    run_concurrently(mart.spark, writes)
    return write_metrics.figures["n_cells"]


def rebuild_grid_without_saves(
    feeds: Feeds, mart: Mart, day: date, model: PullThroughModel = MODEL
) -> None:
    """Fit the grid for `day` assuming no concessions, and store it separately from the production grid."""
    flagged_locks = with_save_flag(
        get_training_locks(feeds, day, model), concessions(event_changes(feeds.events))
    )
    mart.table(tables.GRID_WITHOUT_SAVES).replace_dates(
        fit_grid_without_saves(flagged_locks, model), DateRange.ending(day)
    )


def publish_vintages(feeds: Feeds, mart: Mart, day: date) -> None:
    """Overwrite the vintage table with realized lock-to-fund rates."""
    mart.table(tables.VINTAGE).replace(vintages(get_resolved_locks(feeds, day)))


def publish_survival(feeds: Feeds, mart: Mart, day: date) -> None:
    """Overwrite the cumulative funding and fallout curves by vintage and lock age, including open vintages."""
    lifetimes = compute_lock_lifetimes(feeds.locks, feeds.history, feeds.fundings, day)
    mart.table(tables.VINTAGE_SURVIVAL).replace(
        estimate_cumulative_incidence(lifetimes)
    )


@dataclass(frozen=True)
class ChallengerReport:
    """Saved model path, row counts, and holdout MSE for the challenger and a constant-rate baseline."""

    model_path: str | None
    n_training: int
    n_held_out: int
    model_error: float | None
    constant_error: float | None


def train_challenger(
    feeds: Feeds,
    mart: Mart,
    day: date,
    holdout_start: date,
    model: PullThroughModel = MODEL,
) -> ChallengerReport:
    """Train the challenger on locks resolved before `holdout_start`, then score the rest with the saved model."""
    locks = materialize(
        challenger.with_features(
            get_training_locks(feeds, day, model), feeds.eligibility
        )
    )
    is_training = col("resolve_ts") < start_of(holdout_start)
    n_training, baseline_rate = (
        locks.where(is_training)
        .agg(count("*"), coalesce(avg("funded_ind"), lit(model.default_rate)))
        .first()
    )
    model_path, saved_model = None, None
    if n_training:
        model_path = (
            ManagedFolder(mart.spark, mart.path("models"), f"challenger-{day}").path
            + "/model"
        )
        challenger.fit_challenger(locks.where(is_training)).save(model_path)
        saved_model = PipelineModel.load(model_path)

    score_table = mart.table(tables.CHALLENGER_SCORE)
    score_table.replace(
        challenger.predict(locks.where(~is_training), saved_model, model)
    )
    mse_exprs = [
        avg((col("funded_ind") - forecast) ** 2)
        for forecast in (col("pt_model"), baseline_rate)
    ]
    report = ChallengerReport(
        model_path, n_training, *score_table.read().agg(count("*"), *mse_exprs).first()
    )
    logger.info("%s", report)
    return report
