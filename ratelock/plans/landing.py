"""Queries over raw text files in the landing zone: an affiliate's lock tape, its event log and market rate series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from ratelock.jobs import landing
from ratelock.mart import tables
from ratelock.mart.store import Mart
from ratelock.operators import macro, tape
from ratelock.plans.defaults import LAST_CLOSE
from ratelock.sources.feeds import Feeds
from ratelock.sources.files import materialize


def _load_current_tape(feeds: Feeds) -> DataFrame:
    return tape.get_current_tape(tape.parse_tape(feeds.landed))


def _load_classified_tape(feeds: Feeds, day: date) -> DataFrame:
    return tape.classify_applications(_load_current_tape(feeds), feeds.grids, day)


def _filter_desk_series(pulls: DataFrame) -> DataFrame:
    return pulls.where(col("series_id").isin(*macro.DESK_SERIES.values()))


def _build_desk_rates(pulls: DataFrame) -> DataFrame:
    return macro.desk_rates(
        macro.daily_series(macro.latest_observations(pulls), macro.latest_series(pulls))
    )


def tape_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the tape load job and return the typed lock tape table."""
    mart = Mart.scratch(spark)
    landing.load_tape(Feeds(spark, folder).landed, mart)
    return mart.read(tables.LOCK_TAPE)


def tape_event_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the tape event load job and return the typed events joined to their applications."""
    feeds = Feeds(spark, folder)
    mart = Mart.scratch(spark)
    landing.load_tape_events(feeds.landed, mart, _load_current_tape(feeds))
    return mart.read(tables.TAPE_EVENT)


def tape_book_classify(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Classify the tape's applications and weight those that carry risk using the desk's pull-through grid."""
    return _load_classified_tape(Feeds(spark, folder), day).drop("tape_pt", "grid_pt")


def tape_grid_check(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Compare the tape's reported pull-through for each open lock with the matching leaf cell of the grid."""
    return tape.check_against_grid(_load_classified_tape(Feeds(spark, folder), day))


def tape_report_job(
    spark: SparkSession, folder: str, *, day: date = LAST_CLOSE
) -> DataFrame:
    """Run the tape report job and return the report by coupon."""
    feeds = Feeds(spark, folder)
    return landing.report_tape(feeds.landed, feeds.grids, Mart.scratch(spark), day)


def tape_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tape's conversion funnel (application, lock, funding) by channel."""
    return tape.compute_funnel(_load_current_tape(Feeds(spark, folder)))


def macro_observation_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all landed rate pulls and return the observation table."""
    mart = Mart.scratch(spark)
    landing.merge_rate_pulls(Feeds(spark, folder).landed, mart)
    return mart.read(tables.RATE_OBSERVATION).select(
        "series_id", "obs_date", "obs_value", "is_missing", "pulled_ts"
    )


def macro_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the rate load job and return the daily rate series."""
    mart = Mart.scratch(spark)
    landing.load_rates(Feeds(spark, folder).landed, mart)
    return mart.read(tables.RATE_DAILY)


def macro_desk_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the desk's reference rates, with one row for each date covered by any series."""
    pulls = materialize(macro.parse_pulls(Feeds(spark, folder).landed))
    days = macro.covered_days(
        macro.latest_observations(pulls), macro.latest_series(pulls)
    )
    return days.join(
        _build_desk_rates(_filter_desk_series(pulls)), "calendar_date", "left"
    ).drop("uses_interpolation")


def macro_enriched_locks(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each lock with the market rates on its lock date."""
    feeds = Feeds(spark, folder)
    desk_pulls = materialize(_filter_desk_series(macro.parse_pulls(feeds.landed)))
    locks = feeds.locks.select(
        "lock_id",
        to_date("lock_ts").alias("lock_date"),
        "channel",
        "original_upb",
        "note_rate",
    )
    return macro.with_desk_rates(locks, _build_desk_rates(desk_pulls), "lock_date")
