"""Tests that catalog-backed feeds return the same rows as directory-backed feeds and preserve bucketing."""

import uuid

import pytest
from pyspark.sql.functions import lit, to_date

from ratelock import Feeds
from ratelock.functions.times import DateRange
from ratelock.jobs.arrivals import FileChangeTracker
from ratelock.operators.book import daily_book
from ratelock.plans import intraday
from ratelock.plans.defaults import LAST_CLOSE
from ratelock.sources.feeds import MissingInputError
from tests.made_up import make_status_change, make_lock_event
from tests.support import assert_same_rows, get_single_row, physical_plan


@pytest.fixture
def lake(spark) -> str:
    namespace = f"lake_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {namespace}")
    return namespace


@pytest.mark.parametrize("earlier_days", [0, 20])
def test_bucketed_tables_produce_same_book_without_shuffle(
    spark, awkward, lake, earlier_days
):
    for feed_name in ("rate_locks", "lock_status_hist"):
        awkward.read(feed_name).withColumn("remark", lit("")).write.bucketBy(
            4, "lock_id"
        ).saveAsTable(f"{lake}.{feed_name}")
    feeds = Feeds(spark, f"catalog:{lake}")
    date_range = DateRange.ending(LAST_CLOSE, earlier_days)
    book_df = daily_book(feeds.locks, feeds.history, date_range)
    assert "Exchange" not in physical_plan(book_df)
    assert not book_df.isEmpty()
    assert_same_rows(book_df, daily_book(awkward.locks, awkward.history, date_range))


def test_new_file_is_detected_only_after_partition_is_registered(
    spark, deliver, lake, mart
):
    source_feeds = deliver(
        lock_status_hist=[
            make_status_change("a", "2026-06-29 10:00:00"),
            make_status_change("b", "2026-06-30 10:00:00"),
        ]
    )
    history_df = source_feeds.history.withColumn("day", to_date("ingested_ts"))
    table = f"{lake}.lock_status_hist"
    history_df.where("lock_id = 'a'").write.partitionBy("day").saveAsTable(table)
    feeds = Feeds(spark, f"catalog:{lake}")

    def detect_changes() -> FileChangeTracker:
        return FileChangeTracker.of_feeds(feeds, mart, "job", "lock_status_hist")

    detect_changes().commit()
    history_df.where("lock_id = 'b'").write.parquet(
        feeds.path("lock_status_hist"), mode="append", partitionBy="day"
    )
    assert not detect_changes()
    spark.catalog.recoverPartitions(table)
    assert not detect_changes().need_full_load
    assert get_single_row(detect_changes().rows("lock_status_hist")).lock_id == "b"


def test_catalog_table_supports_streaming_reads(spark, deliver, lake):
    deliver(
        lock_events=[make_lock_event("e", "a", "2026-07-01 14:05:00")] * 2
    ).events.write.saveAsTable(f"{lake}.lock_events")
    assert (
        get_single_row(intraday.stream_event_prints(spark, f"catalog:{lake}")).event_id
        == "e"
    )


def test_raises_on_missing_table_type_mismatch_and_view_path_lookup(
    spark, awkward, lake
):
    awkward.marks.withColumn("tba_price_pts", lit(99.5)).write.saveAsTable(
        f"{lake}.tba_marks"
    )
    spark.sql(
        f"CREATE VIEW {lake}.rate_locks AS SELECT * FROM parquet.`{awkward.path('rate_locks')}`"
    )
    feeds = Feeds(spark, f"catalog:{lake}")
    assert_same_rows(feeds.locks, awkward.locks)
    with pytest.raises(MissingInputError, match="hedge_trades"):
        feeds.read("hedge_trades")
    with pytest.raises(ValueError, match="tba_price_pts:decimal"):
        feeds.read("tba_marks")
    with pytest.raises(ValueError, match="must be a Parquet table"):
        feeds.path("rate_locks")
