"""Check that skew handling splits hot keys without changing results and that scans read only the required data."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from ratelock.functions.times import DateRange
from ratelock.jobs.history import refresh_digest
from ratelock.mart import tables
from ratelock.operators import restatement, skew, timeline
from ratelock.operators.alerts import changes_by_print
from ratelock.operators.book import daily_book
from ratelock.operators.digest import digest_to_history, digest_to_locks
from ratelock.operators.events import (
    concessions,
    event_changes,
    lock_chains,
    with_concession_counts,
)
from ratelock.operators.intraday import get_events_for_day
from ratelock.operators.outcomes import resolved_locks
from ratelock.operators.skew import (
    SkewAwareScan,
    broadcast_if_small,
    find_hot_keys,
    salted_join,
)
from ratelock.plans import attribution, book, position, pullthrough
from ratelock.plans.defaults import PRINTS
from tests.made_up import (
    make_status_change,
    draw,
    make_lock_event,
    make_lock,
    make_mark,
)
from tests.support import (
    assert_same_rows,
    intercept_writes,
    physical_plan,
    get_shuffle_partitionings,
    capture_write_plans,
)

LAST_DAYS = DateRange.ending(date(2026, 6, 30), 2)


def make_skewed_df(spark):
    return spark.range(30_000).withColumn(
        "key", when(col("id") < 10_000, 0).otherwise(col("id"))
    )


def test_find_hot_keys_returns_keys_above_threshold(spark):
    assert find_hot_keys(make_skewed_df(spark), "key", min_rows=100) == [0]
    assert find_hot_keys(make_skewed_df(spark), "key", min_rows=10_000) == []


def test_salted_join_spreads_hot_key_across_partitions(spark):
    joined_df = salted_join(
        make_skewed_df(spark), spark.range(30_000).toDF("key").hint("merge"), "key", [0]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 10_000


def test_skew_aware_scan_splits_hot_key_with_tied_timestamps(spark):
    df = make_skewed_df(spark).withColumn("moment", lit(0))
    lagged_df = SkewAwareScan("key", ("moment", "id"), [0]).with_previous(
        df, "previous", col("id")
    )
    rows = lagged_df.withColumn("task", spark_partition_id()).collect()
    assert {row.id: row.previous for row in rows} == {
        n: n - 1 if 0 < n < 10_000 else None for n in range(30_000)
    }
    assert max(Counter(row.task for row in rows if row.key == 0).values()) < 2_500


def test_event_order_is_preserved_across_hot_key_ranges(awkward):
    assert len(find_hot_keys(awkward.events, "lock_id", min_rows=3)) > 10
    split_df = event_changes(awkward.events, hot_rows=3)
    baseline_df = event_changes(awkward.events)
    assert_same_rows(split_df, baseline_df)
    assert_same_rows(
        with_concession_counts(concessions(baseline_df), hot_rows=1),
        with_concession_counts(concessions(baseline_df)),
    )


def test_salting_does_not_change_resolved_locks(awkward):
    inputs = (
        awkward.locks,
        awkward.history,
        awkward.fundings,
        [date(2026, 5, 31), date(2026, 6, 30)],
    )
    assert_same_rows(resolved_locks(*inputs, hot_rows=5), resolved_locks(*inputs))


def test_only_small_lookups_are_broadcast(spark):
    def get_join_plan(n_rows: int) -> str:
        return physical_plan(
            spark.range(10**9).join(
                broadcast_if_small(spark.range(n_rows)), "id", "left"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(1_000)
    assert "BroadcastHashJoin" not in get_join_plan(10**8)


def test_daily_position_scans_history_once_with_column_pruning(spark, awkward_folder):
    plan = physical_plan(position.daily_position(spark, awkward_folder))
    (history_scan,) = [
        line
        for line in plan.splitlines()
        if line.startswith("ReadSchema") and "change_seq" in line
    ]
    assert "ingested_ts" not in history_scan and "days_to_expire" not in history_scan
    assert "partial_max(struct(status_ts" in plan


def test_distinct_loan_count_prunes_price_columns(spark, awkward_folder):
    plan = physical_plan(book.book_distinct_loans(spark, awkward_folder))
    assert not [
        line
        for line in plan.splitlines()
        if line.startswith("ReadSchema") and "price" in line
    ]


def test_single_day_query_reads_one_grid_version(spark, awkward_folder):
    assert "EqualTo(as_of_date,2026-06-30)" in physical_plan(
        book.lock_pt_live(spark, awkward_folder)
    )


def test_relocks_of_hot_lock_resolve_prior_terms_and_chain_root(spark, deliver):
    events = [
        make_lock_event(
            "0",
            "popular",
            "2026-06-01 10:00:00",
            "relock",
            prior_lock_id="original",
            borrower_buy_price=99,
        )
    ]
    events += [
        make_lock_event(
            f"e{n}", f"l{n}", "2026-06-02 10:00:00", "relock", prior_lock_id="popular"
        )
        for n in range(25_000)
    ]
    feeds = deliver(lock_events=events)
    assert find_hot_keys(feeds.events, "prior_lock_id") == ["popular"]
    assert dict(
        event_changes(feeds.events).groupBy("margin_give_pts").count().collect()
    ) == {None: 1, -1: 25_000}
    chains = (
        lock_chains(feeds.events, feeds.locks)
        .groupBy("chain_id", "relock_depth")
        .count()
    )
    assert sorted(chains.collect()) == [("original", 1, 1), ("original", 2, 25_000)]


def test_asof_join_expands_old_mark_only_to_buckets_with_events(deliver, monkeypatch):
    marks = [make_mark("1900-01-02 00:00:00", 90), make_mark("2026-06-02 10:00:00", 99)]
    feeds = deliver(
        tba_marks=marks,
        lock_events=[
            make_lock_event(day, "a", f"2026-06-{day} 10:00:00") for day in ("01", "03")
        ],
    )
    lookups = []
    monkeypatch.setattr(
        timeline, "broadcast_if_small", lambda df: lookups.append(df) or df
    )
    priced_df = timeline.asof_join(
        feeds.events,
        feeds.marks,
        "coupon_bucket",
        "event_ts",
        "mark_ts",
        "tba_price_pts",
    )
    assert dict(priced_df.select("event_id", "tba_price_pts").collect()) == {
        "01": 90,
        "03": 99,
    }
    assert [df.count() for df in lookups] == [4]


def test_get_events_for_day_uses_predicate_pushdown(awkward):
    with capture_write_plans() as plans:
        events_df = get_events_for_day(awkward.events, PRINTS)
    assert "Or(GreaterThan(event_ts,2026-06-30" in plans[
        0
    ] and "GreaterThanOrEqual(event_id," in physical_plan(events_df)


def test_changes_by_print_materializes_only_events_of_recent_locks_and_their_prior_locks(
    deliver,
):
    old_events = [
        make_lock_event(f"old{n}", f"old{n}", "2026-05-01 10:00:00") for n in range(500)
    ]
    feeds = deliver(
        lock_events=[
            *old_events,
            make_lock_event(
                "new", "new", "2026-07-01 10:00:00", "relock", prior_lock_id="old7"
            ),
        ]
    )
    written_row_counts = []
    with intercept_writes(lambda df: written_row_counts.append(df.count())):
        changes = changes_by_print(feeds.events, PRINTS, PRINTS.day)
    assert (
        changes.select("status_before").collect() == [("locked",)]
        and max(written_row_counts) == 2
    )


def test_lock_bridge_scans_history_once(spark, awkward_folder):
    with capture_write_plans() as plans:
        plans.append(physical_plan(attribution.pnl_lock_bridge(spark, awkward_folder)))
    assert "".join(plans).count("lock_status_hist.parquet") == 1


def test_restatement_audit_replicates_only_late_arriving_changes(deliver):
    on_time_changes = [
        make_status_change("timely", f"{day} 20:00:00") for day in LAST_DAYS
    ]
    late_change = make_status_change(
        "late", "2026-06-28 20:00:00", ingested_ts="2026-06-30 20:00:00"
    )
    feeds = deliver(lock_status_hist=[*on_time_changes, late_change])
    states_df = restatement._states_by_run_date(
        feeds.history, LAST_DAYS, {"first": 1, "frozen": 6}
    )
    assert dict(states_df.groupBy("lock_id").agg(count("state")).collect()) == {
        "timely": 3,
        "late": 2,
    }


def test_backfill_shuffles_by_week_instead_of_day(spark, deliver):
    with capture_write_plans() as plans:
        snapshot_df = book.snapshot_backfill(
            spark,
            deliver(rate_locks=[make_lock("a"), make_lock("b")]).folder,
            days=LAST_DAYS,
        )
    (partitioning,) = get_shuffle_partitionings(plans, "as_of_date", "lock_id")
    assert "gathered_week" in partitioning and "as_of_date" not in partitioning
    assert (snapshot_df.count(), len(snapshot_df.inputFiles())) == (6, 3)


@pytest.fixture
def history_tasks(awkward, monkeypatch) -> int:
    """Lower the bytes per sort task to simulate a large history, and return the expected partition count."""
    monkeypatch.setattr(
        skew, "_FILE_BYTES_PER_SORT", skew.estimate_size_bytes(awkward.history) // 20
    )
    return 21


def test_vintage_report_scales_sort_partitions_with_history_size(
    spark, awkward_folder, history_tasks
):
    plan = physical_plan(pullthrough.realized_l2f_report(spark, awkward_folder))
    (partitioning,) = get_shuffle_partitionings([plan], "change_seq")
    assert f", {history_tasks}), REPARTITION_BY_NUM" in partitioning


def test_initial_digest_refresh_scales_partitions_with_history_size(
    awkward, mart, history_tasks, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    with capture_write_plans() as plans:
        digest = refresh_digest(awkward, mart, LAST_DAYS)
    (partitioning,) = get_shuffle_partitionings(plans, "change_seq")
    assert f", {history_tasks}), REPARTITION_BY_NUM" in partitioning
    expected_df = daily_book(awkward.locks, awkward.history, LAST_DAYS)
    assert_same_rows(
        daily_book(digest_to_locks(digest), digest_to_history(digest), LAST_DAYS),
        expected_df,
    )


def test_resolved_locks_uses_single_shuffle_scaled_to_input_size(awkward, monkeypatch):
    inputs = (awkward.locks, awkward.history, awkward.fundings, [LAST_DAYS.last])
    expected_df = resolved_locks(*inputs)
    monkeypatch.setattr(
        skew, "_FILE_BYTES_PER_SORT", skew.estimate_size_bytes(awkward.locks) // 3
    )
    resolved_df = resolved_locks(*inputs, hot_rows=5)
    (partitioning,) = get_shuffle_partitionings(
        [physical_plan(resolved_df)], "open_state"
    )
    assert (
        ", 13), REPARTITION_BY_NUM" in partitioning
        and not get_shuffle_partitionings([physical_plan(resolved_df)], "max")
    )
    assert_same_rows(resolved_df, expected_df)


def test_nested_limit_partition_size_keeps_larger_count_and_restores_session_config(
    spark,
):
    def get_partition_count() -> str:
        return get_shuffle_partitionings(
            [physical_plan(spark.range(99).repartition("id"))], "id"
        )[0].split(", ")[1]

    with skew.limit_partition_size(spark.range(10 * 2**20)):
        with skew.limit_partition_size(spark.range(1)):
            assert get_partition_count() == "21)"
        assert get_partition_count() == "21)"
    assert get_partition_count() == "8)"


def test_sort_partitions_are_not_overestimated_for_small_table_joins(awkward):
    joined_df = awkward.events.join(awkward.locks.select("lock_id"), "lock_id").join(
        awkward.fundings, "lock_id"
    )
    assert skew.estimate_sort_partitions(joined_df) == skew.get_shuffle_partitions(
        joined_df
    )


@pytest.mark.parametrize("hot_rows", [2, 10**6])
def test_daily_book_is_independent_of_hot_key_threshold(awkward, hot_rows):
    inputs = (
        awkward.locks,
        awkward.history,
        DateRange(date(2026, 5, 1), date(2026, 6, 20)),
    )
    assert_same_rows(daily_book(*inputs, hot_rows), daily_book(*inputs))
