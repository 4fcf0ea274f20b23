"""Maintain a per-lock digest and the outcome sums used to fit the grid, so the nightly run avoids full feed scans.

Each run rebuilds and appends digest rows only for locks with new input. For those locks, and for locks that may resolve
just by ageing, it retracts the previous run's contribution to the sums and adds the current one.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ratelock.functions.times import DateRange
from ratelock.jobs.arrivals import FileChangeTracker
from ratelock.jobs.memo import JobStateCache
from ratelock.mart import tables
from ratelock.mart.latest_rows import LatestRows
from ratelock.mart.store import Mart
from ratelock.operators import digest
from ratelock.operators.outcome_sums import merge_outcome_sums, aggregate_outcomes
from ratelock.operators.skew import KeySet, estimate_sort_partitions
from ratelock.sources.feeds import Feeds
from ratelock.sources.files import materialize

_HISTORY, _LOCKS, _FUNDINGS = _FEEDS = (
    "lock_status_hist",
    "rate_locks",
    "funded_loans",
)


def _can_update_incrementally(
    prev_run: dict, current_run: dict, tracker: FileChangeTracker
) -> bool:
    """Return whether the digest is reusable. It cannot restore compacted days or roll back processed history."""
    if "held_back" not in prev_run or tracker.is_first or _HISTORY in tracker.rewritten:
        return False
    prev_cutoff = prev_run["known_before"]
    cutoff = current_run["known_before"]
    return prev_run["first_day"] <= current_run["first_day"] and (
        cutoff is None or prev_cutoff is not None and prev_cutoff <= cutoff
    )


def _ingested_since(cutoff: str) -> Column:
    return col("ingested_ts") >= datetime.fromisoformat(cutoff)


def _find_deferred_files(
    tracker: FileChangeTracker, cutoff: str | None, paths: list[str] | None = None
) -> list[str]:
    """Return history files with rows ingested at or after the cutoff, the only old files the next run rereads."""
    return (
        tracker.paths_with(_HISTORY, _ingested_since(cutoff), paths) if cutoff else []
    )


def _read_new_history(
    feeds: Feeds, tracker: FileChangeTracker, prev_run: dict
) -> DataFrame:
    """Read history rows from new files, plus the rows deferred by the previous run's cutoff."""
    history = tracker.rows(_HISTORY)
    if prev_run["held_back"]:
        history = history.union(
            tracker.rows(_HISTORY, prev_run["held_back"]).where(
                _ingested_since(prev_run["known_before"])
            )
        )
    return feeds.known(history)


def _find_changed_terms(
    feeds: Feeds, tracker: FileChangeTracker, digest_table: LatestRows
) -> list[DataFrame]:
    if not tracker.rewritten:
        return [tracker.rows(_LOCKS), tracker.rows(_FUNDINGS)]
    old_terms = digest_table.read().select("lock_id", col("terms").alias("old_terms"))
    joined = digest.lock_terms(feeds.locks, feeds.fundings).join(
        old_terms, "lock_id", "full"
    )
    return [joined.where(~col("terms").eqNullSafe(col("old_terms")))]


def _recompute_digest(
    feeds: Feeds,
    tracker: FileChangeTracker,
    lock_ids: KeySet,
    old_digest: DataFrame,
    new_history: DataFrame,
    first_day: date,
) -> DataFrame:
    terms = materialize(
        digest.lock_terms(
            tracker.select(_LOCKS, lock_ids), tracker.select(_FUNDINGS, lock_ids)
        )
    )
    backfill_ids = KeySet("lock_id", digest.find_locks_to_backfill(old_digest, terms))
    if not backfill_ids.keys.isEmpty():
        new_history = new_history.union(
            feeds.known(tracker.select(_HISTORY, backfill_ids))
        )
    old_history = digest.digest_to_history(old_digest)
    return digest.build_lock_digest(
        terms, old_history.union(new_history.select(*old_history.columns)), first_day
    )


def refresh_digest(feeds: Feeds, mart: Mart, days: DateRange) -> DataFrame:
    """Refresh the digest for a run that restates `days`, and update the outcome sums as of the last day.

    Returns the digest rows of locks that may be in the book on those days. Both tables are fully rebuilt if the history
    was rewritten, the range starts before the previous run's, or a run was interrupted between the two writes. A
    rewritten lock or funding feed is only diffed against the stored terms.
    """
    tracker = FileChangeTracker.of_feeds(
        feeds, mart, "lock_digest", **dict.fromkeys(_FEEDS, ["lock_id"])
    )
    digest_table = mart.table(tables.LOCK_DIGEST)
    sums_table = mart.table(tables.OUTCOME_SUM)
    state = JobStateCache(mart, "lock_digest")
    known_before = feeds.known_before and feeds.known_before.isoformat()
    prev_run = state.facts
    current_run = {
        "first_day": str(days.first),
        "day": str(days.last),
        "known_before": known_before,
    }

    if _can_update_incrementally(prev_run, current_run, tracker):
        current_run["held_back"] = _find_deferred_files(
            tracker, known_before, prev_run["held_back"] + tracker.paths(_HISTORY)
        )
        new_history = _read_new_history(feeds, tracker, prev_run)
        prev_day = date.fromisoformat(prev_run["day"])
        changed_ids = KeySet(
            "lock_id", new_history, *_find_changed_terms(feeds, tracker, digest_table)
        )
        old_digest = materialize(digest_table.select(changed_ids))
        new_digest = materialize(
            _recompute_digest(
                feeds, tracker, changed_ids, old_digest, new_history, days.first
            )
        )
        unsettled = digest.filter_unsettled(
            digest_table.read(), min(prev_day, days.last)
        ).join(changed_ids.keys, "lock_id", "left_anti")
        retractions = digest.digest_to_outcomes(
            old_digest.unionByName(unsettled), [prev_day]
        ).withColumn("is_retracted", lit(True))
        additions = digest.digest_to_outcomes(
            new_digest.unionByName(unsettled), [days.last]
        ).withColumn("is_retracted", lit(False))
        with state.changing_to(**current_run):
            sums_table.replace(
                merge_outcome_sums(
                    sums_table.read(),
                    aggregate_outcomes(
                        retractions.union(additions), col("is_retracted")
                    ),
                )
            )
            digest_table.put(new_digest, replacing=changed_ids.keys)
    else:
        current_run["held_back"] = _find_deferred_files(tracker, known_before)
        terms = materialize(digest.lock_terms(feeds.locks, feeds.fundings))
        with state.changing_to(**current_run):
            digest_table.sync(
                digest.build_lock_digest(
                    terms,
                    feeds.history,
                    days.first,
                    estimate_sort_partitions(feeds.history),
                )
            )
            sums_table.replace(
                aggregate_outcomes(
                    digest.digest_to_outcomes(digest_table.read(), [days.last])
                )
            )
    tracker.commit()
    return digest.filter_unsettled(digest_table.read(), days.first)
