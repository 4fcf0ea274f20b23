"""Incrementally maintain the root lock of every relock chain.

A changed link can affect only the lock's descendants, which all belong to the same stored chain. An update therefore
reads the chains at both ends of each changed link, recomputes their roots and appends the rows that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ratelock.jobs.arrivals import FileChangeTracker
from ratelock.jobs.memo import JobStateCache
from ratelock.mart import tables
from ratelock.mart.latest_rows import LatestRows
from ratelock.mart.store import Mart, StoredTable
from ratelock.operators.events import find_changed_chains, parent_links
from ratelock.operators.skew import KeySet
from ratelock.sources.files import materialize

_LINK_COLUMNS = ("lock_id", "prior_lock_id", "event_id")


def _find_affected_chains(
    incoming: DataFrame, events: StoredTable, chains: LatestRows
) -> tuple[DataFrame, DataFrame]:
    """Return the stored rows of chains that incoming events may affect, and their locks' current parent links."""
    # An earlier delivery of the same event can also remove an existing link.
    redelivered = chains.select(KeySet("event_id", incoming))
    relinked = KeySet(
        "lock_id", incoming.where(col("prior_lock_id").isNotNull()), redelivered
    )
    links = materialize(parent_links(events.select(relinked)).select(*_LINK_COLUMNS))
    endpoints = KeySet(
        "lock_id", relinked.keys, links.select(col("prior_lock_id").alias("lock_id"))
    )
    stored = materialize(
        chains.select(
            KeySet(
                "chain_key", chains.select(endpoints), endpoints.keys.toDF("chain_key")
            )
        )
    )
    return stored, stored.join(relinked.keys, "lock_id", "left_anti").select(
        *_LINK_COLUMNS
    ).dropna().union(links)


def update_chains(mart: Mart, tracker: FileChangeTracker) -> int:
    """Sync `lock_chain` with the event table and return its latest `update_no`.

    The new events reported by `tracker` must already be loaded into the event table.
    """
    events = mart.table(tables.LOCK_EVENT)
    chains = mart.table(tables.LOCK_CHAIN)
    state = JobStateCache(mart, "chains")
    if tracker.need_full_load or not state.facts:
        stored = chains.read()
        links = parent_links(events.read()).select(*_LINK_COLUMNS)
        update_no = (
            0 if chains.is_new() else stored.agg(F.max("update_no")).first()[0] or 0
        )
    elif tracker:
        stored, links = _find_affected_chains(
            tracker.rows("lock_events"), events, chains
        )
        update_no = state.facts["update_no"]
    else:
        return state.facts["update_no"]

    changed = materialize(find_changed_chains(stored, materialize(links)))
    if not changed.isEmpty():
        update_no += 1
        with state.changing_to(update_no=update_no):
            chains.put(changed.withColumn("update_no", lit(update_no)))
    state.note(update_no=update_no)
    tracker.commit()
    return update_no
