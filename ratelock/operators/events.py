"""Lock desk event log transformations: term changes, concession costs and relock chains."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    to_date,
    when,
)

from ratelock.functions.money import POINTS, points_to_usd, total, usd
from ratelock.functions.nulls import null_to_false, null_to_zero
from ratelock.functions.times import (
    DateRange,
    end_of_day_exclusive,
    truncate_to_month,
    start_of,
)
from ratelock.operators.skew import (
    HOT_KEY_ROWS,
    KeySet,
    SkewAwareScan,
    find_hot_keys,
    lookup_join,
    null_safe_filter_join,
    salted_join,
    limit_partition_size,
    estimate_sort_partitions,
)
from ratelock.operators.timeline import asof_join, earliest
from ratelock.sources.files import materialize

# Order a lock's events by event time, with the event ID as the tiebreaker.
EVENT_ORDER = ("event_ts", "event_id")

# Event types at which the desk may grant a concession to retain a loan.
CONCESSION_TYPES = ("renegotiate", "relock", "extend")
REPRICING_TYPES = ("renegotiate", "relock")

# A concession is material if the margin change, in points, is at or below this threshold.
MATERIAL_GIVE_PTS = Decimal("-0.25")

# Maps each column that an event sets to the prefix of its `_before` and `_after` columns.
_TRACKED_COLUMNS = {
    "status": "status",
    "upb": "upb",
    "note_rate": "note_rate",
    "lock_net_price": "lock_net",
    "borrower_buy_price": "borrower_buy",
}

# Delivery columns that `event_changes` reads, in addition to `event_id` and `ingested_ts`.
EVENT_FIELDS = (
    "lock_id",
    "prior_lock_id",
    "event_type",
    "event_ts",
    "fee_policy_usd",
    "fee_charged_usd",
    *_TRACKED_COLUMNS,
)


def deduplicate_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by `event_id`, keeping the given columns of the earliest ingested delivery."""
    return earliest(
        deliveries.select("event_id", "ingested_ts", *columns),
        ["event_id"],
        ["ingested_ts"],
    )


def get_lock_events(
    deliveries: DataFrame, lock_keys: KeySet, *columns: str
) -> DataFrame:
    """Return deduplicated events for the given locks. The log is filtered first, so only their events are shuffled."""
    # Deliveries of one event may have different lock IDs, and only the earliest delivery counts.
    candidates = KeySet("event_id", lock_keys.select(deliveries)).select(deliveries)
    return lock_keys.select(
        deduplicate_deliveries(candidates, *dict.fromkeys(["lock_id", *columns]))
    )


def events_closing_within(
    deliveries: DataFrame, days: DateRange, horizon: timedelta, *columns: str
) -> DataFrame:
    """Return all events for locks that were ever expected to fund during `days` or within `horizon` afterwards."""
    in_funding_window = col("expected_fund_ts").between(
        start_of(days.first), end_of_day_exclusive(days.last) + horizon
    )
    return get_lock_events(
        deliveries, KeySet("lock_id", deliveries.where(in_funding_window)), *columns
    )


def changes_to_deliveries(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert `event_changes` rows back to the delivery schema."""
    restored = changes.withColumnsRenamed(
        {f"{prefix}_after": name for name, prefix in _TRACKED_COLUMNS.items()}
    )
    return restored.select("event_id", "ingested_ts", *EVENT_FIELDS, *extra_columns)


def parent_links(events: DataFrame) -> DataFrame:
    """Return each relock's earliest event that references its parent, the lock it replaces."""
    events_with_parent = events.where(col("prior_lock_id").isNotNull()).select(
        "lock_id", *EVENT_ORDER, "prior_lock_id"
    )
    return earliest(events_with_parent, ["lock_id"], EVENT_ORDER)


def _inherited_terms(events: DataFrame, hot_keys: Sequence[str]) -> DataFrame:
    """Return the parent lock's latest terms from strictly before each relock.

    Each relock is unioned with its parent's events, sorts first on timestamp ties, and takes the preceding terms.
    A join would instead produce every combination of relock and event for a hot key.
    """
    links = parent_links(events)
    parent_ids = links.select(col("prior_lock_id").alias("lock_id")).distinct()
    terms = events.select(
        "lock_id", "event_ts", "event_id", struct(*_TRACKED_COLUMNS).alias("terms")
    )
    lookups = links.select(
        col("prior_lock_id").alias("lock_id"),
        "event_ts",
        col("lock_id").alias("relock_id"),
    )
    terms_and_lookups = salted_join(terms, parent_ids, "lock_id", hot_keys).unionByName(
        lookups, allowMissingColumns=True
    )
    return (
        SkewAwareScan("lock_id", (*EVENT_ORDER, "relock_id"), hot_keys)
        .with_previous(terms_and_lookups, "inherited", col("terms"))
        .where(col("relock_id").isNotNull())
        .select(
            col("relock_id").alias("lock_id"),
            "inherited.*",
            lit(True).alias("is_inherited"),
        )
    )


def _cost_for(event_types: Sequence[str], amount: Column) -> Column:
    return usd(when(col("event_type").isin(*event_types), amount).otherwise(0))


def event_changes(
    deliveries: DataFrame, *extra_columns: str, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return one row per event with the lock's terms before and after it and the cost of the change.

    `margin_give_pts` and `renego_cost_usd` are negative for a concession. A relock's first event is
    compared with the lock that it replaces.
    """
    with limit_partition_size(deliveries):
        events = materialize(
            deduplicate_deliveries(deliveries, *EVENT_FIELDS, *extra_columns)
        )
    referenced_locks = events.select(
        explode(array("lock_id", "prior_lock_id")).alias("lock_id")
    ).dropna()
    hot_keys = find_hot_keys(referenced_locks, "lock_id", hot_rows)
    with limit_partition_size(events):
        inherited = materialize(_inherited_terms(events, hot_keys))
    # Inherited terms have a null timestamp, so they sort before the relock's own events.
    events_with_inherited = events.unionByName(inherited, allowMissingColumns=True)
    previous = col("previous")
    terms_before = when(
        previous["is_inherited"].isNull() | col("prior_lock_id").isNotNull(), previous
    )

    def get_margin(suffix: str) -> Column:
        return col(f"lock_net_{suffix}") - col(f"borrower_buy_{suffix}")

    return (
        SkewAwareScan(
            "lock_id", EVENT_ORDER, hot_keys, estimate_sort_partitions(events)
        )
        .with_previous(
            events_with_inherited, "previous", struct(*_TRACKED_COLUMNS, "is_inherited")
        )
        .where(col("is_inherited").isNull())
        .withColumns(
            {
                f"{prefix}_before": terms_before[name]
                for name, prefix in _TRACKED_COLUMNS.items()
            }
        )
        .withColumnsRenamed(
            {name: f"{prefix}_after" for name, prefix in _TRACKED_COLUMNS.items()}
        )
        .withColumn(
            "margin_give_pts", (get_margin("after") - get_margin("before")).cast(POINTS)
        )
        .withColumns(
            {
                "event_date": to_date("event_ts"),
                "renego_cost_usd": _cost_for(
                    REPRICING_TYPES, points_to_usd("upb_after", "margin_give_pts")
                ),
                "extension_giveaway_usd": _cost_for(
                    ["extend"],
                    null_to_zero("fee_policy_usd") - null_to_zero("fee_charged_usd"),
                ),
            }
        )
        .drop("previous", "is_inherited")
    )


def with_market_prices(changes: DataFrame, marks: DataFrame) -> DataFrame:
    """Add the lock's price move and its coupon's latest market price at the time of each event."""
    prices = marks.withColumnRenamed("tba_price_pts", "tba_price_at_event")
    changes_with_move = changes.withColumn(
        "price_move_at_event",
        (col("net_price_current") - col("lock_net_after")).cast(POINTS),
    )
    return asof_join(
        changes_with_move,
        prices,
        "coupon_bucket",
        "event_ts",
        "mark_ts",
        "tba_price_at_event",
    )


def concession_flags() -> dict[str, Column]:
    """Return flags for whether an event was eligible for a concession, received one, and received a material one."""
    is_candidate = col("event_type").isin(*CONCESSION_TYPES)
    margin_change = col("margin_give_pts")
    is_concession = (
        (margin_change < 0)
        | (col("note_rate_after") < col("note_rate_before"))
        | (col("extension_giveaway_usd") > 0)
    )
    return {
        "soft_fallout_candidate": is_candidate,
        "soft_fallout_ind": null_to_false(is_candidate & is_concession),
        "soft_fallout_econ_ind": null_to_false(
            is_candidate & (margin_change <= MATERIAL_GIVE_PTS)
        ),
    }


def concessions(changes: DataFrame) -> DataFrame:
    """Return events eligible for a concession, flagging whether one was granted and whether it was material."""
    return (
        changes.withColumns(concession_flags())
        .where("soft_fallout_candidate")
        .select(
            "event_id",
            "lock_id",
            "event_type",
            "event_ts",
            "margin_give_pts",
            "renego_cost_usd",
            "extension_giveaway_usd",
            "soft_fallout_ind",
            "soft_fallout_econ_ind",
        )
    )


def with_concession_counts(
    candidates: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add a running concession count per lock to the `concessions` rows, including the current row."""
    candidates = materialize(candidates)
    is_concession = col("soft_fallout_ind")
    scan = SkewAwareScan(
        "lock_id", EVENT_ORDER, find_hot_keys(candidates, "lock_id", hot_rows)
    )
    prior_counts = scan.with_earlier_count(candidates, "n_concessions", is_concession)
    return prior_counts.withColumn(
        "n_concessions", col("n_concessions") + is_concession.cast("long")
    )


def desk_leakage(
    changes: DataFrame, budget_bps: Decimal, *group_columns: str
) -> DataFrame:
    """Sum waived fees and renegotiation costs by day and channel, against a budget on month-to-date lock volume."""
    month_to_date = Window.partitionBy(
        *group_columns, "channel", truncate_to_month("event_date")
    ).orderBy("event_date")
    return (
        changes.groupBy(*group_columns, "event_date", "channel")
        .agg(
            total("extension_giveaway_usd").alias("extension_giveaway_usd"),
            (-total("renego_cost_usd")).alias("renego_give_usd"),
            usd(total("extension_giveaway_usd") - total("renego_cost_usd")).alias(
                "leakage_usd"
            ),
            total(when(col("event_type") == "lock", col("upb_after"))).alias(
                "locked_upb"
            ),
        )
        .withColumns(
            {
                "mtd_leakage_usd": usd(F.sum("leakage_usd").over(month_to_date)),
                "mtd_budget_usd": usd(
                    F.sum("locked_upb").over(month_to_date)
                    * (Decimal(budget_bps) / 10_000)
                ),
            }
        )
        .withColumn("over_budget", col("mtd_leakage_usd") > col("mtd_budget_usd"))
    )


def _resolve_chain_roots(links: DataFrame) -> DataFrame:
    """Find each relock's root lock and its distance from that root, unless the chain has a cycle.

    Uses pointer jumping: each iteration replaces a lock's ancestor with that ancestor's own, doubling the distance,
    so a chain of n locks takes about log2(n) iterations. If an iteration resolves no locks, only cycles remain.
    """
    ancestors = materialize(
        links.select(
            "lock_id",
            col("prior_lock_id").alias("ancestor"),
            lit(1).cast("long").alias("steps"),
            lit(False).alias("is_rooted"),
        )
    )
    n_unresolved = None
    while True:
        unresolved = ancestors.where(~col("is_rooted"))
        prev_n_unresolved = n_unresolved
        n_unresolved = unresolved.count()
        if n_unresolved in (0, prev_n_unresolved):
            return ancestors
        hot_keys = (
            find_hot_keys(unresolved, "ancestor") if n_unresolved > HOT_KEY_ROWS else []
        )
        next_ancestors = ancestors.toDF(
            "ancestor", "next_ancestor", "next_steps", "next_is_rooted"
        )
        updated = salted_join(
            unresolved, next_ancestors, "ancestor", hot_keys, "left"
        ).select(
            "lock_id",
            coalesce("next_ancestor", "ancestor").alias("ancestor"),
            (col("steps") + null_to_zero("next_steps")).alias("steps"),
            coalesce("next_is_rooted", lit(True)).alias("is_rooted"),
        )
        ancestors = materialize(ancestors.where("is_rooted").unionByName(updated))


def find_changed_chains(stored: DataFrame, links: DataFrame) -> DataFrame:
    """Resolve roots for `links`, which must hold complete chains, and return the rows that differ from `stored`.

    Each row has a lock's link, its `chain_id` and `relock_depth` (both null when `in_loop`), and a `chain_key` that
    is the same for all locks in cycles. A stored lock that no longer has a link becomes its own root, so `stored`
    must be limited to the same chains.
    """
    unlinked = stored.select("lock_id").join(links, "lock_id", "left_anti")
    in_loop = null_to_false(~col("is_rooted"))
    chain_id = when(~in_loop, coalesce("ancestor", "lock_id"))
    chains = (
        links.join(_resolve_chain_roots(links), "lock_id")
        .unionByName(unlinked, allowMissingColumns=True)
        .select(
            *links.columns,
            chain_id.alias("chain_id"),
            when(~in_loop, null_to_zero("steps")).cast("int").alias("relock_depth"),
            in_loop.alias("in_loop"),
            coalesce(chain_id, lit("")).alias("chain_key"),
        )
    )
    return null_safe_filter_join(chains, stored, chains.columns, "left_anti")


def lock_chains(deliveries: DataFrame, locks: DataFrame) -> DataFrame:
    """Map every event to the borrower's original lock, through any number of relocks."""
    events = materialize(
        deduplicate_deliveries(deliveries, "lock_id", "event_ts", "prior_lock_id")
    )
    in_loop = null_to_false(~col("is_rooted"))
    original_locks = locks.select(
        col("lock_id").alias("root"),
        col("lock_ts").alias("original_lock_ts"),
        "original_upb",
    )
    lock_roots = materialize(
        events.select("lock_id")
        .distinct()
        .join(_resolve_chain_roots(parent_links(events)), "lock_id", "left")
        .withColumn("root", coalesce("ancestor", "lock_id"))
    )
    chains = lookup_join(lock_roots, original_locks, "root", "left").select(
        "lock_id",
        when(~in_loop, col("root")).alias("chain_id"),
        when(~in_loop, null_to_zero("steps")).cast("int").alias("relock_depth"),
        in_loop.alias("in_loop"),
        *[
            when(~in_loop, col(name)).alias(name)
            for name in ("original_lock_ts", "original_upb")
        ],
    )
    event_chains = salted_join(
        events.select("event_id", "lock_id"),
        chains,
        "lock_id",
        find_hot_keys(events, "lock_id"),
    )
    return event_chains.select("event_id", *chains.columns)
