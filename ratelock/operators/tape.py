"""Parsing, classification and aggregation of an affiliate's lock tape."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower, when

from ratelock.codes import FALLOUT_STATUSES, FUNDED, OPEN_STATUSES, SOLD
from ratelock.functions.money import PROBABILITY, safe_divide, total, totals, usd
from ratelock.functions.nulls import null_to_zero
from ratelock.operators.scoring import score_on, with_moneyness
from ratelock.operators.skew import find_hot_keys, salted_join
from ratelock.operators.timeline import earliest, latest_per_key
from ratelock.settings import MODEL, PullThroughModel
from ratelock.sources.csv_lines import parse_csv_lines
from ratelock.sources.landing import LINE_ORDER, filter_accepted

TAPE_FEED = "lock_tape"
TAPE_SCHEMA = """
    application_id string, lock_id string, lock_date date, status string, channel string, product string,
    purpose string, coupon_bucket string, upb decimal(18,2), lock_net_price decimal(12,6),
    borrower_buy_price decimal(12,6), net_price_current decimal(12,6), pt_forecast decimal(8,6), remark string"""

EVENT_FEED = "tape_events"
TAPE_EVENT_SCHEMA = """
    event_id string, chain_id string, event_ts timestamp, event_type string, upb decimal(18,2),
    margin_give_pts decimal(12,6)"""


def parse_tape(lines: DataFrame) -> DataFrame:
    """Parse the tape's landed lines into records, including rejected ones."""
    records = parse_csv_lines(
        lines.where(col("feed") == TAPE_FEED), TAPE_SCHEMA, ["application_id"]
    )
    return records.withColumn("status", lower("status"))


def get_current_tape(records: DataFrame) -> DataFrame:
    """Return the latest accepted record per application, so that correction files supersede earlier records."""
    return latest_per_key(filter_accepted(records), ["application_id"], LINE_ORDER)


def parse_tape_events(
    lines: DataFrame, schema: str | None = TAPE_EVENT_SCHEMA
) -> DataFrame:
    """Parse the event log's landed lines into records. Types are inferred if `schema` is None."""
    return parse_csv_lines(
        lines.where(col("feed") == EVENT_FEED), schema, ["event_id", "event_ts"]
    )


def match_events_to_applications(records: DataFrame, tape: DataFrame) -> DataFrame:
    """Left join each event's latest accepted record to the application whose `lock_id` matches its `chain_id`."""
    locked_applications = tape.where(col("lock_id").isNotNull()).select(
        col("lock_id").alias("chain_id"), "application_id", "lock_date", "channel"
    )
    events = latest_per_key(filter_accepted(records), ["event_id"], LINE_ORDER)
    application_by_chain = earliest(
        locked_applications, ["chain_id"], ["application_id"]
    )
    return salted_join(
        events,
        application_by_chain,
        "chain_id",
        find_hot_keys(records, "chain_id"),
        "left",
    )


def book_class() -> Column:
    """Derive an application's book class from its status. One that never locked is `funnel` and carries no risk."""
    status = col("status")
    return (
        when(col("lock_id").isNull(), "funnel")
        .when(status.isin(*OPEN_STATUSES), "open")
        .when(status == FUNDED, "hfs")
        .when(status == SOLD, "sold")
        .when(status.isin(*FALLOUT_STATUSES), "out")
        .otherwise("unknown")
    )


def _has_book_class(*classes: str) -> Column:
    return col("book_class").isin(*classes)


def classify_applications(
    tape: DataFrame, grids: DataFrame, as_of_date: date, model: PullThroughModel = MODEL
) -> DataFrame:
    """Classify each application and weight its UPB by the desk's pull-through grid rather than the tape's forecast."""
    locks = tape.withColumn("book_class", book_class()).withColumnsRenamed(
        {"status": "status_asof", "pt_forecast": "tape_pt"}
    )
    pt_used = (
        when(_has_book_class("open"), col("pt_forecast"))
        .when(_has_book_class("hfs"), 1)
        .when(_has_book_class("out"), 0)
        .cast(PROBABILITY)
    )
    return score_on(with_moneyness(locks), grids, as_of_date, model).select(
        "application_id",
        "book_class",
        "coupon_bucket",
        *[
            when(_has_book_class("open"), col(name)).alias(name)
            for name in ("rate_itm_bucket", "pt_source")
        ],
        "upb",
        usd(col("upb") * pt_used).alias("pt_weighted_upb"),
        pt_used.alias("pt_used"),
        "tape_pt",
        when(col("pt_source") == "leaf", col("cell_pt")).alias("grid_pt"),
    )


def check_against_grid(classified_df: DataFrame) -> DataFrame:
    """Check whether the tape's pull-through for each open lock matches its leaf cell in the grid."""
    outcome = (
        when(col("grid_pt").isNull(), "no_leaf")
        .when(col("tape_pt").isNull(), "no_tape_value")
        .when(col("tape_pt") == col("grid_pt"), "match")
        .otherwise("mismatch")
    )
    return classified_df.where(_has_book_class("open")).select(
        "application_id",
        "rate_itm_bucket",
        outcome.alias("outcome"),
        "tape_pt",
        "grid_pt",
    )


def build_coupon_report(classified_df: DataFrame) -> DataFrame:
    """Aggregate the tape's locks by coupon, with a total row. The tape has no hedge data, so a full hedge is assumed."""
    is_funded = _has_book_class("hfs", "sold")
    is_resolved = _has_book_class("hfs", "sold", "out")
    count_conditions = {
        "n_locks": lit(True),
        "n_open": _has_book_class("open"),
        "n_default": col("pt_source") == "default",
        "n_funded": is_funded,
        "n_resolved": is_resolved,
    }
    volumes = {
        "locked_upb": when(_has_book_class("open"), col("upb")),
        "ptwlv": when(_has_book_class("open"), col("pt_weighted_upb")),
        "hfs_upb": when(_has_book_class("hfs"), col("upb")),
        "sold_upb": when(_has_book_class("sold"), col("upb")),
        "resolved_upb": when(is_resolved, col("upb")),
    }
    coupon_totals = (
        classified_df.where(_has_book_class("open") | is_resolved)
        .groupBy("coupon_bucket")
        .agg(
            lit(False).alias("is_total"),
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            *[total(amount).alias(name) for name, amount in volumes.items()],
        )
    )
    grand_total = coupon_totals.agg(
        lit(True).alias("is_total"),
        *[null_to_zero(F.sum(name)).alias(name) for name in count_conditions],
        *totals(*volumes),
    )
    return coupon_totals.unionByName(grand_total, allowMissingColumns=True).select(
        "is_total",
        "coupon_bucket",
        "n_locks",
        "locked_upb",
        "ptwlv",
        "hfs_upb",
        "sold_upb",
        usd(col("ptwlv") + col("hfs_upb")).alias("assumed_short_upb"),
        safe_divide("n_default", "n_open").alias("default_pt_share"),
        safe_divide("n_funded", "n_resolved").alias("l2f_count"),
        safe_divide(col("hfs_upb") + col("sold_upb"), "resolved_upb").alias("l2f_vol"),
    )


def compute_funnel(tape: DataFrame) -> DataFrame:
    """Compute application-to-lock conversion per channel, and lock-to-fund conversion among resolved locks."""
    n_locked = count_if(~_has_book_class("funnel"))
    n_resolved = count_if(_has_book_class("hfs", "sold", "out"))
    n_funded = count_if(_has_book_class("hfs", "sold"))
    return (
        tape.withColumn("book_class", book_class())
        .groupBy("channel")
        .agg(
            count("*").alias("n_applications"),
            n_locked.alias("n_locked"),
            n_resolved.alias("n_resolved"),
            n_funded.alias("n_funded"),
            total(when(_has_book_class("funnel"), col("upb"))).alias("unlocked_upb"),
            safe_divide(n_locked, count("*")).alias("lock_rate"),
            safe_divide(n_funded, n_resolved).alias("l2f_count"),
        )
    )
