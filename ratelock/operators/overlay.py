"""Apply the same-day overlay: the effect of live funding rates on each print's volume, sensitivity and coverage.

The overlay is a separate view. It modifies neither the prints nor the grid, and resets at the next start of day.

Dollar amounts are rounded per lock, so a new rate cannot be applied to a cell's total. Locks with the same cell, balance
and duration do round identically, so the book is passed as `terms`: rows that each represent `n_locks` such locks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from ratelock.codes import OPEN_STATUSES
from ratelock.functions.money import PROBABILITY, dv01, safe_divide, total, totals, usd
from ratelock.functions.nulls import null_to_zero
from ratelock.functions.times import PrintSchedule
from ratelock.operators.intraday import explode_spans
from ratelock.operators.skew import broadcast_if_small
from ratelock.sources.files import materialize

_CELL_KEYS = ("status_asof", "channel", "purpose", "product")
_ROUNDING_GROUP_KEYS = (
    *_CELL_KEYS,
    "hedge_coupon_bucket",
    "current_upb",
    "loan_eff_duration",
)
_USD_COLUMNS = ("pt_weighted_upb", "book_dv01_usd")


def get_overlay_terms(spans: DataFrame) -> DataFrame:
    """Select the overlay terms of open locks, one row per book span."""
    columns = (
        "print_no",
        "last_print_no",
        *_ROUNDING_GROUP_KEYS,
        lit(1).cast("long").alias("n_locks"),
        *_USD_COLUMNS,
    )
    return spans.where(col("status_asof").isin(*OPEN_STATUSES)).select(*columns)


def aggregate_opening_terms(spans: DataFrame) -> DataFrame:
    """Aggregate start-of-day terms into one row per group of locks that round identically."""
    opening_terms = get_overlay_terms(spans).where(col("print_no") == 0)
    return opening_terms.groupBy(*_ROUNDING_GROUP_KEYS).agg(
        count("*").alias("n_locks"), *totals(*_USD_COLUMNS)
    )


def build_incremental_terms(
    opening_terms: DataFrame, changed_spans: DataFrame, schedule: PrintSchedule
) -> DataFrame:
    """Build signed rows that sum to the full book's terms, from `opening_terms` and the locks changed since.

    The opening terms apply all day. Each changed lock is retracted from them and reinserted with its own spans.
    """
    retractions = aggregate_opening_terms(changed_spans).withColumns(
        {name: -col(name) for name in ("n_locks", *_USD_COLUMNS)}
    )
    full_day_span = {"print_no": lit(0), "last_print_no": lit(schedule.last)}
    return get_overlay_terms(changed_spans).unionByName(
        opening_terms.unionByName(retractions).withColumns(full_day_span)
    )


def _explode_minimums(minimums: Sequence[int]) -> Column:
    return explode(lit(sorted(set(minimums)))).alias("min_n")


def _shifts(
    terms: DataFrame, overlays: DataFrame, schedule: PrintSchedule
) -> DataFrame:
    """Compute affected lock counts and the change in weighted volume and DV01 per print, overlay and coupon.

    Each row of `terms` is valued once per distinct rate of its cell, rather than once per print.
    """
    upb = col("current_upb")
    rate = col("rate")
    n_locks = col("n_locks")
    span_shifts = (
        terms.join(
            broadcast_if_small(overlays.select(*_CELL_KEYS, "rate").distinct()),
            list(_CELL_KEYS),
        )
        .groupBy(
            *_CELL_KEYS,
            "rate",
            "print_no",
            "last_print_no",
            col("hedge_coupon_bucket").alias("coupon_bucket"),
        )
        .agg(
            F.sum(n_locks).alias("n_overlaid"),
            total(n_locks * usd(upb * rate) - col("pt_weighted_upb")).alias(
                "ptwlv_shift"
            ),
            total(
                n_locks * dv01(upb, "loan_eff_duration", rate) - col("book_dv01_usd")
            ).alias("dv01_shift"),
        )
    )
    print_shifts = explode_spans(span_shifts, schedule).withColumn(
        "print_ts", schedule.time_of(col("print_no"))
    )
    return print_shifts.join(overlays, ["print_ts", *_CELL_KEYS, "rate"])


def compute_overlay_positions(
    positions: DataFrame,
    terms: DataFrame,
    live_rates: DataFrame,
    schedule: PrintSchedule,
    minimums: Sequence[int],
) -> DataFrame:
    """Compute the position with and without the overlay, per minimum outcome count, market-hours print and coupon.

    `live_rates` holds `overlay_pt` and `n_outcomes` per print and parent cell. Open locks in cells that meet the minimum
    use that rate, rounded to six decimals, regardless of moneyness. Other locks, durations and the hedge are unchanged.
    Only prints present in `positions` are computed.
    """
    active_rates = live_rates.dropna(subset="overlay_pt").join(
        positions, "print_ts", "left_semi"
    )
    overlays = active_rates.withColumns(
        {"status_asof": col("status"), "rate": col("overlay_pt").cast(PROBABILITY)}
    )
    shifts = _shifts(
        terms,
        materialize(overlays.select("print_ts", *_CELL_KEYS, "rate", "n_outcomes")),
        schedule,
    )
    eligible_shifts = shifts.select("*", _explode_minimums(minimums)).where(
        col("n_outcomes") >= col("min_n")
    )
    sum_exprs = totals(
        "locked_ptwlv",
        "book_dv01_usd",
        "hedgeable_upb",
        "tba_short_upb",
        "ptwlv_shift",
        "dv01_shift",
    )
    group_keys = ("min_n", "print_ts", "coupon_bucket")
    return (
        positions.where(col("print_no") > 0)
        .select("*", _explode_minimums(minimums))
        .unionByName(eligible_shifts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            null_to_zero(F.sum("n_overlaid")).alias("n_overlaid"),
            *sum_exprs,
            count("locked_ptwlv").alias("n_printed"),
        )
        .where(col("n_printed") > 0)
        .select(
            *group_keys,
            "n_overlaid",
            "locked_ptwlv",
            usd(col("locked_ptwlv") + col("ptwlv_shift")).alias("overlay_ptwlv"),
            usd(col("book_dv01_usd") + col("dv01_shift")).alias("overlay_dv01_usd"),
            safe_divide("tba_short_upb", "hedgeable_upb").alias("pt_coverage"),
            safe_divide(
                "tba_short_upb", col("hedgeable_upb") + col("ptwlv_shift")
            ).alias("overlay_pt_coverage"),
        )
    )
