"""Standard desk reports. Each accepts stored mart tables or equivalent DataFrames computed on demand."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    count_if,
    lag,
    lit,
    row_number,
    to_date,
)

from ratelock.functions.money import safe_divide, total, totals, usd
from ratelock.functions.nulls import null_to_zero
from ratelock.functions.times import DateRange, truncate_to_month, start_of
from ratelock.operators.attribution import daily_waterfall, hedge_offset
from ratelock.operators.position import (
    compute_desk_position,
    net_dv01_share,
    pt_coverage,
)
from ratelock.operators.timeline import latest_per_key
from ratelock.operators.skew import lookup_join


def _filter_as_of_date(df: DataFrame, day: date) -> DataFrame:
    return df.where(col("as_of_date") == day)


def morning_sheet(position: DataFrame, day: date) -> DataFrame:
    """Return a one-row summary of the day's book volume, value and hedge coverage."""
    return compute_desk_position(_filter_as_of_date(position, day)).select(
        "as_of_date",
        col("locked_upb_gross").alias("locked_upb"),
        col("locked_ptwlv").alias("ptwlv"),
        "hfs_upb",
        "hedgeable_upb",
        "book_mtm_usd",
        "hedge_mtm_usd",
        "net_mtm_usd",
        "book_dv01_usd",
        "hedge_dv01_usd",
        "pt_coverage",
        "duration_coverage",
        "net_dv01_pct",
    )


def coupon_drill(position: DataFrame, day: date) -> DataFrame:
    """Return the day's hedge coverage per coupon, ranked by absolute DV01 mismatch, largest first."""
    balance_cols = (
        "locked_ptwlv",
        "hfs_upb",
        "tba_short_upb",
        "book_dv01_usd",
        "hedge_dv01_usd",
    )
    mismatch_window = Window.orderBy(
        F.abs("net_dv01_pct").desc_nulls_last(), asc_nulls_last("coupon_bucket")
    )
    return (
        _filter_as_of_date(position, day)
        .select("coupon_bucket", *balance_cols, pt_coverage(), net_dv01_share())
        .select(
            "coupon_bucket",
            row_number().over(mismatch_window).alias("mismatch_rank"),
            *balance_cols,
            "pt_coverage",
            "net_dv01_pct",
        )
    )


def summarize_book_by_note_and_moneyness(
    book_with_note_structure: DataFrame, day: date
) -> DataFrame:
    """Summarize the day's book by channel, note structure and moneyness, with the share scored at the default rate."""
    n_locks = count("*")
    return (
        _filter_as_of_date(book_with_note_structure, day)
        .groupBy("channel", "note_structure_code", "rate_itm_bucket")
        .agg(
            n_locks.alias("lock_count"),
            total("current_upb").alias("locked_upb"),
            total("pt_weighted_upb").alias("ptwlv"),
            total("econ_usd").alias("econ_usd"),
            safe_divide(F.sum("pt_forecast"), n_locks).alias("avg_pt"),
            safe_divide(count_if(col("pt_source") == "default"), n_locks).alias(
                "default_pt_share"
            ),
        )
    )


def book_by_forecast_source(book: DataFrame, day: date) -> DataFrame:
    """Summarize the day's book by forecast source, such as leaf cell, parent cell or default rate."""
    return (
        _filter_as_of_date(book, day)
        .groupBy("pt_source")
        .agg(
            count("*").alias("n_locks"),
            total("current_upb").alias("upb"),
            total("pt_weighted_upb").alias("ptwlv"),
            safe_divide(F.sum("pt_forecast"), count("*")).alias("avg_pt"),
        )
    )


def build_waterfall_report(
    channel_attribution: DataFrame, days: DateRange
) -> DataFrame:
    """Build the daily P&L waterfall over `days`, with the residual as a share of each day's change in value."""
    waterfall = daily_waterfall(channel_attribution.where(days.covers("as_of_date")))
    return waterfall.withColumn(
        "residual_share", F.abs(safe_divide("pnl_residual", "d_econ"))
    )


def compute_hedge_mark_offset(
    waterfall: DataFrame, hedge_marks: DataFrame
) -> DataFrame:
    """Compute the share of each day's market move offset by the hedge's mark-to-market, excluding pair-off cash."""
    hedge_mtm = col("hedge_mtm_usd")
    return (
        waterfall.join(hedge_marks.select("as_of_date", "hedge_mtm_usd"), "as_of_date")
        .withColumn(
            "d_hedge_mark",
            usd(hedge_mtm - lag(hedge_mtm).over(Window.orderBy("as_of_date"))),
        )
        .select(
            "as_of_date",
            "d_econ",
            "d_hedge_mark",
            hedge_offset(col("d_hedge_mark")).alias("offset_ratio"),
        )
    )


def summarize_gain_by_month_and_channel(
    gains: DataFrame, report_date: date, months: int = 6
) -> DataFrame:
    """Summarize gain on sale by month and channel. Loans with unknown economics still count toward sold volume."""
    sold_upb = total("sold_upb")
    return (
        gains.where(col("sale_date") >= add_months(lit(report_date), -months))
        .groupBy(truncate_to_month("sale_date").alias("sale_month"), "channel")
        .agg(
            count("*").alias("n_loans"),
            *totals("sold_upb", "gos_usd"),
            (10_000 * safe_divide(total("gos_usd"), sold_upb)).alias("gos_bps"),
            *[
                safe_divide(
                    null_to_zero(F.sum(col("sold_upb") * col(name))), sold_upb
                ).alias(f"wavg_{name}")
                for name in ("locked_margin_pts", "slippage_pts")
            ],
        )
    )


def get_recent_vintages(
    vintages: DataFrame,
    dimensions: Mapping[str, DataFrame],
    report_date: date,
    months: int = 12,
) -> DataFrame:
    """Return recent lock-to-fund vintages, enriched with their channel and purpose groups."""
    recent = vintages.where(
        col("lock_month") >= truncate_to_month(add_months(lit(report_date), -months))
    )
    for name in ("channel", "purpose"):
        recent = recent.join(
            dimensions[name].select(col(f"{name}_code").alias(name), f"{name}_group"),
            name,
            "left",
        )
    return recent.select(
        "lock_month",
        "channel",
        "product",
        "purpose",
        "channel_group",
        "purpose_group",
        "lock_count",
        "funded_count",
        "locked_upb",
        "funded_upb",
        "pt_vol",
        "pt_count",
    )


def build_pricing_replay(
    lock_records: DataFrame, loans: DataFrame, since: date
) -> DataFrame:
    """Compare the credit attributes used to price each recent lock with their current values in `loans`."""
    current_credit = loans.select(
        "loan_id", col("fico").alias("fico_now"), col("ltv").alias("ltv_now")
    )
    return lookup_join(
        lock_records.where(col("as_of_ts") >= start_of(since)),
        current_credit,
        "loan_id",
        "left",
    ).select(
        "loan_id",
        "as_of_ts",
        to_date("as_of_ts").alias("lock_elig_date"),
        col("fico").alias("fico_at_lock"),
        "fico_now",
        col("ltv").alias("ltv_at_lock"),
        "ltv_now",
        "llpa_pts",
        "note_structure_code",
        "occupancy_code",
        "property_type_code",
    )


def line_utilization(
    balances: DataFrame, facilities: DataFrame, day: date
) -> DataFrame:
    """Return each credit line's utilization on `day`, with its current terms."""
    current_terms = facilities.where("is_current").select(
        "facility_code", "advance_rate", "spread_bps"
    )
    return (
        _filter_as_of_date(balances, day)
        .join(current_terms, "facility_code", "left")
        .select(
            "facility_code",
            "committed_capacity",
            "outstanding",
            "available",
            "aging_30plus_upb",
            safe_divide("outstanding", "committed_capacity").alias("utilization"),
            "advance_rate",
            "spread_bps",
        )
    )


def compare_print_to_close(
    prints: DataFrame, position: DataFrame, close_date: date
) -> DataFrame:
    """Compare each coupon's latest print with its position on `close_date`, using a null-safe join on coupon."""

    def metric_cols(suffix: str) -> list:
        return [
            col("locked_ptwlv").alias(f"ptwlv_{suffix}"),
            pt_coverage().alias(f"pt_coverage_{suffix}"),
        ]

    latest_prints = latest_per_key(
        prints.select("coupon_bucket", "print_ts", *metric_cols("now")),
        ["coupon_bucket"],
        ["print_ts"],
    )
    closing_position = _filter_as_of_date(position, close_date).select(
        col("coupon_bucket").alias("closed_coupon"), *metric_cols("sod")
    )
    return latest_prints.join(
        closing_position, col("coupon_bucket").eqNullSafe(col("closed_coupon")), "left"
    ).select(
        "coupon_bucket",
        "print_ts",
        "ptwlv_now",
        "ptwlv_sod",
        usd(col("ptwlv_now") - col("ptwlv_sod")).alias("d_ptwlv"),
        "pt_coverage_now",
        "pt_coverage_sod",
    )
