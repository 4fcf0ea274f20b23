"""Desk alerts and recommendations for each print. Tickets are drafts and are never executed automatically."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    date_format,
    greatest,
    lag,
    least,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from ratelock.codes import CLOSING_STATUSES, OPEN_STATUSES, SHOPPING_BUCKETS
from ratelock.functions.money import POINTS, safe_divide, total, totals, usd
from ratelock.functions.nulls import null_to_false, null_to_zero
from ratelock.functions.times import PrintSchedule, start_of
from ratelock.operators.events import EVENT_ORDER, events_closing_within
from ratelock.operators.intraday import PRINT_WATERFALL, state_spans, explode_spans
from ratelock.operators.marks import forward_fill_marks_by_print
from ratelock.operators.position import (
    is_coverage_breach,
    compute_desk_position,
    is_dv01_breach,
)
from ratelock.operators.timeline import explode_range
from ratelock.settings import (
    CLOSING_HORIZON,
    POLICY,
    PRINT_LIMITS,
    HedgePolicy,
    PrintLimits,
)

_ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def attribution_since_last_print(attribution: DataFrame) -> DataFrame:
    """Filter the attribution to the waterfalls between consecutive prints."""
    return attribution.where(col("basis") == "last_print")


def flash_status(
    positions: DataFrame,
    attribution: DataFrame,
    marks: DataFrame,
    events: DataFrame,
    schedule: PrintSchedule,
    policy: HedgePolicy = POLICY,
    limits: PrintLimits = PRINT_LIMITS,
) -> DataFrame:
    """Return OK, WARN or FAIL and trigger codes per print, flagged provisional if too much volume arrived late.

    `events` must already be assigned to prints. Only an unexplained move (`is_dirty`) results in FAIL.
    """
    price = col("tba_price_pts")
    price_jumps = (
        forward_fill_marks_by_print(marks, schedule)
        .withColumn(
            "jump",
            F.abs(
                price
                - lag(price).over(
                    Window.partitionBy("coupon_bucket").orderBy("print_no")
                )
            ),
        )
        .groupBy(schedule.time_of(col("print_no")).alias("print_ts"))
        .agg(F.max("jump").alias("largest_jump"))
    )
    late_upb = total(when(col("late_arrival_ind"), col("upb")))
    provisional_flags = (
        events.where(col("print_date") == schedule.day)
        .groupBy("print_ts")
        .agg((late_upb > total("upb") * limits.max_late_share).alias("provisional"))
    )
    triggers = {
        "COVERAGE": is_coverage_breach(policy),
        "DIRTY": col("is_dirty"),
        "NET_DV01": is_dv01_breach(policy),
        "TBA_JUMP": col("largest_jump") >= limits.tba_jump_pts,
    }
    trigger_codes = array_compact(
        array(*[when(condition, code) for code, condition in sorted(triggers.items())])
    )
    return (
        attribution_since_last_print(attribution)
        .join(compute_desk_position(positions, "print_ts"), "print_ts", "left")
        .join(price_jumps, "print_ts", "left")
        .join(provisional_flags, "print_ts", "left")
        .select(
            "print_ts",
            when(col("is_dirty"), "FAIL")
            .when(size(trigger_codes) > 0, "WARN")
            .otherwise("OK")
            .alias("status"),
            trigger_codes.alias("trigger_codes"),
            null_to_false(col("provisional")).alias("provisional"),
            "pt_coverage",
            "net_dv01_pct",
        )
    )


def draft_tickets(
    positions: DataFrame, attribution: DataFrame, policy: HedgePolicy = POLICY
) -> DataFrame:
    """Draft a sell or pair-off ticket, in whole lots, for each print and coupon that breaches the policy.

    Tickets on a dirty print are frozen unless they bring coverage back within the policy band.
    """
    short_upb = col("tba_short_upb")
    hedgeable_upb = col("hedgeable_upb")
    book_dv01 = col("book_dv01_usd")
    hedge_dv01 = col("hedge_dv01_usd")
    breaches_coverage = (short_upb < hedgeable_upb * policy.coverage_low) | (
        short_upb > hedgeable_upb * policy.coverage_high
    )
    breaches_dv01 = (
        (book_dv01 > 0)
        & (hedge_dv01 > 0)
        & (F.abs(book_dv01 - hedge_dv01) > book_dv01 * policy.max_net_dv01)
    )

    # Keep the hedge gap as a fraction so that an exact multiple of the lot size does not lose a lot to rounding.
    gap_numerator = when(breaches_coverage, hedgeable_upb - short_upb).otherwise(
        short_upb * (book_dv01 - hedge_dv01)
    )
    gap_denominator = when(breaches_coverage, 1).otherwise(hedge_dv01)
    whole_lots = call_function(
        "div", F.abs(gap_numerator), gap_denominator * policy.lot_size
    )
    notional = usd(
        least(whole_lots, lit(policy.max_ticket // policy.lot_size)) * policy.lot_size
    )

    restores_coverage = null_to_false(
        (col("reason") == "COVERAGE") & ~is_coverage_breach(policy, "coverage_after")
    )
    return (
        positions.where(
            col("coupon_bucket").isNotNull() & (breaches_coverage | breaches_dv01)
        )
        .join(
            attribution_since_last_print(attribution).select("print_ts", "is_dirty"),
            "print_ts",
        )
        .select(
            "print_ts",
            "coupon_bucket",
            when(breaches_coverage, "COVERAGE").otherwise("NET_DV01").alias("reason"),
            when(notional == 0, "NONE")
            .when(gap_numerator > 0, "SELL")
            .otherwise("PAIR_OFF")
            .alias("ticket_action"),
            notional.alias("ticket_notional"),
            safe_divide(
                short_upb + when(gap_numerator > 0, notional).otherwise(-notional),
                hedgeable_upb,
            ).alias("coverage_after"),
            "is_dirty",
        )
        .withColumn("frozen", col("is_dirty") & ~restores_coverage)
        .drop("is_dirty")
    )


def is_actionable() -> Column:
    """Return whether a draft ticket proposes a trade and is not frozen."""
    return ~col("frozen") & (col("ticket_action") != "NONE")


def with_disposition(tickets: DataFrame, is_trusted: bool) -> DataFrame:
    """Return tickets that propose a trade, marked `drafted` or `frozen`, or all `withheld` if the day is untrusted."""
    disposition = (
        when(col("frozen"), "frozen").otherwise("drafted")
        if is_trusted
        else lit("withheld")
    )
    return tickets.where(col("ticket_action") != "NONE").withColumn(
        "disposition", disposition
    )


def shoppers(spans: DataFrame) -> DataFrame:
    """Aggregate the count, balance and margin of open locks likely to rate-shop, per print span and coupon."""
    return (
        spans.where(
            col("status_asof").isin(*OPEN_STATUSES)
            & col("rate_itm_bucket").isin(*SHOPPING_BUCKETS)
        )
        .groupBy(
            "print_no",
            "last_print_no",
            col("hedge_coupon_bucket").alias("coupon_bucket"),
        )
        .agg(
            count("*").alias("n_locks"),
            *totals("current_upb", "expected_lock_margin_usd"),
        )
    )


def shoppers_at_opening(spans: DataFrame) -> DataFrame:
    """Return the start-of-day `shoppers` totals per coupon."""
    opening_spans = spans.where(col("print_no") == 0).withColumn(
        "last_print_no", lit(0)
    )
    return shoppers(opening_spans).drop("print_no", "last_print_no")


def incremental_shoppers(
    opening_totals: DataFrame, changed_spans: DataFrame, schedule: PrintSchedule
) -> DataFrame:
    """Return signed rows that sum to the full book's `shoppers`, from `opening_totals` and the locks changed since.

    The opening totals apply all day. Each changed lock is subtracted from them and added back with its own spans.
    """
    negated_cols = {
        name: -col(name) for name in opening_totals.columns if name != "coupon_bucket"
    }
    unchanged_totals = opening_totals.unionByName(
        shoppers_at_opening(changed_spans).withColumns(negated_cols)
    )
    full_day_span = {"print_no": lit(0), "last_print_no": lit(schedule.last)}
    return shoppers(changed_spans).unionByName(
        unchanged_totals.withColumns(full_day_span)
    )


def sheet_exposure(
    spans: DataFrame,
    marks: DataFrame,
    schedule: PrintSchedule,
    limits: PrintLimits = PRINT_LIMITS,
) -> DataFrame:
    """Return the margin at risk from rate shopping and the sheet roll for coupons that moved a full increment today."""
    return sheet_exposure_from_totals(shoppers(spans), marks, schedule, limits)


def sheet_exposure_from_totals(
    shopper_totals: DataFrame,
    marks: DataFrame,
    schedule: PrintSchedule,
    limits: PrintLimits = PRINT_LIMITS,
) -> DataFrame:
    """Compute `sheet_exposure` from pre-aggregated `shoppers` totals."""
    increment = limits.sheet_increment_pts
    price = col("tba_price_pts")
    opening_price = F.max(when(col("print_no") == 0, price)).over(
        Window.partitionBy("coupon_bucket")
    )
    price_moves = (
        forward_fill_marks_by_print(marks, schedule)
        .withColumn("move_pts", (price - opening_price).cast(POINTS))
        .where((col("print_no") > 0) & (F.abs("move_pts") >= increment))
    )
    return (
        price_moves.join(
            explode_spans(shopper_totals, schedule),
            ["print_no", "coupon_bucket"],
            "left",
        )
        .groupBy(
            schedule.time_of(col("print_no")).alias("print_ts"),
            "coupon_bucket",
            "move_pts",
        )
        .agg(
            when(col("move_pts") > 0, increment)
            .otherwise(-increment)
            .cast(POINTS)
            .alias("roll_pts"),
            null_to_zero(F.sum("n_locks")).alias("n_locks"),
            total("current_upb").alias("exposed_upb"),
            total("expected_lock_margin_usd").alias("margin_at_risk_usd"),
        )
    )


def _closings_due(
    deliveries: DataFrame, schedule: PrintSchedule, horizon: timedelta
) -> DataFrame:
    value_cols = ("status", "facility_code", "expected_fund_ts", "upb")
    events = events_closing_within(
        deliveries, schedule.days, horizon, "event_ts", *value_cols
    )
    closing_spans = (
        state_spans(events, EVENT_ORDER, value_cols, schedule)
        .select("print_no", "last_print_no", "state.*")
        .where(
            col("status").isin(*CLOSING_STATUSES)
            & (col("expected_fund_ts") > start_of(schedule.day))
        )
    )
    print_ts = schedule.time_of(col("print_no"))
    expected_fund_ts = col("expected_fund_ts")
    return (
        explode_spans(closing_spans, schedule)
        .where((expected_fund_ts > print_ts) & (expected_fund_ts <= print_ts + horizon))
        .groupBy("print_no", "facility_code")
        .agg(count("*").alias("n_due"), total("upb").alias("due_upb"))
    )


def line_headroom(
    balances: DataFrame,
    fundings: DataFrame,
    deliveries: DataFrame,
    schedule: PrintSchedule,
    horizon: timedelta = CLOSING_HORIZON,
) -> DataFrame:
    """Compare each credit line's available capacity with the closings due within `horizon`, per print.

    Today's fundings reduce capacity immediately; repayments only restore it overnight.
    """
    join_keys = ["print_no", "facility_code"]
    funded_today = (
        fundings.where(col("fund_ts") >= start_of(schedule.day))
        .distinct()
        .groupBy(
            greatest(schedule.number_of("fund_ts"), lit(1)).alias("print_no"),
            "facility_code",
        )
        .agg(*totals("funded_upb"))
    )
    cumulative_funded = null_to_zero(
        F.sum("funded_upb").over(
            Window.partitionBy("facility_code").orderBy("print_no")
        )
    )
    return (
        balances.where(col("as_of_date") == schedule.previous_day)
        .withColumn("print_no", explode_range(lit(1), lit(schedule.last)))
        .join(funded_today, join_keys, "left")
        .join(_closings_due(deliveries, schedule, horizon), join_keys, "left")
        .select(
            schedule.time_of(col("print_no")).alias("print_ts"),
            "facility_code",
            null_to_zero("n_due").alias("n_due"),
            usd(col("available") - cumulative_funded).alias("available_usd"),
            null_to_zero("due_upb").alias("due_upb"),
        )
        .withColumn("headroom_usd", usd(col("available_usd") - col("due_upb")))
        .withColumn("is_short", col("headroom_usd") < 0)
    )


def build_decision_records(
    status: DataFrame,
    positions: DataFrame,
    attribution: DataFrame,
    tickets: DataFrame,
    schedule: PrintSchedule,
) -> DataFrame:
    """Build one JSON record per print with its status, position, attribution and actionable tickets."""

    def get_basis_value(basis: str, value: Column) -> Column:
        return F.max(when(col("basis") == basis, value))

    pnl_by_print = attribution.groupBy("print_ts").agg(
        get_basis_value("sod", col("net_pnl")).alias("net_pnl"),
        get_basis_value("last_print", struct(*PRINT_WATERFALL)).alias("attribution"),
    )
    ticket_cols = (
        "coupon_bucket",
        "reason",
        "ticket_action",
        "ticket_notional",
        "coverage_after",
    )
    ticket = struct(*ticket_cols, lit(False).alias("auto_execute"))
    # The collected list is bounded because a print has at most one ticket per coupon.
    actionable_tickets = (
        tickets.where(is_actionable())
        .groupBy("print_ts")
        .agg(sort_array(collect_list(ticket)).alias("tickets"))
    )
    recommendations = coalesce("tickets", array())
    record = struct(
        date_format("print_ts", _ISO_UTC).alias("print_ts"),
        date_format(lit(start_of(schedule.day)), _ISO_UTC).alias("sod_ts"),
        "status",
        "provisional",
        "trigger_codes",
        struct(
            "locked_ptwlv", "hfs_upb", "pt_coverage", "net_dv01_pct", "net_pnl"
        ).alias("position"),
        "attribution",
        recommendations.alias("recommendations"),
    )
    return (
        status.join(
            positions.groupBy("print_ts").agg(*totals("locked_ptwlv", "hfs_upb")),
            "print_ts",
            "left",
        )
        .withColumns({name: null_to_zero(name) for name in ("locked_ptwlv", "hfs_upb")})
        .join(pnl_by_print, "print_ts", "left")
        .join(actionable_tickets, "print_ts", "left")
        .select(
            "print_ts",
            "status",
            size(recommendations).cast("long").alias("n_recommendations"),
            to_json(record).alias("record_json"),
        )
    )
