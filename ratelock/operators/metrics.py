"""Governed measures, in three metric sets that are kept separate because their grains differ.

Callers select measures by name. Each measure defines its own aggregation: flows are summed, balances
come from a period's first or last date, and ratios are computed after summing.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, grouping, max_by, min_by, when

from ratelock.functions.money import safe_divide, total, totals
from ratelock.functions.nulls import null_to_zero
from ratelock.functions.times import explode_periods, truncate_to_month
from ratelock.operators.attribution import WATERFALL, hedge_offset

LOAN_DIMENSIONS = ("sale_month", "lock_month", "channel", "product", "purpose")


def _validate_names(
    kind: str, names: Collection[str], valid_names: Collection[str]
) -> None:
    unknown = [name for name in names if name not in valid_names]
    if unknown:
        raise ValueError(
            f"Not among the {kind}: {', '.join(unknown)}. Choose from {', '.join(valid_names)}"
        )


def _select_measures(
    metric_set: str, measure_exprs: Mapping[str, Column], names: Sequence[str] | None
) -> list[Column]:
    _validate_names(f"{metric_set} measures", names or (), measure_exprs)
    return [measure_exprs[name].alias(name) for name in names or measure_exprs]


def _aggregate_by_period(
    daily_df: DataFrame, grains: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    return (
        daily_df.select("*", explode_periods("as_of_date", grains))
        .groupBy("grain", "period_start")
        .agg(*measures)
    )


def position_metrics(
    desk_position: DataFrame,
    grains: Sequence[str],
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Return the desk position as of each period's last date, with ratios as percentages."""
    balances = {
        "locked_upb": col("locked_upb_gross"),
        "ptwlv": col("locked_ptwlv"),
        "hfs_upb": col("hfs_upb"),
        "net_mtm_usd": col("net_mtm_usd"),
        "pt_coverage_pct": 100 * col("pt_coverage"),
        "duration_coverage_pct": 100 * col("duration_coverage"),
        "net_dv01_pct": 100 * col("net_dv01_pct"),
    }
    measure_exprs = {
        name: max_by(balance, "as_of_date") for name, balance in balances.items()
    }
    return _aggregate_by_period(
        desk_position,
        grains,
        [
            F.max("as_of_date").alias("last_date"),
            *_select_measures("position", measure_exprs, measures),
        ],
    )


def attribution_metrics(
    waterfall: DataFrame, grains: Sequence[str], measures: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate the desk's daily P&L waterfall by period."""
    hedge_pnl = total("hedge_pnl_total")
    measure_exprs = {
        "econ_sod": min_by("econ_sod", "as_of_date"),
        "econ_eod": max_by("econ_eod", "as_of_date"),
        **{name: total(name) for name in WATERFALL},
        "hedge_pnl": hedge_pnl,
        "net_desk_pnl": total("net_desk_pnl"),
        "hedge_offset_ratio": hedge_offset(
            hedge_pnl, total("pnl_market") + total("pnl_pt_revision")
        ),
    }
    return _aggregate_by_period(
        waterfall, grains, _select_measures("attribution", measure_exprs, measures)
    )


def loan_metrics(
    gains: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str] | None = None,
    subtotals: bool = False,
) -> DataFrame:
    """Aggregate gain on sale by the given dimensions, weighted by funded principal.

    With `subtotals`, the result has rows for every subset of the dimensions, labeled in `grouped_by`.
    Loans are pre-aggregated once at the finest grain, and the cube is computed from those sums.
    """
    _validate_names("loan economics dimensions", dimensions, LOAN_DIMENSIONS)
    points_exprs = {
        "locked_margin_bps": col("locked_margin_pts"),
        "slippage_bps": col("slippage_pts"),
        "hedge_bps": 100 * safe_divide("pairoff_pnl_usd", "sold_upb"),
        "carry_bps": 100 * safe_divide("carry_usd", "sold_upb"),
        "srp_bps": col("srp_pts"),
    }
    total_funded_upb = total("funded_upb")
    measure_exprs = {
        "sold_upb": total_funded_upb,
        "gos_usd": total("gos_usd"),
        "gos_bps": 10_000 * safe_divide(total("gos_usd"), total_funded_upb),
        **{
            name: 100 * safe_divide(null_to_zero(F.sum(name)), total_funded_upb)
            for name in points_exprs
        },
    }
    selected_measures = _select_measures("loan economics", measure_exprs, measures)
    pre_aggregated = (
        gains.withColumns(
            {
                "sale_month": truncate_to_month("sale_date"),
                "lock_month": truncate_to_month("lock_date"),
            }
        )
        .groupBy(*dimensions)
        .agg(
            *totals("funded_upb", "gos_usd"),
            *[
                F.sum(col("funded_upb") * value).alias(name)
                for name, value in points_exprs.items()
            ],
        )
    )
    if not (subtotals and dimensions):
        return pre_aggregated.groupBy(*dimensions).agg(*selected_measures)
    grouped_by = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in dimensions]
    )
    cubed = pre_aggregated.cube(*dimensions).agg(
        *selected_measures, grouped_by.alias("grouped_by")
    )
    return cubed.select("grouped_by", *cubed.columns[:-1])
