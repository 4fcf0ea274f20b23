"""Configurable business parameters and their defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal


@dataclass(frozen=True)
class PullThroughModel:
    """Parameters for fitting and applying the pull-through rate, the probability that a lock funds."""

    lookback_months: int = 12
    shrinkage: float = 40
    floor: Decimal = Decimal("0.05")
    cap: Decimal = Decimal("0.99")
    default_rate: Decimal = Decimal("0.75")
    default_duration: Decimal = Decimal("5.20")

    def __post_init__(self) -> None:
        if not 0 <= self.floor <= self.cap <= 1:
            raise ValueError(
                f"Clip bounds must be ordered within [0, 1]; got [{self.floor}, {self.cap}]"
            )
        if self.shrinkage < 0 or self.lookback_months < 0:
            raise ValueError("Shrinkage and lookback months cannot be negative")


@dataclass(frozen=True)
class GateLimits:
    """Data quality thresholds that a daily snapshot must meet before it is used for trading. Limits are inclusive."""

    min_pull_through: Decimal = Decimal("0.05")
    max_default_share: float = 0.20
    max_ptwlv_shock: float = 0.35
    coverage_low: float = 0.70
    coverage_high: float = 1.20


@dataclass(frozen=True)
class HedgePolicy:
    """Hedge tolerances and size limits for rebalancing trades."""

    coverage_low: Decimal = Decimal("0.70")
    coverage_high: Decimal = Decimal("1.20")
    max_net_dv01: Decimal = Decimal("0.05")
    lot_size: int = 250_000
    max_ticket: int = 25_000_000


@dataclass(frozen=True)
class PrintLimits:
    """Alert thresholds for intraday prints."""

    max_residual_share: Decimal = Decimal("0.10")
    tba_jump_pts: Decimal = Decimal("0.25")
    max_late_share: Decimal = Decimal("0.10")
    sheet_increment_pts: Decimal = Decimal("0.125")
    reconcile_tolerance: Decimal = Decimal("0.01")


@dataclass(frozen=True)
class VolumeResponse:
    """Prior estimate and uncertainty for the increase in log lock volume per point of price improvement.

    The defaults are an assumption: about 10% more volume per 0.125 points.
    """

    per_point: float = 0.8
    spread: float = 0.25


@dataclass(frozen=True)
class CreditBuckets:
    """Ascending upper bounds for bucketing loans: exclusive for FICO score, inclusive for loan-to-value."""

    fico_below: tuple[int, ...] = (660, 700, 740, 780)
    ltv_up_to: tuple[int, ...] = (60, 80, 90)


MODEL = PullThroughModel()
GATES = GateLimits()
POLICY = HedgePolicy()
PRINT_LIMITS = PrintLimits()
VOLUME_RESPONSE = VolumeResponse()
CREDIT_BUCKETS = CreditBuckets()

# Number of days before the close date that the nightly run reprocesses to pick up late-arriving history.
RESTATE_DAYS = 5

# The nightly run closes each day the following morning, at this offset from local midnight.
NIGHTLY_RUN_OFFSET = timedelta(hours=7, minutes=15)
NIGHTLY_RUN_TIMEZONE = "America/Los_Angeles"

# Concession budget, in basis points of monthly lock volume.
LEAKAGE_BUDGET_BPS = Decimal(6)

# Minimum same-day outcomes for a grid cell before its live funding rate is proposed as an overlay.
MIN_OVERLAY_OUTCOMES = 3

# How long before its expected funding time a closing counts as due on its warehouse facility.
CLOSING_HORIZON = timedelta(hours=4)

# Loans on a facility for at least this many days are aged and excluded from the borrowing base.
AGED_DAYS = 30

# Trailing windows, in days, for monitoring pull-through drift.
TREND_WINDOWS = (30, 90, 365)
