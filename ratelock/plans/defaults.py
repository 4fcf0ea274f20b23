"""Default reporting calendar and desk parameters for the predefined queries."""

from datetime import date, timedelta
from decimal import Decimal

from ratelock.functions.times import DateRange, PrintSchedule
from ratelock.settings import MIN_OVERLAY_OUTCOMES, HedgePolicy

LAST_CLOSE = date(2026, 6, 30)
LIVE_DAY = date(2026, 7, 1)
HISTORY = DateRange(date(2025, 3, 1), LAST_CLOSE)
PRINTS = PrintSchedule(LIVE_DAY)

# Dates processed sequentially by the nightly close job.
NIGHTLY_CLOSE_DATES = (date(2026, 6, 28), date(2026, 6, 29), LAST_CLOSE)

HOLIDAYS = (
    date(2025, 5, 26),
    date(2025, 7, 4),
    date(2025, 9, 1),
    date(2025, 11, 27),
    date(2025, 12, 25),
    date(2026, 1, 1),
    date(2026, 5, 25),
)

# Hedge policy versions, keyed by effective date.
POLICIES = {
    date(2025, 4, 1): HedgePolicy(Decimal("0.60"), Decimal("1.30"), Decimal("0.10")),
    date(2026, 1, 1): HedgePolicy(Decimal("0.70"), Decimal("1.20"), Decimal("0.05")),
}

# Weekdays processed by the trust gate job, and the hedge policies in effect on those days.
MARKET_DAYS = tuple(
    day
    for days_ago in range(13, -1, -1)
    if (day := LIVE_DAY - timedelta(days=days_ago)).weekday() < 5
)
DESK_POLICIES = {
    MARKET_DAYS[0]: HedgePolicy(),
    date(2026, 6, 29): HedgePolicy(max_ticket=5_000_000),
}

# Every weekday since the desk opened.
WEEKDAYS = tuple(
    day
    for n in range(len(HISTORY) + 1)
    if (day := HISTORY.first + timedelta(days=n)).weekday() < 5
)

# Thresholds to compare for the minimum number of outcomes a cell needs before its overlay applies.
OVERLAY_MINIMUMS = (1, MIN_OVERLAY_OUTCOMES)

# Effective duration by product and coupon.
DURATIONS = (
    ("CONV_30", "UMBS_30_5.5", Decimal("5.6")),
    ("CONV_30", "UMBS_30_6.0", Decimal("5.1")),
    ("CONV_30", "UMBS_30_6.5", Decimal("4.5")),
    ("CONV_15", "UMBS_15_5.0", Decimal("3.9")),
    ("FHA_30", "GNMA_30_5.5", Decimal("5.3")),
)

PRICE_SHOCKS = tuple(map(Decimal, ("-1", "-0.5", "-0.25", "0", "0.25", "0.5", "1")))
SHEET_MOVES = tuple(map(Decimal, ("-0.25", "-0.125", "0", "0.125", "0.25")))

# Locks resolved on or after this date form the challenger model's holdout set.
HOLDOUT_FROM = date(2026, 4, 1)
