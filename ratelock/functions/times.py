"""Business dates, reporting periods and the schedule of intraday snapshots (prints). All times are UTC."""

from __future__ import annotations

from collections.abc import Sequence
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    inline,
    least,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
    when,
)

GRAINS = ("day", "week", "month", "quarter", "year", "all")

_MICROS_PER_MINUTE = 60_000_000


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def ending(cls, last: date, days_back: int = 0) -> DateRange:
        """Create a range covering `last` and the `days_back` days before it."""
        return cls(last - timedelta(days=days_back), last)

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=n) for n in range(len(self)))

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def covers(self, column: str) -> Column:
        """Return a range predicate on a date column that supports partition pruning."""
        return col(column).between(self.first, self.last)


def start_of(day: date) -> datetime:
    """Return midnight at the start of `day`."""
    return datetime.combine(day, time.min, UTC)


def end_of_day_exclusive(day: date) -> datetime:
    """Return the following midnight, the exclusive upper bound of `day`."""
    return start_of(day + timedelta(days=1))


def truncate_to_month(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(column), "month")


def period_start(day: str, grain: str) -> Column:
    """Return the first day of the period containing a date. Weeks start on Monday; `all` returns null."""
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    if grain == "all":
        return lit(None).cast("date")
    return col(day) if grain == "day" else trunc(day, grain)


def explode_periods(day: str, grains: Sequence[str]) -> Column:
    """Explode a date into one (`grain`, `period_start`) row per grain."""
    periods = [
        struct(lit(g).alias("grain"), period_start(day, g).alias("period_start"))
        for g in grains
    ]
    return inline(array(*periods))


def ceil_to_print_time(timestamp: Column | str, minutes: int = 15) -> Column:
    """Round a timestamp up to a multiple of the print interval. Exactly 10:15:00 belongs to the 10:15 print."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros + pmod(-micros, lit(minutes * _MICROS_PER_MINUTE)))


@dataclass(frozen=True)
class PrintSchedule:
    """The print schedule for one day. Print 0 is the start of day; prints 1 to `last` span market hours."""

    day: date
    interval_minutes: int = 15
    opens: time = time(13)
    closes: time = time(21)

    def __post_init__(self) -> None:
        if self.interval_minutes <= 0 or not time.min < self.opens <= self.closes:
            raise ValueError(
                "Prints need a positive interval and market hours that follow midnight"
            )

    def _micros(self, time_of_day: time) -> int:
        return int(datetime.combine(self.day, time_of_day, UTC).timestamp()) * 1_000_000

    @property
    def _step(self) -> int:
        return self.interval_minutes * _MICROS_PER_MINUTE

    @property
    def last(self) -> int:
        """Number of the day's last print."""
        return self.due_by(self.closes)

    @property
    def days(self) -> DateRange:
        """The schedule's date as a single-day range."""
        return DateRange.ending(self.day)

    @property
    def previous_day(self) -> date:
        """The last closed day, which provides the grid and opening balances for the prints."""
        return self.day - timedelta(days=1)

    def due_by(self, time_of_day: time) -> int:
        """Return the number of the latest print at or before `time_of_day`."""
        elapsed = self._micros(min(time_of_day, self.closes)) - self._micros(self.opens)
        return max(0, 1 + elapsed // self._step)

    def number_of(self, timestamp: Column | str) -> Column:
        """Return the number of the first print at or after `timestamp`, or `last` + 1 for no match or null input."""
        micros = unix_micros(timestamp)
        open_micros = self._micros(self.opens)
        return (
            when(micros <= self._micros(time.min), 0)
            .when(micros <= open_micros, 1)
            .otherwise(
                least(1 + ceil((micros - open_micros) / self._step), lit(self.last + 1))
            )
            .cast("int")
        )

    def keys(self, since: int = 0) -> range:
        """Return the day's possible `print_key` values (YYYYMMDD plus four digits) from print `since` onward."""
        base_key = int(f"{self.day:%Y%m%d}0000")
        return range(base_key + since, base_key + 10_000)

    def key_of(self, print_number: Column) -> Column:
        """Convert a print number to its `print_key`, which is unique across days."""
        return print_number.cast("long") + self.keys().start

    def covers_keys(self, since: int = 0) -> Column:
        """Return a predicate for the day's prints from `since` onward that supports partition pruning."""
        return col("print_key").between(self.keys(since).start, self.keys()[-1])

    def time_of(self, print_number: Column) -> Column:
        """Return the timestamp of a print."""
        intraday_micros = (
            self._micros(self.opens) + (print_number.cast("long") - 1) * self._step
        )
        return timestamp_micros(
            when(print_number == 0, self._micros(time.min)).otherwise(intraday_micros)
        )
