"""Date arithmetic on a Monday-to-Friday business calendar with no holidays."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column

FRIDAY = 4


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends ({self.end}) before it starts ({self.start})"
            )

    def contains(self, day: ColumnLike) -> Column:
        """Return whether ``day`` falls within the period, or null if ``day`` is null."""
        return as_column(day).between(self.start, self.end)


STUDY_PERIOD = Period(date(1990, 1, 1), date(2020, 12, 31))


class Periods(NamedTuple):
    """Numbered calendar periods: ``number`` maps a date to its period, and ``first_day`` maps a period to its start."""

    number: Callable[[Column], Column]
    first_day: Callable[[Column], Column]


def make_month_periods(months: int) -> Periods:
    """Build a scheme whose periods span ``months`` calendar months, numbered from January 1970."""
    return Periods(
        lambda day: F.floor(
            (12 * (F.year(day) - 1970) + F.month(day) - 1) / months
        ).cast("int"),
        lambda number: F.add_months(
            F.lit(date(1970, 1, 1)), (number * months).cast("int")
        ),
    )


CALENDAR_PERIODS = {
    "year": make_month_periods(12),
    "quarter": make_month_periods(3),
    "month": make_month_periods(1),
}


def add_business_days(day: ColumnLike, count: int) -> Column:
    """Add ``count`` business days to ``day``; a negative ``count`` moves backwards.

    Two business days before a Saturday, Sunday or Monday is Thursday. A count of 0 rolls a weekend forward to Monday.
    """
    offsets = F.lit(
        [_business_to_calendar_days(weekday, count) for weekday in range(7)]
    )
    return F.date_add(day, F.get(offsets, F.weekday(day)))


def next_business_day(day: ColumnLike) -> Column:
    """Roll a Saturday or Sunday forward to Monday, leaving business days unchanged."""
    return add_business_days(day, 0)


def days_between(end: ColumnLike, start: ColumnLike) -> Column:
    """Return the signed number of calendar days from ``start`` to ``end``."""
    return F.datediff(end, start)


def count_days_inclusive(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the days in a closed interval, returning 0 if it is empty or either bound is null."""
    return F.greatest(F.datediff(end, start) + 1, F.lit(0))


def _business_to_calendar_days(weekday: int, count: int) -> int:
    """Convert an offset of ``count`` business days from ``weekday`` (Monday is 0) to calendar days."""
    start_weekday = min(weekday, FRIDAY if count > 0 else FRIDAY + 1)
    weeks, end_weekday = divmod(start_weekday + count, 5)
    return 7 * weeks + end_weekday - weekday
