"""Calendar date ranges, used to scope every job run and rerun."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    timestamp_seconds,
    when,
)

LOOKBACK_DAYS = 30


def day_literal(day: date) -> Column:
    """Return a date literal that is independent of the Python and Spark time zones."""
    return expr(f"DATE'{day.isoformat()}'")


def is_in_days(day: str, days: Iterable[date]) -> Column:
    """Return true where the column `day` is one of `days`."""
    return col(day).isin([day_literal(value) for value in days])


def yesterday() -> date:
    """Return the last complete UTC day."""
    return datetime.now(UTC).date() - timedelta(days=1)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`. Raises `ValueError` if reversed."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"reversed day range: {self.first} is after {self.last}")

    @classmethod
    def lookback(cls, last: date | None = None, days: int = LOOKBACK_DAYS) -> DayRange:
        """Return the range covering `last` (by default yesterday) and the `days` days before it."""
        last = last or yesterday()
        return cls(last - timedelta(days=days), last)

    def lagged(self) -> DayRange:
        """Return the range shifted back one day, for sources with a one-day lag."""
        return DayRange(self.first - timedelta(days=1), self.last - timedelta(days=1))

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def __str__(self) -> str:
        return f"{self.first}_{self.last}"

    def covers(self, day: str) -> Column:
        """Return true where the column `day` is within the range."""
        return col(day).between(day_literal(self.first), day_literal(self.last))

    def holds(self, timestamp_col: str, margin_days: int = 0) -> Column:
        """Return true where a timestamp's UTC day is within the range, padded by `margin_days`.

        The condition supports predicate pushdown.
        """
        if self == ALL_DAYS:
            return lit(True)
        start, end = (
            timestamp_seconds(
                lit(((day - date(1970, 1, 1)).days + offset_days) * 86_400)
            )
            for day, offset_days in (
                (self.first, -margin_days),
                (self.last, margin_days + 1),
            )
        )
        return (col(timestamp_col) >= start) & (col(timestamp_col) < end)

    def may_cover(self, day: str) -> Column:
        """Return true where the column `day` is within the range or null."""
        return isnull(day) | self.covers(day)

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Return true where the closed interval between two columns overlaps the range."""
        return (col(start_col) <= day_literal(self.last)) & (
            col(end_col) >= day_literal(self.first)
        )

    def as_array(self) -> Column:
        """Return an array of all days in the range, in ascending order."""
        return sequence(day_literal(self.first), day_literal(self.last))

    def shared_with(self, start_col: str, end_col: str) -> Column:
        """Return the range's days within `[start_col, end_col]`, or null if there are none."""
        intersection = sequence(
            greatest(start_col, day_literal(self.first)),
            least(end_col, day_literal(self.last)),
        )
        return when(
            self.overlaps(start_col, end_col) & (col(start_col) <= col(end_col)),
            intersection,
        )


ALL_DAYS = DayRange(date.min, date.max)
