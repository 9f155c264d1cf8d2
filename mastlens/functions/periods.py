"""Helpers for calendar months in ``yyyyMM`` format, and date filters."""

import re
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from mastlens.functions.logic import any_of


def month_start(month: str) -> date:
    """Return the first day of a month."""
    if not re.fullmatch(r"\d{4}(0[1-9]|1[0-2])", month):
        raise ValueError(f"A month is written yyyyMM, not {month!r}.")
    return date(int(month[:4]), int(month[4:]), 1)


def month_end(month: str) -> date:
    """Return the last day of a month."""
    return month_start(shift_month(month, 1)) - timedelta(days=1)


def month_of(day: date) -> str:
    """Return the month of a date as ``yyyyMM``."""
    return f"{day.year:04d}{day.month:02d}"


def shift_month(month: str, offset: int) -> str:
    """Return the month ``offset`` months later, or earlier if negative."""
    start = month_start(month)
    year, month_index = divmod(start.year * 12 + start.month - 1 + offset, 12)
    return month_of(date(year, month_index + 1, 1))


def yearmonth(day: str) -> Column:
    """Format a date column as ``yyyyMM``; arithmetic is several times cheaper per row than ``date_format``."""
    return expr(f"lpad(year({day}) * 100 + month({day}), 6, '0')")


def in_months(day: str, months: Iterable[str]) -> Column:
    """Test whether a date column is in any of the months, using ranges to allow partition and row group pruning."""
    return any_of(
        col(day).between(month_start(month), month_end(month)) for month in months
    )


def on_days(day: str, days: Iterable[date]) -> Column:
    """Test whether a date column is one of ``days``."""
    date_literals = ", ".join(f"DATE '{value.isoformat()}'" for value in days)
    return expr(f"{day} IN ({date_literals})") if date_literals else lit(False)


class DateWindow(NamedTuple):
    """An inclusive date range, optionally restricted to specific months. Fields set to ``None`` impose no limit."""

    first_day: date | None = None
    last_day: date | None = None
    months: Sequence[str] | None = None

    def holds(self, day: date) -> bool:
        """Return whether the window contains a date."""
        in_range = (self.first_day or day) <= day <= (self.last_day or day)
        return in_range and (
            self.months is None or day.replace(day=1) in map(month_start, self.months)
        )

    def condition(self, day: str) -> Column:
        """Build a predicate that tests whether a date column is in the window."""
        condition = lit(True) if self.months is None else in_months(day, self.months)
        if self.first_day:
            condition &= col(day) >= self.first_day
        if self.last_day:
            condition &= col(day) <= self.last_day
        return condition
