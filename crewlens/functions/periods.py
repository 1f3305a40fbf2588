"""Calendar periods relative to a run date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after the one containing ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def quarter_of(day: date) -> int:
    return (day.month + 2) // 3


def quarter_start(day: date, offset: int = 0) -> date:
    """Return the first day of the quarter ``offset`` quarters after the one containing ``day``."""
    return month_start(day, 3 * offset - (day.month - 1) % 3)


def past_quarter_ends(day: date, count: int) -> list[date]:
    """Return the end dates of the ``count`` quarters before the one containing ``day``, oldest first."""
    return [
        quarter_start(day, offset) - timedelta(days=1) for offset in range(1 - count, 1)
    ]


def month_number(day: str | Column) -> Column:
    """Return a sequential month index that increases by one each calendar month."""
    return 12 * F.year(day) + F.month(day)
