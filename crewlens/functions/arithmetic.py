"""Ratios of integer totals, with exact rounding for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, truncating towards zero."""
    return F.call_function("div", dividend, divisor)


def rounded_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` to two decimal places, rounding half away from zero, or null if the count is 0.

    Uses integer arithmetic because doubles cannot reliably detect exact ties, and a decimal average would be
    rounded twice.
    """
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    hundredths = 100 * integer_divide(total, count) + integer_divide(
        200 * (total % count) + rounding_offset, 2 * count
    )
    return F.when(count > 0, hundredths / 100)


def rounded_mean(column: str) -> Column:
    """Aggregate an integer column to the mean of its non-null values, rounded to two decimal places."""
    return rounded_ratio(F.sum(column), F.count(column))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0."""
    return F.try_divide(100 * numerator, denominator)


def coalesce_zero(column: str | Column) -> Column:
    """Replace null with 0, for counts that come from an outer join or an empty sum."""
    return F.coalesce(column, F.lit(0))
