"""Two-phase mean aggregation, so that facts can be pre-aggregated before a join, shuffle or write.

The first phase produces ``<column>_sum`` and ``<column>_count``, which can be rolled up to any coarser grain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import rounded_ratio


def subtotals(*columns: str) -> list[Column]:
    """Return the sum and non-null count aggregates for each column."""
    sums = [F.sum(column).alias(f"{column}_sum") for column in columns]
    return sums + [F.count(column).alias(f"{column}_count") for column in columns]


def pooled_mean(column: str) -> Column:
    """Aggregate subtotals into an unrounded mean, or null if there are no values."""
    return F.try_divide(F.sum(f"{column}_sum"), F.sum(f"{column}_count"))


def rounded_pooled_mean(column: str) -> Column:
    """Aggregate subtotals into a mean rounded to two decimal places, or null if there are no values."""
    return rounded_ratio(F.sum(f"{column}_sum"), F.sum(f"{column}_count"))
