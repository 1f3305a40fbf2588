"""Exact ranks and quantiles.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead counts each value,
computes cumulative counts across many tasks, and looks up each quantile by its rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.operators.joins import lookup_join
from crewlens.operators.ordering import add_running_sums
from crewlens.operators.sizing import fits_broadcast
from crewlens.sources.scratch import materialize


def compute_value_distribution(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, excluding rows with a null group key or value.

    ``frequency`` counts the rows with the value, ``below`` those with a smaller value and ``total`` all in the group.
    A single window per group is used only if the materialized counts for all groups are small enough to broadcast.
    """
    keys = [*group_by, value_col]
    counts_df = materialize(
        df.select(*keys).dropna().groupBy(*keys).agg(F.count("*").alias("frequency"))
    )
    if fits_broadcast(counts_df):
        window = Window.partitionBy(*group_by)
        cum_count = F.sum("frequency").over(window.orderBy(value_col))
        return counts_df.withColumns(
            {
                "below": cum_count - F.col("frequency"),
                "total": F.sum("frequency").over(window),
            }
        )
    totals_df = counts_df.groupBy(*group_by).agg(F.sum("frequency").alias("total"))
    ranked_df = add_running_sums(
        counts_df, group_by, [value_col], {"reached": F.col("frequency")}
    ).select(*keys, "frequency", (F.col("reached") - F.col("frequency")).alias("below"))
    return lookup_join(
        ranked_df, totals_df, group_by, row_id=value_col, census=counts_df
    )


def interpolated_quantile(value_col: str, fraction: float) -> Column:
    """Build an aggregate for the linearly interpolated quantile of one group from ``compute_value_distribution``."""
    position = (F.col("total") - 1) * fraction
    lower = F.max(F.when(F.col("below") <= F.floor(position), F.col(value_col))).cast(
        "double"
    )
    upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col(value_col))).cast(
        "double"
    )
    return lower + F.max(position - F.floor(position)) * (upper - lower)


def compute_median(df: DataFrame, value_col: str) -> float | None:
    """Return the median of a column's non-null values, or None if there are none."""
    distribution_df = compute_value_distribution(
        df.select(F.lit(value_col).alias("_column"), value_col), ["_column"], value_col
    )
    return distribution_df.agg(interpolated_quantile(value_col, 0.5)).first()[0]
