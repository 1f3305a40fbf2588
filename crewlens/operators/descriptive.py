"""Descriptive statistics for numeric columns. Nulls are ignored, and undefined results are null, never NaN."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewlens.functions.arithmetic import coalesce_zero
from crewlens.functions.constants import constant_array
from crewlens.operators.quantiles import (
    compute_value_distribution,
    interpolated_quantile,
)
from crewlens.sources.literal import literal_table


def has_multiple_values(column: str | Column) -> Column:
    """Return an aggregate that tests for two or more distinct values, which floating-point variance cannot do reliably."""
    return F.min(column) < F.max(column)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles."""
    value = F.col("value")
    frequency = F.col("frequency")
    distribution = compute_value_distribution(
        _unpivot_columns(df, columns), ["column_name"], "value"
    )
    means = distribution.groupBy("column_name").agg(
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean")
    )
    summary = (
        distribution.join(
            F.broadcast(means), "column_name"
        )  # broadcasts only one row per column
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("n"),
            F.max("mean").alias("mean"),
            F.sqrt(
                F.try_divide(
                    F.sum(frequency * (value - F.col("mean")) ** 2),
                    F.sum(frequency) - 1,
                )
            ).alias("std"),
            F.min(value).alias("min_value"),
            *[
                interpolated_quantile("value", percent / 100).alias(f"p{percent}")
                for percent in (25, 50, 75)
            ],
            F.max(value).alias("max_value"),
        )
    )
    return _reindex_by_column_name(summary, columns).withColumn("n", coalesce_zero("n"))


def equal_width_bins(df: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Compute a histogram of ``num_bins`` equal-width bins between each column's min and max, including empty bins.

    The maximum falls in the last bin. A constant column has one bin and an empty column has none.
    """
    if num_bins < 1:
        raise ValueError("bins must be at least 1")
    min_value = F.col("least")
    span = F.col("span")
    bins = F.col("bins")
    values = _unpivot_columns(df, columns)
    ranges = values.groupBy("column_name").agg(
        F.min("value").alias("least"),
        (F.max("value") - F.min("value")).alias("span"),
        F.when(has_multiple_values("value"), num_bins).otherwise(1).alias("bins"),
    )
    # Multiply before dividing so that a value exactly on a bin edge is not rounded into the lower bin.
    bin_index = F.least(
        1 + F.floor(F.try_divide(bins * (F.col("value") - min_value), span)), bins
    ).cast("int")
    binned = values.join(
        F.broadcast(ranges), "column_name"
    ).select(  # broadcasts only one row per column
        *ranges.columns, bin_index.alias("bin"), F.lit(1).alias("n")
    )
    empty_bins = ranges.select(
        "*", F.explode(F.sequence(F.lit(1), bins)).alias("bin"), F.lit(0).alias("n")
    )
    histogram = (
        binned.union(empty_bins)
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("n").alias("n"))
    )
    return histogram.select(
        "column_name",
        "bin",
        (min_value + (F.col("bin") - 1) * span / bins).alias("lo"),
        (min_value + F.col("bin") * span / bins).alias("hi"),
        "n",
    ).orderBy("column_name", "bin")


def correlations_with(
    df: DataFrame, columns: Sequence[str], target_col: str
) -> DataFrame:
    """Return each column's Pearson correlation ``r`` with the target, over the ``n`` rows where both are present."""
    correlations = _pairwise_correlations(
        df, [(column, target_col) for column in columns]
    )
    results = correlations.select(F.col("x").alias("column_name"), "n", "r")
    return _reindex_by_column_name(results, columns).withColumn("n", coalesce_zero("n"))


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation matrix with row labels, using pairwise-complete observations."""
    pairs = list(combinations_with_replacement(columns, 2))
    # Each pair is computed once and mirrored.
    keys = [
        F.struct(F.col(a).alias("column_name"), F.col(b).alias("other"))
        for a, b in (("x", "y"), ("y", "x"))
    ]
    cells = _pairwise_correlations(df, pairs).select(F.inline(F.array(*keys)), "r")
    matrix = cells.groupBy("column_name").agg(
        *[
            F.max(F.when(F.col("other") == column, F.col("r"))).alias(column)
            for column in columns
        ]
    )
    return _reindex_by_column_name(matrix, columns)


def point_counts(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return the row count ``n`` of each distinct non-null (x, y) pair, for scatter plots without overplotting."""
    return df.select(x, y).dropna().groupBy(x, y).agg(F.count("*").alias("n"))


def _pairwise_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute ``n`` and ``r`` per column pair (``x``, ``y``). Only a few moments per pair and task are shuffled."""
    doubles = {
        name: F.col(name).cast("double")
        for name in {name for pair in pairs for name in pair}
    }
    points = [
        F.struct(F.lit(i).alias("pair"), doubles[x].alias("x"), doubles[y].alias("y"))
        for i, (x, y) in enumerate(pairs)
    ]
    pair_names = constant_array(
        [{"x": x, "y": y} for x, y in pairs], StructType.fromDDL("x string, y string")
    )
    r = F.regr_sxy("y", "x") / F.sqrt(F.regr_sxx("y", "x") * F.regr_syy("y", "x"))
    return (
        df.select(F.inline(F.array(*points)))
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("n"),
            F.when(
                has_multiple_values("x") & has_multiple_values("y"),
                F.greatest(F.lit(-1.0), F.least(r, F.lit(1.0))),
            ).alias("r"),
        )
        .select(F.get(pair_names, "pair").alias("names"), "n", "r")
        .select("names.*", "n", "r")
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns into ``column_name`` and ``value`` rows, dropping nulls."""
    numeric_df = df.select(*[F.col(column).cast("double") for column in columns])
    return numeric_df.unpivot([], list(columns), "column_name", "value").dropna()


def _reindex_by_column_name(results: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Order the results to match ``columns``, adding a row of nulls for any column that had no values."""
    positions = literal_table(
        results.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return (
        positions.join(F.broadcast(results), "column_name", "left")
        .orderBy("position")
        .drop("position")
    )
