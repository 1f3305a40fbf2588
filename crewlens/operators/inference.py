"""Cohorts and hypothesis tests. Each test aggregates its input to one row of counts and moments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.probability import chi_square_p_value, student_t_p_value
from crewlens.operators.descriptive import has_multiple_values
from crewlens.operators.quantiles import compute_median


def split_at_median(
    df: DataFrame, value_col: str, median_col: str = "median"
) -> DataFrame:
    """Add the column's median and a ``cohort``: 'high' above it, 'low' at or below it, null for a null value."""
    median = F.lit(compute_median(df, value_col)).cast("double")
    cohort = F.when(F.col(value_col) > median, "high").when(
        F.col(value_col) <= median, "low"
    )
    return df.withColumns({median_col: median, "cohort": cohort})


def welch_test(df: DataFrame, is_high: Column, value_col: str) -> DataFrame:
    """Run a two-sided t-test of the high and low cohort means, without assuming equal variances (Welch, 1947).

    The statistics are null unless each cohort has at least two values and at least one has nonzero variance.
    """
    agg_exprs = []
    for cohort, in_cohort in (("hi", is_high), ("lo", ~is_high)):
        values = F.when(in_cohort, F.col(value_col))
        variance = F.when(has_multiple_values(values), F.var_samp(values)).when(
            F.count(values) > 1, 0.0
        )
        agg_exprs += [
            F.count(values).alias(f"n_{cohort}"),
            F.avg(values).alias(f"mean_{cohort}"),
            F.try_divide(variance, F.count(values)).alias(f"noise_{cohort}"),
        ]
    se_sq_hi = F.col("noise_hi")
    se_sq_lo = F.col("noise_lo")
    is_defined = se_sq_hi + se_sq_lo > 0
    dof = (se_sq_hi + se_sq_lo) ** 2 / (
        se_sq_hi**2 / (F.col("n_hi") - 1) + se_sq_lo**2 / (F.col("n_lo") - 1)
    )
    stats_df = df.agg(*agg_exprs).select(
        "n_hi",
        "n_lo",
        "mean_hi",
        "mean_lo",
        F.when(
            is_defined,
            (F.col("mean_hi") - F.col("mean_lo")) / F.sqrt(se_sq_hi + se_sq_lo),
        ).alias("t_stat"),
        F.when(is_defined, dof).alias("dof"),
    )
    return stats_df.withColumn(
        "p_value", student_t_p_value(F.col("t_stat"), F.col("dof"))
    )


def crosstab(
    df: DataFrame, row_col: str, pivot_col: str, aliases: Mapping[object, str]
) -> DataFrame:
    """Count rows by ``row_col`` and ``pivot_col``, naming the count columns from ``aliases``. Nulls are dropped."""
    counts = [
        F.count_if(F.col(pivot_col) == value).alias(alias)
        for value, alias in aliases.items()
    ]
    return df.select(row_col, pivot_col).dropna().groupBy(row_col).agg(*counts)


def independence_test(df: DataFrame, first: Column, second: Column) -> DataFrame:
    """Run a chi-square test of independence on two conditions, with continuity correction (Yates, 1934).

    The statistics are null unless each condition is true for some rows and false for others.
    """
    cells = {
        "a": ~first & ~second,
        "b": ~first & second,
        "c": first & ~second,
        "d": first & second,
    }
    counts_df = df.agg(
        *[F.count_if(condition).alias(name) for name, condition in cells.items()]
    )
    # Cast to double because the product of the marginal totals overflows a bigint at about 100,000 rows.
    a, b, c, d = (F.col(name).cast("double") for name in cells)
    n = a + b + c + d
    corrected_diff = F.greatest(F.abs(a * d - b * c) - n / 2, F.lit(0.0))
    chi2 = F.try_divide(n * corrected_diff**2, (a + b) * (c + d) * (a + c) * (b + d))
    return counts_df.select(
        n.cast("bigint").alias("n"), chi2.alias("chi2")
    ).withColumns(
        {
            "dof": F.when(F.col("chi2").isNotNull(), 1),
            "p_value": chi_square_p_value(F.col("chi2")),
        }
    )
