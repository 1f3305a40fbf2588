"""Ordinary least squares regression. Rows with a missing value in any model column are dropped."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.functions.draws import KeyedRandom
from crewlens.operators.descriptive import point_counts, has_multiple_values
from crewlens.operators.moments import Moments
from crewlens.sources.literal import literal_table
from crewlens.sources.scratch import materialize


def fit_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with ``slope``, ``intercept``, ``n``, ``x_min`` and ``x_max``. The fit is null unless x varies."""
    points_df = df.select(x, y).dropna()
    return points_df.agg(
        F.when(has_multiple_values(x), F.regr_slope(y, x)).alias("slope"),
        F.when(has_multiple_values(x), F.regr_intercept(y, x)).alias("intercept"),
        F.count("*").alias("n"),
        F.min(x).cast("double").alias("x_min"),
        F.max(x).cast("double").alias("x_max"),
    )


def generate_line_points(df: DataFrame, x: str, y: str, num_points: int) -> DataFrame:
    """Evaluate the fitted line at evenly spaced points from min to max x. Return no rows if the fit is undefined."""
    if num_points < 2:
        raise ValueError("a line needs at least 2 points")
    fit_df = fit_line(df, x, y).where(F.col("slope").isNotNull())
    grid_df = fit_df.withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    x_value = F.col("x_min") + F.col("i") * (F.col("x_max") - F.col("x_min")) / (
        num_points - 1
    )
    return grid_df.select(
        "i",
        x_value.alias("x"),
        (F.col("intercept") + F.col("slope") * x_value).alias("y_hat"),
    )


def bootstrap_slope(
    df: DataFrame, x: str, y: str, num_resamples: int, seed: int
) -> DataFrame:
    """Return one row with ``n``, the ``slope``, and its bootstrap standard error and 95% confidence interval.

    In the Poisson bootstrap (Hanley and MacGibbon, 2006) each row appears in a resample Poisson(1) times, so n
    identical rows appear Poisson(n) times. Rows are therefore aggregated to counts per distinct point first, so
    the cost of resampling depends on the number of distinct points rather than the row count.
    """
    points_df = materialize(
        point_counts(df.select(F.col(x).cast("double"), F.col(y).cast("double")), x, y)
    )

    @F.pandas_udf("array<bigint>")
    def resample_counts(counts: pd.Series, seeds: pd.Series) -> pd.Series:
        rngs = (np.random.default_rng(int(point_seed) % 2**64) for point_seed in seeds)
        return pd.Series(
            [rng.poisson(n, num_resamples) for rng, n in zip(rngs, counts)],
            dtype=object,
        )

    n = F.col("n")
    total, x_mean, y_mean = points_df.agg(
        F.sum(n), *[F.sum(n * F.col(c)) / F.sum(n) for c in (x, y)]
    ).first()
    # Center on the overall means so the sums of squares do not lose precision when values are far from zero.
    dx = F.col(x) - (x_mean or 0.0)
    dy = F.col(y) - (y_mean or 0.0)
    ss_xy = F.sum(n * dx * dy) - F.sum(n * dx) * F.sum(n * dy) / F.sum(n)
    ss_xx = F.sum(n * dx * dx) - F.sum(n * dx) ** 2 / F.sum(n)
    slope = F.when(has_multiple_values(x), ss_xy / ss_xx).alias("slope")

    draws = F.posexplode(
        resample_counts(n, KeyedRandom(seed, x, y).bits("bootstrap"))
    ).alias("resample", "n")
    slopes_df = (
        points_df.select(x, y, draws).where(n > 0).groupBy("resample").agg(slope)
    )
    stats_df = slopes_df.agg(
        F.stddev_samp("slope").alias("std_error"),
        F.percentile("slope", 0.025).alias("ci_low"),
        F.percentile("slope", 0.975).alias("ci_high"),
    )
    return stats_df.select(
        F.lit(total or 0).cast("bigint").alias("n"),
        points_df.agg(slope).scalar().alias("slope"),
        "*",
    )


def least_squares(
    df: DataFrame, predictor_cols: Sequence[str], outcome_col: str
) -> DataFrame:
    """Fit a multiple regression and return the ``coefficient``, classical ``std_error`` and ``n`` per ``term``.

    The estimates are null unless the fit is unique and has at least one residual degree of freedom.
    """
    columns = [*predictor_cols, outcome_col]
    moments = Moments.of(df.select(*columns).dropna(), columns)
    terms = ["intercept", *predictor_cols]
    is_solvable = moments.n > len(terms) and moments.only(predictor_cols).full_rank
    estimates = (
        _solve_normal_equations(moments) if is_solvable else [(None, None)] * len(terms)
    )
    return literal_table(
        df.sparkSession,
        [
            (term, *estimate, moments.n)
            for term, estimate in zip(terms, estimates, strict=True)
        ],
        "term string, coefficient double, std_error double, n bigint",
    )


def _solve_normal_equations(moments: Moments) -> list[tuple[float, float]]:
    """Return (coefficient, standard error) for the intercept and each predictor. The last column is the outcome."""
    n = moments.n
    predictors = moments.only(moments.columns[:-1])
    precision = np.linalg.inv(predictors.correlation) / np.outer(
        predictors.deviation, predictors.deviation
    )
    outcome_covariance = moments.covariance[-1, :-1]
    slopes = precision @ outcome_covariance
    intercept = moments.mean[-1] - slopes @ predictors.mean

    residual_sum_squares = (n - 1) * max(
        0.0, moments.covariance[-1, -1] - slopes @ outcome_covariance
    )
    residual_variance = residual_sum_squares / (n - len(moments.columns))
    slope_covariance = residual_variance * precision / (n - 1)
    intercept_variance = (
        residual_variance / n + predictors.mean @ slope_covariance @ predictors.mean
    )
    std_errors = np.sqrt([intercept_variance, *np.diag(slope_covariance)])
    return [
        (float(coef), float(std_error))
        for coef, std_error in zip([intercept, *slopes], std_errors, strict=True)
    ]
