"""Unpenalized logistic regression using Newton's method, with one aggregation per iteration."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fit has converged when no row's log odds change by more than this relative tolerance.
_CONVERGENCE_TOLERANCE = 1e-7
# Changes below this fraction of the largest are rounding error. Differences between 32-bit values stay above it.
_NUMERICAL_TOLERANCE = 1e-11


def fit_logistic(
    df: DataFrame, features: Sequence[Column], outcome_col: str
) -> np.ndarray | None:
    """Return the maximum likelihood intercept and coefficients, or None if they are not finite.

    Features must be linearly independent. The estimates diverge if and only if there is complete or quasi-complete
    separation: some direction increases the likelihood of some rows and decreases it for none. Newton steps converge
    to such a direction if one exists, so each step is checked for separation and there is no iteration limit.
    """
    columns = [f"x{i}" for i in range(1 + len(features))]
    signed_df = df.select(
        *[(2 * F.col(outcome_col) - 1) * value for value in (F.lit(1.0), *features)]
    ).toDF(*columns)
    weights = np.zeros(len(columns))
    step = np.zeros(len(columns))
    basis = np.eye(len(columns))
    loss = np.inf
    while True:
        trial = _evaluate_objective(signed_df, weights + step, step, basis)
        if (
            trial.greatest_gain > 0
            and trial.least_gain >= -_NUMERICAL_TOLERANCE * trial.greatest_gain
        ):
            return None
        if trial.loss > loss * (1 + _CONVERGENCE_TOLERANCE):
            step /= 2
            continue
        hessian = np.zeros_like(basis)
        hessian[np.tril_indices(len(columns))] = trial.curvature
        # Aggregating in a basis that whitens the previous Hessian keeps even a near-zero Hessian accurate.
        whitening = np.linalg.inv(np.linalg.cholesky(hessian)).T
        weights = weights + step
        loss = trial.loss
        basis = basis @ whitening
        if (
            step.any()
            and trial.change <= _CONVERGENCE_TOLERANCE
            or not any(trial.slope)
        ):
            return weights
        step = basis @ (whitening.T @ trial.slope)


def _evaluate_objective(
    signed_df: DataFrame, weights: np.ndarray, step: np.ndarray, basis: np.ndarray
):
    def dot_product(vector: np.ndarray) -> Column:
        return F.expr(
            " + ".join(
                f"{name} * {value!r}D"
                for name, value in zip(signed_df.columns, vector.tolist())
            )
        )

    axis_cols = [f"axis{i}" for i in range(len(basis))]
    margin = F.col("margin")
    margin_delta = F.col("gain")
    odds = F.col("odds")
    terms_df = (
        signed_df.select(*map(dot_product, (weights, step, *basis.T)))
        .toDF("margin", "gain", *axis_cols)
        .withColumn("odds", F.exp(-F.abs(margin)))
        .withColumns(
            {
                "miss": F.when(margin > 0, odds).otherwise(1) / (1 + odds),
                "weight": odds / (1 + odds) ** 2,
            }
        )
    )
    hessian_exprs = [
        f"sum(weight * {axis_cols[i]} * {axis_cols[j]})"
        for i, j in zip(*np.tril_indices(len(axis_cols)))
    ]
    return terms_df.agg(
        F.sum(F.log1p(odds) + F.greatest(-margin, F.lit(0))).alias("loss"),
        F.expr(
            f"array({', '.join(f'sum(miss * {axis})' for axis in axis_cols)})"
        ).alias("slope"),
        F.expr(f"array({', '.join(hessian_exprs)})").alias("curvature"),
        F.min(margin_delta).alias("least_gain"),
        F.max(margin_delta).alias("greatest_gain"),
        F.max(F.abs(margin_delta) / (1 + F.abs(margin))).alias("change"),
    ).first()
