"""Means and covariances, the sufficient statistics for a linear model, aggregated to one row in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard deviations (relative to the mean) and correlation matrix eigenvalues below these are rounding error.
_MIN_STDDEV = 1e-13
_MIN_EIGENVALUE = 1e-11


@dataclass(frozen=True)
class Moments:
    """The row count, means and sample covariances of a set of columns. Undefined statistics are 0."""

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @staticmethod
    def of(rows: DataFrame, columns: Sequence[str]) -> Moments:
        n, means, variances, covariances = rows.agg(
            F.count("*"),
            F.array(*[F.avg(column) for column in columns]),
            F.array(*[F.var_samp(column) for column in columns]),
            F.array(*[F.covar_samp(a, b) for a, b in combinations(columns, 2)]),
        ).first()
        upper = np.zeros((len(columns), len(columns)))
        upper[np.triu_indices(len(columns), 1)] = _to_zero_filled_array(covariances)
        return Moments(
            tuple(columns),
            n,
            _to_zero_filled_array(means),
            upper + upper.T + np.diag(_to_zero_filled_array(variances)),
        )

    @property
    def deviation(self) -> np.ndarray:
        """Sample standard deviations; exactly 0 for a constant column."""
        stddev = np.sqrt(np.diag(self.covariance))
        return np.where(stddev > _MIN_STDDEV * np.abs(self.mean), stddev, 0.0)

    @property
    def correlation(self) -> np.ndarray:
        return self.covariance / np.outer(self.deviation, self.deviation)

    @property
    def full_rank(self) -> bool:
        """True if no column is constant or a linear function of the others."""
        return bool(
            self.deviation.all()
            and np.linalg.eigvalsh(self.correlation)[0] > _MIN_EIGENVALUE
        )

    def only(self, columns: Sequence[str]) -> Moments:
        indices = [self.columns.index(column) for column in columns]
        return Moments(
            tuple(columns),
            self.n,
            self.mean[indices],
            self.covariance[np.ix_(indices, indices)],
        )

    def standardized(self) -> list[Column]:
        """Return a z-score expression for each column. A constant column becomes 0; nulls stay null."""
        return [
            (F.col(column) - float(mean)) * float(1 / stddev if stddev else 0)
            for column, mean, stddev in zip(
                self.columns, self.mean, self.deviation, strict=True
            )
        ]


def _to_zero_filled_array(values: Sequence[float | None]) -> np.ndarray:
    return np.array([value or 0.0 for value in values])
