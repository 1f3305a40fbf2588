"""Tail probabilities for the hypothesis tests."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-15

# The t p-value integrand is smooth, so the trapezoidal rule on this grid is accurate to within rounding error.
_NODES_PER_UNIT = 20
_INTEGRATION_LIMIT = 40


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a t statistic, or null if either argument is null.

    Evaluates Craig's integral with the substitution ``u = log(cot(theta))``. Unlike the incomplete beta
    function, this stays precise for any number of degrees of freedom.
    """

    def add_integrand(acc: Column, node: Column) -> Column:
        u = node / _NODES_PER_UNIT
        return acc + F.exp(
            -dof / 2 * F.log1p(t * t * (1 + F.exp(2 * u)) / dof)
        ) / F.cosh(u)

    nodes = F.sequence(
        F.lit(-_INTEGRATION_LIMIT * _NODES_PER_UNIT),
        F.lit(_INTEGRATION_LIMIT * _NODES_PER_UNIT),
    )
    return F.aggregate(
        nodes,
        F.lit(0.0),
        add_integrand,
        lambda acc: _clamp_p_value(acc / (math.pi * _NODES_PER_UNIT)),
    )


def chi_square_p_value(chi2: Column) -> Column:
    """Return the upper-tail p-value for one degree of freedom, or null if the statistic is null."""
    p_value = F.reflect(
        F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), F.sqrt(chi2 / 2)
    ).cast("double")
    return F.when(chi2.isNotNull(), _clamp_p_value(p_value))


def _clamp_p_value(p_value: Column) -> Column:
    return F.when(p_value < MIN_P_VALUE, 0.0).when(p_value > 1, 1.0).otherwise(p_value)
