"""Distributions and correlations of the employee measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewlens.operators.descriptive import (
    compute_correlation_matrix,
    correlations_with,
    describe,
    equal_width_bins,
)
from crewlens.plans.analysis.features import MEASURES, build_employee_measures
from crewlens.sources.warehouse import Source, Warehouse


def describe_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each of the six measures."""
    return describe(build_employee_measures(Warehouse.open(spark, source)), MEASURES)


def histogram(spark: SparkSession, source: Source, bins: int = 10) -> DataFrame:
    """Return histograms of salary and tenure with equal-width bins."""
    return equal_width_bins(
        Warehouse.open(spark, source).employees,
        ["monthly_income", "years_at_company"],
        bins,
    )


def correlation_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return Pearson correlations between the six measures, using pairwise complete observations."""
    return compute_correlation_matrix(
        build_employee_measures(Warehouse.open(spark, source)), MEASURES
    )


def attrition_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the Pearson correlation of each measure with the attrition flag."""
    return correlations_with(
        build_employee_measures(Warehouse.open(spark, source)), MEASURES, "attrit_flag"
    )
