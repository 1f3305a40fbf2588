"""Regression analysis of performance review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewlens.operators.regression import least_squares
from crewlens.plans.analysis.features import MEASURES, build_employee_measures
from crewlens.sources.warehouse import Source, Warehouse


def performance_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Regress the latest review score jointly on training count, tenure, pay, engagement and satisfaction."""
    label_col = "latest_perf_score"
    feature_cols = [measure for measure in MEASURES if measure != label_col]
    return least_squares(
        build_employee_measures(Warehouse.open(spark, source)), feature_cols, label_col
    )
