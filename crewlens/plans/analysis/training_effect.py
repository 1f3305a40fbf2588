"""Statistical analysis of how training relates to review scores and attrition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.defaults import RECENT_TRAINING_DAYS, RUN_DATE, SEED
from crewlens.operators.descriptive import point_counts
from crewlens.operators.inference import (
    crosstab,
    independence_test,
    split_at_median,
    welch_test,
)
from crewlens.operators.regression import (
    bootstrap_slope,
    fit_line,
    generate_line_points,
)
from crewlens.plans.analysis.features import with_flags, with_score_and_trainings
from crewlens.sources.warehouse import Source, Warehouse

TRAININGS = "trainings_count"
SCORE = "latest_perf_score"


def median_split(spark: SparkSession, source: Source) -> DataFrame:
    """Assign scored employees to the 'high' cohort if above the median training count, otherwise to 'low'.

    The median is computed over all employees, including those without a score.
    """
    cohorts = split_at_median(
        _load_trainings_and_scores(spark, source), TRAININGS, "median_trainings"
    )
    return cohorts.where(F.col(SCORE).isNotNull())


def welch_t_test(spark: SparkSession, source: Source) -> DataFrame:
    """Run Welch's t-test on the latest scores of the high and low training cohorts."""
    return compare_training_cohorts(_load_trainings_and_scores(spark, source))


def contingency_table(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    days: int = RECENT_TRAINING_DAYS,
) -> DataFrame:
    """Cross-tabulate employees by recent training and attrition."""
    flags = _load_training_and_attrition_flags(spark, source, run_date, days)
    return crosstab(
        flags, "recent_training", "attrit_flag", {0: "attrit_0", 1: "attrit_1"}
    )


def chi_square_test(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    days: int = RECENT_TRAINING_DAYS,
) -> DataFrame:
    """Run a chi-square test of independence between recent training and attrition."""
    return relate_training_to_attrition(
        _load_training_and_attrition_flags(spark, source, run_date, days)
    )


def linear_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of the latest review score on training count."""
    return fit_line(_load_trainings_and_scores(spark, source), TRAININGS, SCORE).select(
        "slope", "intercept", "n"
    )


def fitted_line(spark: SparkSession, source: Source, points: int = 50) -> DataFrame:
    """Evaluate the regression of score on training count at evenly spaced points over the data range, for plotting."""
    return generate_line_points(
        _load_trainings_and_scores(spark, source), TRAININGS, SCORE, points
    )


def scatter_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count employees per (training count, score) pair for a scatter plot."""
    return point_counts(_load_trainings_and_scores(spark, source), TRAININGS, SCORE)


def training_slope_bootstrap(
    spark: SparkSession, source: Source, resamples: int = 200, seed: int = SEED
) -> DataFrame:
    """Estimate the slope of score on training count with a bootstrap standard error and 95% confidence interval."""
    return bootstrap_slope(
        _load_trainings_and_scores(spark, source), TRAININGS, SCORE, resamples, seed
    )


def compare_training_cohorts(features: DataFrame) -> DataFrame:
    return welch_test(
        split_at_median(features, TRAININGS), F.col("cohort") == "high", SCORE
    )


def relate_training_to_attrition(flags: DataFrame) -> DataFrame:
    return independence_test(
        flags, F.col("recent_training") == 1, F.col("attrit_flag") == 1
    )


def _load_trainings_and_scores(spark: SparkSession, source: Source) -> DataFrame:
    hr = Warehouse.open(spark, source)
    return with_score_and_trainings(hr, hr.employees.select("employee_id")).select(
        "employee_id", TRAININGS, SCORE
    )


def _load_training_and_attrition_flags(
    spark: SparkSession, source: Source, run_date: date, days: int
) -> DataFrame:
    hr = Warehouse.open(spark, source)
    return with_flags(
        hr, hr.employees.select("employee_id", "attrition"), run_date, days
    )
