"""The analytic dataset: one row per employee, with six measures.

Every fact table is aggregated by employee and then joined on the same key, so each is shuffled once. Spark
eliminates the join to any aggregate whose columns a query does not use.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.defaults import RECENT_TRAINING_DAYS, RUN_DATE
from crewlens.functions.arithmetic import coalesce_zero
from crewlens.functions.people import attrition_flag
from crewlens.plans.shared import (
    get_latest_responses,
    get_latest_reviews,
    get_recently_trained_ids,
    count_trainings,
    with_labels,
)
from crewlens.sources.warehouse import Source, Warehouse

FACT_MEASURES = (
    "latest_perf_score",
    "trainings_count",
    "latest_engagement",
    "latest_satisfaction",
)
MEASURES = ("years_at_company", "monthly_income", *FACT_MEASURES)


def employee_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's labels, tenure, salary, latest review score, training count and latest survey scores.

    A score is null if there is no review or response, or if it is null in the latest one. It is never forward-filled.
    """
    warehouse = Warehouse.open(spark, source)
    employees_df = with_labels(warehouse, warehouse.employees).select(
        "employee_id",
        "department_name",
        "job_title",
        "years_at_company",
        "monthly_income",
        "attrition",
    )
    return _with_latest_sentiment(
        warehouse, with_score_and_trainings(warehouse, employees_df)
    )


def recent_training_flags(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    days: int = RECENT_TRAINING_DAYS,
) -> DataFrame:
    """Return the analytic dataset with two 0/1 flags: ``recent_training`` and ``attrit_flag``."""
    warehouse = Warehouse.open(spark, source)
    return with_flags(warehouse, employee_features(spark, warehouse), run_date, days)


def build_employee_measures(warehouse: Warehouse) -> DataFrame:
    """Return each employee's id, attrition flag and six measures as input for the statistics and models."""
    employees_df = warehouse.employees.select(
        "employee_id", attrition_flag(), "years_at_company", "monthly_income"
    )
    return _with_latest_sentiment(
        warehouse, with_score_and_trainings(warehouse, employees_df)
    )


def with_score_and_trainings(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    scored_df = df.join(
        get_latest_reviews(warehouse.performance_reviews, "score"),
        "employee_id",
        "left",
    )
    return scored_df.join(
        count_trainings(warehouse.employee_training), "employee_id", "left"
    ).select(
        *df.columns,
        F.col("score").alias("latest_perf_score"),
        coalesce_zero("trainings").alias("trainings_count"),
    )


def with_flags(
    warehouse: Warehouse, df: DataFrame, run_date: date, days: int
) -> DataFrame:
    recently_trained_df = get_recently_trained_ids(
        warehouse, run_date, days
    ).withColumn("recent_training", F.lit(1))
    return df.join(recently_trained_df, "employee_id", "left").select(
        *df.columns,
        coalesce_zero("recent_training").alias("recent_training"),
        attrition_flag(),
    )


def _with_latest_sentiment(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    return df.join(
        get_latest_responses(warehouse.survey_responses), "employee_id", "left"
    ).select(
        *df.columns,
        F.col("engagement_score").alias("latest_engagement"),
        F.col("satisfaction_score").alias("latest_satisfaction"),
    )
