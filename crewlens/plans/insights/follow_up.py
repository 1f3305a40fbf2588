"""Reports on overdue reviews and training completion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.defaults import RUN_DATE
from crewlens.functions.arithmetic import percentage
from crewlens.functions.people import full_name, is_leaver
from crewlens.plans.shared import get_latest_reviews, with_department_name
from crewlens.schema import COMPLETION_STATUSES
from crewlens.sources.warehouse import Source, Warehouse


def overdue_reviews(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE, days: int = 365
) -> DataFrame:
    """Return current employees whose latest review is missing or over ``days`` days old, with their last reviewer.

    Reviews dated after the run date are ignored.
    """
    hr = Warehouse.open(spark, source)
    reviews_to_date = hr.performance_reviews.where(
        F.col("review_date") <= F.lit(run_date)
    )
    current_employees = with_department_name(
        hr, hr.employees.where(~is_leaver()), "left"
    )
    days_since_review = F.date_diff(F.lit(run_date), "review_date")
    return (
        current_employees.join(
            get_latest_reviews(reviews_to_date, "reviewer_id"), "employee_id", "left"
        )
        .where(days_since_review.isNull() | (days_since_review > days))
        .select(
            "employee_id",
            full_name(),
            "department_name",
            F.col("review_date").alias("last_review_date"),
            F.col("reviewer_id").alias("last_reviewer_id"),
            days_since_review.alias("days_since_review"),
        )
    )


def training_completion(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each program's status counts, completion rate and hours completed for enrollments up to the run date."""
    hr = Warehouse.open(spark, source)
    statuses = dict(
        zip(
            ("completed", "in_progress", "not_started"),
            COMPLETION_STATUSES,
            strict=True,
        )
    )
    counts = (
        hr.employee_training.where(F.col("enrollment_date") <= F.lit(run_date))
        .groupBy("training_id")
        .agg(
            F.count("*").alias("enrollments"),
            *[
                F.count_if(F.col("completion_status") == status).alias(name)
                for name, status in statuses.items()
            ],
        )
    )
    return (
        hr.training_programs.join(counts, "training_id", "left")
        .fillna(0, ["enrollments", *statuses])
        .select(
            "training_id",
            "title",
            "enrollments",
            *statuses,
            percentage(F.col("completed"), F.col("enrollments")).alias(
                "completion_pct"
            ),
            (F.col("completed") * F.col("duration_hours")).alias("hours_completed"),
        )
    )
