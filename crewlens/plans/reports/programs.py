"""Reports on training programs and benefits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.defaults import RECENT_TRAINING_DAYS, RUN_DATE
from crewlens.functions.arithmetic import coalesce_zero, rounded_mean, rounded_ratio
from crewlens.functions.people import full_name, is_active_benefit
from crewlens.plans.shared import (
    get_recently_trained_ids,
    count_trainings,
    with_department_name,
)
from crewlens.sources.warehouse import Source, Warehouse


def training_vs_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each enrolled employee's enrollment count and average review score, most enrollments first."""
    hr = Warehouse.open(spark, source)
    avg_scores = hr.performance_reviews.groupBy("employee_id").agg(
        rounded_mean("score").alias("avg_score")
    )
    return (
        count_trainings(hr.employee_training)
        .join(avg_scores, "employee_id", "left")
        .orderBy(F.desc("trainings"), F.desc_nulls_first("avg_score"), "employee_id")
    )


def top_training_programs(
    spark: SparkSession, source: Source, top: int = 5
) -> DataFrame:
    """Return the training titles with the most enrollments, for budgeting. Programs sharing a title are combined."""
    hr = Warehouse.open(spark, source)
    enrollment_counts = hr.employee_training.groupBy("training_id").count()
    return (
        hr.training_programs.join(enrollment_counts, "training_id", "left")
        .groupBy("title")
        .agg(coalesce_zero(F.sum("count")).alias("enrollments"))
        .orderBy(F.desc("enrollments"), "title")
        .limit(top)
    )


def no_recent_training(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    days: int = RECENT_TRAINING_DAYS,
) -> DataFrame:
    """Return employees in a known department with no enrollment in the last ``days`` days or later, for outreach."""
    hr = Warehouse.open(spark, source)
    employees = with_department_name(hr, hr.employees).select(
        "employee_id", full_name(), "department_name"
    )
    return employees.join(
        get_recently_trained_ids(hr, run_date, days), "employee_id", "left_anti"
    )


def benefit_adoption(spark: SparkSession, source: Source) -> DataFrame:
    """Return enrollment counts and percent active per benefit name, most enrollments first, for portfolio review."""
    hr = Warehouse.open(spark, source)
    enrollment_counts = hr.employee_benefits.groupBy("benefit_id").agg(
        F.count("*").alias("total"), F.count_if(is_active_benefit()).alias("active")
    )
    return (
        hr.benefits.join(enrollment_counts, "benefit_id", "left")
        .groupBy("benefit_name")
        .agg(
            coalesce_zero(F.sum("total")).alias("total_enrollments"),
            coalesce_zero(F.sum("active")).alias("active_enrollments"),
            rounded_ratio(100 * F.sum("active"), F.sum("total")).alias("active_pct"),
        )
        .orderBy(F.desc("total_enrollments"), "benefit_name")
    )
