"""Reports on performance reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import integer_divide, rounded_mean
from crewlens.functions.people import full_name
from crewlens.functions.totals import subtotals
from crewlens.operators.joins import lookup_join
from crewlens.operators.sizing import fits_broadcast
from crewlens.plans.shared import (
    get_latest_reviews,
    roll_up_to_department,
    with_department_name,
)
from crewlens.sources.literal import literal_table
from crewlens.sources.warehouse import Source, Warehouse

TOTAL_LABEL = "ALL"


def latest_review(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's latest review with their department, for talent reviews.

    Ties on the latest date are kept, so an employee can appear more than once. Employees without a matching
    department are excluded. Results are sorted by department and name.
    """
    hr = Warehouse.open(spark, source)
    reviews = hr.performance_reviews.select(
        "review_id", "employee_id", "review_date", "score"
    )
    max_dates = reviews.groupBy("employee_id").agg(
        F.max("review_date").alias("review_date")
    )
    employees = with_department_name(hr, hr.employees).select(
        "employee_id", full_name(), "department_name"
    )
    latest = lookup_join(
        reviews,
        employees.join(max_dates, "employee_id"),
        max_dates.columns,
        row_id="review_id",
    )
    # Including review_id in the sort key spreads tied rows across partitions, which avoids skew.
    return latest.orderBy("department_name", "full_name", "review_id").select(
        *employees.columns, "review_date", "score"
    )


def below_department_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per review scoring strictly below the employee's department average, for coaching."""
    hr = Warehouse.open(spark, source)
    reviews = hr.performance_reviews.select("review_id", "employee_id", "score").where(
        F.col("score").isNotNull()
    )
    totals = roll_up_to_department(
        hr, reviews.groupBy("employee_id").agg(*subtotals("score"))
    )
    # For integer scores, score < mean is equivalent to score < ceil(mean), which avoids floating-point arithmetic.
    score_sum = F.col("score_sum")
    score_count = F.col("score_count")
    mean_ceiling = integer_divide(
        score_sum + F.pmod(-score_sum, score_count), score_count
    )
    thresholds = totals.select(
        "department_id", "department_name", mean_ceiling.alias("bar")
    )
    employees = hr.employees.select("employee_id", full_name(), "department_id")
    # There is at most one threshold per department, but Spark's join size estimate does not account for that.
    if fits_broadcast(hr.departments):
        employee_thresholds = employees.join(F.broadcast(thresholds), "department_id")
    else:
        employee_thresholds = lookup_join(
            employees, thresholds, "department_id", row_id="employee_id"
        )
    candidate_reviews = reviews.where(
        F.col("score") < thresholds.agg(F.max("bar")).scalar()
    )
    return (
        lookup_join(
            candidate_reviews,
            employee_thresholds,
            "employee_id",
            row_id="review_id",
            census=reviews,
        )
        .where(F.col("score") < F.col("bar"))
        .select("employee_id", "full_name", "department_name", "score")
    )


def score_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count reviews per score and overall, to check rating calibration.

    The grand total is labelled 'ALL' and sorts last. Reviews with a null score, if any, form a separate 'ALL' row.
    """
    reviews = Warehouse.open(spark, source).performance_reviews
    counts = reviews.rollup("score").agg(
        F.grouping("score").cast("int").alias("is_total"), F.count("*").alias("cnt")
    )
    # Spark's rollup emits no grand total row for empty input.
    zero_total = literal_table(
        spark, [(None, 1, 0)], "score int, is_total int, cnt bigint"
    )
    return (
        counts.union(zero_total)
        .groupBy(
            F.coalesce(F.col("score").cast("string"), F.lit(TOTAL_LABEL)).alias(
                "score_bucket"
            ),
            "is_total",
        )
        .agg(F.sum("cnt").alias("cnt"))
        .orderBy("score_bucket", "is_total")
        .drop("is_total")
    )


def monthly_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average score and review count per month with reviews, to show seasonality and policy effects."""
    reviews = Warehouse.open(spark, source).performance_reviews
    return (
        reviews.groupBy(F.trunc("review_date", "month").alias("month"))
        .agg(rounded_mean("score").alias("avg_score"), F.count("*").alias("reviews"))
        .orderBy("month")
    )


def reviewer_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reviewer's latest score received and average score given, highest average first."""
    reviews = Warehouse.open(spark, source).performance_reviews
    scores_given = (
        reviews.where(F.col("reviewer_id").isNotNull())
        .groupBy("reviewer_id")
        .agg(
            rounded_mean("score").alias("team_avg_score"),
            F.avg("score").alias("unrounded"),
        )
    )
    scores_received = get_latest_reviews(reviews, "score").select(
        F.col("employee_id").alias("reviewer_id"),
        F.col("score").alias("reviewer_latest_score"),
    )
    return (
        scores_given.join(scores_received, "reviewer_id", "left")
        .orderBy(F.desc_nulls_last("unrounded"), "reviewer_id")
        .select("reviewer_id", "reviewer_latest_score", "team_avg_score")
    )
