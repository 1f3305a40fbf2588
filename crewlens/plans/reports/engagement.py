"""Reports on survey responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import rounded_ratio
from crewlens.functions.people import tenure_band
from crewlens.functions.totals import rounded_pooled_mean
from crewlens.operators.ordering import add_running_sums
from crewlens.operators.profiling import union_all
from crewlens.operators.sizing import fits_broadcast
from crewlens.plans.shared import (
    RESPONSE_ORDER,
    sum_totals,
    roll_up_to_department,
    compute_response_totals,
)
from crewlens.sources.warehouse import Source, Warehouse


def department_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean engagement and satisfaction for each department with responses.

    Sorted by score in descending order, with nulls (departments without scores) first.
    """
    return _compute_department_sentiment(Warehouse.open(spark, source)).orderBy(
        F.desc_nulls_first("avg_engagement"),
        F.desc_nulls_first("avg_satisfaction"),
        "department_name",
    )


def department_engagement_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank departments by rounded mean engagement to identify teams that need attention.

    Ties share a rank and leave a gap in the sequence. Departments without scores rank first.
    """
    means = _compute_department_sentiment(Warehouse.open(spark, source)).select(
        "department_name", "avg_engagement"
    )
    # An unpartitioned window is safe here because the input has only one row per department.
    rank = F.rank().over(Window.orderBy(F.desc_nulls_first("avg_engagement")))
    return means.withColumn("engagement_rank", rank).orderBy(
        "engagement_rank", "department_name"
    )


def engagement_by_tenure(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean engagement and response count per job title and tenure band, to help target retention efforts."""
    hr = Warehouse.open(spark, source)
    employees = hr.employees.select("employee_id", "job_id", tenure_band())
    totals = (
        compute_response_totals(hr.survey_responses)
        .join(employees, "employee_id")
        .drop("employee_id")
    )
    return (
        sum_totals(totals, ["job_id", "tenure_band"])
        .join(hr.job_roles, "job_id")
        .groupBy("job_title", "tenure_band")
        .agg(
            rounded_pooled_mean("engagement_score").alias("avg_engagement"),
            F.sum("responses").alias("responses"),
        )
        .orderBy("job_title", "tenure_band")
    )


def surveyed_not_reviewed(spark: SparkSession, source: Source) -> DataFrame:
    """Return employee IDs with a survey response but no review, to find coverage gaps. Null is treated as an ID."""
    hr = Warehouse.open(spark, source)
    responders = hr.survey_responses.select(
        "employee_id", F.lit(False).alias("reviewed")
    )
    reviewed = hr.performance_reviews.select(
        "employee_id", F.lit(True).alias("reviewed")
    )
    # Use one aggregation instead of EXCEPT, which would shuffle every row of both tables before deduplicating.
    review_status = (
        responders.union(reviewed)
        .groupBy("employee_id")
        .agg(F.max("reviewed").alias("reviewed"))
    )
    return review_status.where(~F.col("reviewed")).select("employee_id")


def running_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each known employee's responses with their running mean engagement, to detect declines early."""
    hr = Warehouse.open(spark, source)
    responses = hr.survey_responses.select(
        "response_id", "employee_id", "response_date", "engagement_score"
    )
    responses = responses.where(F.col("employee_id").isNotNull())
    sum_exprs = {
        "total": F.col("engagement_score"),
        "scores": F.isnotnull("engagement_score").cast("int"),
    }
    employees = hr.employees.select("employee_id", F.lit(1).alias("on_staff"))
    if fits_broadcast(employees):
        running_totals = add_running_sums(
            responses, ["employee_id"], RESPONSE_ORDER, sum_exprs
        )
        matched = running_totals.join(
            F.broadcast(employees), "employee_id", "left_semi"
        )
    else:
        # Union in a marker row per employee to avoid a join shuffle. Its null date sorts first in the running sums.
        combined = union_all([responses, employees])
        sum_exprs = {**sum_exprs, "known": F.col("on_staff")}
        matched = add_running_sums(
            combined, ["employee_id"], RESPONSE_ORDER, sum_exprs
        ).where("known > 0 AND on_staff IS NULL")
    return matched.select(
        *responses.columns,
        rounded_ratio(F.col("total"), F.col("scores")).alias("running_avg_engagement"),
    ).orderBy("employee_id", *RESPONSE_ORDER)


def _compute_department_sentiment(hr: Warehouse) -> DataFrame:
    return (
        roll_up_to_department(hr, compute_response_totals(hr.survey_responses))
        .groupBy("department_name")
        .agg(
            rounded_pooled_mean("engagement_score").alias("avg_engagement"),
            rounded_pooled_mean("satisfaction_score").alias("avg_satisfaction"),
            F.sum("responses").alias("responses"),
        )
    )
