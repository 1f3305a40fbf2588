"""Attrition and retention metrics by department, job, tenure and benefit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import coalesce_zero, percentage
from crewlens.functions.people import is_active_benefit, is_leaver, tenure_band
from crewlens.operators.joins import lookup_join
from crewlens.operators.latest import get_latest_per_key
from crewlens.plans.shared import sum_totals
from crewlens.sources.warehouse import Source, Warehouse


def attrition_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Compute attrition for every combination of department, job title and tenure band, with all subtotals.

    ``rolled_up`` is the grouping ID, which distinguishes subtotal nulls from unknown values. Its bits mark the
    aggregated dimensions: 4 for department, 2 for job title and 1 for tenure band.
    """
    hr = Warehouse.open(spark, source)
    # Pre-aggregate so the cube's 8x row expansion applies to groups rather than individual employees.
    counts = hr.employees.groupBy("department_id", "job_id", tenure_band()).agg(
        *_attrition_aggregates()
    )
    dimensions = ["department_name", "job_title", "tenure_band"]
    return (
        counts.join(hr.departments, "department_id", "left")
        .join(hr.job_roles, "job_id", "left")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("headcount").alias("headcount"),
            F.sum("leavers").alias("leavers"),
        )
        .select("rolled_up", *dimensions, "headcount", "leavers")
        .withColumn("attrition_pct", percentage(F.col("leavers"), F.col("headcount")))
    )


def retention_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the share of employees retained beyond each year of tenure, per department (Kaplan-Meier, 1958).

    Active employees are right-censored at their current tenure. Null and negative tenures are excluded.
    """
    hr = Warehouse.open(spark, source)
    valid_employees = hr.employees.where(F.col("years_at_company") >= 0)
    counts = valid_employees.groupBy("department_id", "years_at_company").agg(
        *_attrition_aggregates()
    )
    keys = ["department_name", "years_at_company"]
    tenure_totals = sum_totals(
        counts.join(hr.departments, "department_id").drop("department_id"), keys
    )
    # Window partitions are small: one row per year of tenure.
    window = Window.partitionBy("department_name")
    at_risk = F.sum("headcount").over(window.orderBy(F.desc("years_at_company")))
    retention = F.product(1 - F.col("leavers") / F.col("at_risk")).over(
        window.orderBy("years_at_company")
    )
    return tenure_totals.select(*keys, at_risk.alias("at_risk"), "leavers").withColumn(
        "retention", retention
    )


def benefit_holder_attrition(spark: SparkSession, source: Source) -> DataFrame:
    """Compare attrition between holders and non-holders of each benefit.

    An employee holds a benefit if their latest enrollment in it is active.
    """
    hr = Warehouse.open(spark, source)
    benefits = hr.benefits.select("benefit_id", "benefit_name")
    # Filter to known benefits so the employee join has at most one row per employee and known benefit.
    enrollments = lookup_join(
        hr.employee_benefits, benefits, "benefit_id", "left_semi", row_id="record_id"
    )
    active_enrollments = get_latest_per_key(
        enrollments.withColumn("active", is_active_benefit()),
        ["employee_id", "benefit_id"],
        ["enrollment_date", "record_id"],
        ["active"],
    ).where("active")
    per_benefit = (
        active_enrollments.join(hr.employees, "employee_id")
        .groupBy("benefit_id")
        .agg(*_attrition_aggregates())
    )
    overall_totals = hr.employees.agg(F.struct(*_attrition_aggregates())).scalar()
    holders = coalesce_zero("headcount")
    leavers = coalesce_zero("leavers")
    return (
        benefits.join(per_benefit, "benefit_id", "left")
        .withColumn("all", overall_totals)
        .select(
            *benefits.columns,
            holders.alias("holders"),
            percentage(leavers, holders).alias("holder_attrition_pct"),
            percentage(
                F.col("all.leavers") - leavers, F.col("all.headcount") - holders
            ).alias("other_attrition_pct"),
        )
    )


def _attrition_aggregates() -> list[Column]:
    return [F.count("*").alias("headcount"), F.count_if(is_leaver()).alias("leavers")]
