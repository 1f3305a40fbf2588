"""Department attrition report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import rounded_ratio
from crewlens.functions.people import is_leaver
from crewlens.plans.shared import sum_totals
from crewlens.sources.warehouse import Source, Warehouse


def attrition_by_department(spark: SparkSession, source: Source) -> DataFrame:
    """Return leavers, headcount and attrition rate for each department with employees, highest rate first."""
    hr = Warehouse.open(spark, source)
    counts = hr.employees.groupBy("department_id").agg(
        F.count_if(is_leaver()).alias("leavers"), F.count("*").alias("headcount")
    )
    return (
        sum_totals(
            counts.join(hr.departments, "department_id").drop("department_id"),
            ["department_name"],
        )
        .withColumn(
            "attrition_pct", rounded_ratio(100 * F.col("leavers"), F.col("headcount"))
        )
        .orderBy(F.desc("attrition_pct"), "department_name")
    )
