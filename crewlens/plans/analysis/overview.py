"""Summary queries for inspecting a newly loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewlens.operators.profiling import count_table_rows
from crewlens.plans.shared import with_labels
from crewlens.schema import WAREHOUSE_TABLES
from crewlens.sources.warehouse import Source, Warehouse


def table_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each warehouse table."""
    hr = Warehouse.open(spark, source)
    return count_table_rows({table.name: hr[table.name] for table in WAREHOUSE_TABLES})


def employee_preview(spark: SparkSession, source: Source, size: int = 10) -> DataFrame:
    """Return the first ``size`` employees by id, with their department name and job title."""
    hr = Warehouse.open(spark, source)
    return (
        with_labels(hr, hr.employees.orderBy("employee_id").limit(size))
        .select(
            "employee_id",
            "first_name",
            "last_name",
            "department_name",
            "job_title",
            "years_at_company",
            "monthly_income",
            "attrition",
        )
        .orderBy("employee_id")
    )
