"""Transformations shared across queries.

Fact tables are pre-aggregated to one row per employee before joining to ``employees``. A hot key, such as a shared
login or default reviewer, then shuffles only one row per task, and joins across different grains cannot fan out.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.functions.people import is_recent_enrollment
from crewlens.functions.totals import subtotals
from crewlens.operators.joins import lookup_join, lookup_joins
from crewlens.operators.latest import get_latest_per_key
from crewlens.sources.warehouse import Warehouse

# The latest record is chosen by date, with ties broken by the highest ID (the last one inserted).
REVIEW_ORDER = ("review_date", "review_id")
RESPONSE_ORDER = ("response_date", "response_id")

SURVEY_SCORES = ("engagement_score", "satisfaction_score")


def with_department_name(
    hr: Warehouse, employees: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup_join(
        employees, hr.departments, "department_id", how, row_id="employee_id"
    )


def with_labels(hr: Warehouse, employees: DataFrame) -> DataFrame:
    """Add ``department_name`` and ``job_title``, which are null where the join key is null or unmatched."""
    lookups = {"department_id": hr.departments, "job_id": hr.job_roles}
    return lookup_joins(employees, lookups, "left", row_id="employee_id")


def get_latest_reviews(reviews: DataFrame, *value_cols: str) -> DataFrame:
    return get_latest_per_key(reviews, ["employee_id"], REVIEW_ORDER, value_cols)


def get_latest_responses(responses: DataFrame) -> DataFrame:
    return get_latest_per_key(responses, ["employee_id"], RESPONSE_ORDER, SURVEY_SCORES)


def count_trainings(enrollments: DataFrame) -> DataFrame:
    return enrollments.groupBy("employee_id").agg(F.count("*").alias("trainings"))


def get_recently_trained_ids(hr: Warehouse, run_date: date, days: int) -> DataFrame:
    """Return the distinct IDs of employees with a recent training enrollment, regardless of status."""
    return (
        hr.employee_training.where(is_recent_enrollment(run_date, days))
        .select("employee_id")
        .distinct()
    )


def compute_response_totals(
    responses: DataFrame, group_cols: Sequence[str] = ("employee_id",)
) -> DataFrame:
    """Return the response count and the subtotals of both survey scores for each group."""
    return responses.groupBy(*group_cols).agg(
        F.count("*").alias("responses"), *subtotals(*SURVEY_SCORES)
    )


def sum_totals(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum all non-grouping columns, preserving their names."""
    return totals.groupBy(*group_cols).agg(
        *[F.sum(c).alias(c) for c in totals.columns if c not in group_cols]
    )


def roll_up_to_department(
    hr: Warehouse, totals: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-employee totals by known department, returning them with the department ID and name."""
    joined = totals.join(
        hr.employees.select("employee_id", "department_id"), "employee_id"
    ).drop("employee_id")
    return sum_totals(joined, ["department_id", *extra_group_cols]).join(
        hr.departments, "department_id"
    )
