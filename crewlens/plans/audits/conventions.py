"""Audits of conventions that the reports assume but no schema constraint enforces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import coalesce_zero
from crewlens.operators.joins import lookup_joins
from crewlens.operators.profiling import union_all
from crewlens.schema import (
    ATTRITION_VALUES,
    BENEFIT_STATUSES,
    COMPLETION_STATUSES,
    FACT_TABLES,
    REVIEW_PERIOD_PATTERN,
    SCORE_RANGE,
    TEXT,
    Field,
)
from crewlens.sources.warehouse import Source, Warehouse


def audit_value_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each value outside its column's allowed domain. Nulls are not violations.

    Reports compare strings exactly, so a status of 'active' or an attrition of 'Y' silently changes their results.
    """
    hr = Warehouse.open(spark, source)
    checks_by_table = {
        "employees": {"attrition": F.col("attrition").isin(*ATTRITION_VALUES)},
        "performance_reviews": {
            "score": F.col("score").between(*SCORE_RANGE),
            "review_period": F.col("review_period").rlike(REVIEW_PERIOD_PATTERN),
        },
        "survey_responses": {
            "engagement_score": F.col("engagement_score").between(*SCORE_RANGE),
            "satisfaction_score": F.col("satisfaction_score").between(*SCORE_RANGE),
        },
        "employee_training": {
            "completion_status": F.col("completion_status").isin(*COMPLETION_STATUSES)
        },
        "employee_benefits": {"status": F.col("status").isin(*BENEFIT_STATUSES)},
    }
    violations = union_all(
        _find_violations(hr, table_name, checks)
        for table_name, checks in checks_by_table.items()
    )
    return violations.groupBy("table_name", "column_name", "bad_value").agg(
        F.count("*").alias("occurrences")
    )


def audit_reviewer_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Check that reviewers are more senior and in the same department, counting reviews per department and finding."""
    hr = Warehouse.open(spark, source)
    reviews = hr.performance_reviews.select("review_id", "employee_id", "reviewer_id")
    attributes = F.struct("department_id", "job_level")
    lookups = {
        f"{role}_id": hr.employees.select(
            F.col("employee_id").alias(f"{role}_id"), attributes.alias(role)
        )
        for role in ("employee", "reviewer")
    }
    enriched_reviews = lookup_joins(reviews, lookups, "left", row_id="review_id")
    same_department = F.col("employee.department_id") == F.col("reviewer.department_id")
    finding = (
        F.when(F.isnull("employee"), "unknown_employee")
        .when(F.isnull("reviewer_id"), "no_reviewer")
        .when(F.isnull("reviewer"), "unknown_reviewer")
        .when(F.col("employee_id") == F.col("reviewer_id"), "self")
        .when(
            same_department
            & (F.col("reviewer.job_level") > F.col("employee.job_level")),
            "ok",
        )
        .when(same_department, "not_senior")
        .otherwise("other_department")
    )
    findings = enriched_reviews.select(
        "employee.department_id", finding.alias("finding")
    )
    return findings.groupBy("department_id", "finding").agg(
        F.count("*").alias("reviews")
    )


def audit_repeated_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each fact table that duplicate another under a different id, which unique keys allow.

    Reports double-count these rows, so the ratio of ``repeats`` to ``checked`` shows how inflated their counts are.
    Unbounded text columns are compared by SHA-256 digest to avoid shuffling the full text.
    """
    hr = Warehouse.open(spark, source)
    row_count = coalesce_zero(F.sum("count"))
    return union_all(
        hr[table.name]
        .groupBy(*map(comparable, table.fields[1:]))
        .count()
        .agg(
            F.lit(table.name).alias("table_name"),
            row_count.alias("checked"),
            (row_count - F.count("*")).alias("repeats"),
            coalesce_zero(F.max("count")).alias("most_copies"),
        )
        for table in FACT_TABLES
    )


def comparable(field: Field) -> Column:
    """Return a compact comparison key: the SHA-256 digest for unbounded text, otherwise the column itself."""
    is_unbounded_text = field.type == TEXT and not field.max_length
    return (
        F.unhex(F.sha2(field.name, 256)).alias(field.name)
        if is_unbounded_text
        else F.col(field.name)
    )


def _find_violations(
    hr: Warehouse, table_name: str, checks: dict[str, Column]
) -> DataFrame:
    bad_values = [
        F.when(~is_valid, F.col(column).cast("string")).alias(column)
        for column, is_valid in checks.items()
    ]
    violations = hr[table_name].select(
        F.lit(table_name).alias("table_name"), *bad_values
    )
    return violations.unpivot(
        "table_name", list(checks), "column_name", "bad_value"
    ).dropna()
