"""Validation rules for review submissions, shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.operators.joins import lookup_joins, prefilter_by_keys
from crewlens.schema import REVIEW_INBOX

# Sort keys for selecting the most recently received correction per review.
CORRECTION_ORDER = ("received_at", "submission_id")


def is_correction() -> Column:
    return F.col("review_id").isNotNull()


def is_accepted() -> Column:
    return F.col("verdict") == "accepted"


def with_validation_verdict(submissions: DataFrame, employees: DataFrame) -> DataFrame:
    """Add a ``verdict`` column to deduplicated submissions: the first failed rule, or 'accepted'.

    Null IDs are allowed and scores are not validated. Materialize the input first, as it may be read several times.
    """
    id_cols = ("employee_id", "reviewer_id")
    referenced_ids = submissions.select(
        F.explode(F.array(*id_cols)).alias("employee_id")
    )
    known_ids = prefilter_by_keys(employees.select("employee_id"), referenced_ids)
    lookups = {
        id_col: known_ids.toDF(id_col).withColumn(f"known_{id_col}", F.lit(True))
        for id_col in id_cols
    }
    joined = lookup_joins(submissions, lookups, "left", row_id="submission_id")
    verdict = (
        F.when(F.isnull("review_date"), "missing_date")
        .when(
            F.length("review_period") > REVIEW_INBOX.length_limits["review_period"],
            "period_too_long",
        )
        .when(
            F.isnotnull("employee_id") & F.isnull("known_employee_id"),
            "unknown_employee",
        )
        .when(
            F.isnotnull("reviewer_id") & F.isnull("known_reviewer_id"),
            "unknown_reviewer",
        )
        .otherwise("accepted")
    )
    return joined.select(*submissions.columns, verdict.alias("verdict"))
