"""Calibrate review scores so they are comparable across reviewers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.defaults import RUN_DATE
from crewlens.functions.periods import quarter_start
from crewlens.operators.components import connected_components
from crewlens.operators.effects import fit_crossed_effects
from crewlens.operators.joins import lookup_joins
from crewlens.operators.profiling import union_all
from crewlens.sources.warehouse import Source, Warehouse


def calibration_groups(
    spark: SparkSession,
    source: Source,
    first_day: date | None = None,
    last_day: date | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Group employees by connected component of the employee-reviewer graph for one review cycle.

    Scores can be calibrated within a group but not across groups. The group id is its lowest employee id.
    The cycle's date range is inclusive and defaults to the quarter preceding the run date's quarter.
    """
    first_day = first_day or quarter_start(run_date, -1)
    last_day = last_day or quarter_start(run_date) - timedelta(days=1)
    hr = Warehouse.open(spark, source)
    employees = hr.employees.select("employee_id")
    in_cycle = F.col("review_date").between(F.lit(first_day), F.lit(last_day))
    join_keys = ("employee_id", "reviewer_id")
    reviews = hr.performance_reviews.where(in_cycle).select("review_id", *join_keys)
    edges = lookup_joins(
        reviews,
        {key: employees.toDF(key) for key in join_keys},
        "left_semi",
        row_id="review_id",
    )
    components = connected_components(edges.drop("review_id")).withColumnRenamed(
        "node", "employee_id"
    )
    return employees.join(components, "employee_id", "left").select(
        "employee_id",
        F.coalesce("component", "employee_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def calibrated_scores(
    spark: SparkSession, source: Source, sweeps: int = 10, shrinkage: float = 1.0
) -> DataFrame:
    """Return employee scores adjusted for reviewer leniency, and each reviewer's score for an average employee.

    ``shrinkage`` adds that many pseudo-observations at the mean per person, so one review cannot give an extreme score.
    """
    reviews = Warehouse.open(spark, source).performance_reviews
    effects = fit_crossed_effects(
        reviews, "employee_id", "reviewer_id", "score", sweeps, shrinkage
    )
    return union_all(
        role_effects.select(F.lit(role), "*").toDF(
            "role", "person_id", "reviews", "adjusted_score"
        )
        for role, role_effects in zip(("employee", "reviewer"), effects, strict=True)
    )
