"""Survey participation metrics for assessing the reliability of average scores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import percentage
from crewlens.operators.joins import lookup_join
from crewlens.operators.ordering import assign_value_indices
from crewlens.plans.shared import roll_up_to_department
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse

SKETCH_TABLE = "responder_sketches"

# 2^14 registers: at most 16 KB per month, and a standard error of 0.8%.
_SKETCH_PRECISION = 14


def survey_participation(spark: SparkSession, source: Source) -> DataFrame:
    """Return response counts, distinct responders and participation rate per survey wave and department."""
    hr = Warehouse.open(spark, source)
    waves = hr.surveys.select("survey_id")
    # Filter to known waves so the department join has at most one row per employee and known wave.
    per_employee = (
        lookup_join(
            hr.survey_responses, waves, "survey_id", "left_semi", row_id="response_id"
        )
        .groupBy("employee_id", "survey_id")
        .agg(F.count("*").alias("responses"), F.lit(1).alias("responders"))
    )
    per_department = roll_up_to_department(hr, per_employee, ["survey_id"]).drop(
        "department_name"
    )

    # Generate every department/wave pair so that pairs with no responses still get a row.
    indexed_waves = assign_value_indices(waves, "wave")
    headcounts = hr.employees.groupBy("department_id").agg(
        F.count("*").alias("headcount")
    )
    department_waves = (
        hr.departments.join(headcounts, "department_id", "left")
        .withColumn(
            "wave", F.explode(F.sequence(F.lit(1), F.lit(indexed_waves.count())))
        )
        .join(indexed_waves, "wave")
    )
    return (
        department_waves.join(per_department, ["survey_id", "department_id"], "left")
        .select("survey_id", "department_name", "headcount", "responses", "responders")
        .fillna(0, ["headcount", "responses", "responders"])
        .withColumn(
            "participation_pct", percentage(F.col("responders"), F.col("headcount"))
        )
    )


def approx_distinct_responders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct responders per month, per year and overall.

    Scans the responses once and stores one HyperLogLog sketch per month. Longer periods union the monthly sketches.
    """
    responses = Warehouse.open(spark, source).survey_responses
    monthly_sketches = (
        responses.where(F.col("employee_id").isNotNull())
        .groupBy(F.trunc("response_date", "month").alias("month"))
        .agg(
            F.count("*").alias("responses"),
            F.hll_sketch_agg("employee_id", _SKETCH_PRECISION).alias("sketch"),
        )
    )
    store = Store(spark, output)
    sketches = store.replace(SKETCH_TABLE, monthly_sketches)
    store.commit()
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(*_sketch_union_aggregates())
    )


def estimate_responders_in_months(
    spark: SparkSession, store_path: str, months: Sequence[date]
) -> DataFrame:
    """Return response counts and estimated responders for the given month start dates, using only stored sketches."""
    return (
        Store(spark, store_path)
        .read(SKETCH_TABLE)
        .where(F.col("month").isin(*months))
        .agg(*_sketch_union_aggregates())
    )


def _sketch_union_aggregates() -> list[Column]:
    return [
        F.sum("responses").alias("responses"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("responders"),
    ]
