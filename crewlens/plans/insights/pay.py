"""Salary benchmarks, pay gaps and income percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import coalesce_zero, percentage
from crewlens.functions.people import has_gender
from crewlens.functions.totals import pooled_mean, subtotals
from crewlens.operators.joins import lookup_join
from crewlens.operators.quantiles import (
    compute_value_distribution,
    interpolated_quantile,
)
from crewlens.plans.shared import with_department_name
from crewlens.sources.scratch import materialize
from crewlens.sources.warehouse import Source, Warehouse

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


def pay_position(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's exact peer median, pay ratio and pay percentile within their job and level."""
    peer_keys = ["job_id", "job_level"]
    employees = (
        Warehouse.open(spark, source)
        .employees.select("employee_id", *peer_keys, "monthly_income")
        .dropna()
    )
    distribution = materialize(
        compute_value_distribution(employees, peer_keys, "monthly_income")
    )
    medians = distribution.groupBy(*peer_keys).agg(
        interpolated_quantile("monthly_income", 0.5).alias("peer_median")
    )
    peer_stats = lookup_join(distribution, medians, peer_keys, row_id="monthly_income")
    return lookup_join(
        employees, peer_stats, [*peer_keys, "monthly_income"], row_id="employee_id"
    ).select(
        *employees.columns,
        F.col("total").alias("peers"),
        "peer_median",
        F.try_divide("monthly_income", "peer_median").alias("pay_ratio"),
        coalesce_zero(percentage(F.col("below"), F.col("total") - 1)).alias(
            "pay_percentile"
        ),
    )


def gender_pay_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the percentage by which women earn less than men per job, both overall and adjusted for job level.

    The adjusted gap compares each woman's income with the male mean at her level, which controls for differences
    in level distribution. ``matched_women`` counts the women with at least one man at the same level.
    """
    hr = Warehouse.open(spark, source)
    income_cols = [
        F.when(has_gender(gender), F.col("monthly_income")).alias(gender)
        for gender in ("female", "male")
    ]
    incomes = hr.employees.select("job_id", "job_level", *income_cols).dropna(
        how="all", subset=["female", "male"]
    )
    level_totals = incomes.groupBy("job_id", "job_level").agg(
        *subtotals("female", "male")
    )

    def sum_matched_levels(value: Column) -> Column:
        return F.sum(
            F.when(F.isnotnull("job_level") & (F.col("male_count") > 0), value)
        )

    expected_female_pay = sum_matched_levels(
        F.col("male_sum") / F.col("male_count") * F.col("female_count")
    )
    gaps = level_totals.groupBy("job_id").agg(
        F.sum("female_count").alias("women"),
        F.sum("male_count").alias("men"),
        (100 - percentage(pooled_mean("female"), pooled_mean("male"))).alias("gap_pct"),
        coalesce_zero(sum_matched_levels(F.col("female_count"))).alias("matched_women"),
        (
            100
            - percentage(sum_matched_levels(F.col("female_sum")), expected_female_pay)
        ).alias("same_level_gap_pct"),
    )
    return hr.job_roles.join(gaps, "job_id")


def approx_income_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate salary percentiles per department and overall in a single pass, using mergeable sketches."""
    hr = Warehouse.open(spark, source)
    employees = with_department_name(
        hr, hr.employees.where(F.col("monthly_income").isNotNull()), "left"
    )
    quantiles = employees.rollup("department_name").agg(
        F.when(F.grouping("department_name") == 1, "all")
        .otherwise("department")
        .alias("scope"),
        F.count("*").alias("n"),
        F.percentile_approx(
            "monthly_income", [p / 100 for p in PERCENTILES], _SKETCH_ACCURACY
        ).alias("incomes"),
    )
    return (
        quantiles.where(
            (F.col("scope") == "all") | F.col("department_name").isNotNull()
        )
        .select("*", F.posexplode("incomes").alias("position", "income"))
        .withColumn("percentile", F.get(F.lit(list(PERCENTILES)), F.col("position")))
        .select("scope", "department_name", "percentile", "n", "income")
    )
