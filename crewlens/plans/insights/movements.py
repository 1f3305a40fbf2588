"""Headcount movement and attrition analysis for a new HR extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import coalesce_zero, integer_divide
from crewlens.functions.people import attrition_flag
from crewlens.operators.ordering import add_running_sums
from crewlens.plans.building.extract import classify_extract_rows
from crewlens.plans.shared import with_department_name
from crewlens.schema import HR_EXTRACT, TEXT
from crewlens.sources.scratch import ScratchTable, materialize
from crewlens.sources.warehouse import Source, Warehouse

FACTORS = [
    field
    for field in HR_EXTRACT.fields
    if field.name not in ("attrition", "employee_number")
]


def headcount_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how merging the extract would change each department's active headcount and payroll.

    Closing headcount = opening + joiners + transfers in - leavers - transfers out. Employees missing from the
    extract are treated as unchanged, and those without a known department are grouped together.
    """
    hr = Warehouse.open(spark, source)

    def active_position(department_col: str) -> Column:
        return F.when(
            attrition_flag() == 0,
            F.struct(
                F.col(department_col).alias("name"),
                F.col("monthly_income").alias("pay"),
            ),
        )

    employees = with_department_name(hr, hr.employees, "left")
    existing = employees.select(
        "employee_id", active_position("department_name").alias("old")
    )
    incoming = _get_accepted_rows(hr).select(
        "employee_number", active_position("department").alias("new")
    )
    old = F.col("old")
    new = F.when(F.isnull("employee_number"), F.col("old")).otherwise(F.col("new"))
    snapshots = [
        F.struct(
            F.lit(is_before).alias("before"),
            position.alias("here"),
            other_position.alias("there"),
        )
        for is_before, position, other_position in ((True, old, new), (False, new, old))
    ]
    joined = existing.join(
        incoming, F.col("employee_id") == F.col("employee_number"), "full"
    )
    is_opening = F.col("before")
    is_unmatched = F.isnull("there")
    is_transfer = ~is_unmatched & ~F.equal_null("here.name", "there.name")
    return (
        joined.select(F.inline(F.array(*snapshots)))
        .where(F.isnotnull("here"))
        .groupBy(F.col("here.name").alias("department_name"))
        .agg(
            F.count_if(is_opening).alias("opening"),
            F.count_if(~is_opening & is_unmatched).alias("joiners"),
            F.count_if(~is_opening & is_transfer).alias("transfers_in"),
            F.count_if(is_opening & is_unmatched).alias("leavers"),
            F.count_if(is_opening & is_transfer).alias("transfers_out"),
            F.count_if(~is_opening).alias("closing"),
            coalesce_zero(F.sum(F.when(is_opening, F.col("here.pay")))).alias(
                "opening_payroll"
            ),
            coalesce_zero(F.sum(F.when(~is_opening, F.col("here.pay")))).alias(
                "closing_payroll"
            ),
        )
    )


def attrition_drivers(
    spark: SparkSession, source: Source, bands: int = 10
) -> DataFrame:
    """Compute the attrition rate per level of each extract field, and the field's Cramer's V with attrition.

    Numeric fields with more than ``bands`` distinct values are split into ``bands`` roughly equal-frequency bins,
    each labeled by its minimum. Null is a separate level. V is null if there is only one level or one outcome.
    """
    with ScratchTable(spark) as scratch:
        levels = materialize(
            _bin_numeric_factors(
                scratch.save(
                    _count_factor_values(
                        _get_accepted_rows(Warehouse.open(spark, source))
                    )
                ),
                bands,
            )
        )
    headcount = F.col("headcount")
    leavers = F.col("leavers")
    rate = F.col("rate")
    overall_rates = levels.groupBy("factor").agg(
        (F.sum(leavers) / F.sum(headcount)).alias("rate")
    )
    # For a binary outcome, V squared is the between-level variance divided by the total variance.
    between_variance = F.sum((leavers - headcount * rate) ** 2 / headcount) / F.sum(
        headcount
    )
    cramers_v = F.when(
        F.count("*") > 1, F.sqrt(F.try_divide(between_variance, rate * (1 - rate)))
    ).alias("cramers_v")
    associations = (
        levels.join(F.broadcast(overall_rates), "factor")
        .groupBy("factor", "rate")
        .agg(cramers_v)
    )
    return levels.join(
        F.broadcast(associations), "factor"
    ).select(  # Safe to broadcast: one row per factor.
        "factor",
        "level",
        headcount,
        leavers,
        (100 * leavers / headcount).alias("attrition_pct"),
        "cramers_v",
    )


def _get_accepted_rows(hr: Warehouse) -> DataFrame:
    return classify_extract_rows(hr.hr_extract).where(F.col("verdict") == "accepted")


def _count_factor_values(extract: DataFrame) -> DataFrame:
    def build_factor_struct(name: str, number_sql: str, text_sql: str) -> Column:
        return F.expr(
            f"struct('{name}' AS factor, int({number_sql}) AS number, string({text_sql}) AS text)"
        )

    factor_structs = [
        (
            build_factor_struct(f.name, "NULL", f.name)
            if f.type == TEXT
            else build_factor_struct(f.name, f.name, "NULL")
        )
        for f in FACTORS
    ]
    return (
        extract.select(attrition_flag(), F.inline(F.array(*factor_structs)))
        .groupBy("factor", "number", "text")
        .agg(F.count("*").alias("headcount"), F.sum("attrit_flag").alias("leavers"))
    )


def _bin_numeric_factors(counts: DataFrame, bands: int) -> DataFrame:
    numeric_count = F.when(F.isnotnull("number"), F.col("headcount"))
    factor_stats = counts.groupBy("factor").agg(
        F.count("number").alias("values"), F.sum(numeric_count).alias("rows")
    )
    cumulative_counts = add_running_sums(
        counts.dropna(subset="number"),
        ["factor"],
        ["number"],
        {"reached": numeric_count},
    )
    band = F.when(
        F.col("values") > bands,
        integer_divide(bands * (F.col("reached") - numeric_count), F.col("rows")),
    )
    numeric_levels = (
        cumulative_counts.join(
            F.broadcast(factor_stats), "factor"
        )  # Safe to broadcast: one row per factor.
        .groupBy("factor", F.coalesce(band, "number").alias("band"))
        .agg(
            F.min("number").cast("string").alias("text"),
            *[F.sum(c).alias(c) for c in ("headcount", "leavers")],
        )
    )
    non_numeric_levels = counts.where(F.isnull("number")).drop("number")
    return (
        numeric_levels.drop("band")
        .unionByName(non_numeric_levels)
        .withColumnRenamed("text", "level")
    )
