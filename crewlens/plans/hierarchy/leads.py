"""Infer the management hierarchy from performance reviews.

An employee's lead is the reviewer on their latest review, unless that is null, themselves or not an employee. Most
employees are leaf nodes, so the iterative traversal runs only on leads and the rest are joined in a single step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import percentage
from crewlens.functions.people import attrition_flag
from crewlens.operators.joins import lookup_join
from crewlens.operators.trees import find_roots, cut_cycles, compute_subtree_sums
from crewlens.plans.shared import get_latest_reviews
from crewlens.sources.scratch import materialize
from crewlens.sources.warehouse import Source, Warehouse


def reviewer_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each employee's lead, the root of their reporting chain, and their depth below that root.

    If leads form a cycle, its lowest id becomes the root and ``ends_in_cycle`` is true for the whole tree.
    """
    employees = _get_employees_with_leads(Warehouse.open(spark, source))
    leads = _build_lead_forest(employees)
    lead_roots = find_roots(leads).toDF("lead_id", "top_id", "lead_depth")
    cycle_roots = leads.where("node = cycle").select(
        F.col("node").alias("top_id"), F.lit(True).alias("cut")
    )
    lead_roots = lookup_join(
        lead_roots, cycle_roots, "top_id", "left", row_id="lead_id"
    )
    # An employee who is their own lead's root is the node where a cycle was cut, so they have no lead.
    has_lead = F.col("top_id") != F.col("employee_id")
    return lookup_join(
        employees, lead_roots, "lead_id", "left", row_id="employee_id"
    ).select(
        "employee_id",
        F.when(has_lead, F.col("lead_id")).alias("lead_id"),
        F.coalesce("top_id", "employee_id").alias("top_id"),
        F.when(has_lead, F.col("lead_depth") + 1).otherwise(0).alias("depth"),
        F.col("cut").isNotNull().alias("ends_in_cycle"),
    )


def reviewer_span_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lead's direct report count, plus headcount and attrition across direct and indirect reports.

    Members of a cycle count as each other's reports, but never as their own.
    """
    leads = _build_lead_forest(_get_employees_with_leads(Warehouse.open(spark, source)))
    subtree_sums = compute_subtree_sums(
        leads, ["direct_reports", "direct_leavers"]
    ).toDF("summit", "reports", "leavers")
    # Cycle members use the subtree sums of the node where the cycle was cut, minus their own contribution.
    keyed_leads = leads.withColumn("summit", F.coalesce("cycle", "node"))
    self_count = F.col("cycle").isNotNull().cast("int")
    spans = lookup_join(keyed_leads, subtree_sums, "summit", row_id="node").select(
        F.col("node").alias("lead_id"),
        "direct_reports",
        (F.col("reports") - self_count).alias("all_reports"),
        (F.col("leavers") - self_count * F.col("attrit_flag")).alias("leavers"),
    )
    return spans.withColumn(
        "attrition_pct", percentage(F.col("leavers"), F.col("all_reports"))
    )


def _get_employees_with_leads(hr: Warehouse) -> DataFrame:
    """Return each employee's attrition flag and ``lead_id``, which is not yet validated against the employees table."""
    reviews = get_latest_reviews(hr.performance_reviews, "reviewer_id")
    employees = hr.employees.join(reviews, "employee_id", "left")
    lead_id = F.nullif("reviewer_id", "employee_id").alias("lead_id")
    return materialize(employees.select("employee_id", attrition_flag(), lead_id))


def _build_lead_forest(employees: DataFrame) -> DataFrame:
    """Build a ``node``/``parent`` forest of leads with their direct report counts, cutting any cycles."""
    team_totals = employees.groupBy(F.col("lead_id").alias("employee_id")).agg(
        F.count("*").alias("direct_reports"),
        F.sum("attrit_flag").alias("direct_leavers"),
    )
    leads = employees.join(team_totals, "employee_id").withColumnRenamed(
        "employee_id", "node"
    )
    valid_parents = employees.select(
        F.col("employee_id").alias("lead_id"), F.col("employee_id").alias("parent")
    )
    leads_with_parents = lookup_join(
        leads, valid_parents, "lead_id", "left", row_id="node", census=employees
    )
    return materialize(cut_cycles(materialize(leads_with_parents.drop("lead_id"))))
