"""Upsert of a new HR extract into the employees table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.names import placeholder_identity
from crewlens.plans.building.employees import build_employees
from crewlens.plans.building.extract import validate_and_split_extract
from crewlens.plans.building.lookups import derive_lookup
from crewlens.schema import DEPARTMENTS, EMPLOYEES, JOB_ROLES, Table
from crewlens.session import run_concurrently
from crewlens.sources.scratch import materialize
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse


def merge_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the extract into ``employees``, and return the full table with each row's ``action``.

    New departments and jobs are added to their lookup tables, and all three tables are committed together. Existing
    names and emails are preserved. Employees missing from the extract are retained with the action 'absent'.
    """
    store = Store(spark, output)
    hr = Warehouse.open(spark, source).overlaid(store)
    accepted = validate_and_split_extract(hr.hr_extract, store)

    def extend_lookup(table: Table) -> DataFrame:
        return store.replace(table.name, derive_lookup(table, accepted, hr[table.name]))

    departments, job_roles = run_concurrently(
        spark, partial(extend_lookup, DEPARTMENTS), partial(extend_lookup, JOB_ROLES)
    )
    merged = materialize(
        merge_employees(hr.employees, build_employees(accepted, departments, job_roles))
    )
    store.replace(EMPLOYEES.name, merged.drop("action"))
    store.commit()
    return merged


def merge_employees(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Overwrite existing values with incoming ones, including nulls. Both inputs must have one row per employee."""
    placeholders = placeholder_identity(F.col("employee_id"))
    values = F.struct(
        *[column for column in EMPLOYEES.columns[1:] if column not in placeholders]
    )
    joined = existing.select("employee_id", *placeholders, values.alias("old")).join(
        incoming.select("employee_id", values.alias("new")), "employee_id", "full"
    )
    is_new = F.isnull("old")
    action = (
        F.when(is_new, "inserted")
        .when(F.isnull("new"), "absent")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    identity_cols = {
        name: F.when(is_new, value).otherwise(F.col(name))
        for name, value in placeholders.items()
    }
    merged = joined.withColumns(
        {**identity_cols, "current": F.coalesce("new", "old"), "action": action}
    )
    return merged.select("employee_id", *identity_cols, "current.*", "action")
