"""Build employee rows from the extract, pseudonymize placeholder names and repair missing job ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.names import (
    SYNTHETIC_NAME_POOLS,
    NamePools,
    has_placeholder_name,
    placeholder_identity,
    pseudonymous_identity,
    standard_email,
)
from crewlens.operators.joins import lookup_join, lookup_joins
from crewlens.plans.building.extract import validate_and_split_extract
from crewlens.schema import EMPLOYEES
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse


def load_employees(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write valid extract rows to ``employees``, with foreign keys from the stored lookups, and quarantine the rest."""
    hr = Warehouse.open(spark, source)
    store = Store(spark, output)
    accepted = validate_and_split_extract(hr.hr_extract, store)
    employees = store.replace(
        EMPLOYEES.name, build_employees(accepted, hr.departments, hr.job_roles)
    )
    store.commit()
    return employees


def derive_email(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each employee's standard email address from their name and id, ignoring the stored address."""
    email = standard_email(
        F.col("first_name"), F.col("last_name"), F.col("employee_id")
    )
    return Warehouse.open(spark, source).employees.select(
        "employee_id", email.alias("email")
    )


def pseudonymize_names(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pools: NamePools = SYNTHETIC_NAME_POOLS,
) -> DataFrame:
    """Write ``employees`` with placeholder names replaced by deterministic pseudonyms and matching emails.

    Returns each employee's name and email, with a ``renamed`` flag for rows changed by this run.
    """
    store = Store(spark, output)
    hr = Warehouse.open(spark, source).overlaid(store)
    pseudonymized = with_pseudonyms(hr.employees, pools)
    store.replace(EMPLOYEES.name, pseudonymized.drop("renamed"))
    store.commit()
    return pseudonymized.select(
        "employee_id", "first_name", "last_name", "email", "renamed"
    )


def repair_job_ids(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write ``employees`` with missing job ids filled in from the extract's job titles.

    Returns each employee's job id, with a ``repaired`` flag for rows changed by this run.
    """
    store = Store(spark, output)
    hr = Warehouse.open(spark, source).overlaid(store)
    repaired = with_repaired_job_ids(hr.employees, hr.hr_extract, hr.job_roles)
    store.replace(EMPLOYEES.name, repaired.drop("repaired"))
    store.commit()
    return repaired.select("employee_id", "job_id", "repaired")


def build_employees(
    accepted: DataFrame, departments: DataFrame, job_roles: DataFrame
) -> DataFrame:
    """Build employee rows with placeholder names. Unmatched departments and job titles get a null id."""
    employees = accepted.withColumnsRenamed(
        {
            "employee_number": "employee_id",
            "department": "department_name",
            "job_role": "job_title",
        }
    )
    # Deduplicate each lookup by name, keeping the lowest id, so the join cannot duplicate employees.
    lookups = {
        "department_name": departments.groupBy("department_name").agg(
            F.min("department_id").alias("department_id")
        ),
        "job_title": job_roles.groupBy("job_title").agg(
            F.min("job_id").alias("job_id")
        ),
    }
    employees = lookup_joins(employees, lookups, "left", row_id="employee_id")
    return employees.withColumns(placeholder_identity(F.col("employee_id"))).select(
        *EMPLOYEES.columns
    )


def with_pseudonyms(employees: DataFrame, pools: NamePools) -> DataFrame:
    """Replace both names and the email wherever either name is a placeholder, and add a ``renamed`` flag."""
    identity = pseudonymous_identity(F.col("employee_id"), pools)
    return employees.withColumn("renamed", has_placeholder_name()).withColumns(
        {
            name: F.when(F.col("renamed"), value).otherwise(F.col(name))
            for name, value in identity.items()
        }
    )


def with_repaired_job_ids(
    employees: DataFrame, extract: DataFrame, job_roles: DataFrame
) -> DataFrame:
    """Fill null job ids with the lowest id matching the employee's extract job titles, and add a ``repaired`` flag."""
    titles = extract.select(
        F.col("employee_number").alias("employee_id"),
        F.col("job_role").alias("job_title"),
    )
    matched_job_ids = (
        lookup_join(titles, job_roles, "job_title", row_id="employee_id")
        .groupBy("employee_id")
        .agg(F.min("job_id").alias("found_id"))
    )
    updates = {
        "job_id": F.coalesce("job_id", "found_id"),
        "repaired": F.isnull("job_id") & F.isnotnull("found_id"),
    }
    return (
        employees.join(matched_job_ids, "employee_id", "left")
        .withColumns(updates)
        .drop("found_id")
    )
