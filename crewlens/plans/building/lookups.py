"""Build the small lookup tables referenced by the other warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewlens.functions.periods import quarter_of
from crewlens.operators.ordering import assign_value_indices
from crewlens.plans.writing import get_next_id
from crewlens.schema import DEPARTMENTS, JOB_ROLES, SURVEYS, Table
from crewlens.sources.literal import literal_table
from crewlens.sources.scratch import Save, materialize
from crewlens.sources.warehouse import Source, Warehouse

# Maps each lookup table to the extract column that supplies its names.
NAME_SOURCES = {DEPARTMENTS: "department", JOB_ROLES: "job_role"}

ENGAGEMENT_SURVEY = "Engagement"

# Training program seed data for a new warehouse: (title, topic, hours).
STARTER_PROGRAMS = (
    ("Giving Useful Feedback", "Communication", 6),
    ("Reading a Budget", "Finance", 12),
    ("First Aid at Work", "Safety", 20),
)

# Benefit seed data for a new warehouse: (name, type, description).
STARTER_BENEFITS = (
    ("Childcare Support", "Family", "A monthly contribution to nursery fees."),
    (
        "Learning Budget",
        "Development",
        "A yearly sum for books, courses and conferences.",
    ),
    ("Lunch Vouchers", "Meals", "One voucher for each day on site."),
    (
        "Home Office Allowance",
        "Equipment",
        "A desk, a chair and a screen for remote work.",
    ),
    (
        "Volunteering Days",
        "Leave",
        "Three paid days a year for a cause of one's choice.",
    ),
)


def dim_departments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the extract's department names, deduplicated by exact match, with ids from 1 in code-point order."""
    return derive_lookup(DEPARTMENTS, Warehouse.open(spark, source).hr_extract)


def dim_job_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the extract's job titles, deduplicated by exact match, with ids from 1 in code-point order."""
    return derive_lookup(JOB_ROLES, Warehouse.open(spark, source).hr_extract)


def derive_lookup(
    table: Table,
    extract: DataFrame,
    existing: DataFrame | None = None,
    save: Save = materialize,
) -> DataFrame:
    """Build a lookup from the extract's distinct names. Existing rows keep their ids; new names get the next ids."""
    key_col, name_col = table.columns
    names = extract.select(NAME_SOURCES[table]).toDF(name_col).dropna().distinct()
    if existing is None:
        return assign_value_indices(names, key_col, save=save).select(key_col, name_col)
    new_names = names.join(existing, name_col, "left_anti")
    return existing.unionByName(
        assign_value_indices(new_names, key_col, get_next_id(existing, key_col), save)
    )


def create_static_lookup(
    spark: SparkSession, table: Table, entries: Sequence[Sequence]
) -> DataFrame:
    """Create a lookup table from the given entries, assigning ids from 1 in input order."""
    return literal_table(
        spark,
        [(entry_id, *entry) for entry_id, entry in enumerate(entries, start=1)],
        table.struct,
    )


def create_engagement_survey(spark: SparkSession, run_date: date) -> DataFrame:
    """Create a ``surveys`` table with one engagement survey for the run date's quarter."""
    return create_static_lookup(
        spark, SURVEYS, [(ENGAGEMENT_SURVEY, quarter_of(run_date), run_date.year)]
    )
