"""Fix the data quality issues that the audits detect and log every change."""

from __future__ import annotations

import string
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.operators.joins import find_hot_keys_from_counts, lookup_join
from crewlens.operators.profiling import union_all
from crewlens.plans.audits.constraints import audit_foreign_keys, enforce_constraints
from crewlens.plans.audits.conventions import comparable
from crewlens.schema import (
    ATTRITION_VALUES,
    BENEFIT_STATUSES,
    COMPLETION_STATUSES,
    FACT_TABLES,
    SCORE_RANGE,
    TABLES_BY_NAME,
    WAREHOUSE_TABLES,
    Field,
    Table,
)
from crewlens.session import run_concurrently
from crewlens.sources.scratch import Scratch
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse

CHANGE_LOG = "cleaning_log"

SCORE_COLUMNS = ("score", "engagement_score", "satisfaction_score")
ALLOWED_LABELS = {
    "attrition": ATTRITION_VALUES,
    "completion_status": COMPLETION_STATUSES,
    "status": BENEFIT_STATUSES,
}


def clean_warehouse(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a cleaned copy of the warehouse and return ``cleaning_log``, one row per changed value or dropped row.

    Orphaned foreign keys and out-of-range scores are set to null, and labels that differ from an allowed value only
    in case or padding are normalized. Each employee's facts are then deduplicated on all columns except the id: the
    lowest id is kept and the rest are quarantined in ``<table>_repeats`` with their original values. Nothing is
    committed if an orphaned foreign key remains.
    """
    hr = Warehouse.open(spark, source)
    store = Store(spark, output)
    with Scratch(spark) as scratch:
        logs = run_concurrently(
            spark,
            *[
                partial(_clean_table, hr, table, store, scratch)
                for table in WAREHOUSE_TABLES
            ],
        )
        change_log = store.replace(
            CHANGE_LOG, union_all(log for table_logs in logs for log in table_logs)
        )
    enforce_constraints(hr.overlaid(store), [audit_foreign_keys])
    store.commit()
    return change_log


def _get_cleaning_rule(field: Field) -> tuple[str, Column] | None:
    """Return the rule name and cleaning expression for a field, or None if no rule applies."""
    value = F.col(field.name)
    if field.parent:
        return "reference", F.when(F.isnull(f"dangling_{field.name}"), value)
    if field.name in SCORE_COLUMNS:
        return "score", F.when(value.between(*SCORE_RANGE), value)
    if field.name in ALLOWED_LABELS:
        normalized = F.translate(
            F.trim(value), string.ascii_uppercase, string.ascii_lowercase
        )
        return "label", F.coalesce(
            *[
                F.when(normalized == label.lower(), label)
                for label in ALLOWED_LABELS[field.name]
            ],
            value,
        )
    return None


def _clean_table(
    hr: Warehouse, table: Table, store: Store, scratch: Scratch
) -> list[DataFrame]:
    """Clean and write one table, and return its change log DataFrames."""
    df = hr[table.name]
    rules = {
        field.name: rule
        for field in table.fields
        if (rule := _get_cleaning_rule(field))
    }
    if not rules:
        store.replace(table.name, df)
        return []

    def build_log(changed_rows: DataFrame, changes: Column) -> DataFrame:
        id_columns = F.lit(table.name).alias("table_name"), F.col(table.key).alias(
            "row_id"
        )
        return changed_rows.select(*id_columns, F.inline(changes))

    join = partial(lookup_join, row_id=table.key, counted=True)
    orphans_flagged = df
    for column, orphaned_keys in _find_orphaned_keys(hr, table, scratch).items():
        orphans_flagged = join(
            orphans_flagged, orphaned_keys, column, "left", census=df
        )
    cleaned_values = {name: value for name, (_, value) in rules.items()}
    needs_cleaning = reduce(
        or_, [~value.eqNullSafe(F.col(name)) for name, value in cleaned_values.items()]
    )
    cleaned = orphans_flagged.withColumns(
        {"before": F.when(needs_cleaning, F.struct(*rules)), **cleaned_values}
    )
    cleaned = scratch.save(cleaned.select(*table.columns, "before"))
    is_changed = F.isnotnull("before")
    output_rows, changed_rows, logs = cleaned, cleaned.where(is_changed), []
    if table in FACT_TABLES:
        duplicates = scratch.save(_find_duplicate_facts(cleaned, table, scratch))
        is_duplicate = F.isnotnull("kept_id")
        duplicates_flagged = join(cleaned, duplicates, table.key, "left", hot={})
        # Materialize the rows needed by both the quarantine table and the change log in a single pass.
        affected = scratch.save(duplicates_flagged.where(is_changed | is_duplicate))
        originals = {
            name: F.when(is_changed, F.col("before")[name]).otherwise(F.col(name))
            for name in rules
        }
        store.replace(
            f"{table.name}_repeats",
            affected.where(is_duplicate).withColumns(originals).drop("before"),
        )
        output_rows, changed_rows = duplicates_flagged.where(
            ~is_duplicate
        ), affected.where(~is_duplicate)
        logs.append(
            build_log(
                duplicates,
                F.array(
                    _build_change_entry(
                        table.key, "repeat", F.col(table.key), F.col("kept_id")
                    )
                ),
            )
        )
    store.replace(table.name, table.conform(output_rows.drop("before", "kept_id")))
    entries = [
        _build_change_entry(name, rule_name, F.col("before")[name], F.col(name))
        for name, (rule_name, _) in rules.items()
    ]
    return [*logs, build_log(changed_rows, F.array_compact(F.array(*entries)))]


def _find_orphaned_keys(
    hr: Warehouse, table: Table, scratch: Scratch
) -> dict[str, DataFrame]:
    """Return the values with no parent row for each foreign key, using a single scan of the table.

    Only keys are shuffled, and parent keys are never broadcast.
    """
    fk_columns = [field.name for field in table.fields if field.parent]
    parents = [TABLES_BY_NAME[field.parent] for field in table.fields if field.parent]
    child_keys = hr[table.name].select(
        F.posexplode(F.array(*fk_columns)).alias("place", "value"),
        F.lit(True).alias("flag"),
    )
    parent_keys = [
        hr[parent.name].select(F.lit(pos), parent.key, F.lit(False))
        for pos, parent in enumerate(parents)
    ]
    all_keys = union_all(
        df.toDF(*child_keys.columns) for df in [child_keys, *parent_keys]
    ).dropna()
    orphaned_keys = scratch.save(
        all_keys.groupBy("place", "value")
        .agg(F.every("flag").alias("flag"))
        .where("flag")
    )
    return {
        column: orphaned_keys.where(F.col("place") == pos)
        .select("value", "flag")
        .toDF(column, f"dangling_{column}")
        for pos, column in enumerate(fk_columns)
    }


def _build_change_entry(
    column: str, rule_name: str, old_value: Column, new_value: Column
) -> Column:
    entry = {
        "column_name": F.lit(column),
        "fix": F.lit(rule_name),
        "old_value": old_value,
        "new_value": new_value,
    }
    return F.when(
        ~new_value.eqNullSafe(old_value),
        F.struct(*[v.cast("string").alias(k) for k, v in entry.items()]),
    )


def _find_duplicate_facts(df: DataFrame, table: Table, scratch: Scratch) -> DataFrame:
    """Return the id of each duplicate fact of an employee, with the lowest id in its group as ``kept_id``."""
    dedup_key = F.struct(*map(comparable, table.fields[1:])).alias("content")
    facts = df.dropna(subset="employee_id").select(table.key, dedup_key)
    groups = facts.groupBy("content").agg(
        F.min(table.key).alias("kept_id"), F.count("*").alias("copies")
    )
    duplicate_groups = scratch.save(groups.where(F.col("copies") > 1))
    hot_keys = find_hot_keys_from_counts(duplicate_groups, "content", "copies")
    matched = lookup_join(
        facts,
        duplicate_groups.drop("copies"),
        "content",
        row_id=table.key,
        hot=hot_keys,
        counted=True,
    )
    return matched.where(F.col(table.key) != F.col("kept_id")).select(
        table.key, "kept_id"
    )
