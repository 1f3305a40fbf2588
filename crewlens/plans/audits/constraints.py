"""Audits of the schema constraints. Each returns one row per audited column, even if it has no violations.

An audit scans each table once, regardless of how many of its columns have a rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.constants import constant_array
from crewlens.operators.profiling import union_all
from crewlens.schema import (
    ALL_TABLES,
    INPUT_TABLES,
    INT,
    TABLES_BY_NAME,
    TEXT,
    WAREHOUSE_TABLES,
    Field,
    Table,
)
from crewlens.session import run_concurrently
from crewlens.sources.literal import literal_table
from crewlens.sources.warehouse import Source, Warehouse

Rule = tuple[Table, Field]
Audit = Callable[[SparkSession, Source, Sequence[Table]], DataFrame]


class ConstraintViolation(RuntimeError):
    """Raised when tables violate their schema constraints."""


def audit_unique(
    spark: SparkSession, source: Source, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Count duplicates in each primary key and unique column. A value that occurs three times is two violations."""
    hr = Warehouse.open(spark, source)
    rules = _select_rules(hr, tables, lambda field: field.unique)
    values = _unpivot_rule_columns(hr, rules)
    value_counts = (
        values.dropna(how="all", subset=values.columns[1:])
        .groupBy(*values.columns)
        .count()
    )
    metrics = value_counts.groupBy("rule").agg(
        F.sum("count").alias("checked"), F.sum(F.col("count") - 1).alias("violations")
    )
    return _summarize_by_rule(metrics, rules).drop("max_length")


def audit_foreign_keys(
    spark: SparkSession, source: Source, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Count orphaned rows for each foreign key. Nulls are allowed.

    Parent and child keys are aggregated together, which avoids a join and shuffles each parent only once.
    """
    hr = Warehouse.open(spark, source)
    rules = _select_rules(hr, tables, lambda field: field.parent)
    parents = list(dict.fromkeys(TABLES_BY_NAME[field.parent] for _, field in rules))
    parent_keys = [(parent, parent.fields[0]) for parent in parents]
    all_keys = _unpivot_rule_columns(hr, rules + parent_keys).drop("text").dropna()

    # Parent keys are indexed after the rules, so a key with no index of len(rules) or higher has no parent row.
    rule_index = F.col("rule")
    parent_indices = [
        parents.index(TABLES_BY_NAME[field.parent]) for _, field in rules
    ] + list(range(len(parents)))
    key_stats = all_keys.groupBy(
        F.get(constant_array(parent_indices, INT), rule_index), "number"
    ).agg(
        (F.max(rule_index) < len(rules)).alias("is_orphan"),
        F.array(*[F.count_if(rule_index == i) for i in range(len(rules))]).alias(
            "mentions"
        ),
    )
    reference_counts = key_stats.select(
        "is_orphan", F.posexplode("mentions").alias("rule", "rows")
    ).where("rows > 0")
    metrics = reference_counts.groupBy("rule").agg(
        F.sum("rows").alias("checked"),
        F.sum(F.when(F.col("is_orphan"), F.col("rows"))).alias("violations"),
    )
    return _summarize_by_rule(metrics, rules).drop("max_length")


def audit_not_null(
    spark: SparkSession, source: Source, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Count nulls in each required column. Empty strings do not count as null."""
    hr = Warehouse.open(spark, source)
    rules = _select_rules(hr, tables, lambda field: field.required)

    def build_aggs(field: Field) -> list[Column]:
        return [
            F.count("*").alias("checked"),
            F.count_if(F.isnull(field.name)).alias("violations"),
        ]

    metrics = _totals(hr, rules, build_aggs, "checked bigint, violations bigint")
    return _summarize_by_rule(metrics, rules).drop("max_length")


def audit_lengths(
    spark: SparkSession, source: Source, tables: Sequence[Table] = ALL_TABLES
) -> DataFrame:
    """Count strings that exceed their column's length limit, in code points, and report the longest length found."""
    hr = Warehouse.open(spark, source)
    rules = _select_rules(hr, tables, lambda field: field.max_length)

    def build_aggs(field: Field) -> list[Column]:
        length = F.length(field.name)
        return [
            F.max(length).alias("longest"),
            F.count_if(length > field.max_length).alias("violations"),
        ]

    return _summarize_by_rule(
        _totals(hr, rules, build_aggs, "longest int, violations bigint"), rules
    )


def enforce_constraints(
    hr: Warehouse,
    audits: Sequence[Audit] = (
        audit_unique,
        audit_not_null,
        audit_foreign_keys,
        audit_lengths,
    ),
) -> None:
    """Raise ``ConstraintViolation`` if any warehouse table fails an audit."""

    def collect_failures(audit: Audit) -> list[str]:
        failures = (
            audit(hr.spark, hr, WAREHOUSE_TABLES).where("violations > 0").collect()
        )  # At most one row per rule
        return [
            f"{audit.__name__}: {row.violations} in {row.table_name}.{row.column_name}"
            for row in failures
        ]

    if messages := list(
        chain(
            *run_concurrently(
                hr.spark, *[partial(collect_failures, audit) for audit in audits]
            )
        )
    ):
        raise ConstraintViolation("; ".join(messages))


def _select_rules(
    hr: Warehouse, tables: Sequence[Table], predicate: Callable[[Field], object]
) -> list[Rule]:
    """Return the (table, field) pairs to audit. Missing input tables have no data to load and are skipped."""
    audited_tables = [
        table for table in tables if table not in INPUT_TABLES or hr.has(table)
    ]
    return [
        (table, field)
        for table in audited_tables
        for field in table.fields
        if predicate(field)
    ]


def _build_rule_arrays(
    rules: Sequence[Rule], build_columns: Callable[[Field], list[Column]]
) -> dict[str, Column]:
    """Build an array per table with one struct per rule, holding the ``rule`` index and its columns."""
    structs: dict[str, list[Column]] = {}
    for rule_index, (table, field) in enumerate(rules):
        structs.setdefault(table.name, []).append(
            F.struct(F.lit(rule_index).alias("rule"), *build_columns(field))
        )
    return {name: F.array(*entries) for name, entries in structs.items()}


def _unpivot_rule_columns(hr: Warehouse, rules: Sequence[Rule]) -> DataFrame:
    """Unpivot to one row per rule and source row, with the ``rule`` index and a ``number`` or ``text`` value."""
    if not rules:
        return literal_table(hr.spark, [], "rule int, number bigint, text string")

    def build_columns(field: Field) -> list[Column]:
        number, text = (
            ("NULL", field.name) if field.type == TEXT else (field.name, "NULL")
        )
        return [
            F.expr(f"bigint({number}) AS number"),
            F.expr(f"string({text}) AS text"),
        ]

    return union_all(
        hr[name].select(F.inline(values))
        for name, values in _build_rule_arrays(rules, build_columns).items()
    )


def _totals(
    hr: Warehouse,
    rules: Sequence[Rule],
    build_aggs: Callable[[Field], list[Column]],
    schema: str,
) -> DataFrame:
    """Compute one row of aggregates per ``rule``. ``schema`` describes the aggregate columns."""
    if not rules:
        return literal_table(hr.spark, [], f"rule int, {schema}")
    metrics = union_all(
        hr[name].agg(aggs.alias("rules"))
        for name, aggs in _build_rule_arrays(rules, build_aggs).items()
    )
    return metrics.select(F.inline("rules"))


def _summarize_by_rule(metrics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Label each rule's metrics with its table and column name. Rules with no rows to check get counts of 0."""
    rule_metadata = literal_table(
        metrics.sparkSession,
        [
            (i, table.name, field.name, field.max_length)
            for i, (table, field) in enumerate(rules)
        ],
        "rule int, table_name string, column_name string, max_length int",
    )
    count_columns = [
        column for column in ("checked", "violations") if column in metrics.columns
    ]
    return (
        rule_metadata.join(F.broadcast(metrics), "rule", "left")
        .drop("rule")
        .fillna(0, count_columns)
    )  # One row per rule
