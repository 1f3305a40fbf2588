"""Erasure of employees' personal data from the warehouse and pending input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.people import is_leaver
from crewlens.operators.joins import lookup_join
from crewlens.schema import (
    EMPLOYEES,
    FACT_TABLES,
    INPUT_TABLES,
    SURVEY_RESPONSES,
    Table,
)
from crewlens.session import run_concurrently
from crewlens.sources.literal import literal_table
from crewlens.sources.scratch import Scratch
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse

PERSONAL_TABLES = (EMPLOYEES, *FACT_TABLES, *INPUT_TABLES)
ID_COLUMNS = ("employee_id", "employee_number", "reviewer_id")


class IncompleteErasure(RuntimeError):
    """Raised when files in the output directory still reference an erased employee."""


def erase_employees(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    ids: str | DataFrame | None = None,
) -> DataFrame:
    """Erase the given employees from the seven tables with personal data, and return per-table counts.

    ``ids`` is a DataFrame or Parquet path with an ``employee_id`` column; by default all leavers are erased.
    Their rows are deleted, but their survey responses and the reviews they wrote are retained with their ID nulled.

    Every Parquet file in the output directory is then scanned for the IDs. Jobs never delete files, so if older
    versions contain any, the job fails and lists the directories to remove. Use a new output directory to avoid this.
    """
    store = Store(spark, output)
    hr = Warehouse.open(spark, source)
    tables = {
        table: store.read(table.name) if table.name in store else hr[table.name]
        for table in PERSONAL_TABLES
    }
    if ids is None:
        ids = hr.employees.where(is_leaver())
    elif isinstance(ids, str):
        ids = spark.read.parquet(ids)
    with Scratch(spark) as scratch:
        erased = scratch.save(
            ids.select(F.col("employee_id").cast("bigint")).dropna().distinct()
        )
        report = run_concurrently(
            spark,
            *[
                partial(_erase_from_table, store, table, rows, erased)
                for table, rows in tables.items()
            ],
        )
        store.commit()
        _verify_erasure(store, erased)
    return literal_table(
        spark,
        report,
        "table_name string, deleted long, unlinked long, row_count long, people long",
    )


def _erase_from_table(
    store: Store, table: Table, rows: DataFrame, erased: DataFrame
) -> tuple:
    id_cols = [column for column in table.columns if column in ID_COLUMNS]
    unlink_col = "employee_id" if table is SURVEY_RESPONSES else "reviewer_id"
    row_id = [*id_cols, table.key]
    retained, unlinked_count = rows, 0
    if id_cols[0] != unlink_col:
        retained = lookup_join(
            rows, erased.toDF(id_cols[0]), id_cols[0], "left_anti", row_id=row_id
        )
    if unlink_col in id_cols:
        unlink_flags = erased.toDF(unlink_col).withColumn("unlinked", F.lit(True))
        flagged = lookup_join(
            retained, unlink_flags, unlink_col, "left", row_id=row_id, census=rows
        )
        retained = flagged.withColumn(
            unlink_col, F.when(F.isnull("unlinked"), F.col(unlink_col))
        )
        unlinked_count = flagged.where("unlinked").count()
    stored = store.replace(table.name, retained.select(table.columns))
    distinct_id_count = (
        stored.select(F.explode(F.array(*id_cols))).dropna().distinct().count()
    )
    row_count = stored.count()
    return (
        table.name,
        rows.count() - row_count,
        unlinked_count,
        row_count,
        distinct_id_count,
    )


def _verify_erasure(store: Store, erased: DataFrame) -> None:
    stored_ids = store.spark.read.schema(
        ", ".join(f"{column} bigint" for column in ID_COLUMNS)
    ).parquet(store.folder, recursiveFileLookup=True, pathGlobFilter="*.parquet")
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
    references = stored_ids.select(
        folder, F.explode(F.array(*ID_COLUMNS)).alias("employee_id")
    ).distinct()
    if (
        violations := references.join(erased, "employee_id", "left_semi")
        .select("folder")
        .distinct()
        .collect()
    ):
        raise IncompleteErasure(
            f"Remove these folders, which name erased people: {sorted(row[0] for row in violations)}"
        )
