"""Ingest the HR extract and validate its rows for loading into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.operators.joins import find_hot_keys, lookup_join, tasks_for_key
from crewlens.schema import HR_EXTRACT
from crewlens.sources.csv_files import RAW_RECORD, SOURCE_FILE, read_csv_leniently
from crewlens.sources.scratch import Save, Scratch, materialize
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse

MALFORMED_RECORDS = "extract_malformed"
ACCEPTED_ROWS = "extract_accepted"
QUARANTINED_ROWS = "extract_quarantine"


def ingest_extract_csv(
    spark: SparkSession,
    files: str,
    output: str | None = None,
    multiline: bool = True,
    column_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load CSV files into the typed staging table ``hr_extract``, overwriting any previous load, and return it.

    A header mismatch fails the load without committing, unless ``column_names`` maps the header to the schema's
    names. Records with type mismatches or unclosed quotes are written to ``extract_malformed`` with their raw text.
    No other validation or cleaning is done here.
    """
    store = Store(spark, output)
    with Scratch(spark) as scratch:
        store.route(
            read_csv_leniently(
                spark, files, HR_EXTRACT.struct, scratch, multiline, column_names
            ),
            F.when(F.isnull(RAW_RECORD), HR_EXTRACT.name).otherwise(MALFORMED_RECORDS),
            {
                HR_EXTRACT.name: HR_EXTRACT.columns,
                MALFORMED_RECORDS: [SOURCE_FILE, RAW_RECORD],
            },
        )
    store.commit()
    return store.read(HR_EXTRACT.name)


def validate_extract(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the validation result and occurrence count of each distinct extract row.

    Writes valid rows to ``extract_accepted`` and invalid rows to ``extract_quarantine``.
    """
    store = Store(spark, output)
    accepted = validate_and_split_extract(
        Warehouse.open(spark, source).hr_extract, store
    )
    store.commit()
    all_rows = accepted.withColumn("verdict", F.lit("accepted")).unionByName(
        store.read(QUARANTINED_ROWS)
    )
    return all_rows.select("employee_number", "copies", "verdict")


def validate_and_split_extract(extract: DataFrame, store: Store) -> DataFrame:
    """Write accepted and quarantined rows to the store, and return the accepted rows, one per employee number."""
    with Scratch(store.spark) as scratch:
        classified = classify_extract_rows(extract, scratch.save)
        store.route(
            classified,
            F.when(F.col("verdict") == "accepted", ACCEPTED_ROWS).otherwise(
                QUARANTINED_ROWS
            ),
            {
                ACCEPTED_ROWS: [*extract.columns, "copies"],
                QUARANTINED_ROWS: classified.columns,
            },
        )
    return store.read(ACCEPTED_ROWS)


def classify_extract_rows(extract: DataFrame, save: Save = materialize) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count and a ``verdict``: the first failed rule, or 'accepted'."""
    key = "employee_number"
    # A key conflicts if its row count exceeds a row's duplicate count. This avoids a second pass over all columns.
    duplicate_keys = (
        extract.groupBy(key).agg(F.count("*").alias("_rows")).where(F.col("_rows") > 1)
    )
    too_long = F.greatest(
        *[
            F.length(column) > limit
            for column, limit in HR_EXTRACT.length_limits.items()
        ]
    )
    verdict = (
        F.when(F.isnull(key), "missing_number")
        .when(F.col("_rows") > F.col("copies"), "conflicting_number")
        .when(too_long, "too_long")
        .otherwise("accepted")
    )
    hot_keys = find_hot_keys(extract, key)
    if hot_keys:
        duplicate_keys = save(duplicate_keys)  # Materialize because it is joined twice
    is_hot_key = tasks_for_key(F.xxhash64(key), hot_keys) > 1
    non_skewed = _deduplicate_with_counts(extract.where(~is_hot_key), key)
    row_counts = lookup_join(
        non_skewed, duplicate_keys, key, "left", row_id=extract.columns, hot={}
    )
    if hot_keys:
        # Pre-aggregate before the shuffle and use a salted join so a hot key's rows do not all land in one task.
        skewed = (
            extract.where(is_hot_key)
            .groupBy(*extract.columns)
            .agg(F.count("*").alias("copies"))
        )
        row_counts = row_counts.unionByName(
            lookup_join(
                skewed,
                duplicate_keys,
                key,
                "left",
                row_id=extract.columns,
                hot=hot_keys,
            )
        )
    return row_counts.select(*extract.columns, "copies", verdict.alias("verdict"))


def _deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Return distinct rows with their occurrence count in ``copies``, partitioned and sorted by ``key``.

    A downstream join on the key reuses this shuffle and sort, whereas a ``groupBy`` would require a second shuffle.
    """
    window = Window.partitionBy(key, *df.drop(key).columns).orderBy(key)
    copies = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered = df.repartition(key).withColumns(
        {"copies": copies, "_copy": F.row_number().over(window)}
    )
    return numbered.where(F.col("_copy") == 1).drop("_copy")
