"""Helpers for building small test tables and comparing results against DuckDB or plain Python."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from crewlens import Warehouse
from crewlens.definitions import load_sql_definitions
from crewlens.schema import ALL_TABLES, TABLES_BY_NAME

DEFINITIONS = load_sql_definitions()

# Disable automatic broadcast joins so that small test tables exercise the same code paths as cluster-scale data.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# The edge-case ("odd") dataset runs without automatic broadcast joins, in a time zone far from UTC.
DATASET_SETTINGS = {
    "sample": {},
    "odd": {**NO_BROADCAST_SETTINGS, "spark.sql.session.timeZone": "Pacific/Auckland"},
    "empty": {},
}


class Dataset:
    """A directory of Parquet tables, exposed as DuckDB views for computing expected results."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)
        self._duck = duckdb.connect()
        for table in ALL_TABLES:
            self._duck.sql(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )

    def relation(self, sql: str) -> duckdb.DuckDBPyRelation:
        """Return a relation for the query, expanding each ``{{name}}`` to the library's SQL definition."""
        for name, definition in DEFINITIONS.items():
            sql = sql.replace(f"{{{{{name}}}}}", f"({definition})")
        return self._duck.cursor().sql(sql)

    def rows(self, sql: str) -> list[tuple]:
        return self.relation(sql).fetchall()

    def values(self, sql: str) -> list:
        return [row[0] for row in self.rows(sql)]

    def frame(self, sql: str) -> pd.DataFrame:
        return self.relation(sql).df()


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLES_BY_NAME[table_name].struct)
    )


def write_dataset(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> Dataset:
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table.name, tables.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return Dataset(data_dir)


def warehouse(spark: SparkSession, **tables: Iterable[Mapping]) -> Warehouse:
    dataframes = {
        name: spark.createDataFrame(
            make_arrow_table(name, rows), TABLES_BY_NAME[name].struct
        )
        for name, rows in tables.items()
    }
    return Warehouse.of(spark, **dataframes)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that increments each time a row is read."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def increment_counter() -> bool:
        read_counter.add(1)
        return True

    return (
        df.where(F.udf(increment_counter, "boolean").asNondeterministic()()),
        read_counter,
    )


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the rows match, including duplicates, within floating-point tolerance."""
    actual_rows = (
        collect_tuples(actual)
        if isinstance(actual, DataFrame)
        else [tuple(row) for row in actual]
    )
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(actual_df: DataFrame, dataset: Dataset, sql: str) -> None:
    """Assert that column names, types and rows match, and row order too if the SQL ends with ORDER BY or LIMIT."""
    expected = dataset.relation(sql)
    spark_types = {"INTEGER": "int", "VARCHAR": "string"}
    expected_types = [
        spark_types.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    is_sorted = sql.strip().splitlines()[-1].startswith(("ORDER BY", "LIMIT"))
    assert_rows(actual_df, expected.fetchall(), ordered=is_sorted)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def assert_uniform(counts: Iterable[int], num_outcomes: int) -> None:
    """Assert that there is one count per outcome and that the counts pass a chi-square uniformity test."""
    counts = list(counts)
    assert len(counts) == num_outcomes
    mean = sum(counts) / num_outcomes
    assert sum(
        (count - mean) ** 2 / mean for count in counts
    ) < num_outcomes + 6 * math.sqrt(2 * num_outcomes)


def _sort_key(row: tuple) -> tuple[str, str]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), repr(
        [round(value, 6) + 0.0 for value in row if isinstance(value, float)]
    )


def _same_value(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b
