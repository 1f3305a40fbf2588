"""Row counts and column profiles, computed in a single pass per table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_table_rows(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Return one row per table with its name and ``row_count``."""
    return union_all(
        df.agg(F.lit(name).alias(label_col), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with the table's ``row_count``, ``null_count`` and total string ``text_length``."""
    zero = F.lit(0)
    null_length = F.lit(None).cast("bigint")
    lengths = [
        F.coalesce(F.sum(F.length(name)), zero) if dtype == "string" else null_length
        for name, dtype in df.dtypes
    ]
    totals_df = df.agg(
        F.count("*").alias("row_count"),
        F.array(*[F.count(name) for name in df.columns]).alias("filled"),
        F.array(*lengths).alias("text_length"),
        F.lit(df.columns).alias("column_name"),
    )
    return totals_df.select(
        "row_count", F.inline(F.arrays_zip("column_name", "filled", "text_length"))
    ).select(
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
        "text_length",
    )
