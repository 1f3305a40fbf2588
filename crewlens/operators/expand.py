"""Row expansion by a per-row repeat count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.operators.sizing import shuffle_width

CHUNK_ROWS = 50_000


def repeat_rows(
    df: DataFrame, count: Column, index_col: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Repeat each row ``count`` times, adding a 1-based index. Rows with a null or non-positive count are dropped.

    Counts are first split into chunks and repartitioned, so a very large count is neither materialized in a single
    array nor written by a single task.
    """
    chunk_start = F.col("_first")
    total = F.col("_times")
    chunks = (
        df.withColumn("_times", count.cast("bigint"))
        .where(total > 0)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), total, F.lit(chunk_rows))))
    )
    # Set the partition count explicitly, or AQE would coalesce the partitions while the chunks are still small.
    repartitioned = chunks.repartition(shuffle_width(df.sparkSession), *chunks.columns)
    repeat_index = F.explode(
        F.sequence(chunk_start, F.least(chunk_start + (chunk_rows - 1), total))
    )
    return repartitioned.select(*df.columns, repeat_index.alias(index_col))
