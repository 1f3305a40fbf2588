"""Size estimates based on the session config and Spark's plan statistics."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_UNITS = ("", "k", "m", "g", "t", "p")
_HASHED_ROW_OVERHEAD = 48


def shuffle_width(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate without running a job. It uses file sizes for scans and is very high for joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def counted_bytes(rows: DataFrame) -> int:
    """Estimate the join hash table size from the row count, independent of file compression. This runs a job."""
    return rows.count() * (_HASHED_ROW_OVERHEAD + rows._jdf.schema().defaultSize())


def fits_broadcast(
    rows: DataFrame, size_fn: Callable[[DataFrame], int] = estimated_bytes
) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return size_fn(rows) <= int(amount) * 1024 ** _UNITS.index(unit)
