"""Deduplication to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_record(
    order_by: Sequence[str], value_cols: Sequence[str], where: Column | None = None
) -> Column:
    """Build an aggregate that returns a group's latest record as a struct of its ordering and value columns.

    Unlike a window function, this is partially aggregated before the shuffle, so each task emits one row per key.
    Stored results are mergeable because the greater of two such structs is the later record.
    """
    record = F.struct(*order_by, *value_cols)
    return F.max(record if where is None else F.when(where, record))


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the key, ordering and value columns of the latest record for each key."""
    return (
        df.groupBy(*keys)
        .agg(latest_record(order_by, value_cols).alias("_latest"))
        .select(*keys, "_latest.*")
    )
