"""File pruning: find the files that may contain given keys, using per-file min/max statistics."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.constants import constant_array
from crewlens.operators.ordering import with_block_id

ROWS_PER_FILE = 1_000_000

# A file's min key, max key and row count.
KeyRange = Sequence[int]


def compute_file_key_ranges(
    df: DataFrame, key_col: str, file_col: Column
) -> dict[str, KeyRange]:
    ranges = df.groupBy(file_col).agg(F.min(key_col), F.max(key_col), F.count("*"))
    return {
        name: key_range for name, *key_range in ranges.collect()
    }  # one row per file


def find_files_for_keys(ranges: Mapping[str, KeyRange], keys: DataFrame) -> list[str]:
    """Return the files whose range contains any of the keys. A small file also matches if a key falls in an
    adjacent gap, so that new keys are merged into it instead of creating more small files.
    """
    if not ranges:
        return []
    bounds = sorted(
        {
            bound
            for min_key, max_key, _ in ranges.values()
            for bound in (min_key, max_key)
        }
    )
    # Even positions are the gaps between bounds; odd positions are the bounds themselves.
    (key_field,) = keys.schema
    bucketed = with_block_id(keys, key_field.name, bounds)
    next_bound = F.get(constant_array(bounds, key_field.dataType), "_block")
    position = 2 * F.col("_block") + F.equal_null(next_bound, key_field.name).cast(
        "int"
    )
    key_positions = [
        *sorted(row[0] for row in bucketed.select(position).distinct().collect()),
        math.inf,
    ]  # up to ~4 per file

    def is_candidate_file(min_key: int, max_key: int, row_count: int) -> bool:
        margin = int(4 * row_count < ROWS_PER_FILE)
        start, end = (2 * bisect_left(bounds, key) + 1 for key in (min_key, max_key))
        return key_positions[bisect_left(key_positions, start - margin)] <= end + margin

    return [name for name, key_range in ranges.items() if is_candidate_file(*key_range)]


def write_range_partitioned(
    df: DataFrame,
    row_count: int,
    key_col: str,
    other_ranges: Iterable[KeyRange],
    path: str,
) -> None:
    """Write about ``row_count`` rows as sorted, range-partitioned files that do not span any of ``other_ranges``."""
    partitioned = df.repartitionByRange(
        max(1, math.ceil(row_count / ROWS_PER_FILE)), key_col
    )
    bucketed = with_block_id(
        partitioned, key_col, sorted(max_key for _, max_key, _ in other_ranges)
    ).withColumnRenamed("_block", "stretch")
    bucketed.sortWithinPartitions("stretch", key_col).write.partitionBy(
        "stretch"
    ).parquet(path)
