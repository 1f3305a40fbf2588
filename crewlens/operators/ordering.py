"""Row numbers and running sums that avoid moving a whole table or a large group into one task.

Both split the sorted rows into blocks of similar size, compute within each block, and then add the totals of the
preceding blocks. The sort key must be unique so that task retries are deterministic.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crewlens.functions.arithmetic import coalesce_zero
from crewlens.functions.constants import constant_array
from crewlens.operators.sizing import shuffle_width
from crewlens.sources.literal import literal_table
from crewlens.sources.scratch import Save, materialize

_BLOCKS_PER_PARTITION = 8
_MAX_BLOCKS = 1 << 17
_FEW_VALUES = 1000

# monotonically_increasing_id stores the row index within a partition in its lowest 33 bits.
_IDS_PER_PARTITION = 1 << 33


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    start: int = 1,
    save: Save = materialize,
) -> DataFrame:
    """Add consecutive bigint row numbers from ``start`` in the given order. The result is materialized.

    The blocks are the partitions of a regular distributed sort. They are written before they are counted,
    because Spark resamples the partition boundaries each time it runs a sort.
    """
    position_exprs = {
        "_block": F.spark_partition_id(),
        name: F.monotonically_increasing_id() % _IDS_PER_PARTITION,
    }
    sorted_df = save(rows.orderBy(*order_by).withColumns(position_exprs))
    block_sizes = dict(
        sorted_df.groupBy("_block").count().collect()
    )  # one row per partition
    offsets = list(
        accumulate(
            (block_sizes.get(i, 0) for i in range(max(block_sizes, default=0))),
            initial=start,
        )
    )
    return sorted_df.withColumn(
        name, F.get(constant_array(offsets, LongType()), "_block") + F.col(name)
    ).drop("_block")


def assign_value_indices(
    df: DataFrame, name: str, start: int = 1, save: Save = materialize
) -> DataFrame:
    """Assign consecutive indices to a single column of names or ids, in sorted order.

    These inputs are usually small. Up to ``_FEW_VALUES`` rows are returned as a literal table, which avoids the
    range sort and the write. Larger inputs fall back to ``add_row_numbers``, with the same result.
    """
    first_rows = df.orderBy(df.columns).take(_FEW_VALUES + 1)
    if len(first_rows) > _FEW_VALUES:
        return add_row_numbers(df, df.columns, name, start, save)
    indexed_rows = [(*row, index) for index, row in enumerate(first_rows, start)]
    return literal_table(
        df.sparkSession,
        indexed_rows,
        StructType([*df.schema, StructField(name, LongType())]),
    )


def with_offsets(
    rows: DataFrame, order_by: Sequence[str], counts: Mapping[str, Column]
) -> DataFrame:
    """Add an offset column for each entry in ``counts``: the sum of that count over all preceding rows.

    If each row is then exploded into that many rows, adding their position to the offset numbers them without
    gaps, with no need to sort or count the exploded rows.
    """
    sums_df = add_running_sums(
        rows.withColumn("_all", F.lit(0)), ["_all"], order_by, counts
    )
    return sums_df.withColumns(
        {name: F.col(name) - coalesce_zero(count) for name, count in counts.items()}
    ).drop("_all")


def add_running_sums(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each named expression in ``sums``.

    ``order_by`` is ascending, and null values count as 0. The input is scanned up to three times, so materialize
    it first if it is expensive to compute.
    """
    exprs = {name: coalesce_zero(expr) for name, expr in sums.items()}

    def build_window_sums(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: F.sum(expr).over(window) for name, expr in exprs.items()}

    keyed_df = rows.withColumn(
        "_key", F.struct(F.xxhash64(*group_by).alias("_group"), *order_by)
    )
    bounds = _sample_range_boundaries(keyed_df)
    # A group with fewer than two sampled boundaries spans at most two blocks, so it is not split.
    large_groups = {
        group
        for group, count in Counter(bound["_group"] for bound in bounds).items()
        if count > 1
    }
    if not large_groups:
        return rows.withColumns(build_window_sums(*group_by))

    is_large = F.col("_key._group").isin(sorted(large_groups))
    blocks_df = with_block_id(
        keyed_df, "_key", [bound for bound in bounds if bound["_group"] in large_groups]
    )
    blocks_df = blocks_df.withColumn("_block", F.when(is_large, F.col("_block")))
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocks_df.where(is_large)
        .groupBy(F.struct(*group_by).alias("_group"), "_block")
        .agg(*[F.sum(expr).alias(name) for name, expr in exprs.items()])
        .select(
            "_group",
            "_block",
            F.struct(*[F.sum(n).over(offset_window).alias(n) for n in exprs]).alias(
                "_carried"
            ),
        )
    )
    return (
        blocks_df.withColumns(build_window_sums(*group_by, "_block"))
        .withColumn("_group", F.struct(*group_by))
        .join(
            F.broadcast(offsets_df), ["_group", "_block"], "left"
        )  # fewer than 2 * _MAX_BLOCKS rows
        .select(
            *rows.columns,
            *[(F.col(n) + coalesce_zero(f"_carried.{n}")).alias(n) for n in exprs],
        )
    )


def _sample_range_boundaries(keyed_df: DataFrame) -> list[dict]:
    """Sample fewer than ``_MAX_BLOCKS`` sort keys uniformly by hash in one pre-aggregated pass, sorted ascending."""
    num_buckets = (
        min(_MAX_BLOCKS, _BLOCKS_PER_PARTITION * shuffle_width(keyed_df.sparkSession))
        - 1
    )
    keys_df = keyed_df.select("_key.*")
    sampled_df = (
        keys_df.withColumn("_lot", F.xxhash64(*keys_df.columns))
        .groupBy(F.pmod("_lot", F.lit(num_buckets)))
        .agg(
            F.to_json(
                F.struct(
                    *[F.min_by(name, "_lot").alias(name) for name in keys_df.columns]
                )
            )
        )
    )
    bounds = [json.loads(key_json) for _, key_json in sampled_df.collect()]
    return sorted(
        bounds,
        key=lambda bound: [
            (bound.get(name) is not None, bound.get(name)) for name in keys_df.columns
        ],
    )


def with_block_id(df: DataFrame, key: str, bounds: Sequence) -> DataFrame:
    """Add ``_block``, the number of range boundaries less than the row's key. ``bounds`` must be ascending.

    This is a binary search with one projection per step, which Spark compiles; a lambda would be interpreted.
    Each step determines the next bit of the block id and embeds only the boundaries it can compare against.
    """
    key_type = df.schema[key].dataType
    block_id = F.col("_block")
    blocks_df = df.withColumn("_block", F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints = constant_array(bounds[2**bit - 1 :: 2 ** (bit + 1)], key_type)
        is_above_midpoint = (F.get(midpoints, block_id) < F.col(key)).eqNullSafe(True)
        blocks_df = blocks_df.withColumn(
            "_block", 2 * block_id + is_above_midpoint.cast("int")
        )
    return blocks_df
