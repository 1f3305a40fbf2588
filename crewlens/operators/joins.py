"""Many-to-one joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from crewlens.functions.constants import constant_array
from crewlens.operators.sizing import (
    counted_bytes,
    estimated_bytes,
    fits_broadcast,
    shuffle_width,
)

# Above this size, hot keys are detected from a sample. Sampling affects partition balance, never the result.
_FULL_SCAN_BYTES = 1 << 20
_MIN_SAMPLE_FRACTION = 0.01

# Maps the hash of each hot key to the number of tasks to spread its rows over.
HotKeys = Mapping[int, int]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    row_id: str | Sequence[str],
    census: DataFrame | None = None,
    hot: HotKeys | None = None,
    counted: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key. Supports inner, left, semi and anti joins.

    A lookup within the session's broadcast threshold is broadcast. Otherwise the rows of each hot key, including
    null, are salted by ``row_id``, the columns that uniquely identify them, and only that key's lookup row is
    replicated. Salting is needed even with adaptive query execution, which cannot split a skewed join that has an
    aggregate on one side or whose output partitioning the next step relies on.

    Detecting hot keys costs an extra scan of the join keys. To avoid it, pass a cheaper DataFrame with the same
    keys as ``census``, or a previous result of ``find_hot_keys`` as ``hot``.

    Millions of ids can compress into a file below the broadcast threshold. With ``counted``, the lookup (which
    should be a stored table) is sized by row count instead, and neither side is broadcast if it is too large.
    """
    join_keys = _as_list(on)
    if fits_broadcast(lookup, counted_bytes if counted else estimated_bytes):
        return rows.join(F.broadcast(lookup), join_keys, how)
    if counted:
        lookup = lookup.hint("merge")
    if hot is None:
        hot = find_hot_keys(rows if census is None else census, join_keys)
    if not hot:
        return rows.join(lookup, join_keys, how)
    num_tasks = tasks_for_key(
        F.xxhash64(*[F.col(key).cast(rows.schema[key].dataType) for key in join_keys]),
        hot,
    )
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*_as_list(row_id)), num_tasks).cast("int")
    )
    replicated_lookup_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_tasks - 1))
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_joins(
    rows: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "inner",
    *,
    row_id: str | Sequence[str],
) -> DataFrame:
    """Apply one ``lookup_join`` per join key, detecting each join's hot keys from the original input."""
    joined_df = rows
    for join_key, lookup_df in lookups.items():
        joined_df = lookup_join(
            joined_df, lookup_df, join_key, how, row_id=row_id, census=rows
        )
    return joined_df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a table to the given keys with a semi join, unless it is already small enough to broadcast.

    Spark cannot broadcast the left side of a left join, so looking up a few keys in a large table would shuffle
    the whole table. Prefiltering only requires a scan.
    """
    return (
        df
        if fits_broadcast(df)
        else df.join(keys_df.distinct(), keys_df.columns, "left_semi")
    )


def find_hot_keys(rows: DataFrame, on: str | Sequence[str]) -> HotKeys:
    """Find the keys whose row count exceeds a quarter of the average shuffle partition.

    Regardless of data size, there are fewer than four hot keys per partition, and salting them adds fewer than
    four lookup rows per partition.
    """
    if fits_broadcast(rows):
        return {}
    fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _FULL_SCAN_BYTES / max(1, estimated_bytes(rows)))
    )
    counts_df = (
        rows.select(F.xxhash64(*_as_list(on)).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    task_size = counts_df.agg(
        F.greatest(F.sum("count") / (4 * shuffle_width(rows.sparkSession)), F.lit(1))
    ).scalar()
    tasks_df = counts_df.select(
        "key", F.ceil(F.col("count") / task_size).alias("tasks")
    )
    return dict(tasks_df.where(F.col("tasks") > 1).collect())


def find_hot_keys_from_counts(
    df: DataFrame, on: str | Sequence[str], count_col: str
) -> HotKeys:
    """Find hot keys like ``find_hot_keys``, but from precomputed counts (one row per key) to avoid another scan."""
    task_size = df.agg(
        F.greatest(F.sum(count_col) / (4 * shuffle_width(df.sparkSession)), F.lit(1))
    ).scalar()
    tasks_df = df.select(
        F.xxhash64(*_as_list(on)), F.ceil(F.col(count_col) / task_size).alias("tasks")
    )
    return dict(tasks_df.where(F.col("tasks") > 1).collect())


def tasks_for_key(key_hash: Column, hot: HotKeys) -> Column:
    """Return the number of tasks to spread a key over, given its ``xxhash64``. This is 1 unless the key is hot."""
    if not hot:
        return F.lit(1)
    # Spark map lookups are linear, so put the hottest keys first and skip other keys with a set membership test.
    keys = sorted(hot, key=hot.get, reverse=True)
    tasks = F.map_from_arrays(
        constant_array(keys, LongType()),
        constant_array([hot[k] for k in keys], IntegerType()),
    )
    return F.when(key_hash.isin(keys), tasks[key_hash]).otherwise(1)


def _as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
