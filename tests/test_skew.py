"""Test that skew-aware operators match standard Spark results and distribute hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crewlens.operators.expand import repeat_rows
from crewlens.operators.joins import (
    find_hot_keys,
    find_hot_keys_from_counts,
    lookup_join,
)
from crewlens.operators.ordering import add_row_numbers, add_running_sums
from crewlens.sources.literal import literal_table
from tests.support import NO_BROADCAST_SETTINGS, assert_rows, settings

ROWS = 30_000
PARTITIONS = 24


@pytest.fixture(autouse=True)
def many_tasks(spark):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, {**NO_BROADCAST_SETTINGS, **shuffle_conf}):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with one hot key in a third of the rows and a null key in another third."""
    return spark.range(ROWS).selectExpr(
        "id",
        "case id % 3 when 0 then 5 when 1 then null else id % 1000 end as key",
        "nullif(hash(id) % 7, 0) as value",
    )


def max_task_share(df, task=F.spark_partition_id):
    """Return the largest fraction of rows produced by a single task."""
    row_counts = Counter(
        row.task for row in df.withColumn("task", task()).collect()
    ).values()
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_distributes_hot_and_null_keys(spark, lopsided, how):
    lookup_df = spark.range(0, 800).selectExpr("cast(id as int) as key", "-id as label")
    salted_df = lookup_join(lopsided, lookup_df, "key", how, row_id="id")
    unsalted_df = lopsided.join(lookup_df, "key", how)
    assert_rows(salted_df, unsalted_df.collect())
    assert max_task_share(unsalted_df) > 1 / 3
    assert max_task_share(salted_df) < 1 / 6


def test_lookup_join_respects_broadcast_threshold(spark, lopsided, capsys):
    for size, expected in ((10, True), (100_000, False)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
            lookup_join(
                lopsided, spark.range(size).toDF("key"), "key", row_id="id"
            ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expected


def test_only_hot_keys_are_salted(lopsided):
    hot_keys = find_hot_keys(lopsided, "key")
    assert len(hot_keys) == 2 and sum(hot_keys.values()) <= 4 * PARTITIONS
    assert find_hot_keys(lopsided, "id") == {}


def test_hot_keys_from_counts_match_hot_keys_from_rows(lopsided):
    assert find_hot_keys_from_counts(
        lopsided.groupBy("key").count(), "key", "count"
    ) == find_hot_keys(lopsided, "key")
    assert (
        find_hot_keys_from_counts(
            lopsided.limit(0).groupBy("key").count(), "key", "count"
        )
        == {}
    )


def test_add_row_numbers_matches_global_window_using_multiple_tasks(lopsided):
    numbered_df = add_row_numbers(
        lopsided, [F.asc_nulls_last("key"), "id"], "n", start=2**40
    )
    expected_row_number = F.row_number().over(
        Window.orderBy(F.asc_nulls_last("key"), "id")
    ) + (2**40 - 1)
    assert_rows(numbered_df, lopsided.withColumn("n", expected_row_number).collect())
    assert max_task_share(numbered_df, task=F.input_file_name) < 1 / 6


def test_add_row_numbers_orders_strings_by_code_point(spark):
    names = sorted(
        ["", " ", "B", "a", '"', "\\", "\n", "\x00", "～", "\U0001f600", "null"]
    )
    df = literal_table(spark, [(name,) for name in reversed(names)], "name string")
    assert_rows(
        add_row_numbers(df, ["name"], "n", start=0).select("n", "name"),
        enumerate(names),
    )


def test_running_sums_split_large_groups(lopsided):
    actual_df = add_running_sums(
        lopsided, ["key"], ["id"], {"total": F.col("value"), "rows": F.lit(1)}
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_columns = {
        "total": F.coalesce(F.sum("value").over(window), F.lit(0)),
        "rows": F.count("*").over(window),
    }
    assert_rows(actual_df, lopsided.withColumns(expected_columns).collect())
    assert max_task_share(actual_df) < 1 / 6


def test_repeat_rows_distributes_large_count_across_tasks(spark):
    counts_df = literal_table(
        spark, [(None,), (-1,), (0,), (1,), (100,), (101,), (ROWS,)], "times int"
    )
    repeated_df = repeat_rows(counts_df, F.col("times"), "n", chunk_rows=100)
    assert_rows(
        repeated_df,
        [(times, n) for times in (1, 100, 101, ROWS) for n in range(1, times + 1)],
    )
    assert max_task_share(repeated_df) < 1 / 6
