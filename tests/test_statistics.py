"""Test statistical operators on small inputs with known results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewlens.operators.descriptive import (
    compute_correlation_matrix,
    describe,
    equal_width_bins,
)
from crewlens.operators.inference import independence_test, split_at_median, welch_test
from crewlens.operators.quantiles import (
    compute_value_distribution,
    interpolated_quantile,
)
from crewlens.operators.regression import (
    bootstrap_slope,
    fit_line,
    generate_line_points,
)
from crewlens.sources.literal import literal_table
from tests.support import assert_rows, collect_tuples


def test_describe_interpolates_quantiles_and_keeps_all_null_columns(spark):
    df = literal_table(
        spark,
        [(1, 9, None), *[(n, None, None) for n in (2, 3, 4, None)]],
        "a int, b int, c int",
    )
    assert_rows(
        describe(df, ["a", "b", "c"]),
        [
            ("a", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0),
            ("b", 1, 9.0, None, 9.0, 9.0, 9.0, 9.0, 9.0),
            ("c", 0, *[None] * 7),
        ],
        ordered=True,
    )


def test_quantiles_are_exact_for_high_cardinality_column(spark, as_if_large):
    values = np.random.default_rng(3).lognormal(size=5001).round(3)
    df = literal_table(
        spark,
        [(n % 2, float(value)) for n, value in enumerate(values)],
        "half int, x double",
    )
    probabilities = [0.0, 0.013, 0.5, 0.99, 1.0]
    actual_df = (
        compute_value_distribution(df, ["half"], "x")
        .groupBy("half")
        .agg(*[interpolated_quantile("x", q) for q in probabilities])
    )
    assert_rows(
        actual_df,
        [(half, *np.quantile(values[half::2], probabilities)) for half in (0, 1)],
    )


def test_equal_width_bins_handle_boundary_values_and_constant_column(spark):
    df = literal_table(spark, [(n, 7) for n in (0, 3, 6, 29, 30)], "a int, b int")
    bins_df = equal_width_bins(df, ["a", "b"], 10).where("n > 0 or column_name = 'b'")
    assert collect_tuples(bins_df) == [
        ("a", 1, 0, 3, 1),
        ("a", 2, 3, 6, 1),
        ("a", 3, 6, 9, 1),
        ("a", 10, 27, 30, 2),
        ("b", 1, 7, 7, 5),
    ]


def test_correlation_is_pairwise_and_null_for_constant_column(spark):
    points = [(1, 2, 0.1), (2, None, 0.1), (3, 5, 0.1), (4, 4, 0.1), (None, 9, 0.1)]
    df = literal_table(spark, points, "x int, y int, flat double")
    expected = [
        ("x", 1.0, 11 / 14, None),
        ("y", 11 / 14, 1.0, None),
        ("flat", None, None, None),
    ]
    assert_rows(
        compute_correlation_matrix(df, ["x", "y", "flat"]), expected, ordered=True
    )


def test_split_at_median_assigns_ties_to_low_group(spark):
    df = literal_table(spark, [(1,), (2,), (2,), (5,), (None,)], "x int")
    expected = [
        (1, 2.0, "low"),
        (2, 2.0, "low"),
        (2, 2.0, "low"),
        (5, 2.0, "high"),
        (None, 2.0, None),
    ]
    assert_rows(split_at_median(df, "x"), expected)


@pytest.mark.parametrize(
    ("high", "low", "expected"),
    [
        ([3, 4, 5, 5], [1, 2, 2, 3, 4], (2.645107, 6.954761, 0.033372)),
        ([3, 3], [1, 3], (1.0, 1.0, 0.5)),
        ([3], [1, 2], (None, None, None)),
        ([3, 3], [1, 1, 1], (None, None, None)),
    ],
)
def test_welch(spark, high, low, expected):
    df = literal_table(
        spark,
        [(True, x) for x in high] + [(False, x) for x in low],
        "high boolean, x int",
    )
    assert tuple(welch_test(df, F.col("high"), "x").first())[4:] == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ((20, 10, 30, 40), (3.857143, 1, 0.049535)),
        ((5, 5, 5, 6), (0.0, 1, 1.0)),
        ((100_000, 100_000, 100_000, 100_000), (0.0, 1, 1.0)),
        ((5, 5, 0, 0), (None, None, None)),
    ],
)
def test_chi_square_independence(spark, cells, expected):
    df = literal_table(spark, enumerate(cells), "cell int, n int").select(
        F.explode(F.array_repeat("cell", "n"))
    )
    result = independence_test(df, F.col("col") >= 2, F.col("col") % 2 == 1).first()
    assert tuple(result) == pytest.approx((sum(cells), *expected), abs=1e-6)


def test_fit_line_uses_only_complete_pairs(spark):
    df = literal_table(spark, [(0, 1), (1, 3), (2, 5), (3, None)], "x int, y int")
    assert_rows(fit_line(df, "x", "y"), [(2.0, 1.0, 3, 0.0, 2.0)])
    assert_rows(
        generate_line_points(df, "x", "y", 3),
        [(0, 0.0, 1.0), (1, 1.0, 3.0), (2, 2.0, 5.0)],
    )


def test_linear_fit_is_undefined_for_constant_x(spark):
    df = spark.range(0, 1000, numPartitions=7).select(
        F.lit(0.1).alias("x"), F.col("id").alias("y")
    )
    assert tuple(fit_line(df, "x", "y").first())[:3] == (None, None, 1000)
    assert generate_line_points(df, "x", "y", 5).isEmpty()
    assert collect_tuples(bootstrap_slope(df, "x", "y", 20, seed=1)) == [
        (1000, None, None, None, None)
    ]
