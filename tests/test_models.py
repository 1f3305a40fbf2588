"""Test fitted models and approximations against NumPy and their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crewlens import Store
from crewlens.operators.classification import predict_out_of_fold, compute_odds_ratios
from crewlens.operators.clustering import assign_clusters
from crewlens.operators.regression import least_squares
from crewlens.plans.analysis.features import MEASURES
from crewlens.plans.analysis.training_effect import training_slope_bootstrap
from crewlens.plans.insights.participation import (
    approx_distinct_responders,
    estimate_responders_in_months,
)
from crewlens.plans.insights.pay import PERCENTILES, approx_income_quantiles
from crewlens.plans.models.attrition import attrition_odds_ratios, attrition_risk_scores
from crewlens.plans.models.performance import performance_regression
from crewlens.plans.models.segments import employee_segments
from tests.support import DEFINITIONS, assert_rows, collect_tuples


def load_features(dataset):
    features = (
        dataset.frame("FROM {{recent_training_flags}}")
        .set_index("employee_id")
        .sort_index()
    )
    return features[[*MEASURES, "attrit_flag"]].astype(float)


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_performance_regression(spark, dataset):
    complete_cases = load_features(dataset).dropna()
    predictors = [measure for measure in MEASURES if measure != "latest_perf_score"]
    n, estimates = len(complete_cases), [(None, None)] * 6
    if n:
        design = np.c_[np.ones(n), complete_cases[predictors]]
        coefficients, (rss,), *_ = np.linalg.lstsq(
            design, complete_cases.latest_perf_score, rcond=None
        )
        estimates = zip(
            coefficients,
            np.sqrt(rss / (n - 6) * np.diag(np.linalg.inv(design.T @ design))),
        )
    expected = [
        (term, *estimate, n)
        for term, estimate in zip(["intercept", *predictors], estimates)
    ]
    assert_rows(performance_regression(spark, dataset.path), expected)


def test_attrition_odds_ratios(spark, dataset):
    complete_cases = load_features(dataset).dropna()
    n, ratios = len(complete_cases), [None] * 7
    if n:
        measures = complete_cases[list(MEASURES)]
        design = np.c_[np.ones(n), (measures - measures.mean()) / measures.std()]
        weights = np.zeros(7)
        for _ in range(30):
            p = 1 / (1 + np.exp(-design @ weights))
            weights += np.linalg.solve(
                design.T * (p * (1 - p)) @ design,
                design.T @ (complete_cases.attrit_flag - p),
            )
        ratios = np.exp(weights)
    expected = [
        (term, ratio, n) for term, ratio in zip(["intercept", *MEASURES], ratios)
    ]
    assert_rows(attrition_odds_ratios(spark, dataset.path), expected)


@pytest.mark.parametrize(
    ("second", "outcome"),
    [
        pytest.param("7", "id % 2", id="constant"),
        pytest.param("3 * (id % 10) + 1", "pmod(hash(id), 2)", id="collinear"),
        pytest.param("id % 7", "0", id="one outcome"),
        pytest.param("id % 7", "int(id % 10 > 4)", id="separated"),
        pytest.param(
            "id % 7",
            "if(id % 10 = 4, pmod(hash(id), 2), int(id % 10 > 4))",
            id="separated but for ties",
        ),
        pytest.param(
            "int(id = 3)", "if(id = 3, 1, pmod(hash(id), 2))", id="one row separated"
        ),
    ],
)
def test_odds_ratios_are_null_without_unique_finite_fit(spark, second, outcome):
    df = spark.range(200).selectExpr(
        "id % 10 as a", f"{second} as b", f"{outcome} as y"
    )
    assert collect_tuples(compute_odds_ratios(df, ["a", "b"], "y")) == [
        (term, None, 200) for term in ("intercept", "a", "b")
    ]


@pytest.mark.parametrize("outcome", [0, 1])
def test_odds_ratios_converge_with_extreme_outlier(spark, outcome):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.integers(0, 6, (4000, 2)), columns=["a", "b"])
    pdf["y"] = (rng.logistic(size=4000) < 0.2 * (pdf.b - pdf.a)).astype(int)
    pdf.loc[0, ["a", "y"]] = 2_000_000_000, outcome
    design = np.c_[np.ones(4000), pdf.a, pdf.b]
    weights = np.zeros(3)
    for _ in range(60):
        p = np.exp(-np.logaddexp(0, -design @ weights))
        weights += np.linalg.solve(
            design.T * (p * (1 - p)) @ design, design.T @ (pdf.y - p)
        )
    ratios = compute_odds_ratios(spark.createDataFrame(pdf), ["a", "b"], "y").collect()
    assert ratios[2].odds_ratio == pytest.approx(np.exp(weights[2] * pdf.b.std()))


@pytest.mark.parametrize(
    ("size", "second"), [(50, "7"), (50, "2 * id + 1"), (3, "id * id")]
)
def test_least_squares_is_null_without_full_rank_or_residual_dof(spark, size, second):
    df = spark.range(size).selectExpr("id as a", f"{second} as b", "hash(id) as y")
    expected = [(term, None, None, size) for term in ("intercept", "a", "b")]
    assert collect_tuples(least_squares(df, ["a", "b"], "y")) == expected


def test_risk_scores_are_calibrated_and_outperform_engagement_baseline(
    spark, sample, output
):
    features = load_features(sample)
    scores = (
        attrition_risk_scores(spark, sample.path, output)
        .toPandas()
        .set_index("employee_id")
        .sort_index()
    )
    assert list(scores.attrit_flag.items()) == list(features.attrit_flag.items())
    assert scores.risk.between(0, 1).all()
    assert scores.risk.mean() == pytest.approx(scores.attrit_flag.mean(), abs=0.01)
    auc = roc_auc(scores.risk, scores.attrit_flag)
    assert auc > roc_auc(-features.latest_engagement.fillna(3), features.attrit_flag)
    assert Store(spark, output).read(
        "attrition_risk_quality"
    ).first().held_out_auc == pytest.approx(auc)


def test_every_employee_has_risk_score(spark, dataset):
    risks = {
        row.employee_id: row.risk
        for row in attrition_risk_scores(spark, dataset.path).collect()
    }
    assert sorted(risks) == dataset.values(
        "SELECT employee_id FROM employees ORDER BY 1"
    )
    assert all(0 <= risk <= 1 for risk in risks.values())


@pytest.mark.parametrize("seed", range(4))
def test_noise_features_do_not_reduce_auc_below_engagement_baseline(spark, seed):
    rng = np.random.default_rng(seed)
    employees = pd.DataFrame(rng.integers(1, 6, (5000, 6)), columns=MEASURES)
    employees["left"] = (
        rng.logistic(size=5000) > 0.3 + 0.5 * employees.latest_engagement
    ).astype(int)
    df = spark.createDataFrame(employees.reset_index())
    engagement = F.col("latest_engagement")
    scores = predict_out_of_fold(
        df, "index", MEASURES, engagement, "left", "risk", 3, seed
    ).toPandas()
    assert scores.risk.between(0, 1).all() and scores.risk.mean() == pytest.approx(
        employees.left.mean(), abs=0.02
    )
    assert roc_auc(scores.risk, scores.left) >= roc_auc(
        -employees.latest_engagement, employees.left
    )


@pytest.mark.parametrize("simple", ["a", "b"])
def test_out_of_fold_predictions_have_no_label_leakage(spark, simple):
    def predict_first_row(label):
        df = spark.range(90).selectExpr(
            "id", "id % 9 a", "id % 4 b", f"if(id = 0, {label}, id % 9 div 6) y"
        )
        return (
            predict_out_of_fold(df, "id", ["a", "b"], F.col(simple), "y", "p", 3, 1)
            .where("id = 0")
            .first()
            .p
        )

    assert predict_first_row(0) == pytest.approx(predict_first_row(1), rel=1e-6)


@pytest.mark.parametrize("outcome", [0, 1])
def test_probability_equals_label_for_single_class_input(spark, outcome):
    df = spark.range(5).selectExpr("id", "id as a", "-id as b", f"{outcome} as y")
    scores_df = predict_out_of_fold(df, "id", ["a", "b"], F.col("a"), "y", "p", 3, 1)
    assert {row.p for row in scores_df.collect()} == {outcome}


def test_segments_are_compact_and_converged(spark, dataset, output):
    features = load_features(dataset)[list(MEASURES)]
    segments = (
        employee_segments(spark, dataset.path, output)
        .toPandas()
        .set_index("employee_id")
        .sort_index()
        .segment
    )
    assert list(segments.isna().items()) == list(features.isna().any(axis=1).items())
    complete_cases, segments = features.dropna(), segments.dropna().astype(int)
    profiles = [
        (int(segment_id), len(members), *members.mean())
        for segment_id, members in complete_cases.groupby(segments)
    ]
    assert_rows(Store(spark, output).read("segment_profiles"), profiles)
    if complete_cases.empty:
        return

    assert set(segments) == {1, 2, 3, 4, 5}
    points = (complete_cases - complete_cases.mean()) / complete_cases.std()
    distances = (
        (points.to_numpy()[:, None] - points.groupby(segments).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == segments).mean() >= 0.98

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    quintiles = [
        (points[measure].rank(method="first") - 1) * 5 // len(points)
        for measure in MEASURES
    ]
    assert compute_inertia(segments) <= min(map(compute_inertia, quintiles))


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_outliers_form_separate_clusters(spark, distinct):
    df = spark.range(500).selectExpr(
        "id", f"if(id < {distinct}, id * id, 0) as a", "1 as b"
    )
    clusters_df = (
        assign_clusters(df, "id", ["a", "b"], 5, "cluster", seed=1)
        .select("cluster")
        .distinct()
    )
    assert clusters_df.count() == distinct


def test_uniform_data_produces_equal_sized_clusters(spark):
    df = spark.range(2000).selectExpr("id", "id as a", "1 as b")
    sizes_df = (
        assign_clusters(df, "id", ["a", "b"], 5, "cluster", seed=42)
        .groupBy("cluster")
        .count()
    )
    assert_rows(sizes_df, [(cluster_id, 400) for cluster_id in range(1, 6)])


def test_bootstrap_matches_robust_standard_error(spark, sample):
    points = load_features(sample)[["trainings_count", "latest_perf_score"]].dropna()
    dx, dy = (points - points.mean()).to_numpy().T
    slope = dx @ dy / (dx @ dx)
    std_error = np.linalg.norm(dx * (dy - slope * dx)) / (dx @ dx)
    result = training_slope_bootstrap(spark, sample.path).first()
    assert (result.n, result.slope) == (len(points), pytest.approx(slope))
    assert result.std_error == pytest.approx(std_error, rel=0.25)
    assert result.ci_low == pytest.approx(slope - 1.96 * std_error, abs=0.8 * std_error)
    assert result.ci_high == pytest.approx(
        slope + 1.96 * std_error, abs=0.8 * std_error
    )
    assert_rows(training_slope_bootstrap(spark, sample.path), [result])


def test_bootstrap_interval_contains_ols_slope(spark, dataset):
    result = training_slope_bootstrap(spark, dataset.path).first()
    assert_rows([result[:2]], dataset.rows("SELECT n, slope FROM {{linear_fit}}"))
    assert (
        result.ci_low < result.slope < result.ci_high
        if result.n
        else result[2:] == (None, None, None)
    )


def test_income_percentiles_are_within_rank_error_bound(spark, dataset):
    groups = defaultdict(list)
    for name, income in dataset.rows(
        "SELECT department_name, monthly_income FROM {{labelled_employees}} ORDER BY 2"
    ):
        if income is not None:
            for group in {name, None}:
                groups[group].append(income)
    result = approx_income_quantiles(spark, dataset.path).collect()
    assert_rows(
        [row[:4] for row in result],
        [
            ("all" if name is None else "department", name, p, len(groups[name]))
            for name in groups
            for p in PERCENTILES
        ],
    )
    for _, name, percentile, n, income in result:
        ranks = range(
            bisect_left(groups[name], income) + 1,
            bisect_right(groups[name], income) + 1,
        )
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.001 * n + 1


def test_responder_estimates_are_within_error_bound(spark, dataset):
    exact_counts = sorted(dataset.rows(DEFINITIONS["exact_responders"]))
    expected = [
        (period, responses, pytest.approx(responders, rel=0.05, abs=2))
        for period, responses, responders in exact_counts
    ]
    assert (
        sorted(collect_tuples(approx_distinct_responders(spark, dataset.path)))
        == expected
    )


def test_stored_sketches_estimate_responders_across_arbitrary_months(
    spark, sample, output
):
    approx_distinct_responders(spark, sample.path, output)
    ((responses, responders),) = sample.rows(
        """SELECT count(employee_id), count(DISTINCT employee_id) FROM survey_responses
           WHERE strftime(response_date, '%Y-%m') IN ('2023-03', '2025-06')"""
    )
    estimate_df = estimate_responders_in_months(
        spark, output, [date(2023, 3, 1), date(2025, 6, 1)]
    )
    assert collect_tuples(estimate_df) == [
        (responses, pytest.approx(responders, rel=0.05))
    ]
