"""Logistic regression models for a binary (0/1) label."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.draws import KeyedRandom
from crewlens.operators.logistic import fit_logistic
from crewlens.operators.moments import Moments
from crewlens.session import run_concurrently
from crewlens.sources.literal import literal_table
from crewlens.sources.scratch import ScratchTable, materialize

# Light regularization keeps the coefficients of predictive models finite.
_L2_PENALTY = 1e-4

# Log-likelihood gain the full model needs per additional feature. An uninformative feature gains 0.5 on average.
_GAIN_PER_INPUT = 1.5

# Rounding increments for the baseline model's base log odds and slope.
_LOG_ODDS_STEP = 0.1
_SLOPE_STEP = 0.1


def compute_odds_ratios(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return one row per ``term`` with its odds ratio per standard deviation, controlling for the other features.

    The fit is unregularized and uses the ``n`` complete rows. The ratios are null if it has no unique, finite solution.
    """
    terms = ["intercept", *feature_cols]
    ratios = [None] * len(terms)
    with ScratchTable(df.sparkSession) as scratch:
        complete_df = scratch.save(df.select(*feature_cols, label_col).dropna())
        moments = Moments.of(complete_df, complete_df.columns)
        feature_moments = moments.only(feature_cols)
        if feature_moments.full_rank and moments.only([label_col]).full_rank:
            coefficients = fit_logistic(
                complete_df, feature_moments.standardized(), label_col
            )
            if coefficients is not None:
                ratios = [_safe_exp(value) for value in coefficients]
    return literal_table(
        df.sparkSession,
        [(term, ratio, moments.n) for term, ratio in zip(terms, ratios, strict=True)],
        "term string, odds_ratio double, n bigint",
    )


def predict_out_of_fold(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    baseline: Column,
    label_col: str,
    output_col: str,
    num_folds: int,
    seed: int,
) -> DataFrame:
    """Return each row's key, label and out-of-fold predicted probability.

    Rows are assigned to folds by key, and each fold is scored by a model trained on the others. Features are
    standardized and asinh-transformed, which dampens outliers while preserving order. Missing values are imputed
    with the mean and flagged by indicator features. If the full model does not sufficiently outperform the single
    non-null ``baseline`` feature on the training folds, the held-out fold is scored from that feature alone.
    """
    if num_folds < 2:
        raise ValueError("holding rows out needs at least 2 folds")
    fold = F.col("_fold")
    random_fold = KeyedRandom(seed, key).below("fold", num_folds)
    folds_df = materialize(
        df.select(
            key,
            label_col,
            *feature_cols,
            baseline.alias("_simple"),
            random_fold.alias("_fold"),
        )
    )
    label_counts = folds_df.groupBy("_fold", label_col).count().collect()
    labels = {label for _, label, _ in label_counts}
    if len(labels) < 2:
        return folds_df.select(
            key, label_col, F.col(label_col).cast("double").alias(output_col)
        )

    z_scores = Moments.of(folds_df, ["_simple", *feature_cols]).standardized()
    baseline_feature, *features = (
        F.asinh(F.coalesce(z_score, F.lit(0.0))) for z_score in z_scores
    )
    features += [F.isnull(column).cast("double") for column in feature_cols]
    fallback = _predict_leave_one_out(
        folds_df, baseline_feature / (1 + F.abs(baseline_feature)), F.col(label_col)
    )

    def predict_fold(held_out: int) -> Column:
        if {label for i, label, _ in label_counts if i != held_out} != labels:
            return fallback
        train_df = folds_df.where(fold != held_out)
        train_size = sum(n for i, _, n in label_counts if i != held_out)
        estimator = LogisticRegression(regParam=_L2_PENALTY, tol=1e-4)
        full_model, baseline_model = (
            estimator.fit(_assemble_training_data(train_df, cols, label_col))
            for cols in (features, [baseline_feature])
        )
        gain = train_size * (
            baseline_model.summary.objectiveHistory[-1]
            - full_model.summary.objectiveHistory[-1]
        )
        if gain <= _GAIN_PER_INPUT * len(features):
            return fallback
        weights = full_model.coefficients.toArray().tolist()
        log_odds = sum(
            feature * weight for feature, weight in zip(features, weights, strict=True)
        )
        return 1 / (1 + F.exp(-(log_odds + full_model.intercept)))

    predictions = run_concurrently(
        df.sparkSession, *[partial(predict_fold, i) for i in range(num_folds)]
    )
    oof_prediction = F.coalesce(
        *[F.when(fold == i, prediction) for i, prediction in enumerate(predictions)]
    )
    return folds_df.select(key, label_col, oof_prediction.alias(output_col))


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float:
    """Return the exact ROC AUC: the probability that a positive row outscores a negative one, counting ties as half."""
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, numBins=0
    ).evaluate(df)


def _predict_leave_one_out(df: DataFrame, feature: Column, label: Column) -> Column:
    """Return leave-one-out predictions from a linear probability model on a single bounded feature.

    Both coefficients are rounded so that all rows almost always share the same fit. Slightly different fits would
    break ties in the feature, always against the row's own label, because that is the label each fit excludes.
    """
    n, num_positives, mean, min_value, max_value, variance, covariance = df.agg(
        F.count("*"),
        F.sum(label),
        *[agg_func(feature) for agg_func in (F.avg, F.min, F.max, F.var_pop)],
        F.covar_pop(feature, label),
    ).first()
    loo_rate = (num_positives - label + 0.5) / n
    base_rate = 1 / (
        1 + F.exp(F.round(F.log(1 / loo_rate - 1) / _LOG_ODDS_STEP) * _LOG_ODDS_STEP)
    )
    if min_value == max_value:
        return base_rate
    slope = (covariance - (feature - mean) * (label - loo_rate) / n) / variance
    slope = (F.floor(slope / _SLOPE_STEP) + 0.5) * _SLOPE_STEP
    max_pos_slope = F.least(
        base_rate / (mean - min_value), (1 - base_rate) / (max_value - mean)
    )
    max_neg_slope = F.least(
        base_rate / (max_value - mean), (1 - base_rate) / (mean - min_value)
    )
    return base_rate + F.greatest(
        -0.9 * max_neg_slope, F.least(slope, 0.9 * max_pos_slope)
    ) * (feature - mean)


def _assemble_training_data(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> DataFrame:
    return df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(label_col).alias("label"),
    )


def _safe_exp(value: float) -> float:
    try:
        return math.exp(value)
    except OverflowError:
        return math.inf
