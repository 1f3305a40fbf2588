"""Attrition risk scores and odds ratios."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.defaults import SEED
from crewlens.operators.classification import (
    area_under_roc,
    predict_out_of_fold,
    compute_odds_ratios,
)
from crewlens.operators.descriptive import has_multiple_values
from crewlens.plans.analysis.features import MEASURES, build_employee_measures
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse

log = logging.getLogger(__name__)

NEUTRAL_ENGAGEMENT = 3


def attrition_risk_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Score each employee's attrition risk using out-of-fold predictions.

    Uses logistic regression on the six measures, unless it performs no better than an engagement-only baseline.
    Writes the scores to ``attrition_risk`` and their held-out ROC AUC to ``attrition_risk_quality``.
    """
    measures = build_employee_measures(Warehouse.open(spark, source))
    store = Store(spark, output)
    engagement = F.coalesce("latest_engagement", F.lit(NEUTRAL_ENGAGEMENT))
    predictions = predict_out_of_fold(
        measures,
        "employee_id",
        MEASURES,
        engagement,
        "attrit_flag",
        "risk",
        folds,
        seed,
    )
    scores = store.replace("attrition_risk", predictions)
    auc = area_under_roc(scores, "risk", "attrit_flag")
    log.info("held-out area under the ROC curve: %.4f", auc)
    metrics = scores.agg(
        F.count("*").alias("employees"),
        F.avg("attrit_flag").alias("leaver_share"),
        F.avg("risk").alias("mean_risk"),
        F.when(has_multiple_values("attrit_flag"), auc).alias("held_out_auc"),
    )
    store.replace("attrition_risk_quality", metrics)
    store.commit()
    return scores


def attrition_odds_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the attrition odds ratio per standard deviation of each measure, holding the others constant."""
    return compute_odds_ratios(
        build_employee_measures(Warehouse.open(spark, source)), MEASURES, "attrit_flag"
    )
