"""CSV exports for charts and dashboards, and the job that runs the full analysis.

Each export is available at ``<output>/<name>`` after every run.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.defaults import RECENT_TRAINING_DAYS, RUN_DATE
from crewlens.functions.totals import pooled_mean
from crewlens.operators.descriptive import compute_correlation_matrix, describe
from crewlens.operators.profiling import count_table_rows, union_all
from crewlens.operators.regression import fit_line
from crewlens.plans.analysis.features import MEASURES, employee_features, with_flags
from crewlens.plans.analysis.overview import table_counts
from crewlens.plans.analysis.training_effect import (
    SCORE,
    TRAININGS,
    compare_training_cohorts,
    relate_training_to_attrition,
)
from crewlens.plans.shared import roll_up_to_department, compute_response_totals
from crewlens.session import run_concurrently
from crewlens.sources.scratch import ScratchTable
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse

log = logging.getLogger(__name__)

EXPORTS = ("analytic_dataset", "dept_kpis", "performance_trend_monthly", "correlations")

# For each result table, maps the columns that the job returns to their metric names.
HEADLINE_METRICS = {
    "welch_t_test": {"t_stat": "t_stat", "p_value": "t_p_value"},
    "chi_square_test": {"chi2": "chi2", "p_value": "chi2_p_value"},
    "linear_fit": {"slope": "slope", "intercept": "intercept"},
}


def department_kpis(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export each department's unrounded mean engagement and satisfaction as ``dept_kpis``, and read it back."""
    kpis_df = _compute_department_kpis(Warehouse.open(spark, source))
    return _export(spark, output, "dept_kpis", kpis_df).orderBy("department_name")


def performance_trend(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the unrounded mean review score per month as ``performance_trend_monthly``, and read it back."""
    trend_df = _compute_performance_trend(Warehouse.open(spark, source))
    return _export(spark, output, "performance_trend_monthly", trend_df).orderBy(
        "month"
    )


def publish_analysis(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the full analysis, and return each export's row count and the headline statistics as metrics.

    Four CSV exports and five result tables are committed together. The analytic dataset is materialized once and
    reused by all downstream outputs. Undefined statistics are null and do not fail the job.
    """
    warehouse = Warehouse.open(spark, source)
    store = Store(spark, output)
    with ScratchTable(spark) as scratch:
        analytic_df = employee_features(spark, warehouse)
        features_df = scratch.save(
            with_flags(warehouse, analytic_df, run_date, RECENT_TRAINING_DAYS)
        )
        result_builders = {
            "describe_columns": lambda: describe(features_df, MEASURES),
            "welch_t_test": lambda: compare_training_cohorts(features_df),
            "chi_square_test": lambda: relate_training_to_attrition(features_df),
            "linear_fit": lambda: fit_line(features_df, TRAININGS, SCORE).select(
                "slope", "intercept", "n"
            ),
            "table_counts": lambda: table_counts(spark, warehouse),
            "analytic_dataset": lambda: features_df.select(*analytic_df.columns),
            "dept_kpis": lambda: _compute_department_kpis(warehouse),
            "performance_trend_monthly": lambda: _compute_performance_trend(warehouse),
            "correlations": lambda: compute_correlation_matrix(features_df, MEASURES),
        }

        def write_result(name: str) -> None:
            save = store.export if name in EXPORTS else store.replace
            save(name, result_builders[name]())

        run_concurrently(
            spark, *[partial(write_result, name) for name in result_builders]
        )
    store.commit()

    if log.isEnabledFor(logging.INFO):
        for name in ("table_counts", "describe_columns"):
            log.info(
                "%s: %s", name, [row.asDict() for row in store.read(name).collect()]
            )
    row_counts_df = count_table_rows(
        {f"{name}_rows": store.read(name) for name in EXPORTS}, "metric"
    )
    metric_dfs = [
        store.read(name)
        .select(*metrics)
        .toDF(*metrics.values())
        .unpivot([], None, "metric", "value")
        for name, metrics in HEADLINE_METRICS.items()
    ]
    return union_all(
        [
            row_counts_df.select(
                "metric", F.col("row_count").cast("double").alias("value")
            ),
            *metric_dfs,
        ]
    )


def _export(
    spark: SparkSession, output: str | None, name: str, df: DataFrame
) -> DataFrame:
    store = Store(spark, output)
    store.export(name, df)
    store.commit()
    return store.read(name)


def _compute_department_kpis(warehouse: Warehouse) -> DataFrame:
    return (
        roll_up_to_department(
            warehouse, compute_response_totals(warehouse.survey_responses)
        )
        .groupBy("department_name")
        .agg(
            pooled_mean("engagement_score").alias("avg_engagement"),
            pooled_mean("satisfaction_score").alias("avg_satisfaction"),
        )
        .orderBy("department_name")
    )


def _compute_performance_trend(warehouse: Warehouse) -> DataFrame:
    reviews_by_month = warehouse.performance_reviews.groupBy(
        F.trunc("review_date", "month").alias("month")
    )
    return reviews_by_month.agg(F.avg("score").alias("avg_score")).orderBy("month")
