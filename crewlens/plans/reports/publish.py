"""The job that publishes all business reports."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crewlens.defaults import RUN_DATE
from crewlens.operators.profiling import count_table_rows
from crewlens.plans.reports import attrition, engagement, performance, programs
from crewlens.session import run_concurrently
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse

_CURRENT_RUN = "publish_reports.run"


def get_business_reports(
    run_date: date,
) -> dict[str, Callable[[SparkSession, Source], DataFrame]]:
    return {
        "latest_review": performance.latest_review,
        "department_engagement_rank": engagement.department_engagement_rank,
        "engagement_by_tenure": engagement.engagement_by_tenure,
        "below_department_average": performance.below_department_average,
        "surveyed_not_reviewed": engagement.surveyed_not_reviewed,
        "running_engagement": engagement.running_engagement,
        "training_vs_performance": programs.training_vs_performance,
        "top_training_programs": programs.top_training_programs,
        "benefit_adoption": programs.benefit_adoption,
        "attrition_by_department": attrition.attrition_by_department,
        "score_distribution": performance.score_distribution,
        "monthly_performance": performance.monthly_performance,
        "reviewer_effectiveness": performance.reviewer_effectiveness,
        "no_recent_training": partial(programs.no_recent_training, run_date=run_date),
        "department_sentiment": engagement.department_sentiment,
    }


def publish_reports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the fifteen reports as tables and return the ``row_count`` read back from each.

    Each report is committed with its run ID as soon as it is written. An interrupted run is resumed if the run
    date and all warehouse files are unchanged. Otherwise, all reports are recomputed.
    """
    hr = Warehouse.open(spark, source)
    store = Store(spark, output)
    reports = get_business_reports(run_date)
    input_fingerprint = f"{run_date}/{hr.fingerprint() or uuid.uuid4().hex}/"
    run_id = store.notes.get(_CURRENT_RUN, "")
    if not run_id.startswith(input_fingerprint) or all(
        store.stamp(name) == run_id for name in reports
    ):
        run_id = store.notes[_CURRENT_RUN] = input_fingerprint + uuid.uuid4().hex

    def publish_report(name: str) -> None:
        store.replace(name, reports[name](spark, hr), stamp=run_id)
        store.commit()

    run_concurrently(
        spark,
        *[
            partial(publish_report, name)
            for name in reports
            if store.stamp(name) != run_id
        ],
    )
    return count_table_rows({name: store.read(name) for name in reports}, "report")
