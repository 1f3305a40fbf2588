"""Streaming job that incrementally updates department sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import rounded_ratio
from crewlens.plans.shared import (
    SURVEY_SCORES,
    sum_totals,
    roll_up_to_department,
    compute_response_totals,
)
from crewlens.schema import SURVEY_RESPONSES
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse
from crewlens.streaming.runner import StreamSource, read_stream, run_stream

SENTIMENT_TABLE = "quarterly_sentiment"


def stream_department_sentiment(
    spark: SparkSession,
    source: Source,
    arrivals: StreamSource,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain mean engagement and satisfaction per department and calendar quarter in ``quarterly_sentiment``.

    Employees and departments are read from ``source``. Each batch is pre-aggregated by employee before joining to
    them, which a stream-static join could not do. The stored totals are the only state.
    """
    hr = Warehouse.open(spark, source)
    store = Store(spark, output)
    group_keys = ["department_name", "quarter_start"]
    avg_columns = {
        name: rounded_ratio(F.col(f"{score}_sum"), F.col(f"{score}_count"))
        for name, score in zip(
            ("avg_engagement", "avg_satisfaction"), SURVEY_SCORES, strict=True
        )
    }

    def update_totals(batch_df: DataFrame) -> None:
        employee_totals_df = compute_response_totals(
            batch_df, ["employee_id", "quarter_start"]
        )
        totals_df = roll_up_to_department(
            hr, employee_totals_df, ["quarter_start"]
        ).drop("department_id")
        if SENTIMENT_TABLE in store:
            totals_df = totals_df.unionByName(
                store.read(SENTIMENT_TABLE).select(*totals_df.columns)
            )
        store.replace(
            SENTIMENT_TABLE, sum_totals(totals_df, group_keys).withColumns(avg_columns)
        )

    responses_df = read_stream(spark, arrivals, SURVEY_RESPONSES).select(
        "employee_id",
        F.trunc("response_date", "quarter").alias("quarter_start"),
        *SURVEY_SCORES,
    )
    run_stream(SENTIMENT_TABLE, responses_df, store, update_totals, interval)
    return store.read(SENTIMENT_TABLE).select(*group_keys, *avg_columns, "responses")
