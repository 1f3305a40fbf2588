"""Streaming jobs for the review inbox, which has at-least-once delivery and no ordering guarantee."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.totals import subtotals
from crewlens.plans.intake.submissions import (
    is_accepted,
    is_correction,
    with_validation_verdict,
)
from crewlens.plans.shared import sum_totals
from crewlens.schema import REVIEW_INBOX
from crewlens.sources.scratch import ScratchTable
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse
from crewlens.streaming.runner import (
    StreamSource,
    deduplicate_stream,
    read_stream,
    run_stream,
)

ACCEPTED_TABLE = "accepted_submissions"
QUARANTINE_TABLE = "quarantined_submissions"
WINDOWS_TABLE = "submission_windows"

_SECONDS_PER_DAY = 86_400


def stream_review_intake(
    spark: SparkSession,
    source: Source,
    arrivals: StreamSource,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each distinct submission to ``accepted_submissions`` or ``quarantined_submissions``.

    Submissions are validated against the employees in ``source``. Returns the union of both tables, with ``kind``
    and ``verdict`` columns.
    """
    employees_df = Warehouse.open(spark, source).employees
    store = Store(spark, output)

    def route_batch(batch_df: DataFrame) -> None:
        destination = F.when(is_accepted(), ACCEPTED_TABLE).otherwise(QUARANTINE_TABLE)
        tables = {
            ACCEPTED_TABLE: batch_df.columns,
            QUARANTINE_TABLE: [*batch_df.columns, "verdict"],
        }
        with ScratchTable(spark) as scratch:
            store.route(
                with_validation_verdict(scratch.save(batch_df), employees_df),
                destination,
                tables,
                append=True,
            )

    run_stream(
        "review_intake",
        read_distinct_submissions(spark, arrivals),
        store,
        route_batch,
        interval,
    )
    accepted_df = store.read(ACCEPTED_TABLE).withColumn("verdict", F.lit("accepted"))
    return accepted_df.unionByName(store.read(QUARANTINE_TABLE)).select(
        "submission_id",
        F.when(is_correction(), "correction").otherwise("new").alias("kind"),
        "employee_id",
        "review_date",
        "score",
        "verdict",
    )


def stream_submission_windows(
    spark: SparkSession,
    arrivals: StreamSource,
    output: str | None = None,
    interval: str | None = None,
    days: int = 7,
) -> DataFrame:
    """Maintain submission counts and mean scores over sliding windows in ``submission_windows``.

    A window starts at each midnight UTC and spans ``days`` days. Each batch is pre-aggregated by day, so only daily
    totals are exploded into the overlapping windows.
    """
    store = Store(spark, output)

    def update_windows(batch_df: DataFrame) -> None:
        daily_df = batch_df.groupBy("day").agg(
            F.count("*").alias("submissions"),
            F.count_if(is_correction()).alias("corrections"),
            *subtotals("score"),
        )
        totals_df = daily_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        totals_df = totals_df.withColumn("window_start", F.date_sub("day", "age")).drop(
            "day", "age"
        )
        if WINDOWS_TABLE in store:
            totals_df = totals_df.unionByName(
                store.read(WINDOWS_TABLE).select(*totals_df.columns)
            )
        windows_df = sum_totals(totals_df, ["window_start"])
        store.replace(
            WINDOWS_TABLE,
            windows_df.withColumn(
                "avg_score", F.try_divide("score_sum", "score_count")
            ),
        )

    # Counting days from the epoch gives the UTC day in any session time zone.
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("received_at") / _SECONDS_PER_DAY).cast("int")
    )
    submissions_df = read_distinct_submissions(
        spark, arrivals, ["submission_id", "received_at", "review_id", "score"]
    )
    dated_df = submissions_df.select(utc_day.alias("day"), "review_id", "score")
    run_stream(WINDOWS_TABLE, dated_df, store, update_windows, interval)
    return store.read(WINDOWS_TABLE).select(
        "window_start", "submissions", "corrections", "avg_score"
    )


def read_distinct_submissions(
    spark: SparkSession,
    arrivals: StreamSource,
    columns: Sequence[str] = REVIEW_INBOX.columns,
) -> DataFrame:
    return deduplicate_stream(
        read_stream(spark, arrivals, REVIEW_INBOX).select(*columns), "submission_id"
    )
