"""Streaming jobs that incrementally update the performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import rounded_ratio
from crewlens.operators.latest import latest_record
from crewlens.operators.profiling import union_all
from crewlens.plans.intake.submissions import (
    CORRECTION_ORDER,
    is_accepted,
    is_correction,
    with_validation_verdict,
)
from crewlens.plans.shared import REVIEW_ORDER, sum_totals
from crewlens.schema import PERFORMANCE_REVIEWS, REVIEW_INBOX
from crewlens.sources.scratch import Scratch
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse
from crewlens.streaming.inbox import read_distinct_submissions
from crewlens.streaming.runner import StreamSource, read_stream, run_stream

LATEST_TABLE = "current_reviews"
MONTHLY_TABLE = "live_monthly_performance"
ORIGINALS_TABLE = "original_scores"
CORRECTIONS_TABLE = "corrections_in_force"

_AGGREGATION_COLUMNS = ("review_date", "score")


def stream_latest_review(
    spark: SparkSession,
    arrivals: StreamSource,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each employee's latest review by date and their review count in ``current_reviews``.

    The streaming state holds one row per employee, and each batch rewrites only the affected ID ranges.
    """
    store = Store(spark, output)
    updates_df = (
        read_stream(spark, arrivals, PERFORMANCE_REVIEWS)
        .where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            latest_record(REVIEW_ORDER, ["reviewer_id", "score"]).alias("latest"),
            F.count("*").alias("reviews"),
        )
        .select("employee_id", "latest.*", "reviews")
        .select(
            "employee_id", "review_id", "reviewer_id", "review_date", "score", "reviews"
        )
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        store.upsert(LATEST_TABLE, batch_df, "employee_id")

    run_stream(
        LATEST_TABLE, updates_df, store, upsert_batch, interval, output_mode="update"
    )
    return store.read(LATEST_TABLE)


def stream_monthly_performance(
    spark: SparkSession,
    source: Source,
    arrivals: StreamSource,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update ``live_monthly_performance`` as valid new reviews and corrections arrive.

    The source reviews are read once, on the first run, and their dates and scores are stored in ID order. After
    that, each new review is added to its month's totals, and each correction also retracts the superseded version
    from that version's month. To look up that version, a batch reads only the ID ranges being corrected.
    """
    hr = Warehouse.open(spark, source)
    store = Store(spark, output)

    def update_totals(batch_df: DataFrame) -> None:
        if ORIGINALS_TABLE not in store:
            store.upsert(
                ORIGINALS_TABLE,
                hr.performance_reviews.select("review_id", *_AGGREGATION_COLUMNS),
                "review_id",
            )
        with Scratch(spark) as scratch:
            verdicts_df = with_validation_verdict(scratch.save(batch_df), hr.employees)
            valid_df = scratch.save(
                verdicts_df.where(is_accepted()).select(
                    "review_id", *CORRECTION_ORDER, *_AGGREGATION_COLUMNS
                )
            )
            corrections_df = scratch.save(
                _filter_newer_corrections(valid_df.where(is_correction()), store)
            )
            store.upsert(
                CORRECTIONS_TABLE, corrections_df.drop("replaced"), "review_id"
            )
            additions_df = _compute_monthly_deltas(
                valid_df.where(~is_correction()).unionByName(
                    corrections_df.drop("replaced")
                )
            )
            retractions_df = _compute_monthly_deltas(
                corrections_df.where(F.isnotnull("replaced")).select("replaced.*"),
                sign=-1,
            )
            has_totals = MONTHLY_TABLE in store
            previous_df = (
                store.read(MONTHLY_TABLE)
                if has_totals
                else _compute_monthly_deltas(store.read(ORIGINALS_TABLE))
            )
            totals_df = sum_totals(
                union_all(
                    [
                        previous_df.select(*additions_df.columns),
                        additions_df,
                        retractions_df,
                    ]
                ),
                ["month"],
            )
            avg_score = rounded_ratio(F.col("score_sum"), F.col("score_count"))
            store.replace(
                MONTHLY_TABLE,
                totals_df.where(F.col("reviews") > 0).withColumn(
                    "avg_score", avg_score
                ),
            )

    columns = [column for column in REVIEW_INBOX.columns if column != "comments"]
    run_stream(
        MONTHLY_TABLE,
        read_distinct_submissions(spark, arrivals, columns),
        store,
        update_totals,
        interval,
    )
    return (
        store.read(MONTHLY_TABLE)
        .select("month", "avg_score", "reviews")
        .orderBy("month")
    )


def _filter_newer_corrections(corrections_df: DataFrame, store: Store) -> DataFrame:
    """Return each review's latest correction if it is newer than the stored version.

    The ``replaced`` column holds the superseded version.
    """
    # Original reviews have no received timestamp, so any correction is newer.
    ids_df = corrections_df.select("review_id").distinct()
    stored_df = union_all(
        store.read_keys(name, ids_df)
        for name in (ORIGINALS_TABLE, CORRECTIONS_TABLE)
        if name in store
    )
    latest_df = (
        corrections_df.withColumn("is_new", F.lit(True))
        .unionByName(
            stored_df.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
        .groupBy("review_id")
        .agg(
            latest_record(CORRECTION_ORDER, [*_AGGREGATION_COLUMNS, "is_new"]).alias(
                "winner"
            ),
            latest_record(
                CORRECTION_ORDER, _AGGREGATION_COLUMNS, where=~F.col("is_new")
            ).alias("replaced"),
        )
    )
    return (
        latest_df.select("review_id", "winner.*", "replaced")
        .where("is_new")
        .drop("is_new")
    )


def _compute_monthly_deltas(reviews_df: DataFrame, sign: int = 1) -> DataFrame:
    """Return each review's signed contribution to its monthly totals. Use ``sign=-1`` for retractions."""
    weight = F.lit(sign).cast("bigint")
    return reviews_df.select(
        F.trunc("review_date", "month").alias("month"),
        weight.alias("reviews"),
        (weight * F.col("score")).alias("score_sum"),
        F.when(F.isnotnull("score"), weight).alias("score_count"),
    )
