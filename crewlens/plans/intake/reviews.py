"""Batch ingestion of review inbox submissions into the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.operators.latest import get_latest_per_key
from crewlens.plans.intake.submissions import (
    CORRECTION_ORDER,
    is_accepted,
    is_correction,
    with_validation_verdict,
)
from crewlens.plans.writing import APPENDED_SUBMISSIONS, append_rows, ensure_copy
from crewlens.schema import PERFORMANCE_REVIEWS as REVIEWS
from crewlens.session import run_concurrently
from crewlens.sources.scratch import ScratchTable, materialize
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse

REJECTED_SUBMISSIONS = "refused_submissions"


def append_reviews(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append the inbox's valid new reviews with consecutive IDs in submission order, and return them.

    Invalid submissions are quarantined in ``refused_submissions``. The ``appended_submissions`` table maps
    submissions to reviews and is committed with them, which makes reruns idempotent.
    """
    store = Store(spark, output)
    hr = Warehouse.open(spark, source).overlaid(store)
    submissions = hr.review_inbox.where(~is_correction()).dropDuplicates(
        ["submission_id"]
    )
    if APPENDED_SUBMISSIONS in store:
        submissions = submissions.join(
            store.read(APPENDED_SUBMISSIONS), "submission_id", "left_anti"
        )
    with ScratchTable(spark) as scratch:
        accepted = _quarantine_invalid_submissions(submissions, hr, store, scratch)
        reviews = accepted.select("submission_id", *REVIEWS.columns[1:])
        appended = append_rows(store, REVIEWS, reviews, ["submission_id"])
    store.append(APPENDED_SUBMISSIONS, appended.select("submission_id", REVIEWS.key))
    store.commit()
    return appended


def merge_review_corrections(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert each review's latest valid correction, and return the full table with each row's ``action``.

    A correction replaces all of a review's values, or inserts the review if its ID is new. Invalid corrections are
    quarantined in ``refused_submissions``. Only files containing corrected reviews are rewritten.
    """
    store = Store(spark, output)
    hr = Warehouse.open(spark, source).overlaid(store)
    submissions = hr.review_inbox.where(is_correction()).dropDuplicates(
        ["submission_id"]
    )
    with ScratchTable(spark) as scratch:
        accepted = _quarantine_invalid_submissions(submissions, hr, store, scratch)
        latest_corrections = get_latest_per_key(
            accepted, [REVIEWS.key], CORRECTION_ORDER, REVIEWS.columns[1:]
        ).drop(*CORRECTION_ORDER)
        existing = store.read(REVIEWS.name)
        matched_keys = store.read_keys(
            REVIEWS.name, accepted.select(REVIEWS.key).distinct()
        ).select(REVIEWS.key)
        changes = latest_corrections.join(
            matched_keys.withColumn("action", F.lit("updated")), REVIEWS.key, "left"
        )
        upserts = materialize(changes.fillna({"action": "inserted"}))
    store.upsert(REVIEWS.name, upserts.drop("action"), REVIEWS.key)
    store.commit()
    return upserts.unionByName(
        existing.join(upserts, REVIEWS.key, "left_anti").withColumn(
            "action", F.lit("kept")
        )
    )


def _quarantine_invalid_submissions(
    submissions: DataFrame, hr: Warehouse, store: Store, scratch: ScratchTable
) -> DataFrame:
    """Quarantine invalid submissions and return valid ones, concurrently copying reviews to the store if needed."""

    def validate_and_quarantine() -> DataFrame:
        validated = scratch.save(
            with_validation_verdict(scratch.save(submissions), hr.employees)
        )
        store.upsert(
            REJECTED_SUBMISSIONS, validated.where(~is_accepted()), "submission_id"
        )
        return validated.where(is_accepted())

    accepted, _ = run_concurrently(
        store.spark, validate_and_quarantine, lambda: ensure_copy(store, hr, REVIEWS)
    )
    return accepted
