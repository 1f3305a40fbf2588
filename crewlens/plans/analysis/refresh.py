"""Incremental refresh of the stored feature table from batches of new facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import coalesce_zero
from crewlens.operators.joins import lookup_join, prefilter_by_keys
from crewlens.operators.latest import latest_record
from crewlens.operators.profiling import union_all
from crewlens.plans.shared import RESPONSE_ORDER, REVIEW_ORDER, SURVEY_SCORES
from crewlens.session import run_concurrently
from crewlens.sources.scratch import Scratch
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse

FEATURE_TABLE = "current_features"
COUNTED_ENROLLMENTS_TABLE = "counted_enrollments"

_EMPLOYEE_DIGEST_KEY = f"{FEATURE_TABLE}.staff"


def refresh_employee_features(
    spark: SparkSession, source: Source, delivery: Source, output: str | None = None
) -> DataFrame:
    """Merge a batch of new reviews, enrollments and responses into the feature table and return the features.

    Earlier batches are never reread. The table stores the date and id of each latest score, and
    ``counted_enrollments`` tracks every enrollment id, so the refresh is idempotent and handles out-of-order facts.
    Only the stored files covering the batch's ids are read and rewritten. Employees come from ``source``; when they
    change, new employees are inserted and removed ones are deleted.
    """
    store = Store(spark, output)
    employees = Warehouse.open(spark, source).employees.select("employee_id")
    batch = Warehouse.open(spark, delivery)
    enrollments = (
        batch.employee_training.select("record_id", "employee_id")
        .dropna()
        .dropDuplicates(["record_id"])
    )
    with Scratch(spark) as scratch:
        enrollments = scratch.save(enrollments)
        if COUNTED_ENROLLMENTS_TABLE in store:
            counted = store.read_keys(
                COUNTED_ENROLLMENTS_TABLE, enrollments.select("record_id")
            )
            enrollments = scratch.save(
                enrollments.join(counted, "record_id", "left_anti")
            )
        updates = scratch.save(
            _merge_partial_features(_build_partial_features(batch, enrollments)).dropna(
                subset="employee_id"
            )
        )
        batch_ids = updates.select("employee_id")
        # Both tables must exclude unknown employees. Anti-join on those ids, as they are fewer than the valid ones.
        unknown_ids = scratch.save(
            batch_ids.join(
                prefilter_by_keys(employees, batch_ids), "employee_id", "left_anti"
            )
        )
        added_ids, removed_ids = _detect_employee_changes(employees, store, scratch)
        partial_features = [updates, added_ids]
        if FEATURE_TABLE in store:
            partial_features.append(store.read_keys(FEATURE_TABLE, batch_ids))
        features = _merge_partial_features(union_all(partial_features)).join(
            unknown_ids, "employee_id", "left_anti"
        )
        enrollments_to_delete = None
        if not removed_ids.isEmpty():
            enrollments_to_delete = lookup_join(
                store.read(COUNTED_ENROLLMENTS_TABLE),
                removed_ids,
                "employee_id",
                row_id="record_id",
            )
        counted = lookup_join(
            enrollments, unknown_ids, "employee_id", "left_anti", row_id="record_id"
        )
        run_concurrently(
            spark,
            lambda: store.upsert(FEATURE_TABLE, features, "employee_id", removed_ids),
            lambda: store.upsert(
                COUNTED_ENROLLMENTS_TABLE, counted, "record_id", enrollments_to_delete
            ),
        )
    store.commit()
    return store.read(FEATURE_TABLE).select(
        "employee_id",
        F.col("review.review_id").alias("latest_review_id"),
        F.col("review.score").alias("latest_perf_score"),
        "trainings_count",
        F.col("response.response_id").alias("latest_response_id"),
        F.col("response.engagement_score").alias("latest_engagement"),
        F.col("response.satisfaction_score").alias("latest_satisfaction"),
    )


def _detect_employee_changes(
    employees: DataFrame, store: Store, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the added and removed employee ids, skipping the comparison if the id digest is unchanged."""
    digest = list(
        employees.agg(F.count("*"), F.bit_xor(F.xxhash64("employee_id"))).first()
    )
    previous_digest, store.notes[_EMPLOYEE_DIGEST_KEY] = (
        store.notes.get(_EMPLOYEE_DIGEST_KEY),
        digest,
    )
    if FEATURE_TABLE not in store:
        return employees, employees.limit(0)
    if previous_digest == digest:
        return employees.limit(0), employees.limit(0)
    stored = store.read(FEATURE_TABLE).select("employee_id")
    return employees.join(stored, "employee_id", "left_anti"), scratch.save(
        stored.join(employees, "employee_id", "left_anti")
    )


def _build_partial_features(batch: Warehouse, enrollments: DataFrame) -> DataFrame:
    """Build up to three partial feature rows per employee, one from each fact table."""
    return union_all(
        df.groupBy("employee_id").agg(agg_expr)
        for df, agg_expr in (
            (
                batch.performance_reviews,
                latest_record(REVIEW_ORDER, ["score"]).alias("review"),
            ),
            (enrollments, F.count("*").alias("trainings_count")),
            (
                batch.survey_responses,
                latest_record(RESPONSE_ORDER, SURVEY_SCORES).alias("response"),
            ),
        )
    )


def _merge_partial_features(partial_features: DataFrame) -> DataFrame:
    return partial_features.groupBy("employee_id").agg(
        F.max("review").alias("review"),
        coalesce_zero(F.sum("trainings_count")).alias("trainings_count"),
        F.max("response").alias("response"),
    )
