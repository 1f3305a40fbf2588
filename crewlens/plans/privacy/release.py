"""Release of employee-level data that is k-anonymous on department, job and tenure."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.functions.people import attrition_flag, tenure_band
from crewlens.operators.joins import lookup_join
from crewlens.plans.analysis.features import employee_features
from crewlens.plans.audits.constraints import ConstraintViolation
from crewlens.sources.scratch import Scratch
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source

log = logging.getLogger(__name__)

RELEASE_TABLE = "deidentified_dataset"
STAGE_COUNTS_TABLE = "deidentified_stages"

# Masked in reverse order, starting with the last column.
QUASI_IDENTIFIERS = ("department_name", "job_title", "tenure_band")
VALUE_COLUMNS = (
    "attrit_flag",
    "latest_perf_score",
    "trainings_count",
    "latest_engagement",
    "latest_satisfaction",
)


def release_deidentified_dataset(
    spark: SparkSession, source: Source, output: str | None = None, k: int = 5
) -> DataFrame:
    """Export one row per employee without ID, name or pay, masking quasi-identifiers to achieve k-anonymity.

    ``masked`` is the number of quasi-identifiers set to null: first tenure, then job, then department. Groups still
    smaller than ``k`` are suppressed. ``deidentified_stages`` counts the rows per stage, with a null stage for
    suppressed rows. The CSV files are written to ``<output>/deidentified_dataset``. Share only that directory: jobs
    never delete files, so a replaced release is moved elsewhere in the output and its path is logged as a warning.
    """
    store = Store(spark, output)
    with Scratch(spark) as scratch:
        features = employee_features(spark, source).select(
            "*", tenure_band(), attrition_flag()
        )
        employees = scratch.save(
            features.select(
                F.struct(*QUASI_IDENTIFIERS).alias("traits"),
                *VALUE_COLUMNS,
                "employee_id",
            )
        )
        groups = _assign_release_stages(
            scratch.save(employees.groupBy("traits").count()), k, scratch
        )
        releasable = lookup_join(
            employees, groups.dropna(subset="masked"), "traits", row_id="employee_id"
        )
        deidentified = releasable.select(
            "masked", *_mask_quasi_identifiers(F.col("masked")), *VALUE_COLUMNS
        )
        # Sort to remove the ID ordering, which could be used to re-identify employees.
        pending_export = store.export(
            RELEASE_TABLE, deidentified.orderBy(deidentified.columns)
        )
        stage_counts = store.replace(
            STAGE_COUNTS_TABLE,
            groups.groupBy("masked").agg(F.sum("count").alias("employees")),
        )
    if (
        not pending_export.groupBy("masked", *QUASI_IDENTIFIERS)
        .count()
        .where(F.col("count") < k)
        .isEmpty()
    ):
        raise ConstraintViolation(
            f"A group has fewer than {k} people, so nothing is released."
        )
    store.commit()
    log.info(
        "employees by masked traits, None being withheld: %s",
        dict(stage_counts.collect()),
    )
    if stale_paths := store.unused_paths():
        log.warning(
            "Two releases can be combined against each other. Remove the earlier ones in %s",
            stale_paths,
        )
    return store.read(RELEASE_TABLE)


def _mask_quasi_identifiers(masked_count: Column) -> list[Column]:
    return [
        F.when(masked_count < len(QUASI_IDENTIFIERS) - i, F.col("traits")[name]).alias(
            name
        )
        for i, name in enumerate(QUASI_IDENTIFIERS)
    ]


def _assign_release_stages(groups: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """Add ``masked`` to the counts per ``traits`` group: the first stage that makes it k-anonymous, or null."""
    groups = groups.withColumn("masked", F.when(F.col("count") >= k, 0))
    for stage in range(1, len(QUASI_IDENTIFIERS) + 1):
        generalized = groups.withColumn(
            "pool", F.struct(*_mask_quasi_identifiers(F.lit(stage)))
        )
        group_sizes = (
            generalized.where(F.isnull("masked"))
            .groupBy("pool")
            .agg(F.sum("count").alias("size"))
        )
        masked_count = F.coalesce("masked", F.when(F.col("size") >= k, stage)).alias(
            "masked"
        )
        joined = lookup_join(generalized, group_sizes, "pool", "left", row_id="traits")
        groups = scratch.save(joined.select("traits", "count", masked_count))
    return groups
