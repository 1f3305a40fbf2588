"""Employee segmentation by clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.defaults import SEED
from crewlens.operators.clustering import assign_clusters
from crewlens.plans.analysis.features import MEASURES, build_employee_measures
from crewlens.sources.scratch import ScratchTable
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse


def employee_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    segments: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Cluster employees by their six standardized measures. Employees with a missing measure get a null segment.

    Writes the assignments to ``employee_segments`` and each segment's size and mean measures to ``segment_profiles``.
    """
    store = Store(spark, output)
    with ScratchTable(spark) as scratch:
        measures = scratch.save(
            build_employee_measures(Warehouse.open(spark, source)).select(
                "employee_id", *MEASURES
            )
        )
        clustered = assign_clusters(
            measures, "employee_id", MEASURES, segments, "segment", seed
        )
        assignments = store.replace("employee_segments", clustered)
    profiles = (
        assignments.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(
            F.count("*").alias("employees"),
            *[F.avg(measure).alias(measure) for measure in MEASURES],
        )
    )
    store.replace("segment_profiles", profiles)
    store.commit()
    return assignments.select("employee_id", "segment")
