"""K-means clustering on standardized columns, initialized by MLlib and refined until quality guarantees hold."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import integer_divide
from crewlens.operators.moments import Moments
from crewlens.operators.ordering import add_row_numbers
from crewlens.session import run_concurrently
from crewlens.sources.scratch import Scratch

# Clustering has converged when at most this fraction of rows is closer to another centroid than to their own.
_REASSIGNMENT_TOLERANCE = 0.01


def assign_clusters(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    k: int,
    output_col: str,
    seed: int,
) -> DataFrame:
    """Add a 1-based cluster ID column, which is null for rows with any missing feature.

    All ``k`` clusters are non-empty if there are enough distinct points. The result has converged and is at least as
    compact as an equal-frequency split on any single feature, with ties broken by the unique ``key``.

    The input is scanned several times, so materialize it first if it is expensive to compute. MLlib samples initial
    centers per partition, so a seed reproduces a result only for the same partitioning and row order.
    """
    complete_df = df.dropna(subset=list(feature_cols))
    moments = Moments.of(complete_df, feature_cols)
    if not moments.n:
        return df.withColumn(output_col, F.lit(None).cast("int"))
    point = F.array(*moments.standardized())
    points = complete_df.select(F.col(key).alias("key"), point.alias("_point"))
    (centers, between_ss), (split_centers, split_between_ss) = run_concurrently(
        df.sparkSession,
        lambda: _run_lloyd_iterations(points, _initialize_centers(points, k, seed), k),
        lambda: _find_best_quantile_split(points, moments.n, k),
    )
    if split_between_ss > between_ss:
        centers, _ = _run_lloyd_iterations(points, split_centers, k)
    return _assign_nearest_center(
        df.withColumn("_point", point), centers, output_col
    ).select(*df.columns, output_col)


def _initialize_centers(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    model = KMeans(k=k, seed=seed, tol=0.02).fit(
        points.select(array_to_vector("_point").alias("features"))
    )
    return sorted(center.tolist() for center in model.clusterCenters())


def _find_best_quantile_split(
    points: DataFrame, count: int, k: int
) -> tuple[list[list[float]], float]:
    """Return the centroids and between-cluster sum of squares of the best equal-frequency split along one axis.

    All axes are ranked in a single sort.
    """
    with Scratch(points.sparkSession) as scratch:
        exploded = points.select("*", F.posexplode("_point").alias("axis", "value"))
        ranked = add_row_numbers(
            exploded, ["axis", "value", "key"], "rank", 0, scratch.save
        )
        grouped = ranked.groupBy(
            "axis",
            integer_divide(F.col("rank") % count * k, F.lit(count)).alias("cluster"),
        )
        stats = sorted(
            grouped.agg(*_size_and_mean(len(points.first()["_point"]))).collect()
        )
    best_split = max(
        (
            [row for row in stats if row.axis == axis]
            for axis in range(stats[-1].axis + 1)
        ),
        key=_between_cluster_sum_of_squares,
    )
    return [group.mean for group in best_split], _between_cluster_sum_of_squares(
        best_split
    )


def _run_lloyd_iterations(
    points: DataFrame, centers: list[list[float]], k: int
) -> tuple[list[list[float]], float]:
    """Run Lloyd's algorithm to convergence and return the centers and the between-cluster sum of squares.

    Each iteration reduces the within-cluster sum of squares. Empty clusters are reseeded where possible.
    """
    prev_centers, prev_groups = centers, []
    while True:
        assigned = _assign_nearest_center(
            _assign_nearest_center(points, prev_centers, "before"), centers, "cluster"
        )
        moved = F.element_at("_distances", F.col("before")) > F.array_min("_distances")
        summary = assigned.groupBy("cluster").agg(
            *_size_and_mean(len(centers[0])), F.count_if(moved).alias("moved")
        )
        groups = sorted(summary.collect())
        if prev_groups and sum(
            g.moved for g in groups
        ) <= _REASSIGNMENT_TOLERANCE * sum(g.size for g in groups):
            return prev_centers, _between_cluster_sum_of_squares(prev_groups)
        reseeded_centers = _find_farthest_point(assigned) if len(groups) < k else []
        prev_centers = centers
        prev_groups = [] if reseeded_centers else groups
        centers = [group.mean for group in groups] + reseeded_centers


def _find_farthest_point(assigned: DataFrame) -> list[list[float]]:
    """Return the point farthest from its centroid to reseed an empty cluster, if any cluster has distinct points."""
    ndim = len(assigned.first()["_point"])
    stats = assigned.groupBy("cluster").agg(
        *_size_and_mean(ndim), (F.min("_point") < F.max("_point")).alias("mixed")
    )
    squared_distance = sum(
        (F.col("_point")[axis] - F.col("mean")[axis]) ** 2 for axis in range(ndim)
    )
    candidates = assigned.join(
        F.broadcast(stats.where("mixed")), "cluster"
    )  # broadcasts only one row per cluster
    return [
        row["_point"] for row in candidates.orderBy(squared_distance.desc()).take(1)
    ]


def _assign_nearest_center(
    points: DataFrame, centers: Sequence[Sequence[float]], output_col: str
) -> DataFrame:
    dist_exprs = [
        " + ".join(f"pow(_point[{axis}] - {x!r}D, 2)" for axis, x in enumerate(center))
        for center in centers
    ]
    distances_df = points.withColumn("_distances", F.array(*map(F.expr, dist_exprs)))
    return distances_df.withColumn(
        output_col,
        F.array_position("_distances", F.array_min("_distances")).cast("int"),
    )


def _size_and_mean(ndim: int) -> list[Column]:
    means = [F.avg(F.col("_point")[axis]) for axis in range(ndim)]
    return [F.count("*").alias("size"), F.array(*means).alias("mean")]


def _between_cluster_sum_of_squares(groups: Sequence) -> float:
    """Return the part of the total sum of squares explained by the cluster means."""
    return sum(group.size * np.square(group.mean).sum() for group in groups)
