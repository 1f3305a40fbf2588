"""Hierarchies stored as ``node`` and ``parent`` adjacency lists: one row per node, with a null parent for roots.

All operators use pointer doubling (Wyllie, 1979): each pass at least doubles the number of ancestors traversed per
node, so a chain of a million nodes takes at most twenty passes. Pointers converge on nodes near the root and skew the
keys, so they are followed with salted joins or aggregated first. Every pass is checkpointed to shared storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.operators.joins import lookup_join
from crewlens.operators.sizing import fits_broadcast
from crewlens.sources.scratch import ScratchTable


def find_cycles(nodes_df: DataFrame) -> DataFrame:
    """Return every ``node`` that is its own ancestor, with the smallest node id in its cycle as ``cycle``.

    A path is pruned when it passes a root or when no path reaches its start node, which leaves only cycles.
    """
    checkpoint = ScratchTable(nodes_df.sparkSession)
    paths_df = nodes_df.select(
        "node",
        F.col("parent").alias("ahead"),
        F.least("node", "parent").alias("lowest"),
    ).dropna()
    while True:
        pointers_df = paths_df.select(
            F.col("node").alias("ahead"), F.struct("ahead", "lowest").alias("onward")
        )
        paths_df = paths_df.join(
            _get_reached_nodes(paths_df), "node", "left_semi"
        ).withColumn("cycle", F.col("lowest"))
        for _ in range(_hops_per_pass(pointers_df)):
            paths_df = lookup_join(
                paths_df, pointers_df, "ahead", row_id="node"
            ).select(
                "node",
                "cycle",
                "onward.ahead",
                F.least("lowest", "onward.lowest").alias("lowest"),
            )
        paths_df = checkpoint.save(paths_df)
        if (
            paths_df.where("lowest < cycle").isEmpty()
            and paths_df.join(
                _get_reached_nodes(paths_df), "node", "left_anti"
            ).isEmpty()
        ):
            return paths_df.select("node", "cycle")


def cut_cycles(nodes_df: DataFrame) -> DataFrame:
    """Build a forest by nulling the parent of each cycle's smallest node. All members get that node as ``cycle``."""
    labeled_df = nodes_df.join(find_cycles(nodes_df), "node", "left")
    return labeled_df.withColumn(
        "parent", F.when(~F.col("node").eqNullSafe(F.col("cycle")), F.col("parent"))
    )


def find_roots(forest_df: DataFrame) -> DataFrame:
    """Return each ``node`` with the root of its tree (``top``) and its ``depth``."""
    checkpoint = ScratchTable(forest_df.sparkSession)
    has_parent = F.col("parent").isNotNull()
    paths_df = forest_df.select(
        "node",
        F.coalesce("parent", "node").alias("top"),
        has_parent.cast("int").alias("depth"),
        has_parent.alias("climbing"),
    )
    while not (active_df := paths_df.where("climbing")).isEmpty():
        pointers_df = paths_df.select(
            F.col("node").alias("top"),
            F.struct("top", "depth", "climbing").alias("onward"),
        )
        for _ in range(_hops_per_pass(pointers_df)):
            active_df = lookup_join(
                active_df, pointers_df, "top", row_id="node"
            ).select(
                "node",
                "onward.top",
                (F.col("depth") + F.col("onward.depth")).alias("depth"),
                "onward.climbing",
            )
        paths_df = checkpoint.save(active_df.union(paths_df.where("not climbing")))
    return paths_df.drop("climbing")


def compute_subtree_sums(forest_df: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Sum each weight column over every ``node`` and all of its descendants.

    A node that has summed the first d levels of its subtree points to its ancestor d levels up, and propagates its
    sum to that ancestor in the next pass. This avoids building the transitive closure.
    """
    checkpoint = ScratchTable(forest_df.sparkSession)
    sums_df = forest_df.select("node", "parent", *weight_cols)
    while not (active_df := sums_df.where(F.col("parent").isNotNull())).isEmpty():
        pointers_df = active_df.select(
            F.col("node").alias("parent"), F.col("parent").alias("onward")
        )
        paths_df = sums_df.withColumn("receivers", F.array("node"))
        for _ in range(_hops_per_pass(pointers_df)):
            paths_df = lookup_join(
                paths_df, pointers_df, "parent", "left", row_id="node"
            ).select(
                "node",
                F.array_append("receivers", F.col("parent")).alias("receivers"),
                F.col("onward").alias("parent"),
                *weight_cols,
            )
        sums_df = checkpoint.save(
            paths_df.select(
                F.col("node").alias("giver"),
                F.explode("receivers").alias("node"),
                "parent",
                *weight_cols,
            )
            .where(F.col("node").isNotNull())
            .groupBy("node")
            .agg(
                F.max(F.when(F.col("giver") == F.col("node"), F.col("parent"))).alias(
                    "parent"
                ),
                *[F.sum(weight_col).alias(weight_col) for weight_col in weight_cols],
            )
        )
    return sums_df.drop("parent")


def _get_reached_nodes(paths_df: DataFrame) -> DataFrame:
    return paths_df.select(F.col("ahead").alias("node")).distinct()


def _hops_per_pass(pointers_df: DataFrame) -> int:
    """Return the hops per pass. One doubles the path length; if broadcast, two more halve the passes with no shuffle."""
    return 3 if fits_broadcast(pointers_df) else 1
