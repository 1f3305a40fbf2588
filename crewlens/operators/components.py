"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node points to the minimum of itself and its neighbors under a random ordering, and nodes
whose pointers resolve to the same representative are merged. The graph shrinks by a constant factor on average, so
the number of iterations is logarithmic in its size rather than dependent on its diameter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.operators.joins import lookup_join, lookup_joins
from crewlens.sources.scratch import ScratchTable, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component`` (lowest node ID) and component ``size``.

    Edges are treated as undirected. Duplicates, self-loops and edges with a null endpoint are ignored.
    """
    label_mappings = []
    with ScratchTable(edges.sparkSession) as edge_table, ScratchTable(
        edges.sparkSession
    ) as pointer_table:
        remaining_edges = edge_table.save(_deduplicate_edges(edges))
        while not label_mappings or not remaining_edges.isEmpty():
            # Use each ordering twice: a hub takes its min-hash neighbor's label, then the other neighbors adopt it.
            pointers = pointer_table.save(
                _find_min_hash_neighbors(
                    remaining_edges, order=len(label_mappings) // 2
                )
            )
            label_mappings.append(
                materialize(_compose_label_mappings(pointers, pointers))
            )
            remaining_edges = edge_table.save(
                _deduplicate_edges(_relabel_edges(remaining_edges, label_mappings[-1]))
            )

    # Compose in reverse, starting from the smallest graph, so each level is joined only once and at its own size.
    labels = materialize(reduce(_compose_label_mappings, reversed(label_mappings)))
    components = labels.groupBy("name").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "name", row_id="node").drop("name")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    a, b = (F.col(endpoint) for endpoint in edges.columns)
    return (
        edges.where(a != b)
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def _find_min_hash_neighbors(edges: DataFrame, order: int) -> DataFrame:
    min_node = F.when(
        F.xxhash64(F.lit(order), "a") < F.xxhash64(F.lit(order), "b"), F.col("a")
    ).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("name")
    )
    return candidates.groupBy("node").agg(
        F.min_by("name", F.xxhash64(F.lit(order), "name")).alias("name")
    )


def _compose_label_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``name`` through ``earlier``, then ``later``. Labels not in ``later`` are unchanged."""
    lookup = later.select(F.col("node").alias("name"), F.col("name").alias("later"))
    joined = lookup_join(earlier, lookup, "name", "left", row_id="node")
    return joined.select("node", F.coalesce("later", "name").alias("name"))


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    lookups = {
        endpoint: labels.toDF(endpoint, f"new_{endpoint}") for endpoint in edges.columns
    }
    return lookup_joins(edges, lookups, row_id=edges.columns).select("new_a", "new_b")
