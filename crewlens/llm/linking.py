"""Connected components within groups under a pairwise match predicate, without materializing all pairs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.llm.arrays import compute_batch_offsets, sum_segments
from crewlens.llm.tasks import (
    TEXT_BATCH_BYTES,
    Columns,
    as_bytes,
    map_batches,
    map_groups,
    columns_to_numpy,
)
from crewlens.operators.components import connected_components
from crewlens.operators.joins import lookup_join
from crewlens.sources.scratch import Scratch

# Match predicate: takes a query payload's index and candidate indices, and returns a mask of the matching candidates.
Test = Callable[[int, np.ndarray], np.ndarray]
TestMaker = Callable[[list[bytes]], Test]

_NUM_ANCHORS = 8
_LINKS_PER_TASK = 1_000_000


def find_spanning_edges(
    members: DataFrame,
    make_test: TestMaker,
    scratch: Scratch,
    prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return (``id``, ``root``) edges with the same connected components as an all-pairs comparison in each group.

    ``members`` has ``group``, ``id`` and ``payload``, plus the group's ``size`` and the number of ``blocks`` into
    which it must be split to fit into tasks. Each block is linked independently, along with a few anchors replicated
    to every block of the group. In a group of duplicates, this connects nearly everything at linear cost. Only members
    outside the largest component are then compared with the other blocks, in bounded tiles, so no match is missed.
    That step is quadratic, so ``prefilter`` may first drop the members that provably have no match.
    """
    home_block = F.pmod(F.xxhash64("id"), "blocks")
    is_anchor = F.pmod(F.xxhash64("id", "group"), "size") < _NUM_ANCHORS
    block_members = members.withColumns(
        {"home": home_block, "anchor": is_anchor}
    ).withColumn(
        "block",
        F.explode(
            F.when(is_anchor, _index_sequence(F.col("blocks"))).otherwise(
                F.array(home_block)
            )
        ),
    )
    schema = "id long, root long, group long, home long, size long, blocks long, payload binary"
    linked = scratch.save(
        map_groups(
            block_members, ["group", "block"], partial(_link_blocks, make_test), schema
        )
    )
    edges = linked.select("id", "root")
    split = linked.where(F.col("payload").isNotNull())
    if not split.isEmpty():
        tiles = _tiles(prefilter(split), scratch)
        link_tiles = partial(_link_tiles, make_test)
        edges = edges.union(
            map_groups(
                tiles, ["group", "lane", "block"], link_tiles, "id long, root long"
            )
        )
    return edges.where(F.col("id") != F.col("root"))


def assign_component_ids(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``id`` in a two-column edge list to its ``component``, identified by the component's lowest id.

    Each task first contracts a bounded partition of the edges into stars. With one partition, that result is final.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if endpoints := [
            np.stack(columns_to_numpy(batch, "a", "b")) for batch in batches
        ]:
            yield _contract_to_stars(np.concatenate(endpoints, axis=1))

    distinct_edges = scratch.save(edges.toDF("a", "b").distinct())
    num_partitions = max(1, math.ceil(distinct_edges.count() / _LINKS_PER_TASK))
    stars = scratch.save(
        map_batches(
            distinct_edges.repartition(num_partitions),
            contract_partition,
            "id long, component long",
        )
    )
    return (
        stars
        if num_partitions == 1
        else connected_components(stars).select(F.col("node").alias("id"), "component")
    )


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _tiles(split: DataFrame, scratch: Scratch) -> DataFrame:
    """Build the cross-block comparison tiles for groups that span multiple blocks.

    Members outside the largest component (``straggler``) are hashed into block-sized buckets (``lane``), and each
    bucket is paired with each block.
    """
    group_cols = ["group", "size", "blocks"]
    num_buckets = F.ceil(
        F.col("blocks") * (F.sum("count") - F.max("count")) / F.col("size")
    ).alias("lanes")
    group_stats = (
        split.groupBy(*group_cols, "root")
        .count()
        .groupBy(group_cols)
        .agg(F.max_by("root", "count").alias("main"), num_buckets)
    )
    disconnected_groups = scratch.save(
        group_stats.where(F.col("lanes") > 0).select("group", "main", "lanes")
    )
    members = lookup_join(split, disconnected_groups, "group", row_id="id")
    members = members.withColumn("straggler", F.col("root") != F.col("main"))
    candidates = members.withColumn(
        "lane", F.explode(_index_sequence(F.col("lanes")))
    ).withColumn("block", F.col("home"))
    queries = (
        members.where("straggler")
        .withColumn("lane", F.pmod(F.xxhash64("id", "lanes"), "lanes"))
        .withColumn(
            "block",
            F.explode(F.array_remove(_index_sequence(F.col("blocks")), F.col("home"))),
        )
    )
    return candidates.unionByName(queries)


def _iter_group_batches(
    batch: pa.RecordBatch, bounds: np.ndarray, make_test: TestMaker
) -> Iterator[tuple[pa.RecordBatch, Test, list[np.ndarray]]]:
    """Yield sub-batches of complete groups as (rows, match predicate over those rows, row indices per group)."""
    group_bytes = sum_segments(
        pc.binary_length(batch["payload"]).to_numpy(), bounds, np.int64
    )
    for start, stop in pairwise(compute_batch_offsets(group_bytes, TEXT_BATCH_BYTES)):
        rows = batch[bounds[start] : bounds[stop]]
        groups = np.split(
            np.arange(len(rows)), bounds[start + 1 : stop] - bounds[start]
        )
        yield rows, make_test(as_bytes(rows["payload"])), groups


def _merge_matching_components(
    labels: np.ndarray,
    group: np.ndarray,
    query_idx: int,
    candidates: np.ndarray,
    predicate: Test,
) -> None:
    """Compare a member with candidates in other components, and merge matching components under the lowest label."""
    candidates = candidates[labels[candidates] != labels[query_idx]]
    if len(candidates) and len(matches := candidates[predicate(query_idx, candidates)]):
        matched_labels = np.append(labels[matches], labels[query_idx])
        labels[group[np.isin(labels[group], matched_labels, kind="table")]] = (
            matched_labels.min()
        )


def _link_blocks(
    make_test: TestMaker, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    for rows, predicate, groups in _iter_group_batches(batch, bounds, make_test):
        ids, is_anchor, home_block, block, num_blocks = columns_to_numpy(
            rows, "id", "anchor", "home", "block", "blocks"
        )
        # Prefer an anchor as the component root, so that roots are consistent across the blocks of a group.
        sort_idx = np.lexsort((ids, ~is_anchor))
        labels = np.argsort(sort_idx)
        for group in groups:
            for position, query_idx in enumerate(group[:-1].tolist()):
                _merge_matching_components(
                    labels, group, query_idx, group[position + 1 :], predicate
                )
        roots, needs_payload = ids[sort_idx[labels]], (num_blocks > 1) & (
            home_block == block
        )
        payloads = rows["payload"].take(
            pa.array(np.arange(len(rows)), mask=~needs_payload)
        )
        columns = [
            rows["id"],
            pa.array(roots),
            *rows.select(["group", "home", "size", "blocks"]).columns,
            payloads,
        ]
        yield [column.filter(needs_payload | (roots != ids)) for column in columns]


def _link_tiles(
    make_test: TestMaker, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    for rows, predicate, tiles in _iter_group_batches(batch, bounds, make_test):
        roots, outside_main_component, home_block, block = columns_to_numpy(
            rows, "root", "straggler", "home", "block"
        )
        unique_roots, labels = np.unique(roots, return_inverse=True)
        for tile in tiles:
            candidates = tile[home_block[tile] == block[tile]]
            main_candidates = candidates[~outside_main_component[candidates]]
            # Two members outside the largest component appear in each other's blocks, so compare them only once.
            for query_idx in tile[home_block[tile] != block[tile]].tolist():
                _merge_matching_components(
                    labels,
                    tile,
                    query_idx,
                    (
                        candidates
                        if home_block[query_idx] < block[query_idx]
                        else main_candidates
                    ),
                    predicate,
                )
        root_changed = unique_roots[labels] != roots
        yield roots[root_changed], unique_roots[labels[root_changed]]


def _contract_to_stars(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hook each root to its lowest neighboring root and apply path compression, until no edge connects two trees."""
    ids, edges = np.unique(ends, return_inverse=True)
    edges = edges.reshape(ends.shape)
    parents = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    return ids, ids[parents]
