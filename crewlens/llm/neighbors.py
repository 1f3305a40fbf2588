"""Approximate nearest neighbor search using multiprobe cross-polytope LSH, reranked by exact distance.

Each vector is hashed to one bucket per table, with the bucket count chosen to average a few vectors per bucket.
Adjacent hash codes are grouped into a cell, which serves as the shuffle key. Each query is shuffled to the cells of
the buckets it probes and compared with the vectors in those buckets. Neither side is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewlens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    compute_batch_offsets,
    concat_ranges,
    find_run_offsets,
)
from crewlens.llm.cross_polytope import CrossPolytopeHash
from crewlens.llm.tasks import (
    Columns,
    list_column,
    map_batches,
    map_groups,
    columns_to_numpy,
    releasing_shuffles,
)
from crewlens.operators.joins import lookup_join
from crewlens.operators.sizing import shuffle_width
from crewlens.sources.scratch import Scratch, materialize

_VECTORS_PER_BUCKET = 4
_CELL_BITS = 8
_BLOCK_VECTORS = 2048
_BATCH_ELEMENTS = 1 << 21


class _Pairs(NamedTuple):
    query_ids: np.ndarray
    ids: np.ndarray
    distances: np.ndarray


def find_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    tables: int = 8,
    recall: float = 0.98,
    tuning_queries: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbors of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a 1-based ``rank``, ``vec_id``
    and the Euclidean distance as ``score``. Self-matches are excluded, ties go to the lower id, and a query has fewer
    than ``k`` rows only if no more neighbors exist. For rows that share an id, the minimum distance is used. Rows are
    ignored if their id is null, or if their vector is null, is all zeros, contains a null or non-finite value, or
    does not have the most common dimension.

    The probe count is tuned on at most ``tuning_queries`` queries: one scan finds their exact neighbors, and the
    smallest count that reaches the target ``recall`` is used for all queries. Hash codes depend only on direction,
    so vectors with widely varying norms need more probes.
    """
    spark = vectors.sparkSession
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions, _ = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    vectors, queries = (
        _filter_valid_vectors(df).where(F.size("embedding") == dimensions)
        for df in (vectors, queries)
    )

    with releasing_shuffles(spark), Scratch(spark) as scratch:
        vectors = scratch.save(_limit_duplicate_vectors(vectors, k))
        hash_family = CrossPolytopeHash(
            dimensions,
            max(1, (vectors.count() // _VECTORS_PER_BUCKET).bit_length()),
            seed,
        )
        pending_queries = scratch.save(queries.distinct())
        sample = (
            pending_queries.orderBy(F.xxhash64("vec_id"))
            .limit(tuning_queries)
            .toArrow()
        )
        n_probes = _tune_probe_count(vectors, sample, hash_family, tables, k, recall)
        index = _build_lsh_entries(vectors, hash_family, tables)
        block_counts = index.groupBy("cell").agg(
            F.ceil(F.count("*") / _BLOCK_VECTORS).alias("blocks")
        )
        skewed_cells = scratch.save(block_counts.where(F.col("blocks") > 1))

        neighbors = None
        while True:
            probe_entries = _build_lsh_entries(
                pending_queries.repartition(shuffle_width(spark)),
                hash_family,
                tables,
                n_probes,
            )
            candidates = _search_index(index, probe_entries, skewed_cells, k)
            neighbors = scratch.save(
                _rank_neighbors(
                    (
                        candidates
                        if neighbors is None
                        else candidates.union(neighbors.drop("rank"))
                    ),
                    k,
                )
            )
            completed_ids = neighbors.where(F.col("rank") == k).select(
                F.col("query_id").alias("vec_id")
            )
            pending_queries = scratch.save(
                pending_queries.join(completed_ids, "vec_id", "left_anti")
            )
            if n_probes >= 1 << hash_family.bits or pending_queries.isEmpty():
                return materialize(neighbors).orderBy("query_id", "rank")
            n_probes *= 8


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return rows.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` lowest ids for each distinct embedding.

    This does not affect results: ties go to the lowest ids, and the extra id covers the case where one of them is the
    query itself. Spark also applies the window group limit before the shuffle.
    """
    rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", rank).where(F.col("place") <= k + 1).drop("place")
    )


def _to_embedding_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _vector_type(rows: DataFrame) -> str:
    return rows.schema["embedding"].dataType.simpleString()


def _top_k_indices(pairs: _Pairs, k: int) -> np.ndarray:
    """Return the indices in ``pairs`` of each query's ``k`` nearest distinct ids."""
    query_ids, ids, distances = pairs
    indices = np.lexsort((distances, ids, query_ids))
    indices = indices[find_run_offsets(query_ids[indices], ids[indices])[:-1]]
    indices = indices[np.lexsort((distances[indices], query_ids[indices]))]
    offsets = find_run_offsets(query_ids[indices])
    return indices[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]


def _rank_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    min_distances = pairs.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return min_distances.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def _tune_probe_count(
    vectors: DataFrame,
    sample: pa.Table,
    hash_family: CrossPolytopeHash,
    tables: int,
    k: int,
    recall: float,
) -> int:
    if not len(sample):
        return 1
    sample_ids = sample["vec_id"].to_numpy()
    query_matrix = _to_embedding_matrix(sample)

    def find_exact_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            ids = batch["vec_id"].to_numpy()
            matrix = _to_embedding_matrix(batch)
            # Squared distances minus the query's squared norm, which is constant per query and does not affect ranking.
            scores = np.where(
                ids == sample_ids[:, None],
                np.inf,
                np.square(matrix).sum(axis=1) - 2 * query_matrix @ matrix.T,
            )
            rows = np.argpartition(scores, min(k, len(ids)) - 1, axis=1)[:, :k]
            query_indices = np.repeat(np.arange(len(query_matrix)), rows.shape[1])
            rows = rows.ravel()
            yield query_indices, scores[query_indices, rows], batch["embedding"].take(
                rows
            )

    candidates = map_batches(
        vectors,
        find_exact_neighbors,
        f"query long, score double, embedding {_vector_type(vectors)}",
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score"))
    ground_truth = (
        candidates.where(F.col("score") < math.inf)
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .toArrow()
    )
    if not len(ground_truth):
        return 1

    query_indices = ground_truth["query"].to_numpy()
    n_probes = 64
    codes = [
        hash_family.codes(_to_embedding_matrix(ground_truth), table)
        for table in range(tables)
    ]
    while True:
        min_probes = np.full(len(ground_truth), np.inf)
        for table in range(tables):
            for start in range(
                0, len(query_matrix), batch_size := _rows_per_batch(n_probes)
            ):
                rows = np.flatnonzero(
                    (query_indices >= start) & (query_indices < start + batch_size)
                )
                probe_codes = hash_family.probes(
                    query_matrix[start : start + batch_size], table, n_probes
                )
                hits, probe_positions = np.nonzero(
                    probe_codes[query_indices[rows] - start] == codes[table][rows, None]
                )
                np.minimum.at(min_probes, rows[hits], probe_positions + 1)
        if (
            required_probes := np.sort(min_probes)[
                math.ceil(recall * len(min_probes)) - 1
            ]
        ) < np.inf:
            return int(required_probes)
        n_probes *= 4


def _rows_per_batch(n_probes: int) -> int:
    return max(1, _BATCH_ELEMENTS // (8 * n_probes))


def _build_lsh_entries(
    rows: DataFrame,
    hash_family: CrossPolytopeHash,
    tables: int,
    n_probes: int | None = None,
) -> DataFrame:
    """Return one row per vector and ``cell`` with its hash ``codes``, or its probe codes if ``n_probes`` is set."""

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        batch_size = _rows_per_batch(n_probes or 1)
        for chunk in (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        ):
            matrix = _to_embedding_matrix(chunk)
            for table in range(tables):
                codes = (
                    np.sort(hash_family.probes(matrix, table, n_probes))
                    if n_probes
                    else hash_family.codes(matrix, table)
                )
                parent_indices = np.repeat(
                    np.arange(len(chunk)), codes.size // len(chunk)
                )
                codes = codes.ravel()
                cells = (codes >> _CELL_BITS) * tables + table
                offsets = find_run_offsets(parent_indices, cells)
                local_codes = list_column(
                    (codes % (1 << _CELL_BITS)).astype(np.int16), offsets
                )
                yield cells[offsets[:-1]], local_codes, *chunk.take(
                    parent_indices[offsets[:-1]]
                ).columns

    return map_batches(
        rows,
        hash_rows,
        f"cell long, codes array<short>, vec_id long, embedding {_vector_type(rows)}",
    )


def _search_index(
    index: DataFrame, probe_entries: DataFrame, skewed_cells: DataFrame, k: int
) -> DataFrame:
    """Search the probed cells, salting skewed cells into blocks by id and replicating their queries to every block."""
    entries = index.withColumn("asks", F.lit(False)).union(
        probe_entries.withColumn("asks", F.lit(True))
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    assigned_block = F.array(F.pmod(F.xxhash64("vec_id"), n_blocks))
    all_blocks = F.sequence(F.lit(0), n_blocks - 1)
    salted_entries = lookup_join(
        entries, skewed_cells, "cell", "left", row_id="vec_id"
    ).withColumn(
        "block", F.explode(F.when(F.col("asks"), all_blocks).otherwise(assigned_block))
    )
    return map_groups(
        salted_entries,
        ["cell", "block"],
        partial(_rerank, k),
        "query_id long, vec_id long, score double",
    )


def _rerank(k: int, batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
    ids, is_query = columns_to_numpy(batch, "vec_id", "asks")
    matrix = _to_embedding_matrix(batch)
    rows = offsets_to_parent_indices(
        lengths_to_offsets(batch["codes"].value_lengths().to_numpy())
    )
    buckets = (
        offsets_to_parent_indices(bounds)[rows] << _CELL_BITS
        | batch["codes"].flatten().to_numpy()
    )
    index_entries, probe_entries = np.flatnonzero(~is_query[rows]), np.flatnonzero(
        is_query[rows]
    )
    index_entries = index_entries[np.argsort(buckets[index_entries])]
    starts, stops = (
        np.searchsorted(buckets[index_entries], buckets[probe_entries], side)
        for side in ("left", "right")
    )
    bucket_sizes = stops - starts

    top_k = _Pairs(ids[:0], ids[:0], np.zeros(0))
    for start, stop in pairwise(
        compute_batch_offsets(bucket_sizes, max(1, _BATCH_ELEMENTS // matrix.shape[1]))
    ):
        query_rows = np.repeat(
            rows[probe_entries[start:stop]], bucket_sizes[start:stop]
        )
        candidate_rows = rows[
            index_entries[concat_ranges(starts[start:stop], bucket_sizes[start:stop])]
        ]
        query_rows, candidate_rows = (
            query_rows[not_self := ids[query_rows] != ids[candidate_rows]],
            candidate_rows[not_self],
        )
        new_pairs = (
            ids[query_rows],
            ids[candidate_rows],
            np.linalg.norm(matrix[query_rows] - matrix[candidate_rows], axis=1),
        )
        merged_pairs = _Pairs(*map(np.concatenate, zip(top_k, new_pairs, strict=True)))
        top_indices = _top_k_indices(merged_pairs, k)
        top_k = _Pairs(*(column[top_indices] for column in merged_pairs))
    yield top_k
