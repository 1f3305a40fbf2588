"""Test nearest neighbor search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewlens.llm import neighbors
from crewlens.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from crewlens.llm.neighbors import find_nearest_neighbors
from crewlens.sources.literal import literal_table


def table(spark, rows):
    vectors_df = literal_table(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return vectors_df.select(
        "*", *[F.lit(1).alias(name) for name in ("cell", "rank", "score", "query_id")]
    )


def compute_recall(neighbor_rows, matrix, query_ids):
    """Return recall@10, asserting that scores are exact distances and ranks follow score order."""
    by_query, hits = defaultdict(list), 0
    for row in neighbor_rows:
        by_query[row.query_id].append(row)
    assert sorted(by_query) == list(query_ids)
    for query_id, rows in by_query.items():
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        distances[query_id] = np.inf
        assert [
            row.rank for row in sorted(rows, key=lambda row: (row.score, row.vec_id))
        ] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], abs=1e-12
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / (10 * len(by_query))


def test_recall_generalizes_beyond_tuning_queries_with_many_exact_and_near_duplicates(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(neighbors, "_BLOCK_VECTORS", 300)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 24)) * rng.uniform(0.8, 1.2, (3000, 1))
    matrix[::3] = matrix[0]
    matrix[1::6] = matrix[1] + rng.normal(0, 0.01, (500, 24))
    vectors_df = table(spark, enumerate(matrix.tolist()))
    actual = find_nearest_neighbors(
        vectors_df, vectors_df.where("vec_id % 10 = 0"), tuning_queries=40
    ).collect()
    assert compute_recall(actual, matrix, range(0, 3000, 10)) >= 0.93
    assert [row.vec_id for row in actual if row.query_id == 0] == list(range(3, 33, 3))


def test_ignores_invalid_vectors_and_returns_all_valid_neighbors(spark):
    valid_rows = [
        (0, [1.0, 0, 0]),
        (1, [-1.0, 0, 0]),
        (3, [0, 1.0, 0]),
        *((2, [0, 0, z]) for z in (1.0, 1.0, 9.0)),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0, 0],
        [1, None, 0],
        [1, math.nan, 0],
        [-math.inf, 0, 0],
        [1.0, 0],
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0, 0])]
    )
    actual = find_nearest_neighbors(
        vectors_df, vectors_df.where("vec_id = 0 or vec_id >= 10"), recall=0.1, tables=1
    ).collect()
    assert list(map(tuple, actual)) == [
        (0, 1, 2, math.sqrt(2)),
        (0, 2, 3, math.sqrt(2)),
        (0, 3, 1, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    assert find_nearest_neighbors(table(spark, rows), table(spark, rows)).isEmpty()


def test_fast_transform_matches_hadamard_matrix():
    signs = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    assert hadamard_transform(np.eye(16)) == pytest.approx(signs / 4)


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    hash_family = CrossPolytopeHash(dimensions=6, bits=10)
    vectors = np.random.default_rng(0).normal(size=(20, 6))
    all_probes = hash_family.probes(vectors, 3, 5000)
    assert (all_probes[:, 0] == hash_family.codes(vectors * 1e200, 3)).all()
    assert (np.sort(all_probes) == np.arange(1024)).all()
    assert (hash_family.probes(vectors, 3, 37) == all_probes[:, :37]).all()
