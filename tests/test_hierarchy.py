"""Compare graph operators and queries that have no SQL definition with Python reference implementations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crewlens.operators.components import connected_components
from crewlens.operators.trees import find_roots, find_cycles, compute_subtree_sums
from crewlens.plans.hierarchy.calibration import calibrated_scores, calibration_groups
from crewlens.sources.literal import literal_table
from tests.support import assert_rows


def reference_connected_components(nodes, edges):
    neighbors = defaultdict(list)
    for a, b in edges:
        neighbors[a].append(b)
        neighbors[b].append(a)
    component_by_node = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = start
                stack += neighbors[node]
    sizes = Counter(component_by_node.values())
    return [
        (node, component_id, sizes[component_id])
        for node, component_id in component_by_node.items()
    ]


def test_finds_cycles_of_any_length_and_excludes_tails(spark):
    rng = random.Random(1)
    ids = iter(rng.sample(range(10_000), 1000))
    cycles = [[next(ids) for _ in range(length)] for length in (1, 2, 3, 16, 17, 70)]
    edges = [edge for cycle in cycles for edge in zip(cycle, cycle[1:] + cycle[:1])]
    for end in (cycles[1][0], None):
        tail = [next(ids) for _ in range(30)]
        edges += zip(tail, [*tail[1:], end])
    cycles_df = find_cycles(literal_table(spark, edges, "node bigint, parent bigint"))
    assert_rows(cycles_df, [(node, min(cycle)) for cycle in cycles for node in cycle])


def test_roots_and_subtree_sums_of_long_chain(spark):
    length = 3000
    chain_df = spark.range(length).select(
        F.col("id").alias("node"), F.nullif(F.col("id") - 1, F.lit(-1)).alias("parent")
    )
    assert find_cycles(
        chain_df.select(-F.col("node"), -F.col("parent")).toDF("node", "parent")
    ).isEmpty()
    assert_rows(find_roots(chain_df), [(node, 0, node) for node in range(length)])
    sums_df = compute_subtree_sums(chain_df.withColumn("one", F.lit(1)), ["one"])
    assert_rows(sums_df, [(node, length - node) for node in range(length)])


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(500)] + [(n, 1500) for n in range(1000, 1500)]
    edges += [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(350)]
    ignored_edges = [(9000, 9000), (9001, None), *[(b, a) for a, b in edges[:50]]]
    components_df = connected_components(
        literal_table(spark, edges + ignored_edges, "a bigint, b bigint")
    )
    assert_rows(
        components_df,
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ),
    )


def test_calibration_groups(spark, dataset):
    employee_ids = set(dataset.values("SELECT employee_id FROM employees"))
    reviews = dataset.rows("""SELECT employee_id, reviewer_id FROM performance_reviews
           WHERE review_date BETWEEN '2025-04-01' AND '2025-06-30'""")
    edges = [edge for edge in reviews if employee_ids.issuperset(edge)]
    assert_rows(
        calibration_groups(spark, dataset.path),
        reference_connected_components(employee_ids, edges),
    )


def test_calibrated_scores(spark, dataset):
    reviews = dataset.rows(
        "SELECT employee_id, reviewer_id, score FROM performance_reviews"
    )
    reviews = [review for review in reviews if None not in review]
    mean = sum(score for *_, score in reviews) / max(1, len(reviews))
    counts = [Counter(review[role] for review in reviews) for role in (0, 1)]
    effects = [defaultdict(float), defaultdict(float)]
    for role in (0, 1) * 10:
        effects[role] = defaultdict(float)
        for review in reviews:
            residual = review[2] - mean - effects[1 - role][review[1 - role]]
            effects[role][review[role]] += residual / (counts[role][review[role]] + 1)
    expected = [
        (role_name, person_id, num_reviews, mean + effects[role][person_id])
        for role, role_name in enumerate(("employee", "reviewer"))
        for person_id, num_reviews in counts[role].items()
    ]
    assert_rows(calibrated_scores(spark, dataset.path), expected)


def test_calibration_rejects_zero_sweeps(spark, empty):
    with pytest.raises(ValueError):
        calibrated_scores(spark, empty.path, sweeps=0)
