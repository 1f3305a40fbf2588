"""Test the ordinal model against known parameters, and the quality classifier on unseen documents."""

import random

import numpy as np
import pytest

from crewlens.llm.arrays import lengths_to_offsets
from crewlens.llm.ordinal import fit_cumulative_link
from crewlens.llm.quality import (
    GOOD,
    grade_documents,
    labels_to_grades,
    select_by_grade,
    train_quality_model,
)
from crewlens.sources.literal import literal_table
from tests.llm.support import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def make_graded_text(doc_id):
    """Generate text with grade ``doc_id % 3``. The toxic words and low-quality markers are synthetic."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, rng.randint(20, 300)).split()
    if doc_id % 3 == 0:
        words.insert(
            rng.randrange(len(words)), rng.choice(["Grxnk!", "grxnkish", "zzorp,"])
        )
    return ("### " if doc_id % 3 == 1 else " ").join(words)


@pytest.fixture(scope="module")
def model(spark):
    ratings = [(n, n % 3) for n in range(900)] + [
        (0, 2),
        (None, 1),
        (5, None),
        (8, 7),
        (9001, 0),
        (77_777, 0),
    ]
    docs_df = make_documents(
        spark,
        [
            *((n, make_graded_text(n)) for n in range(900)),
            (2, make_graded_text(2)),
            *make_edge_case_rows(),
        ],
    )
    return train_quality_model(
        docs_df,
        literal_table(spark, ratings, "doc_id long, grade int"),
        max_examples=800,
    )


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.5, 0.0])
    thresholds = np.array([-1.0, 0.2, 2.0])
    features = rng.random((20_000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(
        np.nonzero(features)[1],
        lengths_to_offsets(features.sum(axis=1)),
        grades,
        np.full(4, 10.0),
        4,
    )
    assert np.concatenate(fitted) == pytest.approx(np.r_[weights, thresholds], abs=0.1)


def test_predicts_grades_for_unseen_documents(spark, model):
    graded = grade_documents(
        make_documents(spark, [(n, make_graded_text(n)) for n in range(1000, 1300)]),
        model,
    ).collect()
    assert (
        np.mean([round(row.expected_grade) == row.doc_id % 3 for row in graded]) >= 0.97
    )
    for row in graded:
        assert 1 >= row.at_least[0] >= row.at_least[1] >= 0
        assert row.expected_grade == pytest.approx(sum(row.at_least))


def test_selection_filters_by_tail_probability_using_full_text(spark, model):
    rows = [
        *((n, make_graded_text(n)) for n in range(2000, 2030)),
        (1, f"{generate_text(1, 5000)} grxnkish zzorp"),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents(spark, rows)
    graded = grade_documents(docs_df, model).collect()
    selected_df = select_by_grade(docs_df, model, GOOD)
    assert len(graded) == len(rows) and selected_df.columns == docs_df.columns
    assert [
        row.expected_grade for row in graded if row.doc_id in (9001, 9002, 9003)
    ] == [0, 0, 0]
    expected = [(row.doc_id,) for row in graded if row.at_least[1] >= 0.5]
    assert sort_rows(selected_df.select("doc_id").collect()) == sort_rows(expected)
    assert (2000,) in expected and (1,) not in expected
    assert select_by_grade(make_documents(spark, []), model, GOOD).isEmpty()


@pytest.mark.parametrize("ratings", [[], [(1, 2), (2, 2)]])
def test_model_without_negative_examples_keeps_all_nonempty_documents(spark, ratings):
    docs_df = make_documents(spark, [(1, "one"), (2, "two words"), (3, None)])
    model = train_quality_model(
        docs_df, literal_table(spark, ratings, "doc_id long, grade int")
    )
    assert sort_rows(
        select_by_grade(docs_df, model, GOOD).select("doc_id").collect()
    ) == [(1,), (2,)]


def test_maps_labels_to_grades(spark):
    labels = [(1, 1, 0), (2, 0, 0), (3, 1, 1), (4, None, 1), (5, None, 0), (6, 1, None)]
    grades_df = labels_to_grades(
        literal_table(spark, labels, "doc_id long, quality int, toxic int")
    )
    assert dict(grades_df.collect()) == {1: 2, 2: 1, 3: 0, 4: 0, 5: None, 6: None}
