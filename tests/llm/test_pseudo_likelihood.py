"""Test network gradients against finite differences, and pseudo-likelihood scores on unseen text."""

import math
import random
from functools import cache

import numpy as np
import pytest

from crewlens.llm.pseudo_likelihood import (
    ModelDimensions,
    WindowNetwork,
    score_documents,
    train_masked_model,
)
from crewlens.llm.words import Words
from tests.llm.support import make_documents, make_edge_case_rows
from tests.support import NO_BROADCAST_SETTINGS, settings

SHAPE = ModelDimensions(
    word_classes=12, ending_classes=3, embedded_words=14, counted_words=15
)
RARE = [f"rare{number}" for number in range(10, 30)]
WORDS = [f"{side}{number}" for side in "lr" for number in range(6)] + RARE


def generate_paired_text(seed, num_pairs=150):
    """Generate synthetic text of left/right word pairs, where each word is predictable only from the other in its pair."""
    rng = random.Random(seed)
    return " ".join(
        [
            *(f"l{number} r{number}" for number in rng.choices(range(6), k=num_pairs)),
            rng.choice(RARE),
        ]
    )


@cache
def collected(counts):
    return dict(counts.collect())


def score_words(model, text):
    words = Words([text.encode()])
    counts = collected(model.counts)
    windows, classes, within_class_log_probs = model.vocabulary.examples(words)
    rare_hashes, *_ = model.vocabulary.rare_words(words)
    within_class_log_probs += np.log(
        [
            counts.get(word_hash, 1) if word_hash in rare_hashes else 1
            for word_hash in words.hashes.view(np.int64)
        ]
    )
    return (
        WindowNetwork(SHAPE, model.weights).log_probabilities(windows, classes)
        + within_class_log_probs
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        make_documents(spark, [(n, generate_paired_text(n)) for n in range(3000)]),
        SHAPE,
        learning_rate=0.03,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = WindowNetwork.random(SHAPE, 0).weights.astype(float)
    batch = rng.integers(SHAPE.inputs, size=(40, 4)), rng.integers(
        SHAPE.classes, size=40
    )

    def compute_loss(delta):
        return -WindowNetwork(SHAPE, weights + delta).log_probabilities(*batch).sum()

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-7
        for step in np.eye(len(weights)) * 1e-7
    ]
    assert WindowNetwork(SHAPE, weights).gradient(*batch) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_predicts_words_from_left_and_right_context(model):
    probabilities = np.exp(score_words(model, generate_paired_text("unseen"))[:-1])
    assert probabilities[::2].mean() > 0.9 and probabilities[1::2].mean() > 0.9


def test_masked_word_probabilities_sum_to_one(model):
    unseen_words = [f"unseen{number}" for number in range(10, 31)]
    _, classes, _ = model.vocabulary.examples(Words([" ".join(unseen_words).encode()]))
    candidates = [*WORDS, *dict(zip(classes, unseen_words)).values()]
    for context in ("l1 r1 {} r3 l0", "l1 r1 {}"):
        total = sum(
            math.exp(score_words(model, context.format(word))[2]) for word in candidates
        )
        assert total == pytest.approx(1, abs=1e-5)


def test_document_score_sums_word_scores_and_penalizes_shuffled_text(spark, model):
    text = generate_paired_text("unseen", 2000)
    rows = [
        (1, text),
        (2, " ".join(random.Random(0).sample(text.split(), 4001))),
        (3, "l1"),
        (4, "r1 l2"),
    ]
    scores = {
        row.doc_id: row
        for row in score_documents(
            make_documents(spark, rows).coalesce(1), model
        ).collect()
    }
    for doc_id, text in rows:
        assert scores[doc_id].pseudo_log_likelihood == pytest.approx(
            score_words(model, text).sum(), rel=1e-4
        )
    assert scores[1].pseudo_perplexity < 1.2 and scores[2].pseudo_perplexity > 12


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_SETTINGS])
def test_rare_words_are_scored_by_frequency(spark, session):
    counts = {"sing": 1, "ring": 2, "king": 9} | {
        f"common{number}": 20 for number in range(SHAPE.counted_words)
    }
    training_df = make_documents(
        spark, enumerate(f"{word} " * count for word, count in counts.items())
    )
    docs_df = make_documents(
        spark,
        enumerate(f"{word} {word}" for word in ("sing", "ring", "king", "missing")),
    )
    with settings(spark, session):
        scores = sorted(
            score_documents(docs_df, train_masked_model(training_df, SHAPE)).collect()
        )
    assert [
        scores[0].pseudo_perplexity / row.pseudo_perplexity for row in scores
    ] == pytest.approx([1, 2, 9, 1])


def test_handles_edge_case_rows_and_empty_table(spark):
    docs_df = make_documents(spark, make_edge_case_rows())
    empty_df = make_documents(spark, [])
    for training_df in (docs_df, empty_df):
        model = train_masked_model(training_df)
        scores = score_documents(docs_df, model).collect()
        assert len(scores) == len(make_edge_case_rows())
        assert [row[2:] for row in scores if not row.n_words] == [(0, None)] * 4
        assert all(
            -math.inf < row.pseudo_log_likelihood < 0 for row in scores if row.n_words
        )
    assert score_documents(empty_df, model).isEmpty()
