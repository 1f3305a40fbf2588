"""Grade documents by ordinal regression on hashed text features.

All grades share one weight per feature, and ordered thresholds map the resulting score to grades. Each document
gets an expected grade for ranking and a probability of reaching each grade for filtering.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    sum_segments,
)
from crewlens.llm.ordinal import fit_cumulative_link, tail_probabilities
from crewlens.llm.tasks import (
    Columns,
    filter_texts,
    select_id_and_text,
    list_column,
    map_batches,
    map_texts,
    matrix_column,
    columns_to_numpy,
    releasing_shuffles,
    iter_text_batches,
)
from crewlens.llm.text_features import extract_hashed_features
from crewlens.llm.words import count_values_per_sequence
from crewlens.sources.scratch import Scratch

TOXIC, POOR, GOOD = range(3)

# Minimum G-test statistic for a feature to count as associated with the grade (false positive rate about 1 in 3,000).
_MIN_FEATURE_SCORE = 16.0
# Prior standard deviation of a weight, as a fraction of its feature's marginal log odds ratio.
_PRIOR_SHARE = 0.5
_COUNT_BATCH_BYTES = 1 << 21


@dataclass(frozen=True)
class QualityModel:
    features: pd.Index
    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return P(grade >= k) for each text, starting at k = 1. Texts with no words always have grade 0."""
        indices, offsets = _find_feature_indices(self.features, texts)
        has_words = np.array([bool(text) and not text.isspace() for text in texts])
        return (
            tail_probabilities(
                sum_segments(self.weights[indices], offsets), self.thresholds
            )
            * has_words[:, None]
        )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map ``toxic`` and ``quality`` flags to grades. Toxic rows always get grade 0; otherwise nulls propagate."""
    non_toxic_grade = F.when(F.col("quality") == 0, POOR).when(
        F.col("quality") == 1, GOOD
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("toxic") == 0, non_toxic_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int = 3,
    *,
    max_examples: int = 20_000,
    max_features: int = 4096,
) -> QualityModel:
    """Fit a model to ``ratings``, which holds a ``doc_id`` and a ``grade`` from 0 (worst) to ``n_grades`` - 1.

    Training uses the full text of up to ``max_examples`` rated documents, sampled by ID hash, and the ``max_features``
    features most strongly associated with the grade. These two parameters limit the data collected to the driver.
    Ratings with a null or out-of-range grade, or with no text, are ignored. A document with multiple ratings uses the
    lowest. If there are no usable ratings, every text containing a word gets the top grade.
    """
    texts_df = select_id_and_text(docs).dropna()
    typed_df = ratings.select(F.col("doc_id").cast("long"), F.col("grade").cast("int"))
    grades_df = (
        typed_df.where(F.col("grade").between(0, n_grades - 1))
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    matched_df = grades_df.join(select_id_and_text(docs), "doc_id", "left_semi")
    with releasing_shuffles(docs.sparkSession), Scratch(docs.sparkSession) as scratch:
        sample_df = scratch.save(
            matched_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
        )
        deduplicated_df = (
            texts_df.join(F.broadcast(sample_df), "doc_id")
            .groupBy("doc_id", "grade")
            .agg(F.min("text").alias("text"))
        )
        examples_df = scratch.save(deduplicated_df)
        grade_counts = dict(examples_df.groupBy("grade").count().collect())
        if not grade_counts:
            return QualityModel(
                pd.Index([], np.int64), np.zeros(0), np.full(n_grades - 1, -np.inf)
            )
        features, prior_scales = _select_features(
            examples_df, dict(sorted(grade_counts.items())), max_features
        )
        indices, offsets, grades = _build_design_matrix(examples_df, features)
    return QualityModel(
        features, *fit_cumulative_link(indices, offsets, grades, prior_scales, n_grades)
    )


def grade_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``expected_grade`` and ``at_least`` for each input row, including duplicates. Element k
    (1-based) of ``at_least`` is P(grade >= k). Texts that are null or have no words get grade 0.
    """

    def grade_batch(texts: list[bytes]) -> Columns:
        tail_probs = model.tail_probabilities(texts)
        return tail_probs.sum(axis=1), matrix_column(tail_probs)

    return map_texts(docs, grade_batch, "expected_grade double, at_least array<double>")


def select_by_grade(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Keep rows where P(grade >= ``min_grade``) >= ``min_probability``, with all columns. Blank texts are dropped."""
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"The grade must be between 1 and {len(model.thresholds)}.")
    return filter_texts(
        docs,
        lambda texts: model.tail_probabilities(texts)[:, min_grade - 1]
        >= min_probability,
    )


def _find_feature_indices(
    features: pd.Index, texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the distinct features in each text, with per-text offsets."""
    matches = []
    for hashes, offsets in extract_hashed_features(texts):
        indices = features.get_indexer(hashes)
        matches.append(
            (offsets_to_parent_indices(offsets) << 32 | indices)[indices >= 0]
        )
    packed_keys = np.sort(np.concatenate(matches))
    packed_keys = packed_keys[find_run_offsets(packed_keys)[:-1]]
    return packed_keys.astype(np.int32), np.searchsorted(
        packed_keys, np.arange(len(texts) + 1) << 32
    )


def _select_features(
    examples_df: DataFrame, grade_counts: dict[int, int], max_features: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the features most associated with the grade by G-test, and the prior scales of their weights.

    A single slur must be able to outweigh a thousand ordinary words, which uniform regularization would prevent.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_batches(batches, _COUNT_BATCH_BYTES):
            for hashes, offsets in extract_hashed_features(texts):
                hashes, _, offsets = count_values_per_sequence(hashes, offsets)
                (codes, unique_hashes), grades = (
                    pd.factorize(hashes),
                    batch["grade"].to_numpy()[offsets_to_parent_indices(offsets)],
                )
                yield unique_hashes, *(
                    np.bincount(codes[grades == g], minlength=len(unique_hashes))
                    for g in grade_counts
                )

    grade_columns = [f"grade_{g}" for g in grade_counts]
    proportions = np.array([*grade_counts.values()]) / sum(grade_counts.values())
    partial_df = map_batches(
        examples_df,
        count_partition,
        ", ".join(f"{name} long" for name in ["feature", *grade_columns]),
    )
    counts_df = partial_df.groupBy("feature").agg(
        *[F.sum(name).alias(name) for name in grade_columns]
    )
    total = sum(map(F.col, grade_columns))
    g_statistic = 2 * sum(
        F.col(name) * F.log(F.greatest(name, F.lit(1)) / (total * proportion))
        for name, proportion in zip(grade_columns, proportions.tolist(), strict=True)
    )
    top_features = (
        counts_df.where(g_statistic >= _MIN_FEATURE_SCORE)
        .orderBy(-g_statistic, "feature")
        .limit(max_features)
        .toArrow()
    )

    smoothed = (
        np.stack(columns_to_numpy(top_features, *grade_columns), axis=1) + proportions
    )
    feature_cdf = (smoothed / smoothed.sum(axis=1, keepdims=True)).cumsum(axis=1)[
        :, :-1
    ]
    baseline_cdf = proportions.cumsum()[:-1]
    log_odds_ratios = np.log(
        feature_cdf / (1 - feature_cdf) * (1 - baseline_cdf) / baseline_cdf
    )
    return (
        pd.Index(top_features["feature"].to_numpy()),
        _PRIOR_SHARE * np.abs(log_odds_ratios[:, -1:]).ravel(),
    )


def _build_design_matrix(
    examples_df: DataFrame, features: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_batches(batches):
            yield batch["doc_id"], batch["grade"], list_column(
                *_find_feature_indices(features, texts)
            )

    design = (
        map_batches(
            examples_df, encode_partition, "doc_id long, grade int, present array<int>"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    indices = design["present"].combine_chunks()
    return (
        indices.flatten().to_numpy(),
        lengths_to_offsets(indices.value_lengths().to_numpy()),
        design["grade"].to_numpy(),
    )
