"""Score documents by masked pseudo-log-likelihood: the sum over words of log P(word | left and right context).

A small network predicts a masked word's class from the embeddings of its context window. The most frequent words
each have their own class, and the rest are grouped by suffix. Within a class, a word's probability is proportional
to its corpus count. This factorization gives a normalized distribution over all words while only requiring a
softmax over the classes.

Counting and training both use every document. Each task runs Adam locally, and the weights are averaged between
phases. Only the network and the frequent-word counts are broadcast. The remaining counts stay in a table that is
joined to each document's rare words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    sum_segments,
)
from crewlens.llm.tasks import (
    Columns,
    collect_largest,
    select_id_and_text,
    list_column,
    map_batches,
    map_texts,
    columns_to_numpy,
    iter_text_batches,
)
from crewlens.llm.words import Words, count_values_per_sequence
from crewlens.operators.joins import lookup_join
from crewlens.sources.scratch import Scratch, materialize

_SUFFIX_BYTES = 2
_NUM_SUFFIXES = 256**_SUFFIX_BYTES
_COUNT_BATCH_BYTES = 1 << 22
_BATCH_WORDS = 1024
# Each phase trains on the next range of document hash buckets. Early phases are short because tasks still diverge.
_PHASE_BOUNDS = (0, 1, 4, 16, 64)
_WEIGHTS_PER_SLICE = 4096


@dataclass(frozen=True)
class ModelDimensions:
    """Model dimensions, which limit how much data is collected and broadcast regardless of corpus size."""

    reach: int = 2
    embedding: int = 8
    hidden: int = 32
    word_classes: int = 32
    ending_classes: int = 32
    embedded_words: int = 4096
    counted_words: int = 1 << 18

    @property
    def classes(self) -> int:
        return self.word_classes + self.ending_classes

    @property
    def inputs(self) -> int:
        """Number of embeddings: one for padding, one per class for less frequent words, and one per embedded word."""
        return 1 + self.classes + self.embedded_words


class Vocabulary:
    """Maps any word to its class, embedding index and within-class probability.

    ``frequent_words`` holds the ``word``, ``ending`` and ``count`` of the most frequent words, in rank order.
    ``suffix_counts`` holds the corpus-wide ``count`` per ``ending``. Each suffix class gets a pseudocount of one for
    unseen words. All other words are rare and get the probability of one occurrence, to be multiplied by their count.
    """

    def __init__(
        self, dims: ModelDimensions, frequent_words: pa.Table, suffix_counts: pa.Table
    ):
        words, word_suffixes, counts = columns_to_numpy(
            frequent_words, "word", "ending", "count"
        )
        suffixes, token_counts = columns_to_numpy(suffix_counts, "ending", "count")
        rank = np.arange(len(words))
        has_own_class = rank < dims.word_classes

        def sum_by_suffix(
            suffix_ids: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(suffix_ids, weights, _NUM_SUFFIXES)

        remaining_counts = sum_by_suffix(suffixes, token_counts) - sum_by_suffix(
            word_suffixes, counts * has_own_class
        )
        suffix_rank = np.argsort(np.argsort(-remaining_counts, kind="stable"))
        suffix_class = dims.word_classes + np.minimum(
            suffix_rank, dims.ending_classes - 1
        )
        word_class = np.where(has_own_class, rank, suffix_class[word_suffixes])
        pseudocounts = np.arange(dims.classes) >= dims.word_classes
        rare_counts = (
            np.bincount(
                suffix_class,
                sum_by_suffix(suffixes, token_counts)
                - sum_by_suffix(word_suffixes, counts),
            )
            + pseudocounts
        )
        class_totals = np.bincount(word_class, counts, dims.classes) + rare_counts

        # The lookup tables have one entry per frequent word, followed by one per suffix for rare words.
        self.shape, self._words = dims, pd.Index(words)
        self._classes = np.r_[word_class, suffix_class].astype(np.int32)
        entry_counts = np.r_[counts, np.ones(_NUM_SUFFIXES)]
        self._log_shares = np.log(entry_counts / class_totals[self._classes])
        self._inputs = 1 + self._classes
        embedded_indices = rank[: dims.embedded_words]
        self._inputs[embedded_indices] = 1 + dims.classes + embedded_indices

    def examples(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's context embedding indices, class and within-class log probability."""
        indices = self._words.get_indexer(words.hashes.view(np.int64))
        indices = np.where(
            indices < 0,
            len(self._words) + words.tails(_SUFFIX_BYTES).view(np.int64),
            indices,
        )
        radius = self.shape.reach
        positions = np.arange(len(indices)) + radius * (
            1 + offsets_to_parent_indices(words.bounds)
        )
        padded = np.zeros(len(indices) + radius * len(words.bounds), np.int32)
        padded[positions] = self._inputs[indices]
        windows = np.stack(
            [
                padded[positions + offset]
                for offset in range(-radius, radius + 1)
                if offset
            ],
            axis=1,
        )
        return windows, self._classes[indices], self._log_shares[indices]

    def rare_words(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes and counts of each text's distinct rare words, with per-text offsets."""
        hashes = words.hashes.view(np.int64)
        rare_indices = np.flatnonzero(self._words.get_indexer(hashes) < 0)
        return count_values_per_sequence(
            hashes[rare_indices], np.searchsorted(rare_indices, words.bounds)
        )


class WindowNetwork:
    """An embedding layer, one ReLU hidden layer and a softmax output. Layer weights are views of one flat vector."""

    def __init__(self, dims: ModelDimensions, weights: np.ndarray):
        self.shape, self.weights = dims, weights
        self._layers = _layers(dims, weights)

    @classmethod
    def random(cls, dims: ModelDimensions, seed: int) -> WindowNetwork:
        n_weights = sum(rows * columns for rows, columns in _layer_shapes(dims))
        return cls(
            dims,
            np.random.default_rng(seed).normal(0, 0.1, n_weights).astype(np.float32),
        )

    def log_probabilities(self, windows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        log_probs = np.empty(len(classes))
        for start in range(0, len(classes), _BATCH_WORDS):
            batch = slice(start, start + _BATCH_WORDS)
            *_, logits = self._forward(windows[batch])
            log_probs[batch] = logits[classes[batch], np.arange(logits.shape[1])]
            log_probs[batch] -= np.log(np.exp(logits, out=logits).sum(axis=0))
        return log_probs

    def gradient(self, windows: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over the batch."""
        embeddings, hidden_weights, _, output_weights, _ = self._layers
        inputs, hidden, logits = self._forward(windows)
        logit_grads = np.exp(logits, out=logits)
        logit_grads *= 1 / logit_grads.sum(axis=0)
        logit_grads[classes, np.arange(len(classes))] -= 1
        hidden_grads = (output_weights.T @ logit_grads) * (hidden > 0)
        input_grads = (hidden_weights.T @ hidden_grads).reshape(
            windows.shape[1], self.shape.embedding, -1
        )
        input_ids = windows.T.ravel().astype(np.intp)
        embedding_grads = [
            np.bincount(input_ids, grad.ravel(), len(embeddings))
            for grad in input_grads.swapaxes(0, 1)
        ]
        layer_grads = [
            np.stack(embedding_grads, axis=1),
            hidden_grads @ inputs,
            hidden_grads.sum(axis=1),
            logit_grads @ hidden.T,
            logit_grads.sum(axis=1),
        ]
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=self.weights.dtype
        )

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Activations have one column per word, so the softmax reduction operates on long rows.
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers
        )
        inputs = embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = np.maximum(hidden_weights @ inputs.T + hidden_bias, 0)
        logits = output_weights @ hidden
        logits += output_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits


@dataclass(frozen=True)
class MaskedModel:
    """A trained model. ``counts`` holds the ``count`` of every corpus ``word`` and lasts until the application ends."""

    vocabulary: Vocabulary
    weights: np.ndarray
    counts: DataFrame


def train_masked_model(
    docs: DataFrame,
    dims: ModelDimensions = ModelDimensions(),
    *,
    epochs: int = 1,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> MaskedModel:
    """Count all words, then train the network on every word of every row once per epoch.

    Null texts are ignored and rows are not deduplicated. As with any stochastic gradient descent, the weights depend
    on row partitioning and order.
    """
    texts_df = select_id_and_text(docs)
    counts_df = materialize(_count_words(texts_df))
    frequent_words = collect_largest(
        counts_df, F.col("count"), dims.counted_words, "word"
    )
    vocabulary = Vocabulary(
        dims,
        frequent_words,
        counts_df.groupBy("ending").agg(F.sum("count").alias("count")).toArrow(),
    )
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    weights = WindowNetwork.random(dims, seed).weights
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), _PHASE_BOUNDS[-1])
    for phase, (start, stop) in enumerate([*pairwise(_PHASE_BOUNDS)] * epochs):
        phase_df = texts_df.where(bucket.between(start, stop - 1)).select("text")
        weights = _train_phase(
            phase_df,
            vocabulary_bc,
            weights,
            learning_rate / (1 + phase) ** 0.5,
            seed + phase,
        )
    vocabulary_bc.destroy()
    return MaskedModel(vocabulary, weights, counts_df.select("word", "count"))


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` for each input row.

    Duplicate rows are kept, and scores use the natural logarithm. A text that is null or has no words gets a
    log-likelihood of 0 and a null perplexity.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.weights)
    )

    def score_batch(texts: Sequence[bytes]) -> Columns:
        (vocabulary, weights), words = model_bc.value, Words(texts)
        windows, classes, in_class_log_probs = vocabulary.examples(words)
        log_probs = (
            WindowNetwork(vocabulary.shape, weights).log_probabilities(windows, classes)
            + in_class_log_probs
        )
        *rare_columns, offsets = vocabulary.rare_words(words)
        return (
            np.diff(words.bounds),
            sum_segments(log_probs, words.bounds),
            *(list_column(values, offsets) for values in rare_columns),
        )

    with Scratch(docs.sparkSession) as scratch:
        partial_df = map_texts(
            docs,
            score_batch,
            "n_words long, partial double, word array<long>, n array<int>",
        )
        # Document IDs may be null or duplicated, so add a surrogate key and materialize it to keep it stable.
        keyed_df = scratch.save(
            partial_df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_words_df = keyed_df.select("row", F.inline(F.arrays_zip("word", "n")))
        # Skip words with a count of one, since log(1) = 0 adds nothing to the score.
        rare_counts_df = lookup_join(
            rare_words_df, model.counts.where(F.col("count") > 1), "word", row_id="row"
        )
        corrections_df = rare_counts_df.groupBy("row").agg(
            F.sum(F.col("n") * F.log("count")).alias("rest")
        )
        total_score = (F.col("partial") + F.coalesce("rest", F.lit(0.0))).alias(
            "pseudo_log_likelihood"
        )
        scores_df = materialize(
            keyed_df.join(corrections_df, "row", "left").select(
                "doc_id", "n_words", total_score
            )
        )
    return scores_df.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("pseudo_log_likelihood", "n_words"))
    )


def _layer_shapes(dims: ModelDimensions) -> list[tuple[int, int]]:
    return [
        (dims.inputs, dims.embedding),
        (dims.hidden, 2 * dims.reach * dims.embedding),
        (dims.hidden, 1),
        (dims.classes, dims.hidden),
        (dims.classes, 1),
    ]


def _layers(dims: ModelDimensions, weights: np.ndarray) -> list[np.ndarray]:
    shapes = _layer_shapes(dims)
    parts = np.split(
        weights, lengths_to_offsets([rows * columns for rows, columns in shapes])[1:-1]
    )
    return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, texts in iter_text_batches(batches, _COUNT_BATCH_BYTES):
            words = Words(texts)
            codes, unique_hashes = pd.factorize(words.hashes.view(np.int64))
            suffixes = np.empty(len(unique_hashes), np.int32)
            suffixes[codes] = words.tails(_SUFFIX_BYTES)
            yield unique_hashes, suffixes, np.bincount(codes)

    partial_df = map_batches(
        texts_df.select("text"), count_partition, "word long, ending int, count long"
    )
    return partial_df.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def _train_phase(
    texts_df: DataFrame,
    vocabulary_bc: Broadcast,
    weights: np.ndarray,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Train one model per task and return their average, weighted by word count. Executors aggregate it by slice."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        network = WindowNetwork(vocabulary_bc.value.shape, weights.copy())
        rng = np.random.default_rng(seed)
        optimizer = _Adam(network.weights, learning_rate)
        n_words = 0
        for _, texts in iter_text_batches(batches):
            windows, classes, _ = vocabulary_bc.value.examples(Words(texts))
            order = rng.permutation(len(classes))
            for start in range(0, len(order), _BATCH_WORDS):
                batch = order[start : start + _BATCH_WORDS]
                optimizer.step(
                    network.gradient(windows.take(batch, axis=0), classes[batch])
                )
            n_words += len(classes)
        for start in range(0, len(weights) if n_words else 0, _WEIGHTS_PER_SLICE):
            yield [start], [n_words], [
                network.weights[start : start + _WEIGHTS_PER_SLICE].tobytes()
            ]

    def average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        weighted_sums = defaultdict(float)
        word_counts = defaultdict(int)
        for row in (row for batch in batches for row in batch.to_pylist()):
            weighted_sums[row["start"]] += (
                np.frombuffer(row["weights"], np.float32).astype(float) * row["words"]
            )
            word_counts[row["start"]] += row["words"]
        for start, weighted_sum in weighted_sums.items():
            yield [start], [
                (weighted_sum / word_counts[start]).astype(np.float32).tobytes()
            ]

    slices_df = map_batches(
        texts_df, train_partition, "start int, words long, weights binary"
    ).repartition("start")
    means = sorted(
        map_batches(slices_df, average_weights, "start int, weights binary").collect()
    )
    return (
        np.frombuffer(b"".join(row.weights for row in means), np.float32)
        if means
        else weights
    )


class _Adam:
    # Keep the moments away from zero. For unused embeddings they would decay to subnormal floats, which are slow.
    _FLOOR = np.float32(1e-12)

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        gradient += self._FLOOR
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient * gradient - self._square)
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)
