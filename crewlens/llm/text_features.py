"""Hashed text features: words, prefixes, suffixes and text shape statistics."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np

from crewlens.llm.arrays import lengths_to_offsets, mix64, concat_ranges, sum_segments
from crewlens.llm.words import WHITE_SPACE, Words

_PUNCTUATION = string.punctuation.encode()
_STEM_BYTES = (4, 5, 6, 7)
_SHAPE_STEPS = 20


def extract_hashed_features(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature family, yield the 64-bit hash of every occurrence and each text's offsets into the hashes."""
    words = Words(texts, WHITE_SPACE + _PUNCTUATION)
    tokens = Words(texts)
    families = [
        (words.hashes, words.bounds),
        *((words.heads(size), words.bounds) for size in _STEM_BYTES),
        (tokens.tails(2), tokens.bounds),
        _extract_shape_features(texts, tokens),
    ]
    for salt, (values, offsets) in zip(
        mix64(np.arange(len(families))), families, strict=True
    ):
        yield mix64(values ^ salt).view(np.int64), offsets


def _extract_shape_features(
    texts: Sequence[bytes], tokens: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Thermometer-encode metrics in [0, 1], one feature per step reached, so weights can fit a nonlinear response."""
    token_counts = np.diff(tokens.bounds)
    byte_counts = np.maximum(sum_segments(tokens.lengths, tokens.bounds), 1)

    def char_ratio(characters: bytes) -> np.ndarray:
        return (
            np.array(
                [len(text) - len(text.translate(None, characters)) for text in texts]
            )
            / byte_counts
        )

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        return 1 - np.diff(tokens.shingle_sets(n)[1]) / np.maximum(
            token_counts - n + 1, 1
        )

    metrics = [
        np.sqrt(char_ratio(string.ascii_uppercase.encode())),
        np.sqrt(char_ratio(string.digits.encode())),
        np.sqrt(char_ratio(_PUNCTUATION)),
        duplicate_ngram_ratio(1),
        duplicate_ngram_ratio(2),
        duplicate_ngram_ratio(5),
        byte_counts / np.maximum(token_counts, 1) / 20,
        np.log2(1 + token_counts) / 20,
    ]
    steps = (np.clip(np.stack(metrics, axis=1), 0, 1) * _SHAPE_STEPS).astype(np.int64)
    features = concat_ranges(
        np.tile(np.arange(len(metrics)) * _SHAPE_STEPS, len(texts)), steps.ravel()
    )
    return features.view(np.uint64), lengths_to_offsets(steps.sum(axis=1))
