"""Vectorized tokenization and hashing of words and n-grams, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from crewlens.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Base of the polynomial hash. Any odd number with well-distributed bits works.
_HASH_BASE = 0xD1342543DE82EF95


class Words:
    """A batch of UTF-8 texts split into words on separator bytes, with ASCII letters lowercased.

    ``starts`` and ``ends`` are the byte offsets of each word in the concatenated texts, and ``origins`` holds the
    byte offset of each text. ``bounds`` holds the word indices that delimit each text.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITE_SPACE):
        joined = b" ".join([b"", *texts, b" " * 8]).lower()
        in_word = np.frombuffer(
            joined.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.lengths = self.ends - self.starts
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self._eight_bytes_at = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    def heads(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.lengths, size))

    def tails(self, size: int) -> np.ndarray:
        """Return the last ``size`` bytes (at most eight) of each word, packed into an integer."""
        sizes = np.minimum(self.lengths, size)
        return self._read(self.ends - sizes, sizes)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = mix64(self.heads(8)) + self.lengths.astype(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_words] - 1) // 8
        idx = np.repeat(long_words, extra_blocks)
        offset = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        blocks = self._read(
            self.starts[idx] + offset, np.minimum(self.lengths[idx] - offset, 8)
        )
        hashes[long_words] += np.add.reduceat(
            mix64(blocks ^ mix64(offset)), lengths_to_offsets(extra_blocks)[:-1]
        )
        return mix64(hashes)

    def sequence_hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit hash of the n-gram at each start index. The cost is independent of n-gram length."""
        prefix_sums, scales = self._polynomial
        return mix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * scales[start_indices]
        )

    def sequence_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every n-gram of ``width`` words within a text, and the per-text offsets."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes and their offsets. A text under ``width`` words is one shingle."""
        num_words = np.diff(self.bounds)
        counts = np.maximum(num_words - width + 1, num_words > 0)
        hashes = self.sequence_hashes(
            concat_ranges(self.bounds[:-1], counts),
            np.repeat(np.minimum(num_words, width), counts),
        )
        hashes, _, offsets = count_values_per_sequence(
            hashes, lengths_to_offsets(counts)
        )
        return hashes, offsets

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.full(num_words, _HASH_BASE, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        return (
            prefix_sums,
            np.full(num_words, pow(_HASH_BASE, -1, 1 << 64), np.uint64).cumprod(),
        )

    def _read(self, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[offsets] & _LOW_BYTE_MASKS[sizes]


def count_values_per_sequence(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each sequence's distinct values in ascending order, their counts, and the per-sequence offsets."""
    sorted_values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        sorted_values[start:stop].sort()
    run_offsets = find_run_offsets(sorted_values, offsets_to_parent_indices(offsets))
    return (
        sorted_values[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )
