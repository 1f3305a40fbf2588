"""b-bit MinHash (Li and König, 2010): signatures that keep only the lowest bits of each min-hash."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd

from crewlens.llm.arrays import lengths_to_offsets, mix64, concat_ranges, sum_segments
from crewlens.llm.linking import Test
from crewlens.llm.words import Words


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and sketching operations for near-duplicate detection.

    The LSH bands and the minimum accepted estimate are derived from the threshold. Each has a false negative rate
    below ``miss_rate`` for pairs exactly at the threshold, and a much lower rate for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 256
    bits: int = 2
    miss_rate: float = 5e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.hashes % 64 or not 1 <= self.bits <= 32:
            raise ValueError(
                "Need a threshold in (0, 1], a multiple of 64 hashes, and 1 to 32 bits."
            )

    @cached_property
    def band_rows(self) -> int:
        def false_negative_rate(rows: int) -> float:
            return (1 - self.threshold**rows) ** (self.hashes // rows)

        return max(
            (
                rows
                for rows in range(1, self.hashes + 1)
                if false_negative_rate(rows) <= self.miss_rate
            ),
            default=1,
        )

    @cached_property
    def lowest_estimate(self) -> float:
        mismatch_prob = (1 - self.threshold) * (1 - 0.5**self.bits)
        num_mismatches, tail_prob = self.hashes, 0.0
        while (
            tail_prob := tail_prob
            + _binomial_pmf(self.hashes, num_mismatches, mismatch_prob)
        ) <= self.miss_rate:
            num_mismatches -= 1
        return self._corrected(num_mismatches)

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the min-hash of each set (rows) under each hash function (columns), mixed to make all bits uniform."""
        is_nonempty = offsets[1:] > offsets[:-1]
        starts = offsets[:-1][is_nonempty]
        values = shingles.astype(np.uint32)
        min_hashes = np.zeros((self.hashes, len(is_nonempty)), np.uint32)
        permuted = np.empty_like(values)
        for hash_idx, multiplier in enumerate(
            mix64(np.arange(self.hashes)).astype(np.uint32) | 1
        ):
            min_hashes[hash_idx, is_nonempty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return mix64(
            np.ascontiguousarray(min_hashes.T) + (np.arange(self.hashes) << 32)
        )

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        num_bands = self.hashes // self.band_rows
        return (
            min_hashes[:, : num_bands * self.band_rows]
            .reshape(-1, num_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the lowest bits of the min-hashes into bit planes of 64-bit words."""
        planes = [
            np.packbits((min_hashes >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        return np.stack(planes, axis=1).view(np.uint64)

    def estimates(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity to each candidate from the number of min-hashes that differ in any bit plane."""
        return self._corrected(
            np.bitwise_count(np.bitwise_or.reduce(candidates ^ signature, axis=1)).sum(
                axis=1
            )
        )

    def signature_test(self, packed: Sequence[bytes]) -> Test:
        signatures = np.frombuffer(b"".join(packed), np.uint64).reshape(
            len(packed), self.bits, -1
        )
        return (
            lambda query_idx, candidates: self.estimates(
                signatures[query_idx], signatures[candidates]
            )
            >= self.lowest_estimate
        )

    def exact_test(self, texts: Sequence[bytes]) -> Test:
        """Build a predicate that checks exact Jaccard similarity against the threshold, using integer arithmetic."""
        shingles, offsets = Words(texts).shingle_sets(self.shingle_words)
        shingle_ids, unique_shingles = pd.factorize(shingles)
        sizes = np.diff(offsets)
        in_query = np.zeros(len(unique_shingles), bool)
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()
        )

        def meets_threshold(query_idx: int, candidates: np.ndarray) -> np.ndarray:
            query_shingles = shingle_ids[offsets[query_idx] : offsets[query_idx + 1]]
            candidate_sizes = sizes[candidates]
            in_query[query_shingles] = True
            intersection_sizes = sum_segments(
                in_query[
                    shingle_ids[concat_ranges(offsets[candidates], candidate_sizes)]
                ],
                lengths_to_offsets(candidate_sizes),
                np.int64,
            )
            in_query[query_shingles] = False
            return denominator * intersection_sizes >= numerator * (
                len(query_shingles) + candidate_sizes - intersection_sizes
            )

        return meets_threshold

    def _corrected(self, num_mismatches: np.ndarray | int) -> np.ndarray | float:
        # Correct for different min-hashes whose lowest bits collide by chance.
        return 1 - num_mismatches / (self.hashes * (1 - 0.5**self.bits))


def _binomial_pmf(trials: int, successes: int, probability: float) -> float:
    if probability == 0:
        return float(successes == 0)
    log_coefficient = math.log(math.comb(trials, successes))
    return math.exp(
        log_coefficient
        + successes * math.log(probability)
        + (trials - successes) * math.log1p(-probability)
    )
