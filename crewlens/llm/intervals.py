"""Closed intervals of byte offsets, grouped by owner. Owner ids are small non-negative integers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_OFFSET_BITS = 32


class Intervals(NamedTuple):
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, rows: np.ndarray) -> Intervals:
        return Intervals(*(column[rows] for column in self))

    def chains(self) -> np.ndarray:
        """Label each interval with its group of transitively overlapping intervals, numbered by owner, then start."""
        starts, ends = self._on_one_line()
        sort_idx = np.argsort(starts)
        prev_max_ends = np.r_[-1, np.maximum.accumulate(ends[sort_idx])][:-1]
        labels = np.empty(len(sort_idx), np.int64)
        labels[sort_idx] = np.cumsum(starts[sort_idx] > prev_max_ends) - 1
        return labels

    def hulls(self, labels: np.ndarray) -> Intervals:
        """Return the bounding interval for each zero-based label. Intervals with the same label must share an owner."""
        num_labels = labels.max(initial=-1) + 1
        owners = np.zeros(num_labels, np.int64)
        starts = np.full(num_labels, 1 << _OFFSET_BITS)
        ends = np.zeros(num_labels, np.int64)
        owners[labels] = self.owners
        np.minimum.at(starts, labels, self.starts.astype(np.int64))
        np.maximum.at(ends, labels, self.ends.astype(np.int64))
        return Intervals(owners, starts, ends)

    def merged(self) -> Intervals:
        return self.hulls(self.chains())

    def stacked(self, weights: np.ndarray, min_weight: int) -> Intervals:
        """Return the ranges where the total interval weight is at least ``min_weight``, which must be positive."""
        starts, ends = self._on_one_line()
        points = np.r_[starts, ends + 1]
        sort_idx = np.argsort(points)
        points = points[sort_idx]
        coverage = np.cumsum(np.r_[weights, -weights][sort_idx])
        covered_idx = np.flatnonzero(
            (coverage[:-1] >= min_weight) & (points[1:] > points[:-1])
        )
        owners = points[covered_idx] >> _OFFSET_BITS
        return Intervals(
            owners,
            points[covered_idx] - (owners << _OFFSET_BITS),
            points[covered_idx + 1] - 1 - (owners << _OFFSET_BITS),
        )

    def contain(self, others: Intervals) -> np.ndarray:
        """Return a mask of the ``others`` contained in an interval of ``self``, which must be sorted and disjoint."""
        return self._reach(*others._on_one_line())

    def overlap(self, others: Intervals) -> np.ndarray:
        """Return a mask of the ``others`` that overlap an interval of ``self``, which must be sorted and disjoint."""
        return self._reach(*reversed(others._on_one_line()))

    def _reach(self, max_starts: np.ndarray, min_ends: np.ndarray) -> np.ndarray:
        starts, ends = self._on_one_line()
        return np.r_[-1, ends][np.searchsorted(starts, max_starts, "right")] >= min_ends

    def _on_one_line(self) -> tuple[np.ndarray, np.ndarray]:
        base_offsets = self.owners.astype(np.int64) << _OFFSET_BITS
        return base_offsets + self.starts, base_offsets + self.ends
