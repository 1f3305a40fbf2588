"""Cross-polytope locality-sensitive hashing (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

A unit vector is rotated and then hashed to the nearest signed axis. The rotation applies random signs and a fast
Hadamard transform three times, in O(d log d) instead of O(d^2). A table's hash code concatenates several hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_TRANSFORMS = 3


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Computes ``bits``-bit codes for any number of tables. The remaining bits limit the axes of the last hash."""

    dimensions: int
    bits: int
    seed: int = 0

    def codes(self, vectors: np.ndarray, table_id: int) -> np.ndarray:
        codes = np.zeros(len(vectors), np.int64)
        for similarities in self._closeness(vectors, table_id):
            codes = codes * similarities.shape[1] + similarities.argmax(axis=1)
        return codes

    def probes(self, vectors: np.ndarray, table_id: int, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` codes for each vector, in descending order of total axis similarity."""
        codes = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1))
        for similarities in self._closeness(vectors, table_id):
            axes = np.argsort(-similarities, axis=1, kind="stable")
            # Prune by rank: i * j - 1 combinations outrank the i-th best code paired with the j-th best axis.
            code_idx, axis_idx = np.nonzero(
                np.outer(1 + np.arange(codes.shape[1]), 1 + np.arange(axes.shape[1]))
                <= num_probes
            )
            codes = codes[:, code_idx] * axes.shape[1] + axes[:, axis_idx]
            scores = (
                scores[:, code_idx]
                + np.take_along_axis(similarities, axes, 1)[:, axis_idx]
            )
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :num_probes]
            codes = np.take_along_axis(codes, top_idx, 1)
            scores = np.take_along_axis(scores, top_idx, 1)
        return codes

    def _closeness(self, vectors: np.ndarray, table_id: int) -> Iterator[np.ndarray]:
        """Yield the cosine similarity of every vector to every signed axis, for each hash in a table."""
        padded_dim = 1 << (self.dimensions - 1).bit_length()
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((padded_dim, len(vectors)))
        unit_vectors[: self.dimensions] = scaled.T / np.linalg.norm(scaled, axis=1)
        for bit_offset in range(0, self.bits, padded_dim.bit_length()):
            rotated = unit_vectors
            for signs in np.random.default_rng(
                [self.seed, table_id, bit_offset]
            ).choice([-1.0, 1.0], (_NUM_TRANSFORMS, padded_dim, 1)):
                rotated = hadamard_transform(rotated * signs)
            rotated = rotated[: 1 << self.bits - bit_offset - 1]
            yield np.concatenate([rotated, -rotated]).T


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The row count must be a power of two."""
    num_rows, num_cols = matrix.shape
    for level in range(num_rows.bit_length() - 1):
        halves = matrix.reshape(num_rows >> level + 1, 2, num_cols << level)
        matrix = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return matrix.reshape(num_rows, num_cols) / np.sqrt(num_rows)
