"""Memoization for per-word Python functions, so that they run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewlens.llm.arrays import lengths_to_offsets


def split_into_segments(
    texts: Sequence[bytes], find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the offsets from ``find_boundaries``. Return all segments and each text's offsets into them."""
    data = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_boundaries(np.frombuffer(data, np.uint8))] = True
    # Ignore a boundary before a text's last byte, since the first byte of the next text may have triggered it.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, text_offsets)


class SegmentCache:
    """Arrow-backed memoization cache for a function of byte strings.

    When over capacity, it evicts entries with no cache hit since the previous eviction. This does not affect results.
    """

    def __init__(self, value_type: pa.DataType, capacity_bytes: int):
        self._capacity_bytes = capacity_bytes
        self._known = pa.array([], pa.binary())
        self._values = pa.array([], value_type)
        self._reused = np.zeros(0, bool)

    def values(
        self, segments: pa.Array, compute: Callable[[list[bytes]], pa.Array]
    ) -> pa.Array:
        """Return the value for each segment, calling ``compute`` on the cache misses.

        Storing ``compute`` would create a reference cycle between the cache and its owner, delaying garbage
        collection on workers.
        """
        if self._known.nbytes + self._values.nbytes > self._capacity_bytes:
            self._known, self._values = self._known.filter(
                self._reused
            ), self._values.filter(self._reused)
            self._reused = np.zeros(len(self._known), bool)
        encoded = segments.dictionary_encode()
        dictionary_idx = (
            pc.index_in(self._known, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[dictionary_idx[dictionary_idx >= 0]] = np.flatnonzero(
            dictionary_idx >= 0
        )
        misses = encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))
        values = pa.concat_arrays([self._values, compute(misses.to_pylist())])
        reused = np.r_[
            self._reused | (dictionary_idx >= 0), np.zeros(len(misses), bool)
        ]
        self._known, self._values, self._reused = (
            pa.concat_arrays([self._known, misses]),
            values,
            reused,
        )
        return values.take(cache_idx).take(encoded.indices)
