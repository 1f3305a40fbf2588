"""Compact windows (Peng, Wang and Deng, 2023): represent the min-hashes of all passages in a text as a few intervals.

A text's tokens are its word shingles. In the Cartesian tree of their hashes, each node is the minimum of all
subsequences that contain it and stay within its subtree. Only subtrees at least as wide as a passage matter, which
leaves about two nodes per passage length. A window is one such node plus the range of passages whose min-hash it is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from crewlens.llm.arrays import find, mix64, offsets_to_parent_indices, find_run_offsets
from crewlens.llm.intervals import Intervals
from crewlens.llm.words import Words

# Break ties between equal tokens by position times this odd number, which keeps the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_LOW_32_BITS_MASK = 0xFFFFFFFF
_COMPARISON_BATCH_SIZE = 4096


class Windows(NamedTuple):
    """Ranges of passages that start between byte offsets ``first`` and ``last``. The last passage ends at ``end``."""

    owners: np.ndarray
    first: np.ndarray
    last: np.ndarray
    end: np.ndarray

    def take(self, indices: np.ndarray) -> Windows:
        return Windows(*(column[indices] for column in self))

    def starts(self, group_ids: np.ndarray) -> Intervals:
        return Intervals(group_ids, self.first, self.last)

    def extents(self, group_ids: np.ndarray) -> Intervals:
        return Intervals(group_ids, self.first, self.end)


@dataclass(frozen=True)
class PassageMatchConfig:
    """Match criteria and candidate search parameters for duplicate passages.

    Two passages of ``min_words`` words match if the multiset Jaccard similarity of their shingles is at least
    ``threshold``. They are candidates if at least ``min_collisions`` of their ``hashes`` min-hashes are equal. With
    the defaults, candidate recall is 100% for identical passages and 99.3% for passages at the threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 5
    min_collisions: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.min_collisions <= self.hashes
        ):
            raise ValueError(
                "A passage must hold a shingle, and collisions cannot outnumber the hashes."
            )

    @property
    def tokens(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def min_common_tokens(self) -> int:
        return math.ceil(
            round(2 * self.tokens * self.threshold / (1 + self.threshold), 9)
        )

    @property
    def may_lack(self) -> int:
        return self.tokens - self.min_common_tokens


def build_compact_windows(
    texts: Sequence[bytes], config: PassageMatchConfig
) -> tuple[np.ndarray, Windows]:
    """Build the windows for every text and hash function, each with a key identifying its function and min-hash."""
    words = Words(texts)
    shingle_starts, offsets = words.sequence_starts(config.shingle_words)
    tokens = words.sequence_hashes(shingle_starts, config.shingle_words)
    text_ids = offsets_to_parent_indices(offsets)
    parts = []
    for multiplier in mix64(np.arange(config.hashes)) | 1:
        hashes = tokens * multiplier
        nodes, first, last = _find_wide_subtrees(hashes, offsets, config.tokens)
        run_offsets = find_run_offsets(hashes[nodes], text_ids[nodes])
        nodes = nodes[run_offsets[:-1]]
        parts.append(
            (
                hashes[nodes].view(np.int64),
                text_ids[nodes],
                first[run_offsets[:-1]],
                last[run_offsets[1:] - 1],
            )
        )
    keys, text_ids, first, last = map(np.concatenate, zip(*parts, strict=True))
    starts = words.starts[shingle_starts[first]] - words.origins[text_ids]
    return keys, Windows(
        text_ids,
        starts,
        *_get_passage_byte_ranges(words, text_ids, shingle_starts[last], config)[1:],
    )


def find_colliding_regions(
    pair_ids: np.ndarray, copies: Windows, sources: Windows, config: PassageMatchConfig
) -> tuple[np.ndarray, Intervals, Intervals]:
    """Merge copy and source windows with equal keys into candidate regions for each text pair in ``pair_ids``.

    Returns the row index of one collision per region, and the regions of both texts that contain passages with enough
    min-hash collisions. The windows of one hash function are disjoint, so overlap depth counts colliding functions.
    """
    region_ids = copies.extents(
        sources.extents(copies.extents(pair_ids).chains()).chains()
    ).chains()
    weights = np.ones(len(region_ids), np.int64)
    ids_by_side = [
        side.starts(region_ids).stacked(weights, config.min_collisions).owners
        for side in (copies, sources)
    ]
    candidate_ids = np.intersect1d(*ids_by_side)
    rows = np.arange(len(region_ids))
    copy, source = (
        side.extents(rows).hulls(region_ids).take(candidate_ids)
        for side in (copies, sources)
    )
    return copy.owners, copy, source


def find_shadowed_regions(
    shared: Windows, is_first: np.ndarray, config: PassageMatchConfig
) -> Intervals:
    """Find regions with passages whose min-hashes all occur elsewhere, but too few of which are first occurrences.

    Each window is only compared with the first window for its key. A duplicate pair can therefore be missed if
    earlier texts contain the same min-hashes in a different context. Such misses only occur in these regions.
    """
    weight = config.hashes + 1
    shadowed = shared.starts(shared.owners).stacked(
        weight - is_first, weight * config.hashes - config.min_collisions + 1
    )
    return (
        shared.extents(shared.owners)
        .take(shadowed.overlap(shared.starts(shared.owners)))
        .merged()
    )


def find_shared_regions(shared: Windows, config: PassageMatchConfig) -> Intervals:
    """Find regions with passages that share enough min-hashes with other texts to be part of a candidate pair."""
    starts = shared.starts(shared.owners)
    candidate_starts = starts.stacked(
        np.ones(len(shared.owners), np.int64), config.min_collisions
    )
    return shared.extents(shared.owners).take(candidate_starts.overlap(starts)).merged()


def hash_passages(
    texts: Sequence[bytes], config: PassageMatchConfig
) -> tuple[np.ndarray, Intervals]:
    """Return the hash and byte range of every passage of ``min_words`` words."""
    words = Words(texts)
    starts, offsets = words.sequence_starts(config.min_words)
    hashes = words.sequence_hashes(starts, config.min_words).view(np.int64)
    return hashes, _get_passage_byte_ranges(
        words, offsets_to_parent_indices(offsets), starts, config
    )


def find_verified_spans(
    copies: Sequence[bytes], sources: Sequence[bytes], config: PassageMatchConfig
) -> tuple[Intervals, ...]:
    """Return the matching byte ranges on both sides of each text pair, and where exact matches start in the copy.

    A passage with no exact match must start and end with a shingle found in the source, so that spans do not include
    surrounding words. It is compared with the source passages aligned on those two shingles.
    """
    copy, source = Words(copies), Words(sources)
    starts, offsets = copy.sequence_starts(config.min_words)
    pair_ids = offsets_to_parent_indices(offsets)
    match_starts = _find_ngrams_in_source(copy, source, config.min_words)[0][starts]
    exact_rows = np.flatnonzero(match_starts >= 0)
    run_offsets = find_run_offsets(starts[exact_rows] - np.arange(len(exact_rows)))
    run_edges = exact_rows[run_offsets[:-1]], exact_rows[run_offsets[1:] - 1]
    run_first, run_last = (
        _get_passage_byte_ranges(copy, pair_ids[rows], starts[rows], config)
        for rows in run_edges
    )

    source_positions, copy_tokens, source_tokens = _find_ngrams_in_source(
        copy, source, config.shingle_words
    )
    cumulative_hits = np.r_[0, np.cumsum(source_positions >= 0)]
    last_offset = config.tokens - 1
    is_candidate = (
        cumulative_hits[starts + config.tokens] - cumulative_hits[starts]
        >= config.min_common_tokens
    )
    is_candidate &= (source_positions[starts] >= 0) & (
        source_positions[starts + last_offset] >= 0
    )
    token_offsets = np.arange(config.tokens)
    for anchor in (0, last_offset):
        pending_rows = np.flatnonzero(is_candidate & (match_starts < 0))
        for rows in np.split(
            pending_rows,
            range(_COMPARISON_BATCH_SIZE, len(pending_rows), _COMPARISON_BATCH_SIZE),
        ):
            min_start = source.bounds[pair_ids[rows]]
            max_start = source.bounds[pair_ids[rows] + 1] - config.min_words
            aligned = np.clip(
                source_positions[starts[rows] + anchor] - anchor, min_start, max_start
            )
            left = copy_tokens[starts[rows, None] + token_offsets]
            right = source_tokens[aligned[:, None] + token_offsets]
            match_starts[rows] = np.where(
                _has_min_overlap(left, right, config.min_common_tokens), aligned, -1
            )

    matched = match_starts >= 0
    return (
        _get_passage_byte_ranges(
            copy, pair_ids[matched], starts[matched], config
        ).merged(),
        _get_passage_byte_ranges(
            source, pair_ids[matched], match_starts[matched], config
        ).merged(),
        run_first._replace(ends=run_last.starts),
    )


def _find_wide_subtrees(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Build all Cartesian trees level by level, pruning subtrees narrower than ``width``.

    Returns the sorted node positions and, for each node, the first and last start position of the ``width``-token
    sequences in which it is the minimum.
    """
    positions = np.arange(len(hashes) + 1, dtype=np.uint64)
    priorities = (
        np.r_[hashes, np.uint64(0)] >> 32 << 32
        | positions * _HASH_MULTIPLIER & _LOW_32_BITS_MASK
    )
    subtrees = np.c_[offsets[:-1], offsets[1:]]
    levels = [np.zeros((3, 0), np.int64)]
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= width]):
        left, right = subtrees.T
        minima = np.minimum.reduceat(priorities[: right[-1] + 1], subtrees.ravel())[::2]
        roots = (minima * pow(_HASH_MULTIPLIER, -1, 1 << 32) & _LOW_32_BITS_MASK).view(
            np.int64
        )
        levels.append(
            np.array(
                [
                    roots,
                    np.maximum(left, roots - width + 1),
                    np.minimum(roots, right - width),
                ]
            )
        )
        subtrees = np.array([left, roots, roots + 1, right]).T.reshape(-1, 2)
    nodes = np.concatenate(levels, axis=1)
    return nodes[:, np.argsort(nodes[0])]


def _get_passage_byte_ranges(
    words: Words,
    text_ids: np.ndarray,
    first_words: np.ndarray,
    config: PassageMatchConfig,
) -> Intervals:
    origins = words.origins[text_ids]
    return Intervals(
        text_ids,
        words.starts[first_words] - origins,
        words.ends[first_words + config.min_words - 1] - origins,
    )


def _find_ngrams_in_source(
    copy: Words, source: Words, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word in a copy, return the first source position of the n-gram starting at that word, or -1.

    Also returns the hash of the n-gram starting at each word, for both the copy and the source.
    """
    sides = []
    for words in (copy, source):
        starts, offsets = words.sequence_starts(ngram_size)
        hashes = np.zeros(len(words.starts), np.uint64)
        hashes[starts] = words.sequence_hashes(
            starts, ngram_size
        ) + offsets_to_parent_indices(offsets).view(np.uint64)
        sides.append((hashes, starts[np.argsort(hashes[starts])]))
    (copy_hashes, copy_order), (source_hashes, source_order) = sides
    run_starts = find_run_offsets(source_hashes[source_order])[:-1]
    run_indices, found = find(
        source_hashes[source_order[run_starts]], copy_hashes[copy_order]
    )
    source_positions = np.full(len(copy_hashes), -1)
    source_positions[copy_order[found]] = np.minimum.reduceat(source_order, run_starts)[
        run_indices[found]
    ]
    return source_positions, copy_hashes, source_hashes


def _has_min_overlap(
    left: np.ndarray, right: np.ndarray, min_overlap: int
) -> np.ndarray:
    """Return a mask of the row pairs whose multiset intersection has at least ``min_overlap`` values.

    Pairs that already have enough element-wise matches skip the sort.
    """
    has_overlap = (left == right).sum(axis=1) >= min_overlap
    merged = np.sort(
        np.concatenate(
            [
                _multisets_to_sets(left[~has_overlap]),
                _multisets_to_sets(right[~has_overlap]),
            ],
            axis=1,
        )
    )
    has_overlap[~has_overlap] = (merged[:, 1:] == merged[:, :-1]).sum(
        axis=1
    ) >= min_overlap
    return has_overlap


def _multisets_to_sets(rows: np.ndarray) -> np.ndarray:
    """Convert each row from a multiset to a set by adding each value's occurrence index to it."""
    rows, column_indices = np.sort(rows), np.arange(rows.shape[1], dtype=np.uint64)
    run_starts = np.maximum.accumulate(
        column_indices * (rows != np.roll(rows, 1, axis=1)), axis=1
    )
    return rows + (column_indices - run_starts)
