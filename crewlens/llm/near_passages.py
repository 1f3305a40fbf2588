"""Source search for near-duplicate passages: probe shingle selection and candidate verification.

A posting is a location in a text where a shingle occurs. Nearby occurrences are merged into a single posting.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from crewlens.llm.arrays import (
    lengths_to_offsets,
    find,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from crewlens.llm.compact_windows import PassageMatchConfig
from crewlens.llm.intervals import Intervals
from crewlens.llm.words import Words

_PASSAGE_BATCH_SIZE = 1024
# Sources are filtered with a uint64 bitmask, one bit per source.
_SOURCE_BATCH_SIZE = 64
_LOW_BIT_MASKS = np.array(
    [(1 << count) - 1 for count in range(_SOURCE_BATCH_SIZE + 1)], np.uint64
)


class Postings(NamedTuple):
    """Postings sorted by key and position, ranked from 0 within each key. ``bounds`` are offsets into ``tokens``."""

    keys: np.ndarray
    ranks: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray


class Tokens:
    """The concatenated shingles of a batch of texts, with hashes in ``keys`` and per-text offsets in ``bounds``."""

    def __init__(self, texts: Sequence[bytes], config: PassageMatchConfig):
        self.rule, self._words = config, Words(texts)
        self._first_words, self.bounds = self._words.sequence_starts(
            config.shingle_words
        )
        self.keys = self._words.sequence_hashes(
            self._first_words, config.shingle_words
        ).view(np.int64)
        self.owners = offsets_to_parent_indices(self.bounds)

    def passage_starts(self) -> np.ndarray:
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - self.rule.tokens + 1, 0)
        )

    def passage_hashes(self, starts: np.ndarray) -> np.ndarray:
        return self._words.sequence_hashes(
            self._first_words[starts], self.rule.min_words
        ).view(np.int64)

    def passage_extents(self, starts: np.ndarray) -> Intervals:
        return self.extents(starts, starts + self.rule.tokens - 1)

    def extents(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray, padding: int = 0
    ) -> Intervals:
        """Return the byte range of each token span, extended by ``padding`` tokens per side and clipped to its text."""
        words = self._words
        text_indices = self.owners[first_tokens]
        first_shingle_starts = self._first_words[
            np.maximum(first_tokens - padding, self.bounds[text_indices])
        ]
        last_shingle_starts = self._first_words[
            np.minimum(last_tokens + padding, self.bounds[text_indices + 1] - 1)
        ]
        offsets = (
            words.starts[first_shingle_starts],
            words.ends[last_shingle_starts + self.rule.shingle_words - 1],
        )
        return Intervals(
            text_indices, *(offset - words.origins[text_indices] for offset in offsets)
        )

    def holders(self, positions: np.ndarray | None = None) -> Postings:
        """Build postings for the tokens at ``positions``, or for all tokens by default.

        For each key included, all of its positions must be given in order.
        """
        positions = np.arange(len(self.keys)) if positions is None else positions
        positions = positions[np.argsort(self.keys[positions], kind="stable")]
        keys = self.keys[positions]
        text_indices = self.owners[positions]
        offsets = find_run_offsets(
            keys,
            text_indices,
            (positions - self.bounds[text_indices]) // self.rule.tokens,
        )
        keys = keys[offsets[:-1]]
        return Postings(
            keys, np.arange(len(keys)) - _find_run_starts(keys), positions, offsets
        )

    def surroundings(self, postings: Postings) -> Intervals:
        """Return the byte range of each posting's context.

        The range covers every passage containing the posting, plus one passage length for a duplicate's endpoints.
        """
        first_tokens = postings.tokens[postings.bounds[:-1]]
        last_tokens = postings.tokens[postings.bounds[1:] - 1]
        return self.extents(
            first_tokens, last_tokens, 2 * (self.rule.tokens - 1) + self.rule.may_lack
        )


def count_earlier_postings(
    tokens: Tokens, doc_ids: np.ndarray, keys: np.ndarray, prior_counts: np.ndarray
) -> np.ndarray:
    """Count each token's postings in earlier documents.

    Texts must be ordered by ``doc_ids``. ``prior_counts`` gives the number of postings that precede this batch for
    each of the sorted ``keys``.
    """
    postings = tokens.holders()
    counts = postings.ranks[
        _find_run_starts(
            postings.keys, doc_ids[tokens.owners[postings.tokens[postings.bounds[:-1]]]]
        )
    ]
    key_indices, found = find(keys, postings.keys)
    counts[found] += prior_counts[key_indices[found]]
    earlier_counts = np.empty(len(tokens.keys), np.int64)
    earlier_counts[postings.tokens] = counts[offsets_to_parent_indices(postings.bounds)]
    return earlier_counts


def select_probe_tokens(
    tokens: Tokens, earlier_counts: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, Intervals]:
    """Select the tokens to look up so that every earlier match of the passages at ``starts`` is found.

    Each token is returned with the byte range of a run of passages that it covers.

    This is prefix filtering: a source lacks at most ``may_lack`` of a passage's tokens, so it must contain one of the
    ``may_lack + 1`` rarest. It must also contain both endpoints, so an endpoint that is rarer than one of those tokens
    is used as the only probe.
    """
    config = tokens.rule
    last_offset = tokens.rule.tokens - 1
    cumulative_seen = lengths_to_offsets(earlier_counts > 0)
    has_min_overlap = (
        cumulative_seen[starts + config.tokens] - cumulative_seen[starts]
        >= config.min_common_tokens
    )
    probe_batches = []
    for batch in _split_into_batches(
        starts[
            has_min_overlap
            & (earlier_counts[starts] > 0)
            & (earlier_counts[starts + last_offset] > 0)
        ]
    ):
        positions = batch[:, None] + np.arange(config.tokens)
        rarest = (
            batch[:, None]
            + np.lexsort((tokens.keys[positions], earlier_counts[positions]))[
                :, : config.may_lack + 1
            ]
        )
        rarer_endpoint = np.where(
            earlier_counts[batch] <= earlier_counts[batch + last_offset],
            batch,
            batch + last_offset,
        )[:, None]
        selected = np.where(
            earlier_counts[rarer_endpoint] < earlier_counts[rarest[:, -1:]],
            rarer_endpoint,
            rarest,
        )
        probe_batches.append(
            (
                selected[earlier_counts[selected] > 0],
                batch[np.nonzero(earlier_counts[selected])[0]],
            )
        )
    probes, starts = map(np.concatenate, zip(*probe_batches, strict=True))
    group_ids = np.unique(
        tokens.keys[probes] + tokens.owners[probes], return_inverse=True
    )[1]
    runs = Intervals(probes, starts, starts + last_offset).hulls(
        Intervals(group_ids, starts, starts + 1).chains()
    )
    return runs.owners, tokens.extents(runs.starts, runs.ends)


def find_earliest_matches(
    queries: Tokens,
    sources: Tokens,
    source_groups: np.ndarray,
    query_groups: np.ndarray,
    earlier_counts: np.ndarray,
) -> tuple[Intervals, Intervals]:
    """Return the byte ranges of each matched query passage and of its match in the earliest matching source.

    Groups are identified by the index of their first source, and ``source_groups`` gives each source's group. Each
    query text is compared with the first ``earlier_counts`` sources of its group in ``query_groups``.
    """
    config = queries.rule
    starts = queries.passage_starts()
    vocabulary, query_token_ids = np.unique(
        queries.keys + query_groups[queries.owners], return_inverse=True
    )
    source_token_ids, in_vocabulary = find(
        vocabulary, sources.keys + source_groups[sources.owners]
    )
    source_token_ids[~in_vocabulary] = len(vocabulary)
    batch_ids, bit_positions = np.divmod(
        (sources.owners - source_groups[sources.owners])[in_vocabulary],
        _SOURCE_BATCH_SIZE,
    )
    shared_token_ids = source_token_ids[in_vocabulary]
    bits = np.uint64(1) << bit_positions.astype(np.uint64)
    _, unique_indices, inverse_indices, _ = np.unique_all(
        queries.passage_hashes(starts) + queries.owners[starts]
    )
    unique_starts = starts[unique_indices]
    text_indices = queries.owners[unique_starts]
    match_starts = np.full(len(unique_starts), -1)
    for batch_id, batch_offset in enumerate(
        range(0, earlier_counts.max(initial=0), _SOURCE_BATCH_SIZE)
    ):
        source_masks = np.zeros(len(vocabulary), np.uint64)
        np.bitwise_or.at(
            source_masks,
            shared_token_ids[batch_ids == batch_id],
            bits[batch_ids == batch_id],
        )
        eligible_masks = _LOW_BIT_MASKS[
            np.clip(earlier_counts[text_indices] - batch_offset, 0, _SOURCE_BATCH_SIZE)
            * (match_starts < 0)
        ]
        candidates = _filter_candidate_sources(
            source_masks[query_token_ids], unique_starts, eligible_masks, config
        )
        while len(pending := np.flatnonzero(candidates)):
            for rows in _split_into_batches(pending):
                remaining = candidates[rows] & (candidates[rows] - 1)
                source_indices = (
                    query_groups[text_indices[rows]]
                    + batch_offset
                    + np.bitwise_count(candidates[rows] - remaining - 1)
                )
                match_starts[rows] = _find_best_runs(
                    query_token_ids[
                        unique_starts[rows, None] + np.arange(config.tokens)
                    ],
                    sources,
                    source_token_ids,
                    source_indices,
                )
                candidates[rows] = remaining * (match_starts[rows] < 0)
    match_starts = match_starts[inverse_indices]
    return queries.passage_extents(starts[match_starts >= 0]), sources.passage_extents(
        match_starts[match_starts >= 0]
    )


def _filter_candidate_sources(
    source_masks: np.ndarray,
    starts: np.ndarray,
    eligible_masks: np.ndarray,
    config: PassageMatchConfig,
) -> np.ndarray:
    """Return a bitmask per passage of the eligible sources that contain both endpoints and enough of its tokens."""
    candidates = (
        eligible_masks & source_masks[starts] & source_masks[starts + config.tokens - 1]
    )
    rows = np.flatnonzero(candidates)
    masks_by_max_missing = np.tile(candidates[rows], (config.may_lack + 1, 1))
    for offset in range(1, config.tokens - 1):
        has_token = source_masks[starts[rows] + offset]
        masks_by_max_missing[1:] = (
            masks_by_max_missing[1:] & has_token | masks_by_max_missing[:-1]
        )
        masks_by_max_missing[0] &= has_token
    candidates[rows] = masks_by_max_missing[-1]
    return candidates


def _find_best_runs(
    passages: np.ndarray,
    sources: Tokens,
    token_ids: np.ndarray,
    source_indices: np.ndarray,
) -> np.ndarray:
    """Return the start of each passage's most similar token run in its source text, or -1 if none matches.

    Each passage is a row of token ids, and ``token_ids`` encodes the sources with the same vocabulary. Overlap is a
    multiset intersection: a token counts at most as often as it occurs in the passage. Each source text must contain
    both endpoints of its passage, and a run must either contain the first token or be aligned on the last. Ties favor
    a run that starts or ends with the same token as the passage.
    """
    config = sources.rule
    lengths = np.diff(sources.bounds)[source_indices]
    offsets = lengths_to_offsets(lengths)
    positions = concat_ranges(sources.bounds[source_indices], lengths)
    pair_ids, token_ids = offsets_to_parent_indices(offsets), token_ids[positions]
    passage_keys = np.sort(
        (np.arange(len(source_indices))[:, None] << 32) + passages, axis=None
    )
    source_keys = (pair_ids << 32) + token_ids
    order = np.argsort(source_keys, kind="stable")
    source_keys = source_keys[order]
    multiplicities = np.searchsorted(
        passage_keys, source_keys, "right"
    ) - np.searchsorted(passage_keys, source_keys)
    rows = np.flatnonzero(multiplicities)
    lookback_rows = rows - multiplicities[rows]
    lookback_positions = np.where(
        lookback_rows >= _find_run_starts(source_keys)[rows],
        order[np.maximum(lookback_rows, 0)],
        -1,
    )
    boundaries = (
        np.maximum(order[rows] - config.tokens, lookback_positions) + 1,
        order[rows] + 1,
    )
    overlaps = np.cumsum(
        np.subtract(
            *(
                np.bincount(boundary, minlength=len(order) + 1)
                for boundary in boundaries
            )
        )
    )[:-1]
    runs = np.flatnonzero(overlaps >= config.min_common_tokens)
    runs = runs[runs + config.tokens <= offsets[pair_ids[runs] + 1]]
    first_token_cumsum = lengths_to_offsets(token_ids == passages[pair_ids, 0])
    last_token_positions = np.flatnonzero(token_ids == passages[pair_ids, -1])
    aligned_starts = np.maximum(
        last_token_positions[np.searchsorted(last_token_positions, offsets[:-1])]
        - config.tokens
        + 1,
        offsets[:-1],
    )
    runs = runs[
        (first_token_cumsum[runs + config.tokens] > first_token_cumsum[runs])
        | (runs == aligned_starts[pair_ids[runs]])
    ]
    endpoint_mismatches = [
        token_ids[runs + endpoint] != passages[pair_ids[runs], endpoint]
        for endpoint in (config.tokens - 1, 0)
    ]
    runs = runs[np.lexsort((*endpoint_mismatches, -overlaps[runs], pair_ids[runs]))]
    best_runs = runs[find_run_offsets(pair_ids[runs])[:-1]]
    match_starts = np.full(len(source_indices), -1)
    match_starts[pair_ids[best_runs]] = positions[best_runs]
    return match_starts


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the start index of its run of consecutive equal rows."""
    offsets = find_run_offsets(*columns)
    return offsets[offsets_to_parent_indices(offsets)]


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_PASSAGE_BATCH_SIZE, len(rows), _PASSAGE_BATCH_SIZE))
