"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text, ordered by end position. The Viterbi recurrence then
tracks only the best score and its token count at each position, so it needs no lattice or backtracking.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from crewlens.llm.arrays import sum_segments
from crewlens.llm.memo import SegmentCache, split_into_segments
from crewlens.llm.tasks import map_texts

# SentencePiece's space marker, and its penalty for an unknown character relative to the lowest piece score.
_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10.0

# Larger lookup batches have a smaller fraction of distinct words.
_LOOKUP_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20
_UNREACHABLE_SCORE = float("-inf")


class UnigramCounter:
    """Counts tokens using the pieces, scores and normalization of a SentencePiece model, under its unigram rules.

    Score ties are broken by the longest final piece. An out-of-vocabulary character counts as one token per UTF-8
    byte with byte fallback. Without it, a run of such characters counts as one token.
    """

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(i): processor.get_score(i)
            for i in ids
            if not any(f(i) for f in special_checks)
        }
        self._byte_fallback = any(map(processor.is_byte, ids))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._crosses_words = any(_SPACE in piece.lstrip(_SPACE) for piece in scores)
        self._memo = SegmentCache(pa.int32(), _CACHE_BYTES)

    @classmethod
    def from_file(cls, path: str | Path) -> UnigramCounter:
        """Load a ``.model`` file. The file does not need to be available on executors."""
        return cls(Path(path).read_bytes())

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        normalized = [
            self._model.normalize(text.decode(errors="replace")).encode()
            for text in texts
        ]
        segments, offsets = split_into_segments(normalized, self._word_starts)
        return sum_segments(
            self._memo.values(segments, self._count_segments).to_numpy(),
            offsets,
            np.int64,
        )

    def _word_starts(self, text: np.ndarray) -> np.ndarray:
        """Return word start offsets if no piece crosses a word boundary, as words can then be counted independently."""
        if self._crosses_words:
            return np.zeros(0, np.int64)
        first, second, third = _SPACE.encode()
        spaces = np.flatnonzero(
            (text[:-2] == first) & (text[1:-1] == second) & (text[2:] == third)
        )
        return spaces[np.diff(spaces, prepend=-4) != 3]

    def _count_segments(self, segments: list[bytes]) -> pa.Array:
        return pa.array(
            [self._viterbi(segment.decode()) for segment in segments], pa.int32()
        )

    def _viterbi(self, segment: str) -> int:
        # Entry i covers the prefix up to and including character i; the last entry, at -1, is the empty prefix.
        best_scores = [_UNREACHABLE_SCORE] * len(segment) + [0.0]
        token_counts = [0] * (len(segment) + 1)
        matches = self._automaton.iter(segment)
        unknown_positions, unknown_ends = (), set()
        if not self._characters.issuperset(segment):
            unknown_positions = {
                i
                for i, character in enumerate(segment)
                if character not in self._characters
            }
            matches = sorted(
                [*matches, *((i, (1, self._unknown_score)) for i in unknown_positions)],
                key=lambda m: m[0],
            )
        # Matches with the same end are ordered longest first, so keeping the first of equal scores breaks ties.
        for end, (length, score) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], token_counts[end] = (
                    score,
                    token_counts[end - length] + 1,
                )
                if unknown_positions and length == 1 and end in unknown_positions:
                    token_counts[end] += (
                        len(segment[end].encode()) - 1
                        if self._byte_fallback
                        else -(end - 1 in unknown_ends)
                    )
                    unknown_ends.add(end)
        return token_counts[-2]


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Return ``doc_id`` and full-text ``n_tokens`` for each row, including duplicates. Null or empty text gives 0."""
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)
    return map_texts(
        docs,
        lambda texts: [broadcast_counter.value.count(texts)],
        "n_tokens long",
        _LOOKUP_BYTES,
    )
