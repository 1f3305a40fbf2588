"""Byte-level BPE encoding and decoding over DataFrames, without a shuffle.

The vocabulary is compiled once and broadcast. Each Python worker then extends its own copy of the transducer
and reuses it across tasks.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.arrays import (
    lengths_to_offsets,
    compute_batch_offsets,
    find_run_offsets,
)
from crewlens.llm.memo import SegmentCache, split_into_segments
from crewlens.llm.tasks import (
    TEXT_BATCH_BYTES,
    Columns,
    list_column,
    map_batches,
    map_texts,
)
from crewlens.llm.transducer import Transducer
from crewlens.llm.utf8 import REPLACEMENT, Utf8StateMachine, is_complete_utf8

# The published GPT-2 pre-tokenization pattern, which splits text into pieces that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAY_BEGIN_WHITE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# ASCII character pairs that SPLIT_PATTERN always splits. A leading apostrophe is excluded: it may start a contraction.
_BOUNDARY_PATTERN = regex.compile(
    rb"[A-Za-z][^A-Za-z]|[0-9][^0-9]|(?!')[[:punct:]][A-Za-z0-9]|[\t-\r][!-~]"
)
_IS_BOUNDARY = np.array(
    [
        pair.isascii() and bool(_BOUNDARY_PATTERN.match(pair))
        for pair in map(bytes, np.ndindex(256, 256))
    ]
)

# These limits keep a worker under 300 MB, including the transducer. Raising them trades memory for speed.
_LOOKUP_BYTES = 1 << 20
_CACHE_BYTES = 12 << 20


class BytePairCodec:
    """BPE codec for a vocabulary of ranked byte strings, without special tokens. Token ids match ``tiktoken``."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._split = _compiled_pattern()
        self._transducer = Transducer(ranks)
        self._memo = SegmentCache(pa.list_(pa.int32()), _CACHE_BYTES)
        # The extra last entry is the fallback for out-of-vocabulary ids.
        self._spellings = [REPLACEMENT] * (max(ranks.values()) + 2)
        for token_bytes, token_id in ranks.items():
            self._spellings[token_id] = token_bytes
        self._spelling_column = pa.array(self._spellings, pa.binary())
        self._whole = is_complete_utf8(self._spellings)

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Read a ``.tiktoken`` file with one Base64 token and its rank per line. Executors do not need the file."""
        lines = (
            line.split(b" ") for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        segments, offsets = split_into_segments(texts, _find_piece_starts)
        ids = self._memo.values(segments, self._encode_segments)
        return list_column(ids.values, ids.offsets.to_numpy()[offsets])

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Yield the characters each token completes, then a replacement character if the input ends mid-character."""
        decoder = Utf8StateMachine()
        for token_id in ids:
            yield decoder.feed(
                self._spellings[
                    token_id if 0 <= token_id < len(self._spellings) else -1
                ]
            ).decode()
        yield decoder.finish().decode()

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode a batch of token id lists, with the same results as ``decode_stream``.

        A token that is complete UTF-8 resets the state machine, so only partial tokens need to be fed through it.
        """
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.minimum(ids.view(np.uint32), len(self._spellings) - 1)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        partial_indices = np.flatnonzero(~self._whole[ids])
        is_run_end = ~np.isin(partial_indices + 1, partial_indices) | np.isin(
            partial_indices + 1, offsets
        )
        decoder = Utf8StateMachine()
        decoded_partials = [
            decoder.feed(self._spellings[token_id])
            + (decoder.finish() if should_flush else b"")
            for token_id, should_flush in zip(
                ids[partial_indices].tolist(), is_run_end.tolist(), strict=True
            )
        ]
        ids[partial_indices] = len(self._spellings) + np.arange(len(partial_indices))
        chunks = pa.concat_arrays(
            [self._spelling_column, pa.array(decoded_partials, pa.binary())]
        ).take(ids)
        return pc.binary_join(list_column(chunks, offsets), b"").view(pa.string())

    def _encode_segments(self, segments: list[bytes]) -> pa.ListArray:
        pieces_by_segment = (
            self._split.findall(segment.decode(errors="replace"))
            for segment in segments
        )
        packed = [
            b"".join(map(self._encode_piece, pieces)) for pieces in pieces_by_segment
        ]
        return list_column(
            np.frombuffer(b"".join(packed), np.int32),
            lengths_to_offsets([len(ids) // 4 for ids in packed]),
        )

    def _encode_piece(self, piece: str) -> bytes:
        piece_bytes = piece.encode()
        token_id = self._ranks.get(piece_bytes)
        return (
            self._transducer.encode(piece_bytes)
            if token_id is None
            else token_id.to_bytes(4, sys.byteorder)
        )


def _compiled_pattern() -> regex.Pattern:
    """Compile the split pattern, excluding letters and digits newer than the Unicode version of Arrow and tiktoken."""
    all_chars = (
        np.arange(1, 0x40000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    excluded_chars = alnum_chars.filter(
        pc.invert(pc.utf8_is_alnum(alnum_chars))
    ).to_pylist()
    run_offsets = find_run_offsets(
        np.array([ord(char) - index for index, char in enumerate(excluded_chars)])
    )
    ranges = "".join(
        f"{excluded_chars[start]}-{excluded_chars[stop - 1]}"
        for start, stop in pairwise(run_offsets)
    )
    return regex.compile(
        regex.sub(
            r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[ {ranges}]]", SPLIT_PATTERN
        ),
        regex.V1,
    )


def _find_piece_starts(text: np.ndarray) -> np.ndarray:
    """Return the piece start offsets detectable from two adjacent bytes. Finer splits improve the cache hit rate."""
    left, right = text[:-1], text[1:]
    ends_whitespace = _WHITE_SPACE[left] & ~_MAY_BEGIN_WHITE_SPACE[right]
    return np.r_[
        np.flatnonzero(ends_whitespace),
        1 + np.flatnonzero(_IS_BOUNDARY[left.astype(np.uint16) << 8 | right]),
    ]


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, including duplicates. Null and empty texts have no tokens."""
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)
    return map_texts(
        docs,
        lambda texts: [codec_bc.value.encode(texts)],
        "token_ids array<int>",
        _LOOKUP_BYTES,
    )


def decode(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and ``text``.

    A null list decodes to an empty string. Null or unknown ids and invalid UTF-8 decode to replacement characters.
    """
    codec_bc = encoded_df.sparkSession.sparkContext.broadcast(codec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lengths = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for start, stop in pairwise(
                compute_batch_offsets(lengths, TEXT_BATCH_BYTES)
            ):
                yield batch["doc_id"][start:stop], codec_bc.value.decode(
                    batch["token_ids"][start:stop]
                )

    tokens_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return map_batches(tokens_df, decode_batches, "doc_id long, text string")


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode like ``encode`` and decode in the same pass, adding the ``decoded`` text and a ``lossless`` flag."""
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip(texts: list[bytes]) -> Columns:
        ids = codec_bc.value.encode(texts)
        decoded = codec_bc.value.decode(ids)
        return (
            ids,
            decoded,
            pc.equal(decoded.view(pa.binary()), pa.array(texts, pa.binary())),
        )

    return map_texts(
        docs,
        round_trip,
        "token_ids array<int>, decoded string, lossless boolean",
        _LOOKUP_BYTES,
    )
