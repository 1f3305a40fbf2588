"""Test the BPE transducer against tiktoken and the UTF-8 decoder against Python's built-in decoder."""

from itertools import product

import pyarrow as pa
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from crewlens.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    _find_piece_starts,
    decode,
    encode,
    encode_and_decode,
)
from crewlens.llm.memo import split_into_segments
from crewlens.llm.transducer import Transducer
from crewlens.llm.utf8 import Utf8StateMachine
from crewlens.sources.literal import literal_table
from tests.llm.support import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

thorough_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=400
)
EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "a",
    "é",
    "7",
    "=",
    "…",
    "🙂",
]
EDGE_CASE_FRAGMENTS += [
    "\u088f",
    "\U00011de0",
]  # A letter and a digit added in Unicode 17


@thorough_settings
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_tiktoken_and_round_trips(codec, library, texts):
    token_ids = codec.encode([text.encode() for text in texts])
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == texts


@thorough_settings
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=25),
    st.text("ab", min_size=1, max_size=60),
)
def test_arbitrary_merges_match_tiktoken_despite_cache_eviction(merges, text):
    ranks = {bytes([byte]): byte for byte in range(256)}
    tokens = [b"a", b"b"]

    def encode_with_tiktoken(piece):
        encoding = tiktoken.Encoding(
            "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_ordinary(f"{piece}.")[:-1]

    for left, right in merges:
        token = tokens[left % len(tokens)] + tokens[right % len(tokens)]
        if len(encode_with_tiktoken(token.decode())) == 2:
            ranks[token] = len(ranks)
            tokens.append(token)
    assert memoryview(Transducer(ranks, capacity=7).encode(text.encode())).cast(
        "i"
    ).tolist() == encode_with_tiktoken(text)


def test_segmentation_never_splits_a_piece_in_short_texts():
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    texts = [
        "".join(characters) for characters in product("sl'7. \n\x1c\xa0é…", repeat=4)
    ]
    segments, _ = split_into_segments(
        [text.encode() for text in texts], _find_piece_starts
    )
    pieces = [
        piece
        for segment in segments.to_pylist()
        for piece in pretokenize(segment.decode())
    ]
    assert pieces == [piece for text in texts for piece in pretokenize(text)]


def test_texts_in_a_batch_are_encoded_independently():
    codec = BytePairCodec(
        {bytes([byte]): byte for byte in range(256)} | {b"  ": 256, b"\n\n": 257}
    )
    assert codec.encode([b"a  ", b"b\n\n", b"", b"c"]).to_pylist() == [
        [97, 256],
        [98, 257],
        [],
        [99],
    ]


def test_lookahead_is_bounded_for_repetitive_text(ranks, library):
    transducer = Transducer(ranks)
    for text in ("a" * 50_001, "=" * 50_000, "ha" * 30_000):
        assert memoryview(transducer.encode(text.encode())).cast(
            "i"
        ).tolist() == library.encode_ordinary(text)
    assert transducer.state_count < 200


@thorough_settings
@given(st.lists(st.integers(94, 400) | st.integers(0, 50_255), max_size=30))
def test_decode_matches_tiktoken(codec, library, ids):
    assert "".join(codec.decode_stream(ids)) == library.decode(ids)
    assert (
        codec.decode(pa.array([ids, ids], pa.list_(pa.int32()))).to_pylist()
        == [library.decode(ids)] * 2
    )


@thorough_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xf5"
            )
        ).map(bytes)
    )
)
def test_utf8_state_machine_matches_python_for_any_chunking(chunks):
    decoder = Utf8StateMachine()
    decoded = [decoder.feed(chunk).decode() for chunk in chunks] + [
        decoder.finish().decode()
    ]
    assert "".join(decoded) == b"".join(chunks).decode(errors="replace")


def test_documents_round_trip(spark, codec, library):
    rows = [(1, f"<|endoftext|> {generate_text(1, 500)}"), *make_edge_case_rows()]
    docs_df = make_documents(spark, rows)
    expected = [
        (doc_id, library.encode_ordinary(text or ""), text or "", True)
        for doc_id, text in rows
    ]
    assert sort_rows(encode_and_decode(docs_df, codec).collect()) == sort_rows(expected)
    assert sort_rows(decode(encode(docs_df, codec), codec).collect()) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert encode_and_decode(make_documents(spark, []), codec).isEmpty()


def test_unknown_ids_become_replacement_characters(spark, codec):
    encoded_df = literal_table(
        spark,
        [(1, None), (2, [64, -5, None, 10**6])],
        "doc_id long, token_ids array<int>",
    )
    assert dict(decode(encoded_df, codec).collect()) == {
        1: "",
        2: "a" + "\N{REPLACEMENT CHARACTER}" * 3,
    }
