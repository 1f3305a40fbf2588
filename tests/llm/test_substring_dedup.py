"""Test compact windows against sliding-window minima, and repeated passage detection against brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from crewlens.llm import substring_dedup
from crewlens.llm.arrays import mix64
from crewlens.llm.compact_windows import (
    PassageMatchConfig,
    build_compact_windows,
    find_verified_spans,
)
from crewlens.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from crewlens.llm.words import Words
from tests.llm.support import (
    make_documents,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    get_shingles,
    split_words,
)
from tests.support import NO_BROADCAST_SETTINGS, settings

RULE = PassageMatchConfig()
PASSAGE = generate_text("passage", 55)


def surround_with_text(seed, passage):
    return f"{generate_text((seed, 1), 30)} q{seed} {passage} r{seed} {generate_text((seed, 2), 30)}"


def make_corpus():
    passage_words = generate_text("hidden", 52).split()
    rng = random.Random(0)
    lines = [generate_text(("line", n), 13) for n in range(4)]
    return [
        # Earlier documents together contain every shingle of this passage, but none contains the full passage.
        *(
            (n, surround_with_text(n, " ".join(passage_words[6 * n : 6 * n + 22])))
            for n in range(6)
        ),
        *((n, surround_with_text(n, " ".join(passage_words))) for n in (10, 11)),
        *((n, surround_with_text(n, PASSAGE)) for n in range(20, 120)),
        (120, surround_with_text(120, replace_words(PASSAGE, 27))),
        (121, surround_with_text(121, PASSAGE.replace("b", "B").replace(" ", " \n"))),
        (122, surround_with_text(122, " ".join(PASSAGE.split()[:49]))),
        (123, surround_with_text(123, replace_words(PASSAGE, 10, 20, 30, 40))),
        (124, f"{generate_text('inner', 60)} and {generate_text('inner', 60)}"),
        *(
            (n, surround_with_text(n, "la " * size))
            for n, size in ((130, 8), (131, 400), (132, 70))
        ),
        *((n, "\n".join(rng.choices(lines, k=7))) for n in range(140, 180)),
        (9100, surround_with_text(9100, generate_text("second version", 60))),
        (9101, generate_text("no id", 70)),
        (
            9102,
            surround_with_text(
                9102, " ".join(generate_text("long", 120_000).split()[-60:])
            ),
        ),
        *make_edge_case_rows(),
    ]


def get_word_windows(text):
    """Return every sliding 50-word window with its start and end byte offsets."""
    matches = list(re.finditer(rb"\S+", (text or "").encode()))
    words = split_words(text)
    return [
        (tuple(words[n : n + 50]), matches[n].start(), matches[n + 49].end())
        for n in range(len(words) - 49)
    ]


def multiset_jaccard(left, right):
    a, b = (Counter(words[n : n + 5] for n in range(46)) for words in (left, right))
    return (a & b).total() / (a | b).total()


@pytest.fixture(scope="module")
def spans(spark):
    return find_repeated_passages(make_documents(spark, make_corpus())).collect()


def test_duplicate_spans_cover_all_later_occurrences(spans):
    seen, repeat_count = set(), 0
    for doc_id, text in sorted({row for row in make_corpus() if None not in row}):
        doc_spans = [span for span in spans if span.doc_id == doc_id and span.is_copy]
        for words, start, end in get_word_windows(text):
            if words in seen:
                repeat_count += 1
                assert any(
                    span.start_byte <= start and end <= span.end_byte
                    for span in doc_spans
                ), doc_id
        seen.update(words for words, *_ in get_word_windows(text))
    assert repeat_count > 600


def test_duplicate_spans_contain_only_near_duplicates_of_earlier_passages(spans):
    texts = dict(make_corpus())
    by_shingle = defaultdict(dict)
    for doc_id, text in sorted({row for row in make_corpus() if None not in row}):
        for words, *_ in get_word_windows(text)[-500:]:
            for start in range(46):
                by_shingle[words[start : start + 5]].setdefault(words, doc_id)
    for span in (span for span in spans if span.is_copy):
        text = texts[span.doc_id].encode()[span.start_byte : span.end_byte].decode()
        covered = set()
        for window_idx, (words, *_) in enumerate(get_word_windows(text)):
            earlier_passages = [
                other
                for other, doc_id in by_shingle[words[:5]].items()
                if doc_id < span.doc_id
            ]
            if words in earlier_passages or any(
                multiset_jaccard(words, other) >= 0.8 for other in earlier_passages
            ):
                covered.update(range(window_idx, window_idx + 50))
        assert len(covered) == len(text.split()), span


def test_detects_near_duplicates_and_ignores_overlaps_below_threshold(spans):
    sources = {span.doc_id: span.source_doc_id for span in spans}
    assert [sources.get(n) for n in (10, 11, 20, 120, 121, 132, 9100, 9102)] == [
        10,
        10,
        20,
        20,
        20,
        131,
        9006,
        9007,
    ]
    assert not sources.keys() & {0, 1, 2, 3, 4, 5, 122, 123, 124, 130, 9005, 9101, None}


def make_edit_chains():
    """Build chains of single-word edits, plus near duplicates whose fragments appear in earlier documents."""
    texts = []
    for chain in range(12):
        positions = random.Random(chain).sample(range(6, 45, 6), 5)
        texts += [
            replace_words(generate_text(("chain", chain), 50), *positions[:step])
            for step in range(6)
        ]
    passage_words = generate_text("quoted", 50).split()
    texts += [" ".join(passage_words[start : start + 30]) for start in (0, 20)] * 3
    texts += [
        " ".join(words)
        for words in (
            passage_words,
            passage_words[:20] + ["extra"] + passage_words[20:],
        )
    ]
    texts += [
        replace_words(" ".join(passage_words), position) for position in (10, 25, 40)
    ]
    return [(n, surround_with_text(n, text)) for n, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("growth", "session"),
    [(substring_dedup._HOLDER_GROWTH, NO_BROADCAST_SETTINGS), (3, {})],
)
def test_detects_near_duplicates_of_later_source_documents(
    spark, monkeypatch, growth, session
):
    monkeypatch.setattr(substring_dedup, "_HOLDER_GROWTH", growth)
    with settings(spark, session):
        duplicate_spans = (
            find_repeated_passages(make_documents(spark, make_edit_chains()))
            .where("is_copy")
            .collect()
        )
    earlier_docs, expected = [], defaultdict(set)
    for doc_id, text in make_edit_chains():
        for words, start, end in get_word_windows(text):
            candidates = (
                window
                for shingles, windows in earlier_docs
                if {words[:5], words[-5:]} <= shingles
                for window in windows
            )
            if any(
                multiset_jaccard(words, candidate) >= 0.8
                for candidate, *_ in candidates
            ):
                expected[doc_id].update(range(start, end))
        earlier_docs.append(
            (get_shingles(split_words(text), 5), get_word_windows(text))
        )
    assert len(expected) == len(duplicate_spans) == 64
    assert {
        span.doc_id: set(range(span.start_byte, span.end_byte))
        for span in duplicate_spans
    } == expected


def test_salting_hot_keys_preserves_results(spark, spans, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_CENSUS_SHARE", 1.0)
    monkeypatch.setattr("crewlens.operators.joins.shuffle_width", lambda spark: 2000)
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert sort_rows(
            find_repeated_passages(make_documents(spark, make_corpus())).collect()
        ) == sort_rows(spans)


def test_removes_duplicate_passages_and_preserves_remaining_text(spark):
    rows = [
        (1, surround_with_text(1, PASSAGE)),
        (2, f"é {PASSAGE} ü {PASSAGE} ß"),
        (3, f" {PASSAGE}\n"),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents(spark, rows)
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        [rows[0], (2, "é  ü  ß"), *make_edge_case_rows()]
    )


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "text",
    [
        generate_text(0, 700),
        "la " * 300,
        "a b c " * 90 + generate_text(1, 80),
        generate_text(2, 50),
    ],
)
def test_compact_window_keys_match_minhash_of_every_passage(text):
    words = Words([text.encode()])
    tokens = words.sequence_hashes(words.sequence_starts(5)[0], 5)
    keys, windows = build_compact_windows([b"too short", text.encode()], RULE)
    assert len(keys) <= RULE.hashes * (1 + 3 * len(tokens) / RULE.tokens)
    for passage_idx, (_, start, end) in enumerate(get_word_windows(text)):
        minima = [
            (tokens[passage_idx : passage_idx + 46] * factor).min()
            for factor in mix64(np.arange(RULE.hashes)) | 1
        ]
        contains_start = (windows.first <= start) & (start <= windows.last)
        assert sorted(keys[contains_start].view(np.uint64)) == sorted(minima)
        assert (windows.end[contains_start] >= end).all()


def test_detects_duplicate_passage_with_inserted_word():
    words = PASSAGE.split()
    near_duplicate = " ".join([*words[:25], "extra", *words[25:]]).encode()
    covered, *_ = find_verified_spans([near_duplicate], [PASSAGE.encode()], RULE)
    assert (covered.starts.tolist(), covered.ends.tolist()) == (
        [0],
        [len(near_duplicate)],
    )
