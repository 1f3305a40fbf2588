"""Test near-duplicate passage search against brute force and check intermediate row counts. All text is synthetic."""

import random

import numpy as np

from crewlens.llm.near_passages import Tokens, find_earliest_matches
from crewlens.llm.substring_dedup import find_repeated_passages
from tests.llm.support import (
    make_documents,
    replace_words,
    record_grouped_row_counts,
    get_shingles,
    split_words,
)
from tests.llm.test_substring_dedup import RULE, get_word_windows, multiset_jaccard


def test_finds_best_match_per_passage_in_earliest_matching_source():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", (6, 1), k=53)) for _ in range(170)]
    sources = texts[:150]
    copies = texts[150:]
    source_limits = np.arange(55, 151, 5)
    expected = {}
    for copy_idx, text in enumerate(copies):
        for words, start, _ in get_word_windows(text):
            for source_idx, source_text in enumerate(
                sources[: source_limits[copy_idx]]
            ):
                max_similarity = max(
                    multiset_jaccard(words, window)
                    for window, *_ in get_word_windows(source_text)
                )
                if max_similarity >= 0.8 and {words[:5], words[-5:]} <= get_shingles(
                    split_words(source_text), 5
                ):
                    expected[copy_idx, start] = source_idx, max_similarity
                    break

    tokenized = (
        Tokens([text.encode() for text in side], RULE) for side in (copies, sources)
    )
    copy_spans, source_spans = find_earliest_matches(
        *tokenized,
        np.zeros(len(sources), int),
        np.zeros(len(copies), int),
        source_limits
    )
    actual = {}
    for copy_idx, start, end, source_idx, source_start, source_end in zip(
        *copy_spans, *source_spans, strict=True
    ):
        pair = copies[copy_idx][start:end], sources[source_idx][source_start:source_end]
        actual[copy_idx, start] = source_idx, multiset_jaccard(
            *(tuple(split_words(text)) for text in pair)
        )
    assert actual == expected
    assert max(expected.values())[0] > 64 and len(expected) < 4 * len(copies)


def test_frequent_shingles_do_not_cause_pairwise_row_explosion(spark, monkeypatch):
    rng = random.Random(0)
    row_counts = record_grouped_row_counts(monkeypatch)
    texts = [" ".join(rng.choices(["yes", "no", "maybe"], k=50)) for _ in range(500)]
    texts.append(replace_words(texts[-1], 25))
    spans = find_repeated_passages(make_documents(spark, enumerate(texts))).collect()
    assert sorted(spans) == [
        (499, 0, len(texts[499]), False, 499),
        (500, 0, len(texts[500]), True, 499),
    ]
    assert max(row_counts) < 50 * len(texts)
