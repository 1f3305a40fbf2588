"""Test code lengths against a reference implementation, and language predictions on unseen text."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from crewlens.llm.language_id import identify_languages, train_language_model
from crewlens.sources.literal import literal_table
from tests.llm.support import make_documents, make_edge_case_rows, generate_text

# Synthetic languages. The first two use the same letters, so they can only be distinguished by context.
SYLLABLES = {
    "aa": ("ta", "ki", "mo", "su"),
    "bb": ("at", "ik", "om", "us"),
    "cc": ("é", "жи", "ta"),
}
EXAMPLES = [
    (lang, generate_text((lang, n), 60, SYLLABLES[lang]))
    for lang in SYLLABLES
    for n in range(8)
]


def train(spark, rows, **options):
    return train_language_model(
        literal_table(spark, rows, "lang string, text string").repartition(3), **options
    )


def reference_code_length(training_texts, text, order):
    def get_context_byte_pairs(text):
        padded = b"\xff" * order + text.encode()
        return [
            ([padded[pos - n : pos] for n in range(order, -1, -1)], padded[pos])
            for pos in range(order, len(padded))
        ]

    tree, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair for example in training_texts for pair in get_context_byte_pairs(example)
    ):
        for context in contexts:
            tree[context][byte] += 1
    for contexts, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in filter(None, map(tree.get, contexts)):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order):
    model = train(
        spark, [*EXAMPLES, (None, "ignored"), ("dd", None), ("ee", "")], order=order
    )
    texts = ["", "t", "taki atik unseen 🙂 éжи", generate_text(0, 50, SYLLABLES["bb"])]
    training_sets = [
        [text for lang, text in EXAMPLES if lang == target_lang]
        for target_lang in SYLLABLES
    ]
    expected = np.array(
        [
            [reference_code_length(examples, text, order) for examples in training_sets]
            for text in texts
        ]
    )
    assert model.code_lengths([text.encode() for text in texts]) == pytest.approx(
        expected
    )


def test_pruned_tree_probabilities_sum_to_one(spark):
    for tree in train(spark, EXAMPLES, max_nodes=150).trees.values():
        for context in (b"tak", b"zzz", b"\xff\xffa"):
            ngrams = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_model_too_large_to_broadcast_matches_reference(spark):
    texts = ["t", "t", "taki atik unseen 🙂 éжи", generate_text(0, 50, SYLLABLES["bb"])]
    docs_df = make_documents(spark, [(None, text) for text in [*texts, None, "12"]])
    actual = (
        identify_languages(docs_df, train(spark, EXAMPLES, max_nodes=20))
        .orderBy("code_bits")
        .collect()
    )
    expected = [(0, "und", 0)] * 2
    for text in texts:
        bits = {
            lang: reference_code_length(
                [t for label, t in EXAMPLES if label == lang], text, 3
            )
            for lang in SYLLABLES
        }
        best_lang = min(bits, key=bits.get)
        expected.append(
            (
                bits[best_lang],
                best_lang,
                1 / sum(2 ** (bits[best_lang] - other) for other in bits.values()),
            )
        )
    assert list(map(tuple, actual)) == [
        pytest.approx((None, *prediction, bits))
        for bits, *prediction in sorted(expected)
    ]


def test_predicts_languages_for_unseen_texts_and_edge_cases(spark):
    model = train(spark, [*EXAMPLES, *(("zz", text) for lang, text in EXAMPLES[:8])])
    languages = list(SYLLABLES)
    rows = [
        (n, generate_text(n, 12, SYLLABLES[languages[n % 3]])) for n in range(90)
    ] + [(100, "12 + 3 = ?"), *make_edge_case_rows()]
    predictions = identify_languages(make_documents(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    by_id = {row.doc_id: row for row in predictions}
    assert [by_id[n].lang_pred for n in range(90)] == languages * 30
    assert by_id[0].score == pytest.approx(0.5)
    assert {by_id[n][1:] for n in (100, 9001, 9002, 9003)} == {("und", 0, 0)}
    assert identify_languages(make_documents(spark, []), model).isEmpty()


def test_empty_training_set_predicts_undetermined_language(spark):
    assert identify_languages(
        make_documents(spark, [(1, "words")]), train(spark, [])
    ).first()[1:] == ("und", 0, 0)
