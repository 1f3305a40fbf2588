"""Test containment search against a brute-force comparison of all documents and benchmark items."""

from fractions import Fraction

import pytest
import regex

from crewlens.llm.decontamination import drop_contaminated, find_contamination
from crewlens.sources.literal import literal_table
from tests.llm.support import (
    make_documents,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    get_shingles,
)
from tests.support import NO_BROADCAST_SETTINGS, settings

BENCHMARK_ITEMS = [
    (size, generate_text(size, size)) for size in (5, 9, 14, 20, 21, 37, 69, 300)
]
BENCHMARK_ITEMS += [
    (1, "Solo!"),
    (2, None),
    (3, "?!"),
    (None, generate_text("no id", 30)),
    BENCHMARK_ITEMS[2],
    (14, generate_text("same id", 25)),
]


def make_corpus():
    rows = []
    for index, (_, text) in enumerate(BENCHMARK_ITEMS[:8] + BENCHMARK_ITEMS[-1:]):
        words = text.split()
        prefixes = [
            " ".join(words[: 4 + (len(words) - 4) * tenths // 10 + extra])
            for tenths in (5, 8)
            for extra in (0, 1)
        ]
        for variant in [
            text,
            text.upper().replace(" ", ",\n"),
            replace_words(text, len(words) // 2),
            *prefixes,
        ]:
            rows.append(
                (
                    len(rows),
                    f"{generate_text((index, len(rows)), 200)} {variant} {generate_text(len(rows) + 1000, 40)}",
                )
            )
    return [
        *rows,
        (
            5000,
            f"{generate_text('haystack', 30_000)} {BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[5][1]} "
            * 2,
        ),
        *make_edge_case_rows(),
    ]


def brute_force_contamination(rows, threshold):
    def build_shingle_sets(records, widths):
        words_by_row = {
            row: regex.findall(r"[\p{L}\p{M}\p{N}]+", (row[1] or "").lower())
            for row in records
        }
        return [
            (
                row,
                set().union(
                    *(get_shingles(words_by_row[row], width) for width in widths)
                ),
            )
            for row in words_by_row
        ]

    return [
        (doc, item[0], len(item_shingles), len(item_shingles & doc_shingles))
        for doc, doc_shingles in build_shingle_sets(rows, range(1, 6))
        for item, item_shingles in build_shingle_sets(BENCHMARK_ITEMS, [5])
        if item_shingles
        and len(item_shingles & doc_shingles)
        >= Fraction(str(threshold)) * len(item_shingles)
    ]


@pytest.fixture
def items(spark):
    return literal_table(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize(
    ("threshold", "session"), [(0.8, {}), (0.5, NO_BROADCAST_SETTINGS)]
)
def test_find_contamination_matches_brute_force(spark, items, threshold, session):
    with settings(spark, session):
        actual = find_contamination(
            make_documents(spark, make_corpus()), items, threshold=threshold
        ).collect()
    expected = [
        (doc[0], item_id, total, shared, shared / total)
        for doc, item_id, total, shared in brute_force_contamination(
            make_corpus(), threshold
        )
    ]
    assert len(expected) > 30
    assert sort_rows(actual) == sort_rows(expected)


def test_only_contaminated_rows_are_dropped(spark, items):
    docs_df = make_documents(spark, make_corpus())
    contaminated = {doc for doc, *_ in brute_force_contamination(make_corpus(), 0.8)}
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        row for row in make_corpus() if row not in contaminated
    )


def test_short_items_are_found_inside_longer_documents(spark):
    items_df = literal_table(
        spark,
        list(enumerate(["G!", "a b", "c d e", "d e f g", "b a"])),
        "item_id long, text string",
    )
    matches_df = find_contamination(
        make_documents(spark, [(1, "a b, c d e f g"), (2, "a c d x e f"), (3, "f g")]),
        items_df,
    )
    assert sort_rows(matches_df.collect()) == [
        *((1, item_id, 1, 1, 1.0) for item_id in range(4)),
        (3, 0, 1, 1, 1.0),
    ]


def test_empty_tables(spark, items):
    assert find_contamination(make_documents(spark, []), items).isEmpty()
    assert (
        drop_contaminated(
            make_documents(spark, [(1, "a b c d e f")]), items.limit(0)
        ).count()
        == 1
    )
