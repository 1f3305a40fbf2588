"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from crewlens.llm import linking, near_duplicates
from crewlens.llm.minhash import MinHash
from crewlens.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from crewlens.sources.literal import literal_table
from crewlens.sources.scratch import Scratch
from tests.llm.support import (
    make_documents,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    get_shingles,
    split_words,
)


def make_corpus():
    rng = random.Random(1)
    base_text = generate_text("crowd", 150)
    variants = [
        replace_words(base_text, *rng.sample(range(150), rng.randint(0, 7)))
        for _ in range(220)
    ]
    edit_chain = [
        replace_words(generate_text("chain", 200), *range(0, 6 * step, 3))
        for step in range(25)
    ]
    # Sharing 17 of 20 three-word shingles exactly meets the 85% threshold; sharing 16 falls below it.
    boundary_cases = [
        " ".join(generate_text(seed, 22).split()[:n])
        for seed, n in (("a", 22), ("a", 19), ("b", 22), ("b", 18))
    ]
    short_texts = ["two words", "TWO\twords", "words two", "Éa", "éa", "", None]
    texts = [
        *variants,
        *edit_chain,
        *boundary_cases,
        *short_texts,
        *[generate_text("copy", 40)] * 150,
        *(generate_text(n, 50) for n in range(40)),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (9100, generate_text("second version", 60)),
        (9101, generate_text("no id", 70)),
        *make_edge_case_rows(),
    ]


def brute_force_duplicate_groups(rows, minhash):
    shingle_sets = [
        (doc_id, get_shingles(split_words(text), minhash.shingle_words))
        for doc_id, text in rows
    ]
    components = {doc_id: doc_id for doc_id, _ in rows}
    numerator, denominator = Fraction(str(minhash.threshold)).as_integer_ratio()
    for (a, left), (b, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(left & right)
        if components[a] != components[b] and denominator * overlap >= numerator * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                node: low if component_id == high else component_id
                for node, component_id in components.items()
            }
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def test_groups_match_brute_force(spark):
    minhash = MinHash(shingle_words=3, threshold=0.85)
    actual = group_near_duplicates(
        make_documents(spark, make_corpus()), minhash
    ).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_duplicate_groups(make_corpus(), minhash)
    )


def test_splitting_skewed_groups_and_edges_preserves_results(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SIGNATURES", 12)
    monkeypatch.setattr(near_duplicates, "_BLOCK_TEXTS", 9)
    monkeypatch.setattr(linking, "_LINKS_PER_TASK", 250)
    actual = group_near_duplicates(make_documents(spark, make_corpus())).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_duplicate_groups(make_corpus(), MinHash())
    )


def test_split_groups_preserve_payloads_across_batch_slices(spark):
    rows = [
        (group, 1000 * group + n, b"%d " % (n // 2) * 4000, 100, 10)
        for group in range(6)
        for n in range(100)
    ]
    members_df = literal_table(
        spark, rows, "group long, id long, payload binary, size long, blocks long"
    )

    def make_equality_matcher(payloads):
        return lambda index, candidates: np.array(
            [payloads[index] == payloads[candidate] for candidate in candidates]
        )

    with Scratch(spark) as scratch:
        components = linking.assign_component_ids(
            linking.find_spanning_edges(members_df, make_equality_matcher, scratch),
            scratch,
        ).collect()
    assert dict(components) == {row[1]: row[1] // 2 * 2 for row in rows}


def test_pages_sharing_only_a_template_skip_cross_block_comparison(spark, monkeypatch):
    def tiles_spy(split_df, scratch):
        tiled_ids.update(row.id for row in split_df.collect())
        return original_tiles(split_df, scratch)

    original_tiles, tiled_ids = linking._tiles, set()
    monkeypatch.setattr(linking, "_tiles", tiles_spy)
    monkeypatch.setattr(near_duplicates, "_BLOCK_TEXTS", 20)
    rows = [
        (
            n,
            " ".join(
                [
                    generate_text("template", 104),
                    *(f"w{n}x{word}" for word in range(14)),
                ]
            ),
        )
        for n in range(300)
    ]
    rows.append((300, f"{rows[7][1]} more"))
    dropped = (
        group_near_duplicates(make_documents(spark, rows)).where("not kept").collect()
    )
    assert [(row.doc_id, row.component_id) for row in dropped] == [
        (300, 7)
    ] and tiled_ids == {7, 300}


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, generate_text(0, 99)),
        (1, replace_words(generate_text(0, 99), 98)),
        (2, generate_text(0, 99)),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        {rows[1], *make_edge_case_rows()}
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_table_and_null_or_blank_text(spark, rows):
    assert sort_rows(group_near_duplicates(make_documents(spark, rows)).collect()) == [
        (n, 0, n, True) for n, _ in rows
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("common", [0, 50, 90])
def test_jaccard_estimates_are_corrected_for_random_collisions(bits, common):
    minhash, num_pairs = MinHash(bits=bits), 200
    shingle_sets = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, 2, 100), np.uint64
    )
    shingle_sets[:, 1, :common] = shingle_sets[:, 0, :common]
    signatures = minhash.signatures(
        minhash.minima(shingle_sets.ravel(), np.arange(2 * num_pairs + 1) * 100)
    )
    assert signatures[0].nbytes == minhash.hashes * bits // 8
    estimates = minhash.estimates(signatures[::2], signatures[1::2])
    assert estimates.mean() == pytest.approx(common / (200 - common), abs=0.015)
    assert (estimates >= minhash.lowest_estimate).mean() == (common == 90)
