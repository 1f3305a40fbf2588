"""Test the vectorized helpers against pure Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crewlens.llm.intervals import Intervals
from crewlens.llm.memo import SegmentCache
from crewlens.llm.tasks import map_groups
from crewlens.llm.words import Words
from tests.llm.support import get_shingles
from tests.support import settings as spark_settings

quick_settings = settings(deadline=None, database=None, derandomize=True)
texts = st.lists(
    st.text("aAé \n\x00\x1c", max_size=60).map(str.encode), min_size=1, max_size=6
)
intervals = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(0, 8)), max_size=12
)


@quick_settings
@given(texts)
def test_word_hashes_match_iff_words_match(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.lower().split()]
    assert np.diff(words.bounds).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@quick_settings
@given(texts, st.integers(1, 4))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    hashes, bounds = Words(texts).shingle_sets(width)
    actual = [set(part) for part in np.split(hashes, bounds[1:-1])]
    expected = [get_shingles(text.lower().split(), width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@quick_settings
@given(intervals, st.integers(1, 3))
def test_stacked_and_merged_intervals_cover_expected_points(rows, min_depth):
    def get_covered_points(spans):
        return [
            (owner, pos)
            for owner, start, end in zip(*spans)
            for pos in range(start, end + 1)
        ]

    owners, starts, lengths = np.array(rows, np.int64).reshape(-1, 3).T
    spans = Intervals(owners, starts, starts + lengths)
    depth = Counter(get_covered_points(spans))
    assert get_covered_points(spans.merged()) == sorted(depth)
    assert get_covered_points(spans.stacked(np.ones_like(owners), min_depth)) == sorted(
        p for p in depth if depth[p] >= min_depth
    )


def test_full_cache_returns_correct_values():
    def compute_lengths(segments):
        return pa.array(map(len, segments), pa.int64())

    cache = SegmentCache(pa.int64(), capacity_bytes=40)
    for size in range(12):
        assert cache.values(
            pa.array([b"x" * size, b"ab", b"x" * size]), compute_lengths
        ).to_pylist() == [size, 2, size]


def test_full_cache_retains_hot_entries_and_evicts_cold_entries():
    computed = []

    def compute_lengths(segments):
        computed.extend(segments)
        return pa.array(map(len, segments), pa.int64())

    cache = SegmentCache(pa.int64(), capacity_bytes=100)
    for number in [*range(40), 0]:
        cache.values(pa.array([b"the", b"%d" % number]), compute_lengths)
    assert (computed.count(b"the"), computed.count(b"0")) == (1, 2)


def test_map_groups_does_not_split_groups_across_batches(spark):
    df = spark.range(500).select(F.floor(F.sqrt("id")).alias("key"))

    def count_group_rows(batch, bounds):
        yield batch["key"].take(bounds[:-1]), np.diff(bounds)

    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = map_groups(
            df, ["key"], count_group_rows, "key long, count long"
        ).collect()
    assert sorted(actual) == sorted(df.groupBy("key").count().collect())
