"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm import substring_dedup
from crewlens.sources.literal import literal_table

# Column names that the operators use internally.
CLASHING_COLUMNS = "id key group kind start end version spans score kept count payload doc item hash words salt grade".split()


def generate_text(
    seed: object,
    num_words: int,
    syllables: Sequence[str] = tuple("ba de ki lo mu ná re si tö vu".split()),
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        f"x{index}{word}" if index in positions else word
        for index, word in enumerate(text.split())
    )


def generate_variants(seed: object, count: int) -> list[str]:
    """Generate near-duplicates of a 120-word text, each with four words replaced."""
    rng = random.Random(str(seed))
    return [
        replace_words(generate_text(seed, 120), *rng.sample(range(120), 4))
        for _ in range(count)
    ]


def record_grouped_row_counts(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Patch ``substring_dedup.map_groups`` and return a list that collects each call's input row count."""
    row_counts = []
    original_map_groups = substring_dedup.map_groups

    def map_groups_spy(df: DataFrame, *args: object) -> DataFrame:
        row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(substring_dedup, "map_groups", map_groups_spy)
    return row_counts


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, an exact duplicate, and one ID with two texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, "solo"),
        (None, generate_text("no id", 70)),
        (None, None),
        (9005, generate_text("twice", 80)),
        (9005, generate_text("twice", 80)),
        (9006, generate_text("first version", 60)),
        (9006, generate_text("second version", 60)),
        (9007, generate_text("long", 120_000)),
        (9008, "z" * 20_000),
        (-(2**63), "日本語のテキスト 🙂🙂 \x00    é"),
    ]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    df = literal_table(spark, rows, "doc_id long, text string").repartition(3, "text")
    return df.select("*", *[F.lit(name).alias(name) for name in CLASHING_COLUMNS])


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def get_shingles(words: Sequence, width: int) -> set[tuple]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }
