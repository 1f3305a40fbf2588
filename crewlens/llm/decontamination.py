"""Benchmark contamination detection using size-partitioned MinHash containment search, in pure Spark SQL.

An item of forty words has a Jaccard similarity near zero with a long document that quotes it, so the search
estimates containment instead: each of an item's smallest shingle hashes occurs in a document with a probability
equal to the fraction of the item that the document contains.

Items are partitioned by shingle count, in powers of two. A partition's upper bound determines how many
min-hashes its sketches keep: a few more than the number of missing shingles allowed for its largest item. A
document that meets the containment threshold must therefore hit the item's sketch, regardless of document length.
Sketch hits select candidate pairs, which are then verified against the actual shingles.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.llm.tasks import select_id_and_text, releasing_shuffles
from crewlens.operators.joins import lookup_join
from crewlens.sources.scratch import Scratch, materialize

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Minimum sketch hits for a candidate pair, so that a single common phrase in an item does not produce one.
_EXTRA_MIN_HASHES = 3
# Maximum 64-bit words in the broadcast Bloom filter. With a million min-hashes, the false positive rate is 1 in 2,000.
_BLOOM_FILTER_WORDS = 1 << 20


def find_contamination(
    docs: DataFrame, items: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return document-item pairs where the document contains at least ``threshold`` of the item's distinct shingles.

    ``items`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles``
    and ``containment``. Words are runs of letters and digits, lower-cased. An item shorter than ``shingle_words``
    is a single shingle and matches documents that contain its words consecutively. Null texts and texts with no
    words never match. Null ids are reported as null. Rows are deduplicated on id and text, and rows that share only
    the id are searched separately.
    """
    return _find_matches(docs, items, shingle_words, threshold).select(
        "doc.doc_id",
        "item.item_id",
        "item_shingles",
        "shared_shingles",
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns. Rows with null text are kept."""
    contaminated = _find_matches(docs, items, shingle_words, threshold).select("doc")
    join_key = _row_key(
        docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string")
    )
    return docs.join(contaminated, join_key == contaminated["doc"], "left_anti")


def _find_matches(
    docs: DataFrame, items: DataFrame, shingle_width: int, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    spark = docs.sparkSession
    texts = select_id_and_text(docs).select(
        _row_key(F.col("doc_id"), F.col("text")).alias("doc"), "text"
    )
    with releasing_shuffles(spark), Scratch(spark) as scratch:
        item_sets = scratch.save(
            _build_item_shingle_sets(items, shingle_width, threshold)
        )
        sketches = scratch.save(_build_sketches(item_sets, threshold))
        shingle_widths = _collect_shingle_widths(item_sets) or [shingle_width]
        doc_hashes = scratch.save(
            _apply_bloom_filter(
                _explode_document_shingles(texts, shingle_widths), sketches
            )
        )
        candidates = scratch.save(_find_candidate_pairs(doc_hashes, sketches))
        candidate_docs = scratch.save(
            texts.join(candidates.select("doc"), "doc", "left_semi")
        )
        return materialize(
            _verify_candidates(candidates, candidate_docs, item_sets, shingle_widths)
        )


def _row_key(row_id: Column, text: Column) -> Column:
    """Build a composite key from the id and text hash to distinguish rows with null or duplicate ids."""
    return F.struct(row_id, F.xxhash64(text).alias("version"))


def _explode_shingles(texts: DataFrame, key_col: str, shingle_width: int) -> DataFrame:
    """Return one row per ``shingle`` with its ``hash``. Exploding positions keeps this in whole-stage codegen."""
    tokenized = texts.select(
        key_col,
        F.array_remove(F.split(F.lower("text"), _WORD_SEPARATOR_PATTERN), "").alias(
            "words"
        ),
    )
    word_count = F.size("words")
    starts = F.when(
        word_count > 0,
        F.sequence(F.lit(0), F.greatest(word_count - shingle_width, F.lit(0))),
    )
    word_cols = [
        F.get("words", F.col("start") + offset) for offset in range(shingle_width)
    ]
    return tokenized.select(key_col, "words", F.explode(starts).alias("start")).select(
        key_col,
        F.xxhash64(*word_cols).alias("hash"),
        F.concat_ws(" ", *word_cols).alias("shingle"),
    )


def _explode_document_shingles(
    texts: DataFrame, shingle_widths: Sequence[int]
) -> DataFrame:
    return reduce(
        DataFrame.union,
        [_explode_shingles(texts, "doc", width) for width in shingle_widths],
    )


def _collect_shingle_widths(item_sets: DataFrame) -> list[int]:
    """Collect the items' distinct shingle widths, in words. They never exceed the configured width."""
    width = F.size(F.split(F.get("members.shingle", 0), " "))
    return sorted(row[0] for row in item_sets.select(width).distinct().collect())


def _max_missing_shingles(shingle_count: Column, threshold: float) -> Column:
    return (
        shingle_count - F.ceil(shingle_count * F.lit(Decimal(str(threshold))))
    ).cast("int")


def _build_item_shingle_sets(
    items: DataFrame, shingle_width: int, threshold: float
) -> DataFrame:
    texts = items.select(
        _row_key(F.col("item_id"), F.col("text")).alias("item"), "text"
    )
    return (
        _explode_shingles(texts, "item", shingle_width)
        .groupBy("item")
        .agg(F.sort_array(F.collect_set(F.struct("hash", "shingle"))).alias("members"))
        .withColumn("may_lack", _max_missing_shingles(F.size("members"), threshold))
    )


def _build_sketches(item_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each item's bottom-k hashes and the hits required of a candidate. The size partition determines k."""
    partition_upper_bound = F.pow(F.lit(2), F.ceil(F.log2(F.size("members")))).cast(
        "long"
    )
    min_hashes = F.slice(
        "members.hash",
        1,
        _max_missing_shingles(partition_upper_bound, threshold) + _EXTRA_MIN_HASHES,
    )
    required_hits = F.size(min_hashes) - F.col("may_lack")
    return item_sets.select(
        "item", required_hits.alias("needed"), F.explode(min_hashes).alias("hash")
    )


def _apply_bloom_filter(shingles: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the document hashes that pass a blocked Bloom filter built from all min-hashes.

    The filter's size is bounded regardless of the item count, so the corpus shingles are never shuffled.
    """
    word_idx = F.pmod("hash", F.lit(_BLOOM_FILTER_WORDS)).alias("word")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (20, 26, 32)
        )
    )
    bloom_filter = sketches.groupBy(word_idx).agg(F.bit_or(bitmask).alias("set"))
    joined = shingles.select("doc", "hash", word_idx).join(
        F.broadcast(bloom_filter), "word"
    )
    return joined.where(F.col("set").bitwiseAND(bitmask) == bitmask).select(
        "doc", "hash"
    )


def _find_candidate_pairs(doc_hashes: DataFrame, sketches: DataFrame) -> DataFrame:
    hits = lookup_join(doc_hashes, sketches, "hash", row_id="doc")
    hit_counts = hits.groupBy("doc", "item", "needed").agg(
        F.count_distinct("hash").alias("hits")
    )
    return hit_counts.where(F.col("hits") >= F.col("needed")).select("doc", "item")


def _verify_candidates(
    candidates: DataFrame,
    candidate_docs: DataFrame,
    item_sets: DataFrame,
    shingle_widths: Sequence[int],
) -> DataFrame:
    expected_shingles = lookup_join(candidates, item_sets, "item", row_id="doc").select(
        "doc",
        "item",
        "may_lack",
        F.size("members").cast("long").alias("item_shingles"),
        F.explode("members.shingle").alias("shingle"),
    )
    return (
        expected_shingles.join(
            _explode_document_shingles(candidate_docs, shingle_widths),
            ["doc", "shingle"],
            "left_semi",
        )
        .groupBy("doc", "item", "may_lack", "item_shingles")
        .agg(F.count("*").alias("shared_shingles"))
        .where(F.col("item_shingles") - F.col("shared_shingles") <= F.col("may_lack"))
        .drop("may_lack")
    )
