"""Language identification by prediction by partial matching: the language that compresses a text best is its own.

Each language has a tree of byte contexts. A byte is coded in the longest context that has seen it, after paying an
escape in every longer one (method C, with exclusion of the bytes that those had seen). The statistics stay frozen
while scoring, so a code length is a sum over the text's byte n-grams and texts can be scored independently.

A node of the tree is a number: a leading 1, then the context's bytes, then the predicted byte. Trees that are
too large to broadcast stay in a table, and the texts' n-grams are joined to it, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewlens.llm.arrays import lengths_to_offsets, find, find_run_offsets, sum_segments
from crewlens.llm.tasks import (
    Columns,
    as_bytes,
    collect_largest,
    list_column,
    map_batches,
    map_texts,
    columns_to_numpy,
    iter_text_batches,
)
from crewlens.llm.words import count_values_per_sequence
from crewlens.operators.joins import lookup_join
from crewlens.sources.scratch import Scratch, materialize

UNDETERMINED = "und"

# UTF-8 never uses this byte, so it can be the context of a text's first bytes.
_START_PADDING = b"\xff"
_BATCH_BYTES = 1 << 22
_MAX_BUFFERED_COUNTS = 1_000_000


class ContextTree:
    """The frozen statistics of one language. With each node, the tree must hold that of the next shorter context."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray, order: int):
        by_node = np.argsort(nodes)
        self._order = order
        self._nodes = nodes[by_node]
        self._counts = counts[by_node].astype(float)
        bounds = find_run_offsets(self._nodes >> 8)
        self._contexts = self._nodes[bounds[:-1]] >> 8
        self._escapes = np.diff(bounds)
        self._totals = sum_segments(self._counts, bounds) + self._escapes
        # What an escape from a context rules out below it: its bytes' counts there, or one each below the root.
        below = np.ones(len(nodes))
        for length in range(2, order + 2):
            level = self._nodes >> 8 * length == 1
            below[level] = self._counts[
                np.searchsorted(
                    self._nodes, _encode_node_keys(self._nodes[level], length - 1)
                )
            ]
        self._exclusions = sum_segments(below, bounds)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """The bits for the last byte of each n-gram, given the bytes before it."""
        probability = np.ones(len(grams))
        uncoded = np.arange(len(grams))
        excluded = np.zeros(len(grams))
        for length in range(self._order + 1, 0, -1):
            nodes = _encode_node_keys(grams[uncoded], length)
            context, known = find(self._contexts, nodes >> 8)
            node, seen = find(self._nodes, nodes)
            share = np.where(seen, self._counts[node], self._escapes[context])
            probability[uncoded[known]] *= (
                share[known] / (self._totals[context] - excluded)[known]
            )
            uncoded = uncoded[~seen]
            excluded = np.where(known, self._exclusions[context], 0)[~seen]
        probability[uncoded] /= 256 - excluded
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModel:
    """If ``trees`` holds only the most frequent nodes, ``table`` has all of them: ``lang``, ``node`` and ``count``."""

    order: int
    trees: dict[str, ContextTree]
    table: DataFrame | None = None

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """The bits of each whole text (rows) in each of the ``trees`` (columns)."""
        grams, bounds = _extract_byte_ngrams(texts, self.order)
        encoded = pa.array(grams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        places = encoded.indices.to_numpy()
        ascending = np.argsort(distinct)
        bits = np.empty(len(distinct))
        lengths = np.empty((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            bits[ascending] = tree.code_lengths(distinct[ascending])
            lengths[:, column] = sum_segments(bits[places], bounds)
        return lengths


def train_language_model(
    examples: DataFrame, *, order: int = 3, max_nodes: int = 1_000_000
) -> LanguageModel:
    """Count the contexts of up to ``order`` bytes in every ``text``, per ``lang``.

    Rows with a null in either are ignored, and repeated rows count each time. At most ``max_nodes`` nodes are
    collected. A larger model also has a table, which lasts until the application ends and which texts are scored by.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be between 0 and 6.")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        held = []
        for rows, _ in iter_text_batches(batches, _BATCH_BYTES):
            for language in rows["lang"].unique():
                grams, _ = _extract_byte_ngrams(
                    as_bytes(rows["text"].filter(pc.equal(rows["lang"], language))),
                    order,
                )
                values, counts = pa.array(grams).value_counts().flatten()
                held.append(
                    pa.table(
                        {
                            "lang": pa.repeat(language, len(values)),
                            "gram": values,
                            "count": counts,
                        }
                    )
                )
            if sum(map(len, held)) > _MAX_BUFFERED_COUNTS:
                yield _merge_counts(held)
                held = []
        if held:
            yield _merge_counts(held)

    labelled = examples.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    total = F.sum("count").alias("count")
    longest = (
        map_batches(labelled, count, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(total)
    )
    suffixes = F.array(
        *[_node_key_column("gram", length) for length in range(1, order + 2)]
    )
    with Scratch(examples.sparkSession) as scratch:
        nodes = scratch.save(
            longest.withColumn("node", F.explode(suffixes))
            .groupBy("lang", "node")
            .agg(total)
        )
        sizes = scratch.save(nodes.groupBy("lang").agg(F.sum("count").alias("size")))
        # A shorter context is at least as frequent and has a lower number, so it is kept before the longer one.
        sized = lookup_join(nodes, sizes, "lang", row_id="node")
        kept = collect_largest(
            sized, F.col("count") / F.col("size"), max_nodes, "node", "lang"
        )
        table = materialize(nodes) if len(kept) == max_nodes else None
    trees = {
        language: ContextTree(
            *columns_to_numpy(
                kept.filter(pc.equal(kept["lang"], language)), "node", "count"
            ),
            order,
        )
        for language in sorted(kept["lang"].unique().to_pylist())
    }
    return LanguageModel(order, trees, table)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For each row, repeated or not: ``doc_id``, ``lang_pred``, its ``score`` and the text's ``code_bits`` in it.

    The score is the language's posterior probability under equal priors. Ties go to the first language by name.
    A text that is null or has no letter is ``und`` with score and bits of 0, as is any text if nothing was learned.
    """
    lettered = docs.select(
        "doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")
    )
    if model.table is not None:
        return _identify_by_join(lettered, model.table, model.order)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(texts: list[bytes]) -> Columns:
        languages = np.array(list(shared.value.trees), object)
        if not len(languages):
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        bits = shared.value.code_lengths(texts)
        fewest = bits.min(axis=1)
        present = np.array([bool(text) for text in texts])
        posterior = 1 / np.exp2(fewest[:, None] - bits).sum(axis=1)
        return (
            np.where(present, languages[bits.argmin(axis=1)], UNDETERMINED),
            posterior * present,
            fewest,
        )

    return map_texts(
        lettered,
        identify,
        "lang_pred string, score double, code_bits double",
        _BATCH_BYTES,
    )


def _identify_by_join(docs: DataFrame, nodes: DataFrame, order: int) -> DataFrame:
    def count(texts: list[bytes]) -> Columns:
        *columns, bounds = count_values_per_sequence(
            *_extract_byte_ngrams(texts, order)
        )
        return [list_column(values, bounds) for values in columns]

    with Scratch(docs.sparkSession) as scratch:
        # Ids may be null or repeated, so rows get numbers, which writing them makes stable.
        counted = map_texts(docs, count, "gram array<long>, n array<int>")
        rows = scratch.save(counted.withColumn("row", F.monotonically_increasing_id()))
        grams = rows.select("row", F.inline(F.arrays_zip("gram", "n")))
        costs = _compute_ngram_costs(
            scratch.save(grams.select("gram").distinct()), nodes, order, scratch
        )
        ranked = (
            _join_per_language(grams, costs, "gram", "row", scratch)
            .groupBy("row", "lang")
            .agg(F.sum(F.col("n") * F.col("bits")).alias("bits"))
            .groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("bits", "lang"))).alias("ranked"))
        )
        best = F.get("ranked", 0)
        odds = F.aggregate(
            "ranked",
            F.lit(0.0),
            lambda total, other: total + F.pow(2.0, best["bits"] - other["bits"]),
        )
        verdict = (
            best["lang"].alias("lang_pred"),
            (1 / odds).alias("score"),
            best["bits"].alias("code_bits"),
        )
        identified = rows.join(ranked, "row", "left").select("doc_id", *verdict)
        return materialize(
            identified.fillna(
                {"lang_pred": UNDETERMINED, "score": 0.0, "code_bits": 0.0}
            )
        )


def _compute_ngram_costs(
    grams: DataFrame, nodes: DataFrame, order: int, scratch: Scratch
) -> DataFrame:
    """The ``bits`` of each ``gram`` in each ``lang``, as ``ContextTree.code_lengths`` gives them."""
    lengths = list(range(1, order + 2))
    context = F.shiftright("node", 8).alias("context")
    shorter = [
        F.when(
            F.shiftright("node", 8 * length) == 1, _node_key_column("node", length - 1)
        )
        for length in lengths
    ]
    linked = nodes.withColumn("shorter", F.coalesce(*shorter))
    below = nodes.withColumnsRenamed({"node": "shorter", "count": "below"})
    contexts = (
        lookup_join(linked, below, ["lang", "shorter"], "left", row_id="node")
        .groupBy("lang", context)
        .agg(
            F.count("*").alias("escapes"),
            (F.sum("count") + F.count("*")).alias("total"),
            F.sum(F.coalesce("below", F.lit(1))).alias("exclusion"),
        )
    )
    suffixes = [
        F.struct(F.lit(n).alias("length"), _node_key_column("gram", n).alias("node"))
        for n in lengths
    ]
    levels = grams.select("gram", F.inline(F.array(*suffixes))).select("*", context)
    statistics = (
        _join_per_language(levels, nodes, "node", "gram", scratch)
        .unionByName(
            _join_per_language(levels, contexts, "context", "gram", scratch),
            allowMissingColumns=True,
        )
        .groupBy("gram", "lang")
        .pivot("length", lengths)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("count", "escapes", "total", "exclusion")
            ]
        )
    )
    probability = F.try_divide(F.lit(1), 256 - F.col("1_exclusion"))
    for length in lengths:
        excluded = (
            F.coalesce(f"{length + 1}_exclusion", F.lit(0)) if length <= order else 0
        )
        seen, escape = (
            F.col(f"{length}_{n}") / (F.col(f"{length}_total") - excluded)
            for n in ("count", "escapes")
        )
        probability = F.coalesce(seen, F.coalesce(escape, F.lit(1.0)) * probability)
    return statistics.select("gram", "lang", (-F.log2(probability)).alias("bits"))


def _join_per_language(
    rows: DataFrame, table: DataFrame, key: str, row_id: str, scratch: Scratch
) -> DataFrame:
    """An inner join to a table that has a row per key and language."""
    entries = F.collect_list(F.struct(*table.drop(key).columns)).alias("entries")
    joined = lookup_join(
        rows, scratch.save(table.groupBy(key).agg(entries)), key, row_id=row_id
    )
    return joined.select(*rows.columns, F.inline("entries"))


def _node_key_column(grams: str, length: int) -> Column:
    return F.col(grams) % (1 << 8 * length) + (1 << 8 * length)


def _encode_node_keys(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & (1 << 8 * length) - 1 | 1 << 8 * length


def _extract_byte_ngrams(
    texts: Sequence[bytes], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the bytes before it as one number, and each text's bounds in those."""
    padding = _START_PADDING * 7
    joined = padding.join([b"", *texts, b""])
    bounds = lengths_to_offsets([len(text) for text in texts])
    ending_here = np.ndarray(len(joined) - 7, ">i8", joined, strides=(1,))
    in_text = np.repeat(
        np.tile([True, False], len(texts)),
        np.c_[np.diff(bounds), np.full(len(texts), 7)].ravel(),
    )
    return (ending_here & (1 << 8 * (order + 1)) - 1)[in_text], bounds


def _merge_counts(counts: list[pa.Table]) -> Columns:
    totals = (
        pa.concat_tables(counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return [totals[name].combine_chunks() for name in ("lang", "gram", "count_sum")]
