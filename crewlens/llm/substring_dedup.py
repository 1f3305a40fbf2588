"""Detect and remove exact and near-duplicate passages across documents.

1. A single scan converts every document into compact windows and pairs each window with the first one that has the
   same key. A passage in a million documents therefore produces a million collisions rather than all pairs.
2. Per document, an interval join finds the regions in which enough hash functions collide with the same source.
3. Only those candidate regions are extracted from the texts, co-located and verified.
4. Passages whose min-hashes all belong to other, earlier passages are compared by passage hash, so that no exact
   duplicate is missed.
5. The source of a near duplicate need not be the first posting of any key. Passages that are still uncovered, but
   share enough shingles with earlier documents, probe the posting lists of their rarest shingles until a posting
   matches or the lists are exhausted. Matching runs in tiles of bounded size, which return each passage's earliest
   match without enumerating the pairs.

A document is identified by its id and ``version``, the hash of its text. "Earlier" means lower in this composite key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewlens.llm.arrays import (
    lengths_to_offsets,
    find,
    offsets_to_parent_indices,
    compute_batch_offsets,
    find_run_offsets,
    sum_segments,
)
from crewlens.llm.compact_windows import (
    PassageMatchConfig,
    Windows,
    find_colliding_regions,
    build_compact_windows,
    hash_passages,
    find_shadowed_regions,
    find_shared_regions,
    find_verified_spans,
)
from crewlens.llm.intervals import Intervals
from crewlens.llm.near_passages import (
    Tokens,
    count_earlier_postings,
    find_earliest_matches,
    select_probe_tokens,
)
from crewlens.llm.tasks import (
    TEXT_BATCH_BYTES,
    Columns,
    as_bytes,
    select_id_and_text,
    map_batches,
    map_groups,
    columns_to_numpy,
    releasing_shuffles,
    iter_text_batches,
    deduplicate_documents,
)
from crewlens.operators.joins import find_hot_keys, lookup_join, tasks_for_key
from crewlens.sources.scratch import Scratch, ScratchTable, materialize

_DOCUMENT_KEYS = ["doc_id", "version"]
_SOURCE_KEYS = ["source_doc_id", "source_version"]
_WINDOW_COLUMNS = [*_DOCUMENT_KEYS, "first", "last", "end"]
_SOURCE_WINDOW_COLUMNS = [f"source_{name}" for name in _WINDOW_COLUMNS]
_SPAN_COLUMNS = [*_DOCUMENT_KEYS, "start", "end"]

_WINDOW_SCHEMA = "key long, doc_id long, version int, first int, last int, end int"
_COLLISION_SCHEMA = f"{_WINDOW_SCHEMA}, source_doc_id long, source_version int, source_first int, source_last int, source_end int"
_SPAN_SCHEMA = "kind int, doc_id long, version int, start int, end int"
_REGION_SCHEMA = f"{_SPAN_SCHEMA}, source_doc_id long, source_version int, source_start int, source_end int"
_VERIFICATION_SCHEMA = f"{_SPAN_SCHEMA}, match long, text binary"
_MATCH_SCHEMA = f"{_SPAN_SCHEMA}, match long"
_COUNT_SCHEMA = "key long, block long, holders int"
_RANK_SCHEMA = f"{_COUNT_SCHEMA}, before long"
_PROBE_SCHEMA = (
    "key long, earlier long, doc_id long, version int, start int, text binary"
)
_POSTING_SCHEMA = (
    "key long, rank long, parts long, doc_id long, version int, start int, text binary"
)

# Region kinds: the document's own text enclosing its other regions, a region to compare with a source, a region to
# hash, and a region that may be either side of a near duplicate.
_OWN, _COLLIDING, _SHADOWED, _SHARED = range(4)
# Span kinds: a later occurrence, the occurrence it duplicates, an unresolved passage, and a segment of shared
# passages with no known earlier exact match.
_COPY, _ORIGINAL, _UNDECIDED, _DISTINCT = range(4)

# Fraction of documents sampled to detect hot keys. Affects task balance only, never the result.
_CENSUS_SHARE = 0.02
# Postings per shingle checked in the first pass, and the growth factor for each further pass over uncovered passages.
_HOLDER_GROWTH = 30
# Maximum postings, and approximate number of probes, in one tile of a shingle. Exceeding either adds more tiles.
_TILE_ROWS = 1024
# Approximate text size of the blocks of consecutive documents used to count shingles. Does not affect the result.
_BLOCK_BYTES = 2 * TEXT_BATCH_BYTES


def find_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return the text spans shared by multiple documents: ``doc_id``, ``start_byte``, ``end_byte``, ``is_copy``, and
    ``source_doc_id``.

    A copy duplicates text from earlier documents, the earliest of which is its source. The other spans are the
    originals, and are their own source. Offsets are zero-based, end-exclusive UTF-8 byte offsets aligned to word
    boundaries. Matching ignores ASCII case and the type of whitespace, and repeats within a document are not reported.
    Rows with a null id, or with null or short text, produce no spans. Rows with the same id and text are one document.
    """
    return _find_duplicate_spans(docs, rule).select(
        "doc_id",
        F.col("start").alias("start_byte"),
        F.col("end").alias("end_byte"),
        "is_copy",
        "source_doc_id",
    )


def remove_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove the copies detected by ``find_repeated_passages`` from ``text``.

    Rows left with no words by the removal are dropped. All other rows and columns are preserved, including null texts.
    """
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    copies = materialize(
        _find_duplicate_spans(docs, rule)
        .where("is_copy")
        .groupBy(_DOCUMENT_KEYS)
        .agg(sorted_spans)
    )
    text_bytes = docs["text"].cast("binary")
    gaps = F.zip_with(
        F.array_prepend(copies["spans.end"], 0),
        F.array_append(copies["spans.start"], F.length(text_bytes)),
        lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
            "string"
        ),
    )
    remaining_text = F.array_join(gaps, "")
    return (
        docs.join(
            copies,
            (docs["doc_id"] == copies["doc_id"])
            & (_text_version_hash(docs["text"]) == copies["version"]),
            "left",
        )
        .where(copies["spans"].isNull() | remaining_text.rlike(r"\S"))
        .select(
            [
                (
                    F.coalesce(remaining_text, docs[c]).alias(c)
                    if c == "text"
                    else docs[f"`{c}`"]
                )
                for c in docs.columns
            ]
        )
    )


def _text_version_hash(text: Column) -> Column:
    return F.hash(text.cast("string"))


def _find_duplicate_spans(docs: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    spark = docs.sparkSession
    texts = (
        deduplicate_documents(select_id_and_text(docs))
        .dropna()
        .withColumn("version", _text_version_hash(F.col("text")))
    )
    with releasing_shuffles(spark), Scratch(spark) as scratch:
        with ScratchTable(spark) as staging_table:
            with Scratch(spark) as collision_scratch:
                collisions = _find_collisions(texts, rule, collision_scratch)
                regions = staging_table.save(
                    map_groups(
                        collisions,
                        _DOCUMENT_KEYS,
                        partial(_find_candidate_regions, rule),
                        _REGION_SCHEMA,
                    )
                )
            verified = staging_table.save(_verify_regions(regions, texts, rule))
            kind = F.col("kind")
            exact_matches = _match_exact_passages(
                verified.where(kind == _UNDECIDED).drop("text")
            )
            spans = scratch.save(
                verified.where(kind.isin(_COPY, _ORIGINAL))
                .drop("text")
                .union(exact_matches)
            )
            segments = verified.where(kind == _DISTINCT).select(
                *_DOCUMENT_KEYS, "start", "text"
            )
            blocks = scratch.save(
                _assign_blocks(_union_row_types(segments, _select_copy_spans(spans)))
            )
        return materialize(
            _merged(_add_near_duplicate_spans(spans, blocks, rule, scratch))
        )


def _build_windows(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, batch_texts in iter_text_batches(batches):
            keys, (doc_indices, *offsets) = build_compact_windows(batch_texts, rule)
            yield keys, *(
                column[doc_indices]
                for column in columns_to_numpy(rows, *_DOCUMENT_KEYS)
            ), *offsets

    return map_batches(texts, process_partition, _WINDOW_SCHEMA)


def _find_collisions(
    texts: DataFrame, rule: PassageMatchConfig, scratch: Scratch
) -> DataFrame:
    """Pair each window whose key occurs in multiple documents with the first window for that key.

    Hot keys are salted. Salted rows retain the key, and the earliest window across a key's salt buckets is broadcast
    back to them. The broadcast has fewer than four rows per shuffle partition.
    """
    hot_keys = find_hot_keys(
        _build_windows(texts.sample(_CENSUS_SHARE, seed=0), rule), "key"
    )
    num_tasks = tasks_for_key(F.xxhash64("key"), hot_keys)
    salt = F.when(
        num_tasks > 1, 1 + F.pmod(F.xxhash64("doc_id", "first"), num_tasks)
    ).otherwise(0)
    salted = _build_windows(texts, rule).withColumn("salt", salt)
    collisions = scratch.save(
        map_groups(salted, ["key", "salt"], _pair_with_first_window, _COLLISION_SCHEMA)
    )
    hot_collisions = collisions.where(F.col("key").isNotNull())
    has_multiple_docs = (
        F.min(F.struct(*_DOCUMENT_KEYS)) != F.max(F.struct(*_DOCUMENT_KEYS))
    ).alias("several")
    key_stats = hot_collisions.groupBy("key").agg(
        F.min(F.struct(*_SOURCE_WINDOW_COLUMNS)).alias("source"), has_multiple_docs
    )
    first_windows = key_stats.where("several").select("key", "source.*")
    resolved = hot_collisions.drop(*_SOURCE_WINDOW_COLUMNS).join(
        F.broadcast(first_windows), "key"
    )
    return collisions.where(F.col("key").isNull()).unionByName(resolved).drop("key")


def _pair_with_first_window(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    key, salt, *window = columns_to_numpy(batch, "key", "salt", *_WINDOW_COLUMNS)
    doc_id, version, first = window[:3]
    groups = offsets_to_parent_indices(bounds)
    order = np.lexsort((first, version, doc_id, groups))
    earliest = order[bounds[:-1]][groups]
    latest = order[bounds[1:] - 1][groups]
    rows = np.flatnonzero(
        (doc_id[earliest] != doc_id[latest])
        | (version[earliest] != version[latest])
        | (salt > 0)
    )
    doc_columns = [column[rows] for column in window]
    source_columns = [column[earliest[rows]] for column in window]
    yield pa.array(key[rows], mask=salt[rows] == 0), *doc_columns, *source_columns


def _find_candidate_regions(
    rule: PassageMatchConfig, batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    documents = offsets_to_parent_indices(bounds)
    doc_id, version, *offsets = columns_to_numpy(batch, *_WINDOW_COLUMNS)
    source_id, source_version, *source_offsets = columns_to_numpy(
        batch, *_SOURCE_WINDOW_COLUMNS
    )
    windows = Windows(documents, *offsets)
    source_windows = Windows(documents, *source_offsets)
    is_same_doc = (doc_id == source_id) & (version == source_version)

    def same_doc_region_columns(kind: int, regions: Intervals) -> Columns:
        span = (
            doc_id[bounds[regions.owners]],
            version[bounds[regions.owners]],
            regions.starts,
            regions.ends,
        )
        return np.full(len(regions.owners), kind), *span, *span

    shadowed = find_shadowed_regions(
        windows, is_same_doc & (windows.first == source_windows.first), rule
    )
    yield same_doc_region_columns(_SHADOWED, shadowed)
    shared = find_shared_regions(windows, rule)
    yield same_doc_region_columns(_SHARED, shared)

    cross_doc = np.flatnonzero(~is_same_doc)
    cross_doc = cross_doc[
        np.lexsort(
            (source_version[cross_doc], source_id[cross_doc], documents[cross_doc])
        )
    ]
    pair_ids = offsets_to_parent_indices(
        find_run_offsets(
            documents[cross_doc], source_id[cross_doc], source_version[cross_doc]
        )
    )
    match_indices, copy, source = find_colliding_regions(
        pair_ids, windows.take(cross_doc), source_windows.take(cross_doc), rule
    )
    rows = cross_doc[match_indices]
    source_span = source_id[rows], source_version[rows], source.starts, source.ends
    yield np.full(len(rows), _COLLIDING), doc_id[rows], version[
        rows
    ], copy.starts, copy.ends, *source_span

    required = Intervals(
        *map(
            np.concatenate,
            zip(shared, copy._replace(owners=documents[rows]), strict=True),
        )
    )
    yield same_doc_region_columns(
        _OWN, required.hulls(np.unique(required.owners, return_inverse=True)[1])
    )


def _verify_regions(
    regions: DataFrame, texts: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    return _map_group_batches(
        _attach_source_excerpts(regions, texts),
        _DOCUMENT_KEYS,
        partial(_verify_batch, rule),
        _VERIFICATION_SCHEMA,
    )


def _attach_source_excerpts(regions: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each region to its source bytes. Shadowed and shared regions need none, as ``_OWN`` encloses them."""
    sources = texts.select(*_DOCUMENT_KEYS, F.col("text").cast("binary")).toDF(
        *_SOURCE_KEYS, "text"
    )
    excerpt = F.substring(
        "text", F.col("source_start") + 1, F.col("source_end") - F.col("source_start")
    )
    joined = lookup_join(regions, sources, _SOURCE_KEYS, row_id=["doc_id", "start"])
    return joined.withColumn(
        "text", F.when(F.col("kind").isin(_OWN, _COLLIDING), excerpt)
    )


def _map_group_batches(
    rows: DataFrame,
    keys: list[str],
    func: Callable[..., Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with batches of complete groups, bounded by ``text`` size, and each row's group index."""

    def process_groups(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        sizes = sum_segments(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), bounds, np.int64
        )
        for first, last in pairwise(compute_batch_offsets(sizes, 2 * TEXT_BATCH_BYTES)):
            yield from func(
                batch[bounds[first] : bounds[last]],
                offsets_to_parent_indices(bounds[first : last + 1]),
            )

    return map_groups(rows, keys, process_groups, schema)


def _verify_batch(
    rule: PassageMatchConfig, regions: pa.RecordBatch, documents: np.ndarray
) -> Iterator[Columns]:
    """Verify candidate regions and yield spans whose ``match`` is the source id, or the passage hash if undecided.

    ``_DISTINCT`` segments carry their ``text`` instead.
    """
    kind, doc_id, version, start, end = columns_to_numpy(
        regions, "kind", *_SPAN_COLUMNS
    )
    source_id, source_version, source_start = columns_to_numpy(
        regions, *_SOURCE_KEYS, "source_start"
    )
    texts = as_bytes(regions["text"])
    enclosing = np.flatnonzero(kind == _OWN)[documents]

    def get_region_bytes(rows: np.ndarray) -> list[bytes]:
        return [
            texts[enclosing[row]][
                start[row] - start[enclosing[row]] : end[row] - start[enclosing[row]]
            ]
            for row in rows
        ]

    def to_document_offsets(
        spans: Intervals, rows: np.ndarray, base_offsets: np.ndarray
    ) -> Intervals:
        rows = rows[spans.owners]
        return Intervals(
            rows, spans.starts + base_offsets[rows], spans.ends + base_offsets[rows]
        )

    def build_match_columns(values: np.ndarray) -> Columns:
        return values, pa.nulls(len(values), pa.binary())

    colliding = np.flatnonzero(kind == _COLLIDING)
    copies, originals, exact_matches = find_verified_spans(
        get_region_bytes(colliding), [texts[row] for row in colliding], rule
    )
    rows, *offsets = to_document_offsets(originals, colliding, source_start)
    yield np.full(len(rows), _ORIGINAL), source_id[rows], source_version[
        rows
    ], *offsets, *build_match_columns(source_id[rows])
    rows, *offsets = to_document_offsets(copies, colliding, start)
    yield np.full(len(rows), _COPY), doc_id[rows], version[
        rows
    ], *offsets, *build_match_columns(source_id[rows])
    rows, *offsets = to_document_offsets(exact_matches, colliding, start)
    resolved = Intervals(documents[rows], *offsets).merged()

    def hash_unresolved_passages(rows: np.ndarray) -> tuple[np.ndarray, Intervals]:
        hashes, spans = hash_passages(get_region_bytes(rows), rule)
        spans = to_document_offsets(spans, rows, start)
        is_unresolved = ~resolved.contain(
            Intervals(documents[spans.owners], spans.starts, spans.starts)
        )
        return hashes[is_unresolved], spans.take(is_unresolved)

    hashes, (rows, *offsets) = hash_unresolved_passages(
        np.flatnonzero(kind == _SHADOWED)
    )
    yield np.full(len(rows), _UNDECIDED), doc_id[rows], version[
        rows
    ], *offsets, *build_match_columns(hashes)

    rows, *offsets = hash_unresolved_passages(np.flatnonzero(kind == _SHARED))[
        1
    ].merged()
    slices = zip(
        enclosing[rows],
        *(offset - start[enclosing[rows]] for offset in offsets),
        strict=True,
    )
    segments = pa.array(
        [texts[row][first:last] for row, first, last in slices], pa.binary()
    )
    yield np.full(len(rows), _DISTINCT), doc_id[rows], version[rows], *offsets, [
        None
    ] * len(rows), segments


def _match_exact_passages(unresolved: DataFrame) -> DataFrame:
    groups = unresolved.groupBy("match").agg(
        F.min(F.struct(*_SPAN_COLUMNS)).alias("first"), F.count("*").alias("count")
    )
    joined = lookup_join(
        unresolved,
        groups.where(F.col("count") > 1),
        "match",
        row_id=["doc_id", "start"],
    )
    duplicates = joined.where(
        (F.col("doc_id") != F.col("first.doc_id"))
        | (F.col("version") != F.col("first.version"))
    )
    match = F.col("first.doc_id").alias("match")
    copy = F.struct(F.lit(_COPY).alias("kind"), *_SPAN_COLUMNS, match)
    original = F.struct(
        F.lit(_ORIGINAL).alias("kind"),
        *[F.col("first")[name].alias(name) for name in _SPAN_COLUMNS],
        match,
    )
    return duplicates.select(F.inline(F.array(copy, original)))


def _select_copy_spans(spans: DataFrame) -> DataFrame:
    return spans.where(F.col("kind") == _COPY).select(*_SPAN_COLUMNS)


def _union_row_types(rows: DataFrame, other_rows: DataFrame) -> DataFrame:
    """Union two row types. ``_filter_not_null_and_sort`` separates them again by a column that only one type has."""
    return rows.unionByName(other_rows, allowMissingColumns=True)


def _filter_not_null_and_sort(
    rows: pa.RecordBatch, column: str, *order: str
) -> pa.RecordBatch:
    return rows.filter(rows[column].is_valid()).sort_by(
        [(name, "ascending") for name in order]
    )


def _assign_blocks(rows: DataFrame) -> DataFrame:
    """Add a ``block`` id that increases in document order. A document is never split across blocks."""
    partitioned = rows.repartitionByRange(*_DOCUMENT_KEYS).withColumn(
        "part", F.spark_partition_id().cast("long")
    )
    cumulative_bytes = F.sum(F.coalesce(F.length("text"), F.lit(1))).over(
        Window.partitionBy("part").orderBy(*_DOCUMENT_KEYS)
    )
    return partitioned.withColumn(
        "block", F.shiftleft("part", 32) + F.floor(cumulative_bytes / _BLOCK_BYTES)
    ).drop("part")


def _map_blocks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    def process_groups(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        for first, last in pairwise(bounds):
            yield from func(batch[first:last])

    return map_groups(rows, ["block"], process_groups, schema)


def _add_near_duplicate_spans(
    spans: DataFrame, blocks: DataFrame, rule: PassageMatchConfig, scratch: Scratch
) -> DataFrame:
    """Add spans for all passages that match an earlier passage but are not yet covered by ``spans``.

    For each repeated shingle, ``ranks`` holds the number of postings in a block and the number preceding it. Even the
    most frequent shingle therefore has one row per block, and each pass extracts only the postings in its rank range.
    """
    spark = spans.sparkSession
    segments = blocks.where(F.col("text").isNotNull()).drop("end")
    tried = 0
    with ScratchTable(spark) as ranks_table, ScratchTable(
        spark
    ) as probes_table, ScratchTable(spark) as keys_table:
        counts = _map_blocks(segments, partial(_count_postings, rule), _COUNT_SCHEMA)
        ranks = ranks_table.save(
            map_groups(counts, ["key"], _rank_blocks, _RANK_SCHEMA)
        )
        probes = _map_blocks(
            _union_row_types(blocks, ranks.where("before > 0")),
            partial(_build_probes, rule),
            _PROBE_SCHEMA,
        )
        while not (probes := probes_table.save(probes)).isEmpty():
            limit, num_parts = max(tried, 1) * _HOLDER_GROWTH, F.ceil(
                F.count("*") / _TILE_ROWS
            ).alias("parts")
            keys = keys_table.save(
                probes.groupBy("key").agg(F.max("earlier").alias("earlier"), num_parts)
            )
            ranks = ranks_table.save(
                ranks.drop("earlier", "parts")
                .join(keys, "key")
                .where("before < earlier")
            )
            ranks_in_range = ranks.where(
                (F.col("before") < limit) & (F.col("before") + F.col("holders") > tried)
            )
            postings = _map_blocks(
                _union_row_types(segments, ranks_in_range),
                partial(_extract_posting_contexts, rule, tried, limit),
                _POSTING_SCHEMA,
            )
            tiles = _tiles(probes, postings, keys, tried, limit)
            matches = _map_group_batches(
                tiles,
                ["key", "tile", "part"],
                partial(_match_tiles, rule),
                _MATCH_SCHEMA,
            )
            spans, tried = spans.union(scratch.save(matches)), limit
            pending_probes = probes.where(F.col("earlier") > tried)
            if pending_probes.isEmpty():
                break
            probes = map_groups(
                _union_row_types(pending_probes, _select_copy_spans(spans)),
                _DOCUMENT_KEYS,
                _filter_uncovered_probes,
                _PROBE_SCHEMA,
            )
    return spans


def _count_postings(
    rule: PassageMatchConfig, block: pa.RecordBatch
) -> Iterator[Columns]:
    keys = Tokens(as_bytes(block["text"]), rule).holders().keys
    bounds = find_run_offsets(keys)
    yield keys[bounds[:-1]], np.full(
        len(bounds) - 1, block["block"][0].as_py()
    ), np.diff(bounds)


def _rank_blocks(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
    key, block, posting_counts = columns_to_numpy(batch, "key", "block", "holders")
    groups = offsets_to_parent_indices(bounds)
    order = np.lexsort((block, groups))
    offsets = lengths_to_offsets(posting_counts[order])
    base_rank = offsets[:-1] - offsets[bounds[groups]]
    is_repeated = np.diff(offsets[bounds])[groups] > 1
    yield *(
        column[order[is_repeated]] for column in (key, block, posting_counts)
    ), base_rank[is_repeated]


def _build_probes(rule: PassageMatchConfig, block: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the text of each run of uncovered passages, with a lookup key and its count of ``earlier`` postings."""
    rows = _filter_not_null_and_sort(block, "start", *_DOCUMENT_KEYS, "start")
    documents, (start,) = offsets_to_parent_indices(
        find_run_offsets(*columns_to_numpy(rows, *_DOCUMENT_KEYS))
    ), columns_to_numpy(rows, "start")
    segment_rows = np.flatnonzero(rows["text"].is_valid())
    tokens = Tokens(as_bytes(rows["text"].take(segment_rows)), rule)
    earlier_counts = count_earlier_postings(
        tokens,
        documents[segment_rows],
        *columns_to_numpy(
            _filter_not_null_and_sort(block, "key", "key"), "key", "before"
        ),
    )
    passage_starts = tokens.passage_starts()
    segment_indices, *offsets = tokens.passage_extents(passage_starts)
    extents = Intervals(
        documents[segment_rows[segment_indices]],
        *(start[segment_rows[segment_indices]] + offset for offset in offsets),
    )
    probe_indices, runs = select_probe_tokens(
        tokens,
        earlier_counts,
        passage_starts[~_get_covered_intervals(rows, documents).contain(extents)],
    )
    yield tokens.keys[probe_indices], earlier_counts[
        probe_indices
    ], *_extract_span_texts(rows.take(segment_rows), runs)


def _filter_uncovered_probes(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[Columns]:
    documents = offsets_to_parent_indices(bounds)
    rows = np.flatnonzero(batch["text"].is_valid())
    probes = batch.take(rows).drop_columns("end")
    start = probes["start"].to_numpy()
    size = pc.binary_length(probes["text"]).to_numpy()
    yield probes.filter(
        ~_get_covered_intervals(batch, documents).contain(
            Intervals(documents[rows], start, start + size)
        )
    ).columns


def _get_covered_intervals(rows: pa.RecordBatch, documents: np.ndarray) -> Intervals:
    """Return the merged intervals covered by known copies (rows with a non-null ``end``) in each document."""
    copies = np.flatnonzero(rows["end"].is_valid())
    return Intervals(
        documents[copies], *columns_to_numpy(rows.take(copies), "start", "end")
    ).merged()


def _extract_span_texts(segments: pa.RecordBatch, spans: Intervals) -> Columns:
    """Return the document key, start offset and text of each span within the segments."""
    texts, (doc_id, version, start) = as_bytes(segments["text"]), columns_to_numpy(
        segments, *_DOCUMENT_KEYS, "start"
    )
    excerpts = pa.array(
        [texts[row][first:last] for row, first, last in zip(*spans, strict=True)],
        pa.binary(),
    )
    return (
        doc_id[spans.owners],
        version[spans.owners],
        start[spans.owners] + spans.starts,
        excerpts,
    )


def _extract_posting_contexts(
    rule: PassageMatchConfig, tried: int, limit: int, block: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the text around each posting of the requested keys whose rank is in ``[tried, limit)``."""
    key, base_rank, earlier_counts, num_parts = columns_to_numpy(
        _filter_not_null_and_sort(block, "key", "key"),
        "key",
        "before",
        "earlier",
        "parts",
    )
    if not len(key):
        return
    segments = _filter_not_null_and_sort(block, "text", *_DOCUMENT_KEYS, "start")
    tokens = Tokens(as_bytes(segments["text"]), rule)
    postings = tokens.holders(np.flatnonzero(find(key, tokens.keys)[1]))
    rows = np.searchsorted(key, postings.keys)
    rank = base_rank[rows] + postings.ranks
    in_range = (rank >= tried) & (rank < np.minimum(earlier_counts[rows], limit))
    yield postings.keys[in_range], rank[in_range], num_parts[
        rows[in_range]
    ], *_extract_span_texts(segments, tokens.surroundings(postings).take(in_range))


def _tiles(
    probes: DataFrame, postings: DataFrame, keys: DataFrame, tried: int, limit: int
) -> DataFrame:
    """Bucket each key's postings by ``tile`` and probes by ``part``, replicating each across the other's buckets."""
    last_tile = F.floor((F.least("earlier", F.lit(limit)) - 1) / _TILE_ROWS)
    common_columns = ["key", *_DOCUMENT_KEYS, "start", "text"]
    tiled_probes = lookup_join(
        probes, keys.select("key", "parts"), "key", row_id=["doc_id", "start"]
    ).select(
        *common_columns,
        F.lit(False).alias("is_holder"),
        F.explode(F.sequence(F.lit(tried // _TILE_ROWS), last_tile)).alias("tile"),
        F.pmod(F.xxhash64("doc_id", "start"), "parts").alias("part"),
    )
    tiled_postings = postings.select(
        *common_columns,
        F.lit(True).alias("is_holder"),
        F.floor(F.col("rank") / _TILE_ROWS).alias("tile"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
    )
    return tiled_probes.union(tiled_postings)


def _match_tiles(
    rule: PassageMatchConfig, rows: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[Columns]:
    """Yield copy and original spans for probe passages that match a posting from an earlier document."""
    rows = rows.take(
        np.lexsort(
            (*columns_to_numpy(rows, "start", "is_holder", "version", "doc_id"), tiles)
        )
    )
    doc_id, version, start, is_posting = columns_to_numpy(
        rows, *_DOCUMENT_KEYS, "start", "is_holder"
    )
    probes = np.flatnonzero(~is_posting)
    postings = np.flatnonzero(is_posting)
    posting_offsets = lengths_to_offsets(is_posting)
    tile_starts = posting_offsets[np.searchsorted(tiles, tiles)]
    side_tokens = (
        Tokens(as_bytes(rows["text"].take(side)), rule) for side in (probes, postings)
    )
    copies, originals = find_earliest_matches(
        *side_tokens,
        tile_starts[postings],
        tile_starts[probes],
        posting_offsets[probes] - tile_starts[probes],
    )
    pairs, pair_ids = np.unique(
        probes[copies.owners] * len(rows) + postings[originals.owners],
        return_inverse=True,
    )
    copy, source = np.divmod(pairs, len(rows))
    for kind, side, extents in ((_COPY, copy, copies), (_ORIGINAL, source, originals)):
        pair, *offsets = extents._replace(owners=pair_ids).merged()
        span = (
            doc_id[side[pair]],
            version[side[pair]],
            *(start[side[pair]] + offset for offset in offsets),
        )
        yield np.full(len(pair), kind), *span, doc_id[source[pair]]


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans. Pre-aggregation limits a heavily copied document to at most one row per word."""
    group_keys = [*_DOCUMENT_KEYS, "kind"]
    merge_aggs = [F.max("end").alias("end"), F.min("match").alias("match")]
    window = Window.partitionBy(group_keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.groupBy(*group_keys, "start")
        .agg(*merge_aggs)
        .withColumn("apart", F.col("start") > prev_max_end)
        .withColumn("chain", F.count_if("apart").over(window))
        .groupBy(*group_keys, "chain")
        .agg(F.min("start").alias("start"), *merge_aggs)
        .select(
            *_SPAN_COLUMNS,
            (F.col("kind") == _COPY).alias("is_copy"),
            F.col("match").alias("source_doc_id"),
        )
    )
