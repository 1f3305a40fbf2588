"""Near-duplicate document detection with b-bit MinHash.

1. Sketch every document in a single scan and deduplicate documents with identical shingle sets.
2. Bucket documents by LSH band and compare their packed signatures to find candidate pairs.
3. Shuffle the texts of each candidate cluster together once and verify pairs on their full shingle sets.
4. Compute connected components over the verified pairs and the identical shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewlens.llm.arrays import mix64, offsets_to_parent_indices, sum_segments
from crewlens.llm.linking import assign_component_ids, find_spanning_edges
from crewlens.llm.minhash import MinHash
from crewlens.llm.tasks import (
    Columns,
    select_id_and_text,
    map_batches,
    map_texts,
    matrix_column,
    columns_to_numpy,
    releasing_shuffles,
    iter_text_batches,
    deduplicate_documents,
)
from crewlens.llm.words import Words
from crewlens.operators.joins import lookup_join
from crewlens.sources.scratch import Scratch, materialize

# Target block sizes for pairwise comparison. Larger buckets and clusters are split, which does not affect results.
_BLOCK_SIGNATURES = 1000
_BLOCK_TEXTS = 400
_BLOCK_SHINGLES = 300_000


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least the threshold.
    ``component_id`` is the minimum id in the connected component. Texts are split on ASCII whitespace with A-Z
    lowercased, and a text shorter than the shingle size forms a single shingle.

    Null texts and texts without words have no edges. Neither do rows with a null id, which are kept with a null
    component. Rows that share an id form a single node with the edges of all their texts.
    """
    spark = docs.sparkSession
    with releasing_shuffles(spark), Scratch(spark) as scratch:
        sketches = scratch.save(_build_sketches(docs, minhash))
        valid_sketches = sketches.where(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        distinct_sets = scratch.save(_deduplicate_shingle_sets(valid_sketches))

        candidate_edges = find_spanning_edges(
            _build_lsh_buckets(distinct_sets, scratch), minhash.signature_test, scratch
        )
        clusters = _join_cluster_texts(
            assign_component_ids(candidate_edges, scratch), distinct_sets, docs, scratch
        )
        verified_edges = find_spanning_edges(
            clusters,
            minhash.exact_test,
            scratch,
            partial(_prune_low_overlap_members, minhash, scratch),
        )

        representatives = distinct_sets.where(F.col("copies") > 1).select(
            "fingerprint", "id"
        )
        exact_matches = lookup_join(
            valid_sketches.select("fingerprint", "doc_id"),
            representatives,
            "fingerprint",
            row_id="doc_id",
        )
        components = assign_component_ids(
            verified_edges.union(exact_matches.select("doc_id", "id")), scratch
        ).toDF("doc_id", "lowest")
        component_id = F.coalesce("lowest", "doc_id")
        return materialize(
            lookup_join(
                sketches, components, "doc_id", "left", row_id="fingerprint"
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                F.equal_null(component_id, "doc_id").alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by ``group_near_duplicates`` with all columns, deduplicated on id and text."""
    duplicate_ids = materialize(
        group_near_duplicates(docs, minhash)
        .where(~F.col("kept"))
        .select("doc_id")
        .distinct()
    )
    unique_docs = deduplicate_documents(docs)
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(texts: list[bytes]) -> Columns:
        shingles, offsets = Words(texts).shingle_sets(minhash.shingle_words)
        min_hashes = minhash.minima(shingles, offsets)
        fingerprints = np.c_[
            sum_segments(shingles, offsets, np.uint64),
            sum_segments(mix64(shingles), offsets, np.uint64),
        ]
        return (
            np.diff(offsets),
            [row.tobytes() for row in fingerprints],
            matrix_column(minhash.band_keys(min_hashes)),
            [row.tobytes() for row in minhash.signatures(min_hashes)],
        )

    return map_texts(
        docs,
        sketch_batch,
        "n_shingles long, fingerprint binary, bands array<long>, signature binary",
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    sketch_columns = [
        F.first(name).alias(name) for name in ("n_shingles", "bands", "signature")
    ]
    return sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), *sketch_columns
    )


def _build_lsh_buckets(sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the signatures in each bucket of two or more members, deduplicating identical buckets across bands."""
    band_entries = sketches.select("id", F.explode("bands").alias("band"))
    buckets = band_entries.groupBy("band").agg(
        F.bit_xor(F.xxhash64("id")).alias("members"), F.count("*").alias("size")
    )
    candidate_buckets = buckets.where(F.col("size") > 1).select(
        "band", F.xxhash64("members", "size").alias("group"), "size"
    )
    members = (
        lookup_join(band_entries, scratch.save(candidate_buckets), "band", row_id="id")
        .drop("band")
        .repartition("id")
        .distinct()
    )
    signatures = sketches.select("id", F.col("signature").alias("payload"))
    return members.join(signatures, "id").withColumn(
        "blocks", F.ceil(F.col("size") / _BLOCK_SIGNATURES)
    )


def _join_cluster_texts(
    clusters: DataFrame, sketches: DataFrame, docs: DataFrame, scratch: Scratch
) -> DataFrame:
    members = clusters.toDF("id", "group")
    n_blocks = F.ceil(
        F.greatest(F.count("*") / _BLOCK_TEXTS, F.sum("n_shingles") / _BLOCK_SHINGLES)
    )
    cluster_sizes = (
        members.join(sketches, "id")
        .groupBy("group")
        .agg(F.count("*").alias("size"), n_blocks.alias("blocks"))
    )
    members_with_sizes = scratch.save(
        lookup_join(members, cluster_sizes, "group", row_id="id")
    )
    texts = deduplicate_documents(select_id_and_text(docs)).dropna()
    return (
        texts.select("doc_id", F.col("text").cast("binary"))
        .toDF("id", "payload")
        .join(members_with_sizes, "id")
    )


def _prune_low_overlap_members(
    minhash: MinHash, scratch: Scratch, members: DataFrame
) -> DataFrame:
    """Drop members of large clusters that have too many shingles found in no other member.

    Such a text cannot reach the similarity threshold even against the cluster's shortest text. Counting shingles
    avoids pairwise comparison of templated pages that are all similar but fall below the threshold.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_batches(batches):
            hashes, offsets = Words(texts).shingle_sets(minhash.shingle_words)
            columns, parent_indices = [
                *columns_to_numpy(batch, "group", "row"),
                np.diff(offsets),
            ], offsets_to_parent_indices(offsets)
            yield *(column[parent_indices] for column in columns), hashes.view(np.int64)

    keyed_members = members.withColumn("row", F.xxhash64("id", "payload"))
    min_length = F.min("length").alias("length")
    texts = keyed_members.select("group", "row", F.col("payload").alias("text"))
    shingles = map_batches(
        texts, explode_shingles, "group long, row long, length long, shingle long"
    )
    shingle_stats = shingles.groupBy("group", "shingle").agg(
        F.when(F.count("*") == 1, F.min("row")).alias("row"), min_length
    )
    unshared_counts = scratch.save(
        shingle_stats.groupBy("group", "row").agg(
            F.count("*").alias("unshared"), min_length
        )
    )
    member_stats = lookup_join(
        unshared_counts,
        unshared_counts.groupBy("group").agg(F.min("length").alias("shortest")),
        "group",
        row_id="row",
    )
    max_jaccard = F.try_divide(
        F.col("length") - F.col("unshared"), F.col("shortest") + F.col("unshared")
    )
    return scratch.save(
        keyed_members.join(
            member_stats.where(max_jaccard < minhash.threshold),
            ["group", "row"],
            "left_anti",
        ).drop("row")
    )
