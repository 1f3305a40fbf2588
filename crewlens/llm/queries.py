"""Queries that apply each operator to a full table, stored as ``<name>.parquet`` in a source directory."""

from __future__ import annotations

import os
from datetime import datetime, time, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.defaults import RUN_DATE
from crewlens.llm.bpe import BytePairCodec, encode_and_decode
from crewlens.llm.decontamination import find_contamination
from crewlens.llm.language_id import identify_languages, train_language_model
from crewlens.llm.minhash import MinHash
from crewlens.llm.near_duplicates import group_near_duplicates
from crewlens.llm.neighbors import find_nearest_neighbors
from crewlens.llm.pseudo_likelihood import score_documents, train_masked_model
from crewlens.llm.quality import (
    GOOD,
    grade_documents,
    labels_to_grades,
    train_quality_model,
)
from crewlens.llm.substring_dedup import find_repeated_passages
from crewlens.llm.token_counts import UnigramCounter, count_tokens
from crewlens.llm.warc import page_columns, read_warc, write_warc
from crewlens.sources.scratch import create_temporary_folder

BPE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path on the submitting machine. The directory defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Find the benchmark items contained in each document and measure their overlap."""
    return find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Find exact or near-duplicate passages of at least 50 words across documents."""
    return find_repeated_passages(read_table(spark, source, "documents"))


def quality_grades(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's expected grade (0 = toxic, 1 = poor, 2 = good) and whether P(good) is at least 0.5."""
    docs = read_table(spark, source, "documents")
    graded_df = grade_documents(
        docs,
        train_quality_model(
            docs, labels_to_grades(read_table(spark, source, "labels"))
        ),
    )
    p_good = F.element_at("at_least", GOOD)
    return graded_df.select(
        "doc_id",
        "expected_grade",
        p_good.alias("tail_probability"),
        (p_good >= 0.5).alias("kept"),
    )


def embedding_neighbors(
    spark: SparkSession, source: str, *, every: int = 100
) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbors of each vector whose ID is divisible by ``every``."""
    embeddings_df = read_table(spark, source, "embeddings")
    return find_nearest_neighbors(
        embeddings_df, embeddings_df.where(F.col("vec_id") % every == 0)
    )


def bpe_round_trip(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token IDs and decoded text."""
    codec = BytePairCodec.from_file(tokenizer_file(BPE_VOCABULARY, tokenizer_dir))
    return encode_and_decode(read_table(spark, source, "documents"), codec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents by linking pairs with at least 85% similarity on three-word shingles."""
    return group_near_duplicates(
        read_table(spark, source, "documents"), MinHash(shingle_words=3, threshold=0.85)
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. A 20% split and all documents with a null ID are ``held_out`` of training."""
    docs = read_table(spark, source, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    predictions_df = identify_languages(
        docs, train_language_model(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def pseudo_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked language model trained on the full corpus."""
    docs = read_table(spark, source, "documents")
    return score_documents(docs, train_masked_model(docs))


def archived_pages(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read each page back from the verified archives.

    If ``output`` is not set, the archives are written to the shared directory and kept until the application ends.
    """
    output_dir = output or create_temporary_folder(spark).path
    write_warc(
        read_table(spark, source, "pages"),
        output_dir,
        datetime.combine(RUN_DATE, time(), timezone.utc),
    )
    return read_warc(spark, output_dir).select(page_columns())


def token_counts(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation under a SentencePiece vocabulary."""
    counter = UnigramCounter.from_file(tokenizer_file(PIECE_VOCABULARY, tokenizer_dir))
    return count_tokens(read_table(spark, source, "documents"), counter)
