"""Corpus pipeline from raw documents to training tokens: quality filtering, deduplication, decontamination, encoding.

Every stage takes the Spark session, the previous stage's output, and the source table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.bpe import BytePairCodec, encode_and_decode
from crewlens.llm.decontamination import drop_contaminated
from crewlens.llm.near_duplicates import drop_near_duplicates
from crewlens.llm.quality import (
    GOOD,
    labels_to_grades,
    select_by_grade,
    train_quality_model,
)
from crewlens.llm.queries import BPE_VOCABULARY, read_table, tokenizer_file
from crewlens.llm.substring_dedup import remove_repeated_passages
from crewlens.llm.tasks import releasing_shuffles
from crewlens.sources.scratch import ScratchTable


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or that a classifier trained on ``labels`` rates as toxic or low quality."""
    model = train_quality_model(
        docs, labels_to_grades(read_table(spark, sf_dir, "labels"))
    )
    return select_by_grade(docs, model, GOOD)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates, linked by 80% similarity on five-word shingles."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each in its first document, and recompute ``n_chars``."""
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids, its token count, and whether the ids decode to the original text."""
    encoded_df = encode_and_decode(
        docs, BytePairCodec.from_file(tokenizer_file(BPE_VOCABULARY))
    )
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "lossless",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_table = ScratchTable(spark)
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = scratch_table.save(stage(spark, docs, sf_dir))
    return docs
