"""Test queries on the sample tables against reference SQL, brute force, tiktoken and held-out labels."""

import hashlib
import zlib

import numpy as np
import pytest

from crewlens.llm import queries
from tests.llm.test_neighbors import compute_recall
from tests.support import DEFINITIONS, assert_matches_sql


@pytest.fixture(scope="module")
def corpus(sample):
    for name in ("documents", "benchmark", "pages", "labels", "embeddings"):
        sample.relation(
            f"CREATE OR REPLACE VIEW {name} AS FROM '{sample.path}/{name}.parquet'"
        )
    return sample


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_duplicate_groups", "archived_pages"]
)
def test_query_matches_reference_sql(spark, corpus, name):
    assert_matches_sql(
        getattr(queries, name)(spark, corpus.path), corpus, DEFINITIONS[name]
    )


def test_each_long_exact_duplicate_is_one_repeated_passage(spark, corpus):
    duplicate_spans = corpus.rows(
        """SELECT doc_id, 0, strlen(text) FROM documents WHERE len(string_split(text, ' ')) >= 50
           QUALIFY doc_id > min(doc_id) OVER (PARTITION BY text)"""
    )
    actual = {
        span[:3]
        for span in queries.repeated_passages(spark, corpus.path)
        .where("is_copy")
        .collect()
    }
    assert duplicate_spans and actual >= set(duplicate_spans)


def test_quality_filter_meets_accuracy_target(spark, corpus):
    is_kept_by_id = dict(
        queries.quality_grades(spark, corpus.path).select("doc_id", "kept").collect()
    )
    assert sorted(is_kept_by_id) == corpus.values(
        "SELECT doc_id FROM documents ORDER BY 1"
    )
    labels = corpus.rows("SELECT doc_id, quality = 1 AND toxic = 0 FROM labels")
    assert (
        np.mean([is_kept_by_id[doc_id] == is_good for doc_id, is_good in labels])
        >= 0.95
    )


def test_neighbor_search_meets_recall_target(spark, corpus):
    matrix = np.array(corpus.values("SELECT embedding FROM embeddings ORDER BY vec_id"))
    actual = queries.embedding_neighbors(spark, corpus.path, every=50).collect()
    assert compute_recall(actual, matrix, range(0, len(matrix), 50)) >= 0.95


def test_token_digests_match_tiktoken(spark, corpus, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = corpus.rows("SELECT doc_id, text FROM documents")
    encoded = [(doc_id, text, library.encode_ordinary(text)) for doc_id, text in docs]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text, ids in encoded
    ]
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, corpus.path).collect())
    ) == sorted(expected)


def test_predicts_languages_for_held_out_documents(spark, corpus):
    labels = dict(corpus.rows("SELECT doc_id, lang FROM documents"))
    predictions = queries.document_languages(spark, corpus.path).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )
