"""Test large near-duplicate groups that span many blocks and tiles. All text is synthetic."""

from crewlens.llm import substring_dedup
from crewlens.llm.substring_dedup import find_repeated_passages
from tests.llm.support import (
    make_documents,
    record_grouped_row_counts,
    sort_rows,
    generate_variants,
)


def test_near_duplicate_group_uses_fewer_rows_than_words_and_splitting_preserves_results(
    spark, monkeypatch
):
    texts = generate_variants("form", 200)

    def collect_duplicate_spans():
        spans_df = find_repeated_passages(make_documents(spark, enumerate(texts)))
        return sort_rows(spans_df.where("is_copy").drop("source_doc_id").collect())

    with monkeypatch.context() as patch:
        row_counts = record_grouped_row_counts(patch)
        baseline = collect_duplicate_spans()
    assert len(baseline) > 150
    assert max(row_counts) < sum(len(text.split()) for text in texts)
    monkeypatch.setattr(substring_dedup, "_TILE_ROWS", 4)
    monkeypatch.setattr(substring_dedup, "_BLOCK_BYTES", 2000)
    assert collect_duplicate_spans() == baseline
