"""Test the pipeline end to end on a corpus that exercises every stage."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

import pytest

import corpus_pipeline
from crewlens.sources.literal import literal_table
from tests.llm.support import (
    make_documents,
    replace_words,
    record_grouped_row_counts,
    make_edge_case_rows,
    generate_text,
    generate_variants,
)
from tests.llm.test_quality import make_graded_text

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 30)


def write_source(spark, source_dir, rows):
    make_documents(spark, rows).write.parquet(f"{source_dir}/documents.parquet")
    labels = [(n, int(n % 3 != 1), int(n % 3 == 0)) for n in range(600)]
    literal_table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{source_dir}/labels.parquet"
    )
    literal_table(spark, [(0, ITEM)], "item_id long, text string").write.parquet(
        f"{source_dir}/benchmark.parquet"
    )
    return source_dir


@contextmanager
def losing_shuffle_output(spark):
    """Simulate losing all executors by discarding all shuffle output once during every third job."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    affected_jobs = set()

    def inject_shuffle_loss():
        while not stop_event.wait(0.02):
            if (
                target_jobs := {
                    job for job in status_tracker.getActiveJobsIds() if job % 3 == 0
                }
                - affected_jobs
            ):
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_jobs.update(target_jobs)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    stages = [
        status_tracker.getStageInfo(stage)
        for job in affected_jobs
        for stage in status_tracker.getJobInfo(job).stageIds
    ]
    assert any(stage and stage.currentAttemptId for stage in stages)


@pytest.mark.parametrize("conditions", [nullcontext, losing_shuffle_output])
def test_applies_every_stage_and_preserves_clean_documents(
    spark, output, codec, conditions
):
    clean_docs = {
        1000: generate_text("a", 200),
        1001: f"{generate_text('b', 90)} {PASSAGE}",
    }
    dirty_docs = {
        1002: clean_docs[1000],
        1003: replace_words(clean_docs[1000], 100),
        1004: f"{PASSAGE} {generate_text('c', 90)}",
        1005: f"{generate_text('d', 90)} {ITEM} {generate_text('e', 20)}",
        1006: f"{generate_text('f', 90)} grxnkish",
    }
    rows = [
        *((n, make_graded_text(n)) for n in range(600)),
        *clean_docs.items(),
        *dirty_docs.items(),
        *make_edge_case_rows(),
    ]
    source_dir = write_source(spark, output, rows)
    with conditions(spark):
        result = corpus_pipeline.run(spark, source_dir).collect()

    texts = {
        row.doc_id: "".join(codec.decode_stream(row.token_ids))
        for row in result
        if row.doc_id in range(2000)
    }
    assert texts == {n: make_graded_text(n) for n in range(2, 600, 3)} | clean_docs | {
        1004: f" {generate_text('c', 90)}"
    }
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0 for row in result
    )
    assert [row.doc_id for row in result].count(9005) == 1


def test_empty_corpus(spark, output):
    assert corpus_pipeline.run(spark, write_source(spark, output, [])).isEmpty()


def test_deduplicating_passage_variants_uses_fewer_rows_than_words(spark, monkeypatch):
    # Each synthetic document contains its own variant of the same passage.
    texts = [
        f"start{n} {variant} end{n}"
        for n, variant in enumerate(generate_variants("notice", 200))
    ]
    row_counts = record_grouped_row_counts(monkeypatch)
    result = corpus_pipeline.cut_repeated_passages(
        spark, make_documents(spark, enumerate(texts)), ""
    ).collect()
    assert len(result) == len(texts)
    assert sum(row.n_chars < len(texts[row.doc_id]) for row in result) > 150
    assert max(row_counts) < sum(len(text.split()) for text in texts)
