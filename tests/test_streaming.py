"""Streams must end where the batch queries do, whatever the batches and wherever they are stopped."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from crewlens import Store
from crewlens.schema import PERFORMANCE_REVIEWS, REVIEW_INBOX
from crewlens.streaming.inbox import stream_review_intake, stream_submission_windows
from crewlens.streaming.performance import (
    stream_latest_review,
    stream_monthly_performance,
)
from crewlens.streaming.runner import deduplicate_stream, read_stream, run_stream
from crewlens.streaming.sentiment import stream_department_sentiment
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    DEFINITIONS,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_records,
    settings,
    collect_tuples,
    warehouse,
)


@pytest.fixture
def deliver(tmp_path):
    """Call to add a file of rows to the arrivals; returns their folder."""
    folder = tmp_path / "arrivals"
    folder.mkdir()

    def add(table, rows):
        draft = tmp_path / "draft.parquet"
        pq.write_table(make_arrow_table(table.name, rows), draft)
        draft.rename(folder / f"{len(list(folder.iterdir()))}.parquet")
        return str(folder)

    return add


@pytest.fixture
def survive_two_stops(spark, deliver, stop_at_commit):
    """Run a job over an odd table in three batches, stopping it once just before a commit and once just after."""

    def run(table, job):
        rows = make_edge_case_tables()[table.name]
        for part in range(3):
            folder = deliver(table, rows[part::3])
        for commit, after_effect in ((2, False), (1, True)):
            stop_at_commit(commit, after_effect)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                job(read_stream(spark, folder, table, files_per_batch=1))
        return job(read_stream(spark, folder, table, files_per_batch=1))

    return run


def test_review_intake(spark, odd, output, survive_two_stops):
    result = survive_two_stops(
        REVIEW_INBOX,
        lambda arrivals: stream_review_intake(spark, odd.path, arrivals, output),
    )
    assert_matches_sql(result, odd, DEFINITIONS["submission_verdicts"])
    accepted = Store(spark, output).read("accepted_submissions")
    assert accepted.schema == REVIEW_INBOX.struct
    assert_rows(
        accepted.drop("received_at"),
        odd.rows(
            "SELECT * EXCLUDE (received_at, verdict) FROM {{judged_submissions}} WHERE verdict = 'accepted'"
        ),
    )


def test_monthly_performance(spark, odd, output, survive_two_stops, as_if_large):
    result = survive_two_stops(
        REVIEW_INBOX,
        lambda arrivals: stream_monthly_performance(spark, odd.path, arrivals, output),
    )
    assert_matches_sql(result, odd, DEFINITIONS["live_monthly_performance"])


def test_latest_review(spark, odd, output, survive_two_stops):
    result = survive_two_stops(
        PERFORMANCE_REVIEWS,
        lambda arrivals: stream_latest_review(spark, arrivals, output),
    )
    assert_matches_sql(result, odd, DEFINITIONS["current_reviews"])


def test_submission_windows_follow_utc_days(spark, odd, output, survive_two_stops):
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        result = survive_two_stops(
            REVIEW_INBOX,
            lambda arrivals: stream_submission_windows(spark, arrivals, output),
        )
    assert_matches_sql(result, odd, DEFINITIONS["submission_windows"])


def test_a_correction_moves_a_review_and_a_stale_one_does_not(spark, deliver, output):
    hr = warehouse(
        spark,
        performance_reviews=make_records(
            "review_id review_date score", (1, date(2025, 1, 9), 2)
        ),
    )

    def correct(submission, hour, month, score):
        received = datetime(2025, 8, 1, hour, tzinfo=timezone.utc)
        correction = (submission, received, 1, date(2025, month, 9), score)
        rows = make_records(
            "submission_id received_at review_id review_date score", correction
        )
        return collect_tuples(
            stream_monthly_performance(spark, hr, deliver(REVIEW_INBOX, rows), output)
        )

    assert correct(submission=5, hour=12, month=2, score=4) == [
        (date(2025, 2, 1), 4.0, 1)
    ]
    hr = warehouse(spark)  # only the first batch reads the source's reviews
    assert correct(submission=9, hour=11, month=3, score=1) == [
        (date(2025, 2, 1), 4.0, 1)
    ]
    assert correct(submission=6, hour=12, month=2, score=None) == [
        (date(2025, 2, 1), None, 1)
    ]


def test_forty_batches_leave_few_folders(spark, deliver, output):
    for number in range(40):
        folder = deliver(PERFORMANCE_REVIEWS, [{"review_id": number}])
    store, folders = Store(spark, output), []

    def route(batch):
        store.route(batch, F.lit("ids"), {"ids": ["review_id"]}, append=True)
        folders.append(len(store.paths("ids")))

    run_stream(
        "ids",
        read_stream(spark, folder, PERFORMANCE_REVIEWS, files_per_batch=1),
        store,
        route,
    )
    assert (len(folders), max(folders), folders[-1]) == (40, 11, 5)
    assert_rows(Store(spark, output).read("ids"), [(number,) for number in range(40)])


def test_with_an_interval_a_stream_keeps_running(spark, deliver, output):
    def arrive(review_id):
        review = {
            "review_id": review_id,
            "employee_id": 7,
            "review_date": date(2025, 1, review_id),
        }
        return deliver(PERFORMANCE_REVIEWS, [review])

    def wait_for_commit(version):
        deadline = time.monotonic() + 120
        while Store(spark, output).version < version:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            stream_latest_review, spark, arrive(1), output, interval="1 second"
        )
        try:
            wait_for_commit(1)
            arrive(2)
            wait_for_commit(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_tuples(running.result().select("review_id", "reviews")) == [(2, 2)]


def test_tables_exist_before_anything_arrives(spark, odd, deliver, tmp_path):
    nothing = str(tmp_path / "arrivals")
    assert stream_review_intake(spark, odd.path, nothing).isEmpty()
    assert stream_department_sentiment(spark, odd.path, nothing).isEmpty()
    assert stream_latest_review(spark, nothing).isEmpty()
    assert stream_submission_windows(spark, nothing).isEmpty()
    assert_rows(
        stream_monthly_performance(spark, odd.path, nothing),
        odd.rows("FROM {{monthly_performance}}"),
    )


def test_a_stream_refuses_to_go_on_without_its_checkpoint(spark, deliver, output):
    store = Store(spark, output)
    store.notes["current_reviews.last_batch"] = 4
    store.commit()
    with pytest.raises(RuntimeError, match="is gone"):
        stream_latest_review(spark, deliver(PERFORMANCE_REVIEWS, []), output)


def test_a_flood_of_one_message_is_thinned_before_the_only_state_store(spark, tmp_path):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 100 != 1, F.col("id"))
    spark.range(600, numPartitions=2).select(key.alias("key")).write.parquet(
        str(tmp_path / "arrivals")
    )
    stream = spark.readStream.schema("key long").parquet(str(tmp_path / "arrivals"))
    received = []
    writer = deduplicate_stream(stream, "key").writeStream.foreachBatch(
        lambda rows, _: received.extend(rows.collect())
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        query = (
            writer.option("checkpointLocation", str(tmp_path / "state"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    expected = {0, None, *(n for n in range(600) if n % 3 and n % 100 != 1)}
    (state,) = query.recentProgress[0].stateOperators
    assert {row.key for row in received} == expected
    assert len(received) == state.numRowsTotal == len(expected)
    assert state.customMetrics["numDroppedDuplicateRows"] <= 4
