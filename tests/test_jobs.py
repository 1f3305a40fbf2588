"""Tests for batch job outputs, including failure recovery and idempotent reruns."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crewlens import Store, Warehouse
from crewlens.cli import build_parser, main
from crewlens.plans.analysis.exports import department_kpis, publish_analysis
from crewlens.plans.analysis.refresh import refresh_employee_features
from crewlens.plans.intake.reviews import append_reviews, merge_review_corrections
from crewlens.plans.intake.staff import merge_extract
from crewlens.plans.reports.adhoc import run_sql
from crewlens.plans.reports.publish import get_business_reports, publish_reports
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    DEFINITIONS,
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_records,
    with_read_counter,
    collect_tuples,
    warehouse,
    write_dataset,
)

REPORTS = list(get_business_reports(date.min))


def test_restart_publishes_only_missing_reports(spark, odd, output, monkeypatch):
    def raise_connection_error(*args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            "crewlens.plans.reports.performance.latest_review", raise_connection_error
        )
        publish_reports(spark, odd.path, output)
    partial_store = Store(spark, output)
    assert [name for name in REPORTS if name not in partial_store] == ["latest_review"]

    publish_reports(spark, odd.path, output)
    complete_store = Store(spark, output)
    assert complete_store.version == partial_store.version + 1
    for name in REPORTS:
        assert_matches_sql(complete_store.read(name), odd, f"FROM {{{{{name}}}}}")

    future_row_counts = dict(
        publish_reports(spark, odd.path, output, run_date=date(2040, 1, 1)).collect()
    )
    assert future_row_counts["no_recent_training"] == len(
        odd.rows("FROM employees SEMI JOIN departments USING (department_id)")
    )


def test_fingerprint_changes_when_file_is_rewritten_with_same_size(spark, tmp_path):
    def write_and_fingerprint(score):
        pq.write_table(
            make_arrow_table("performance_reviews", [{"review_id": 1, "score": score}]),
            part_file,
        )
        return (
            part_file.stat().st_size,
            Warehouse.open(spark, str(tmp_path)).fingerprint(),
        )

    part_file = tmp_path / "performance_reviews.parquet" / "part-0.parquet"
    part_file.parent.mkdir()
    (old_size, old_fingerprint), (new_size, new_fingerprint) = write_and_fingerprint(
        3
    ), write_and_fingerprint(4)
    assert old_size == new_size and old_fingerprint != new_fingerprint


def test_completed_run_is_not_resumed(spark, empty, output):
    for _ in range(2):
        publish_reports(spark, empty.path, output)
    assert Store(spark, output).version == 2 * len(REPORTS)


def test_repeated_export_leaves_one_copy_at_fixed_path(spark, odd, output):
    for _ in range(2):
        department_kpis(spark, odd.path, output)
    names = []
    for path in Path(output, "dept_kpis").rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            names += [(record["department_name"],) for record in csv.DictReader(file)]
    assert_rows(names, odd.rows("SELECT department_name FROM {{department_kpis}}"))
    assert len(Store(spark, output).unused_paths()) == 1


def test_files_match_table_when_source_and_output_share_directory(spark, tmp_path):
    data_dir = write_dataset(tmp_path, make_edge_case_tables()).path
    assert not append_reviews(spark, data_dir, data_dir).isEmpty()
    assert append_reviews(spark, data_dir, data_dir).isEmpty()
    merge_review_corrections(spark, data_dir, data_dir)
    parquet_df = spark.read.parquet(
        *Store(spark, data_dir).paths("performance_reviews"), mergeSchema=True
    )
    assert_rows(
        parquet_df, Warehouse.open(spark, data_dir).performance_reviews.collect()
    )


def test_publish_analysis_overwrites_exports(spark, odd, empty, output):
    publish_analysis(spark, empty.path, output)
    publish_analysis(spark, odd.path, output)
    store = Store(spark, output)
    for table, definition in {
        "analytic_dataset": "employee_features",
        "dept_kpis": "department_kpis",
        "performance_trend_monthly": "performance_trend",
        "correlations": "correlation_matrix",
        "table_counts": "table_counts",
        "describe_columns": "describe_columns",
    }.items():
        assert_matches_sql(store.read(table), odd, f"FROM {{{{{definition}}}}}")


def test_append_reviews_is_idempotent(spark, odd, output, stop_at_commit):
    with pytest.raises(stop_at_commit(1)):
        append_reviews(spark, odd.path, output)
    assert not append_reviews(spark, odd.path, output).isEmpty()
    assert append_reviews(spark, odd.path, output).isEmpty()
    store = Store(spark, output)
    reviews_sql = "FROM performance_reviews UNION ALL SELECT * EXCLUDE submission_id FROM {{append_reviews}}"
    assert_matches_sql(store.read("performance_reviews"), odd, reviews_sql)
    rejected_sql = """SELECT submission_id, verdict FROM {{judged_submissions}}
                 WHERE verdict <> 'accepted' AND review_id IS NULL"""
    assert_matches_sql(
        store.read("refused_submissions").select("submission_id", "verdict"),
        odd,
        rejected_sql,
    )


def test_merge_review_corrections_is_atomic(spark, odd, output, stop_at_commit):
    store = Store(spark, output)
    store.replace(
        "performance_reviews", Warehouse.open(spark, odd.path).performance_reviews
    )
    store.commit()
    with pytest.raises(stop_at_commit(1)):
        merge_review_corrections(spark, odd.path, output)
    assert_matches_sql(
        Store(spark, output).read("performance_reviews"),
        odd,
        "FROM performance_reviews",
    )
    for _ in range(2):
        merge_review_corrections(spark, odd.path, output)
        merged_df = Store(spark, output).read("performance_reviews")
        assert_matches_sql(
            merged_df, odd, "SELECT * EXCLUDE action FROM {{merge_review_corrections}}"
        )
    rejected_sql = "SELECT submission_id FROM {{judged_submissions}} WHERE verdict <> 'accepted' AND review_id IS NOT NULL"
    assert_matches_sql(
        Store(spark, output).read("refused_submissions").select("submission_id"),
        odd,
        rejected_sql,
    )


def test_merge_extract_is_idempotent(spark, odd, output, stop_at_commit):
    def read_snapshot():
        return [
            sorted(collect_tuples(Store(spark, output).read(name)))
            for name in ("departments", "job_roles", "employees")
        ]

    with pytest.raises(stop_at_commit(1)):
        merge_extract(spark, odd.path, output)
    assert_matches_sql(
        merge_extract(spark, odd.path, output), odd, DEFINITIONS["merge_extract"]
    )
    first_snapshot = read_snapshot()
    assert first_snapshot[0] == [
        *odd.rows("FROM departments ORDER BY 1"),
        (2**35 + 1, "New"),
        (2**35 + 2, "d" * 100),
    ]
    assert {row.action for row in merge_extract(spark, odd.path, output).collect()} == {
        "unchanged",
        "absent",
    }
    assert read_snapshot() == first_snapshot


def test_features_are_independent_of_batching_and_order(
    spark, odd, output, stop_at_commit
):
    hr = Warehouse.open(spark, odd.path)

    def ingest_batch(batch_id, num_batches=3):
        fact_tables = ("performance_reviews", "employee_training", "survey_responses")
        batch = {
            name: hr[name].where(
                F.pmod(F.hash(hr[name].columns[0]), F.lit(num_batches)) == batch_id
            )
            for name in fact_tables
        }
        return refresh_employee_features(
            spark, hr, Warehouse.of(spark, **batch), output
        )

    ingest_batch(2)
    with pytest.raises(stop_at_commit(1)):
        ingest_batch(0)
    ingest_batch(1, num_batches=2)
    for batch_id in (0, 2, 1, 0):
        features_df = ingest_batch(batch_id)
    assert_matches_sql(features_df, odd, DEFINITIONS["current_features"])


def test_refresh_upserts_only_changes_and_deletes_removed_employees(
    spark, output, monkeypatch
):
    def refresh(employee_ids, *enrollments):
        hr = warehouse(
            spark,
            employees=[{"employee_id": employee_id} for employee_id in employee_ids],
        )
        batch = warehouse(
            spark, employee_training=make_records("record_id employee_id", *enrollments)
        )
        return refresh_employee_features(spark, hr, batch, output).select(
            "employee_id", "trainings_count"
        )

    monkeypatch.setattr("crewlens.sources.key_ranges.ROWS_PER_FILE", 1)
    refresh([1, 2], (1, 1), (2, 2))
    paths_before = Store(spark, output).paths("current_features")
    assert_rows(
        refresh([1, 2, 3], (2, 2), (3, 2), (3, 2), (4, 99)), [(1, 1), (2, 2), (3, 0)]
    )
    upserted_df = spark.read.parquet(
        *set(Store(spark, output).paths("current_features")).difference(paths_before)
    )
    assert_rows(upserted_df.select("employee_id"), [(2,), (3,)])
    assert_rows(refresh([1, 3], (5, 2)), [(1, 1), (3, 0)])
    assert_rows(refresh([1, 2, 3], (2, 2)), [(1, 1), (2, 1), (3, 0)])


def test_refresh_reads_batch_once_and_employees_twice(spark, output):
    for record_id in (1, 2):
        enrollments = make_records("record_id employee_id", (record_id, 1))
        hr = warehouse(
            spark,
            employees=make_records("employee_id", [1], [2]),
            employee_training=enrollments,
        )
        (employees_df, employee_reads), (training_df, training_reads) = (
            with_read_counter(hr.employees),
            with_read_counter(hr.employee_training),
        )
        hr = Warehouse.of(spark, employees=employees_df, employee_training=training_df)
        features_df = refresh_employee_features(spark, hr, hr, output)
    assert_rows(features_df.select("employee_id", "trainings_count"), [(1, 2), (2, 0)])
    assert (training_reads.value, employee_reads.value) == (1, 2 * 2)


def test_refresh_ignores_facts_with_null_or_unknown_employee_ids(
    spark, output, as_if_large
):
    hr = warehouse(
        spark,
        employees=make_records("employee_id", [1], [1], [2], [None]),
        employee_training=make_records(
            "record_id employee_id", (1, 1), (1, 1), (None, 1), (2, None), (3, 9)
        ),
        performance_reviews=make_records(
            "review_id employee_id score", (1, 1, 3), (1, 1, 4), (2, None, 5), (3, 9, 5)
        ),
    )
    for _ in range(2):
        features_df = refresh_employee_features(spark, hr, hr, output)
        actual_df = features_df.select(
            "employee_id", "latest_perf_score", "trainings_count"
        )
        assert_rows(actual_df, [(1, 4, 1), (2, None, 0), (None, None, 0)])
        assert_rows(Store(spark, output).read("counted_enrollments"), [(1, 1)])


@pytest.mark.parametrize(
    "name", ["Sales", "x' OR '1'='1", "back\\slash\\", ":name", 'a "quoted", name']
)
def test_run_sql_binds_parameters_as_literals(spark, odd, name):
    sql = "SELECT department_name FROM departments WHERE department_name = :name;"
    actual_df = run_sql(spark, odd.path, sql, {"name": name})
    assert collect_tuples(actual_df) == [
        row
        for row in odd.rows("SELECT department_name FROM departments")
        if row == (name,)
    ]


def test_run_sql_preserves_order_and_allows_trailing_comment(spark, odd):
    sql = "SELECT employee_id FROM employees ORDER BY 1 DESC -- highest first"
    assert collect_tuples(run_sql(spark, odd.path, sql)) == odd.rows(sql)


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT count(*) FROM employees; -- all",
        "DESCRIBE employees",
        "SHOW TABLES",
        "EXPLAIN SELECT 1",
        "/* explain it */ explain formatted WITH x AS (SELECT 1) SELECT * FROM x;",
    ],
)
def test_run_sql_accepts_read_only_statements(spark, odd, sql):
    assert run_sql(spark, odd.path, sql).collect()


def test_run_sql_error_names_missing_parameter(spark, odd):
    with pytest.raises(ValueError, match=":level"):
        run_sql(spark, odd.path, "SELECT * FROM employees WHERE job_level = :level")


@pytest.mark.parametrize(
    "sql",
    [
        "DROP VIEW employees",
        "SET a = b",
        "WITH x AS (SELECT 1) INSERT INTO surveys SELECT * FROM x",
        "SELECT 1); DROP VIEW (x",
        "SELECT 1) UNION (SELECT 2",
        "FROM surveys INSERT INTO a SELECT * INSERT INTO b SELECT *",
        "EXECUTE IMMEDIATE 'DROP VIEW employees'",
        "EXPLAIN DROP VIEW employees",
        "RESET;",
        "WITH x AS (SELECT 1) FROM x -- ;\nINSERT INTO surveys SELECT *;",
        "BEGIN DROP VIEW employees; END",
    ],
)
def test_run_sql_rejects_non_query_statements(spark, odd, sql):
    with pytest.raises(ValueError, match="read-only"):
        run_sql(spark, odd.path, sql)


def test_cli_runs_job_and_saves_result(spark, odd, output, capsys):
    equivalent_cutoff_args = ["--run-date", "2025-08-16", "--days", "366"]
    main(
        [
            "no_recent_training",
            "--source",
            odd.path,
            *equivalent_cutoff_args,
            "--save",
            output,
            "--csv",
        ]
    )
    assert "full_name" in capsys.readouterr().out
    assert_matches_sql(
        Store(spark, output).read("no_recent_training"),
        odd,
        DEFINITIONS["no_recent_training"],
    )


def test_cli_requires_output_for_jobs_that_write(capsys):
    assert "training_slope_bootstrap" in build_parser().format_help()
    with pytest.raises(SystemExit):
        main(["build_warehouse", "--source", "anywhere"])
    assert "--output" in capsys.readouterr().err
