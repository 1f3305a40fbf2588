"""Check physical plans for performance regressions that would only show up at scale."""

import re
from collections import Counter

import pytest

from crewlens.catalog import JOBS
from crewlens.defaults import RUN_DATE
from crewlens.plans.reports.publish import get_business_reports
from tests.support import NO_BROADCAST_SETTINGS, settings

# These queries only need aggregates from the fact tables.
AGGREGATING_QUERIES = [
    "department_engagement_rank",
    "department_scorecard",
    "department_performance_series",
    "employee_features",
    "employee_month_grid",
    "engagement_by_tenure",
    "engagement_decline_alerts",
    "no_recent_training",
    "quarter_end_snapshots",
    "reviewer_effectiveness",
    "run_sql",
    "training_vs_performance",
]


@pytest.fixture
def plan_of(spark, odd, capsys):
    def explain(name, sizes=NO_BROADCAST_SETTINGS):
        with settings(spark, {**sizes, "spark.sql.maxMetadataStringLength": "1000"}):
            JOBS[name](spark, odd.path).explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    """Return the set of columns read from each table, keyed by table name."""
    scans = re.findall(
        r"FileScan parquet .*/(\w+)\.parquet.*ReadSchema: struct<(.*)>", plan
    )
    return {
        table: set(re.findall(r"(\w+):", read_schema)) for table, read_schema in scans
    }


@pytest.mark.parametrize(
    "name",
    [
        *get_business_reports(RUN_DATE),
        "benefit_holder_attrition",
        "survey_participation",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_oversized_broadcast(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)
    # Running sums broadcast per-block offsets, whose size is bounded by the number of blocks.
    assert plan.count("BroadcastExchange") == (name == "running_engagement")


@pytest.mark.parametrize("name", AGGREGATING_QUERIES)
def test_fact_tables_are_aggregated_before_shuffle(plan_of, name):
    fact_scan = re.compile(
        r"/(performance_reviews|survey_responses|employee_training|employee_benefits)\.parquet"
    )
    stages = [
        stage for stage in plan_of(name).split("Exchange") if fact_scan.search(stage)
    ]
    assert stages and all(
        "Aggregate" in stage[: fact_scan.search(stage).start()] for stage in stages
    )


def test_unused_columns_are_pruned(plan_of):
    assert get_scanned_columns(plan_of("linear_fit")) == {
        "employees": {"employee_id"},
        "performance_reviews": {"review_id", "employee_id", "review_date", "score"},
        "employee_training": {"employee_id"},
    }
    assert get_scanned_columns(plan_of("engagement_by_tenure"))["survey_responses"] == {
        "employee_id",
        "engagement_score",
    }
    assert get_scanned_columns(plan_of("expand_training"))["hr_extract"] == {
        "employee_number",
        "training_times_last_year",
    }


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("no_recent_training", "GreaterThanOrEqual(enrollment_date,2024-08-15)"),
        ("employee_month_grid", "GreaterThanOrEqual(review_date,2024-02-01)"),
        ("performance_forecast", "LessThan(review_date,2025-08-01)"),
        ("run_sql", "GreaterThanOrEqual(score,4)"),
    ],
)
def test_predicates_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


def count_scans(plan):
    return Counter(re.findall(r"FileScan parquet .*/(\w+)\.parquet", plan))


def get_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange \w+partitioning\((.*)\)", plan)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "audit_unique",
        "audit_foreign_keys",
        "audit_not_null",
        "audit_lengths",
        "correlation_matrix",
    ],
)
def test_each_table_is_scanned_once(plan_of, name):
    assert set(count_scans(plan_of(name)).values()) == {1}


@pytest.mark.parametrize("name", ["audit_not_null", "audit_lengths"])
def test_count_only_audits_do_not_shuffle_rows(plan_of, name):
    assert not get_shuffle_keys(plan_of(name))


def test_duplicate_audit_hashes_comments_to_reduce_shuffle(plan_of):
    assert "sha2(cast(comments" in plan_of("audit_repeated_facts")


def test_running_average_shuffles_responses_only_for_window_and_sort(plan_of):
    shuffle_keys = get_shuffle_keys(plan_of("running_engagement"))
    assert [key for key in shuffle_keys if key[0] == "employee_id"] == [
        ["employee_id", "response_date", "response_id"],
        ["employee_id", "_block"],
    ]


def test_department_averages_are_broadcast_and_prefilter_reviews(plan_of):
    plan = plan_of("below_department_average", sizes={})
    assert re.search(r"score#\d+ as bigint\) < Subquery", plan)
    assert not re.search(r"SortMergeJoin \[department_id", plan)
