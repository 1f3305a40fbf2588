"""Test reports and audits against hand-computed results."""

from datetime import date, timedelta

from crewlens.defaults import RUN_DATE
from crewlens.plans.analysis.features import employee_features
from crewlens.plans.audits import constraints, conventions
from crewlens.plans.reports import attrition, engagement, performance, programs
from tests.support import assert_rows, make_records, warehouse

MAY, JUNE = date(2025, 5, 9), date(2025, 6, 9)
SALES = make_records("department_id department_name", (1, "Sales"))


def make_employees(count, **overrides):
    """Build employee records with IDs from 1, defaulting to Ada Lee in Sales unless overridden per column."""
    defaults = {
        "first_name": "Ada",
        "last_name": "Lee",
        "department_id": 1,
        "job_id": 1,
    }
    return [
        {
            "employee_id": n + 1,
            **defaults,
            **{name: values[n] for name, values in overrides.items()},
        }
        for n in range(count)
    ]


def make_records_with_ids(id_column, columns, *rows):
    return make_records(
        f"{id_column} {columns}",
        *[(row_id, *row) for row_id, row in enumerate(rows, 1)],
    )


def test_latest_review_keeps_ties_and_features_break_ties_by_highest_id(spark):
    reviews = make_records_with_ids(
        "review_id",
        "employee_id review_date score",
        (1, JUNE, 4),
        (1, JUNE, 2),
        (1, MAY, 5),
    )
    hr = warehouse(
        spark,
        departments=SALES,
        employees=make_employees(1),
        performance_reviews=reviews,
    )
    assert_rows(
        performance.latest_review(spark, hr),
        [(1, "Ada Lee", "Sales", JUNE, score) for score in (2, 4)],
    )
    assert_rows(employee_features(spark, hr).select("latest_perf_score"), [(2,)])


def test_departments_are_ranked_by_rounded_average(spark):
    scores = {1: [None], 2: [3] * 249 + [4], 3: [3] * 249 + [2], 4: [2, 3]}
    hr = warehouse(
        spark,
        departments=make_records_with_ids("department_id", "department_name", *"ABCD"),
        employees=make_employees(4, department_id=[1, 2, 3, 4]),
        survey_responses=make_records(
            "employee_id engagement_score", *[(n, s) for n in scores for s in scores[n]]
        ),
    )
    expected = [("A", None, 1), ("B", 3.0, 2), ("C", 3.0, 2), ("D", 2.5, 4)]
    assert_rows(engagement.department_engagement_rank(spark, hr), expected)
    assert_rows(
        engagement.department_sentiment(spark, hr),
        [
            ("A", None, None, 1),
            ("B", 3.0, None, 250),
            ("C", 3.0, None, 250),
            ("D", 2.5, None, 2),
        ],
    )


def test_null_tenure_falls_in_highest_bucket(spark):
    hr = warehouse(
        spark,
        job_roles=make_records("job_id job_title", (1, "Clerk")),
        employees=make_employees(5, years_at_company=[1, 2, 4, 5, None]),
        survey_responses=make_records(
            "employee_id engagement_score", *[(n, n) for n in range(1, 6)]
        ),
    )
    expected = [
        ("Clerk", "0-1", 1.0, 1),
        ("Clerk", "2-4", 2.5, 2),
        ("Clerk", "5+", 4.5, 2),
    ]
    assert_rows(engagement.engagement_by_tenure(spark, hr), expected, ordered=True)


def test_lists_every_review_strictly_below_department_average(spark):
    reviews = make_records_with_ids(
        "review_id", "employee_id score", *[(1, score) for score in (1, 1, 3, 5, 5)]
    )
    hr = warehouse(
        spark,
        departments=SALES,
        employees=make_employees(1),
        performance_reviews=reviews,
    )
    assert_rows(
        performance.below_department_average(spark, hr),
        [(1, "Ada Lee", "Sales", 1)] * 2,
    )


def test_surveyed_not_reviewed_deduplicates_responders(spark):
    hr = warehouse(
        spark,
        survey_responses=make_records("employee_id", (1,), (1,), (2,), (None,)),
        performance_reviews=make_records("employee_id", (2,), (None,)),
    )
    assert_rows(engagement.surveyed_not_reviewed(spark, hr), [(1,)])


def test_running_average_ignores_nulls_and_breaks_date_ties_by_id(spark):
    columns = "employee_id response_date engagement_score"
    responses = make_records_with_ids(
        "response_id", columns, (1, MAY, 4), (1, MAY, None), (1, MAY, 1), (9, MAY, 5)
    )
    actual_df = engagement.running_engagement(
        spark, warehouse(spark, employees=make_employees(2), survey_responses=responses)
    )
    assert_rows(
        actual_df.select("running_avg_engagement"),
        [(4.0,), (4.0,), (2.5,)],
        ordered=True,
    )


def test_unused_programs_and_benefits_are_reported(spark):
    hr = warehouse(
        spark,
        training_programs=make_records_with_ids(
            "training_id", "title", ["Used"], ["Unused"]
        ),
        employee_training=make_records_with_ids("record_id", "training_id", [1], [1]),
        benefits=make_records_with_ids(
            "benefit_id", "benefit_name", ["Used"], ["Unused"]
        ),
        employee_benefits=make_records_with_ids(
            "record_id",
            "benefit_id status",
            (1, "Active"),
            (1, "Active"),
            (1, "active"),
        ),
    )
    assert_rows(
        programs.top_training_programs(spark, hr),
        [("Used", 2), ("Unused", 0)],
        ordered=True,
    )
    assert_rows(
        programs.benefit_adoption(spark, hr),
        [("Used", 3, 2, 66.67), ("Unused", 0, 0, None)],
        ordered=True,
    )


def test_attrition_counts_only_exact_yes_values(spark):
    hr = warehouse(
        spark,
        departments=SALES,
        employees=make_employees(3, attrition=["Yes", "yes", None]),
    )
    assert_rows(attrition.attrition_by_department(spark, hr), [("Sales", 1, 3, 33.33)])


def test_score_distribution_has_separate_null_and_total_rows(spark):
    def count_by_bucket(*scores):
        hr = warehouse(
            spark, performance_reviews=[{"score": score} for score in scores]
        )
        return performance.score_distribution(spark, hr).select("score_bucket", "cnt")

    assert_rows(count_by_bucket(3, 3, None), [("3", 2), ("ALL", 1), ("ALL", 3)])
    assert_rows(count_by_bucket(), [("ALL", 0)])


def test_recent_training_uses_inclusive_365_day_lookback(spark):
    rows = [
        (n, RUN_DATE - timedelta(days_ago))
        for n, days_ago in ((1, 365), (2, 366), (3, -1))
    ]
    enrollments = make_records("employee_id enrollment_date", *rows)
    hr = warehouse(
        spark,
        departments=SALES,
        employees=make_employees(3),
        employee_training=enrollments,
    )
    assert_rows(programs.no_recent_training(spark, hr), [(2, "Ada Lee", "Sales")])


def test_average_scores_by_month_reviewer_and_trained_employee(spark):
    columns = "employee_id reviewer_id review_date score"
    reviews = make_records_with_ids(
        "review_id",
        columns,
        (1, 2, MAY, 1),
        (1, 2, MAY, 2),
        (1, 2, MAY, 2),
        (2, 3, JUNE, 5),
    )
    enrollments = make_records_with_ids("record_id", "employee_id", [1], [1], [3])
    hr = warehouse(
        spark,
        employees=make_employees(3),
        performance_reviews=reviews,
        employee_training=enrollments,
    )
    assert_rows(
        performance.monthly_performance(spark, hr),
        [(date(2025, 5, 1), 1.67, 3), (date(2025, 6, 1), 5.0, 1)],
    )
    assert_rows(
        performance.reviewer_effectiveness(spark, hr), [(2, 5, 1.67), (3, None, 5.0)]
    )
    assert_rows(
        programs.training_vs_performance(spark, hr), [(1, 2, 1.67), (3, 1, None)]
    )


def test_audits_count_constraint_violations(spark):
    genders = ["é" * 20, "é" * 21, "", None]
    employees = make_employees(
        4, employee_id=[1, 1, 1, None], job_id=[None, 7, 7, None], gender=genders
    )
    hr = warehouse(spark, departments=SALES, employees=employees)
    for audit, expected in {
        constraints.audit_unique: ("employee_id", 2),
        constraints.audit_not_null: ("employee_id", 1),
        constraints.audit_foreign_keys: ("job_id", 2),
        constraints.audit_lengths: ("gender", 1),
    }.items():
        assert_rows(
            audit(spark, hr)
            .where("violations > 0")
            .select("column_name", "violations"),
            [expected],
        )


def test_duplicate_audit_compares_full_comment_text(spark):
    comments = ["x" * 30_000, "x" * 30_000, "x" * 29_999 + "y", None, None, None, ""]
    hr = warehouse(
        spark,
        performance_reviews=make_records_with_ids(
            "review_id", "comments", *zip(comments)
        ),
    )
    assert_rows(
        conventions.audit_repeated_facts(spark, hr).where("checked > 0"),
        [("performance_reviews", 7, 3, 3)],
    )
