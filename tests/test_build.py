"""Tests for the randomized build steps and the end-to-end warehouse build."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest

from crewlens import Store, Warehouse
from crewlens.defaults import RUN_DATE
from crewlens.functions.names import NamePools
from crewlens.functions.periods import month_start
from crewlens.plans.audits.constraints import ConstraintViolation, audit_unique
from crewlens.plans.building import backfill, facts, reviewers
from crewlens.plans.building.employees import (
    load_employees,
    pseudonymize_names,
    repair_job_ids,
)
from crewlens.plans.building.warehouse import build_warehouse
from crewlens.plans.intake.reviews import append_reviews
from crewlens.schema import (
    ALL_TABLES,
    COMPLETION_STATUSES,
    EMPLOYEE_BENEFITS,
    FACT_TABLES,
    WAREHOUSE_TABLES,
)
from tests.support import (
    DEFINITIONS,
    assert_matches_sql,
    assert_rows,
    assert_uniform,
    make_records,
    settings,
    collect_tuples,
    warehouse,
)

WINDOW = [month_start(RUN_DATE, offset) for offset in range(-18, 1)]


def get_recent_dates(num_days):
    return {RUN_DATE - timedelta(days=n) for n in range(num_days)}


def brute_force_reviewer_candidates(employees, allow_self):
    """Map each employee ID to its selection basis and candidate reviewers, given (id, department, level) rows."""
    levels_by_department = defaultdict(dict)
    for employee_id, department, level in employees:
        if department is not None:
            levels_by_department[department][employee_id] = level
    result = {}
    for employee_id, department, level in employees:
        levels = levels_by_department[department]
        seniors = {
            other_id
            for other_id, other_level in levels.items()
            if None not in (level, other_level) and other_level > level
        }
        peers = {
            other_id for other_id in levels if allow_self or other_id != employee_id
        }
        result[employee_id] = (
            ("senior", seniors) if seniors else ("peer" if peers else "none", peers)
        )
    return result


def get_reviewer_candidates(dataset, allow_self):
    employees = dataset.rows(
        "SELECT employee_id, department_id, job_level FROM employees"
    )
    return brute_force_reviewer_candidates(employees, allow_self)


@pytest.mark.parametrize(
    ("pick", "allow_self"),
    [(reviewers.pick_reviewer, True), (reviewers.pick_other_reviewer, False)],
)
def test_reviewers_are_selected_from_eligible_candidates(
    spark, dataset, pick, allow_self
):
    expected = get_reviewer_candidates(dataset, allow_self)
    assignments = pick(spark, dataset.path).collect()
    assert_rows(
        [(row.employee_id, row.basis, row.candidates) for row in assignments],
        [
            (employee_id, basis, len(candidates))
            for employee_id, (basis, candidates) in expected.items()
        ],
    )
    assert all(
        row.reviewer_id in (expected[row.employee_id][1] or {None})
        for row in assignments
    )


def test_senior_reviewer_selection_is_uniform(spark):
    employees_df = spark.range(4004).selectExpr(
        "id as employee_id", "1 as department_id", "if(id < 4, 5, 1) as job_level"
    )
    juniors_df = (
        reviewers.Roster(employees_df)
        .pick(1, allow_self=False)
        .where("employee_id >= 4")
    )
    assert_uniform(Counter(row.reviewer_id for row in juniors_df.collect()).values(), 4)


def test_peer_reviewer_selection_is_uniform_and_excludes_self(spark):
    roster = reviewers.Roster(
        spark.range(4).selectExpr(
            "id as employee_id", "1 as department_id", "1 as job_level"
        )
    )
    trials_df = (
        roster.choices(allow_self=False)
        .where("employee_id = 1")
        .selectExpr("*", "explode(sequence(1, 900)) n")
    )
    peer_counts = Counter(
        row.reviewer_id for row in roster.draw(trials_df, 1, "peer", ["n"]).collect()
    )
    assert set(peer_counts) == {0, 2, 3}
    assert_uniform(peer_counts.values(), 3)


def test_survey_responses(spark, dataset):
    responses_df = facts.load_survey_responses(spark, dataset.path)
    assert_matches_sql(
        responses_df.drop("response_date"), dataset, DEFINITIONS["extract_answers"]
    )
    assert {row.response_date for row in responses_df.collect()} <= get_recent_dates(
        180
    )


def test_no_responses_without_a_current_survey(spark, odd):
    assert facts.load_survey_responses(
        spark, odd.path, run_date=date(2031, 1, 1)
    ).isEmpty()


def test_initial_reviews(spark, dataset):
    reviews_df = facts.load_initial_reviews(spark, dataset.path)
    assert_matches_sql(
        reviews_df.drop("reviewer_id"), dataset, DEFINITIONS["extract_ratings"]
    )
    candidates = get_reviewer_candidates(dataset, allow_self=True)
    assert all(
        row.reviewer_id in (candidates[row.employee_id][1] or {None})
        for row in reviews_df.collect()
    )


def test_training_enrollments(spark, dataset):
    rows = facts.expand_training(spark, dataset.path).collect()
    assert_rows(
        [row[:2] for row in rows], dataset.rows(DEFINITIONS["extract_enrollments"])
    )
    assert {row.training_id for row in rows} == set(
        dataset.values("SELECT training_id FROM training_programs")
    )
    assert {row.enrollment_date for row in rows} <= get_recent_dates(365)
    assert {row.completion_status for row in rows} <= set(COMPLETION_STATUSES)


def test_benefit_enrollments(spark, dataset, output):
    enrollments_by_employee = dict(
        facts.expand_benefits(spark, dataset.path, output).collect()
    )
    assert sorted(enrollments_by_employee) == dataset.values(
        "SELECT employee_id FROM employees ORDER BY 1"
    )
    assert {len(enrollments) for enrollments in enrollments_by_employee.values()} <= {
        1,
        2,
        3,
    }
    benefits_df = Store(spark, output).read("employee_benefits")
    assert benefits_df.schema == EMPLOYEE_BENEFITS.struct
    rows = benefits_df.collect()
    assert sorted(row.record_id for row in rows) == list(range(1, len(rows) + 1))
    assert_rows(
        [row[1:] for row in rows],
        [
            (employee_id, *entry)
            for employee_id, entries in enrollments_by_employee.items()
            for entry in entries
        ],
    )
    assert {row.benefit_id for row in rows} == set(
        dataset.values("SELECT benefit_id FROM benefits")
    )
    assert {row.enrollment_date for row in rows} <= get_recent_dates(1460)


def test_generated_facts_match_expected_distributions(spark, sample):
    responses = facts.load_survey_responses(spark, sample.path).collect()
    assert_uniform(Counter(row.response_date for row in responses).values(), 180)
    training = facts.expand_training(spark, sample.path).collect()
    num_programs = len(sample.rows("FROM training_programs"))
    assert_uniform(
        Counter((row.training_id, row.completion_status) for row in training).values(),
        num_programs * 3,
    )
    assert_uniform(Counter(row.enrollment_date for row in training).values(), 365)
    benefit_enrollments = [
        row.enrollments for row in facts.expand_benefits(spark, sample.path).collect()
    ]
    assert_uniform(Counter(map(len, benefit_enrollments)).values(), 3)
    status_counts = Counter(
        entry.status for entries in benefit_enrollments for entry in entries
    )
    assert set(status_counts) == {"Active", "Cancelled"}
    assert status_counts["Active"] / status_counts.total() == pytest.approx(
        0.85, abs=0.02
    )
    months = backfill.sample_months(spark, sample.path).collect()
    assert {row.month_start for row in months} == set(WINDOW)
    assert_uniform(Counter(row.month_start for row in months).values(), 19)
    assert_uniform(
        Counter(Counter(row.employee_id for row in months).values()).values(), 3
    )


def test_empty_lookups_produce_null_ids(spark, odd):
    source = Warehouse.open(spark, odd.path)
    hr = Warehouse.of(spark, employees=source.employees, hr_extract=source.hr_extract)
    assert {row.training_id for row in facts.expand_training(spark, hr).collect()} == {
        None
    }
    benefit_rows = facts.expand_benefits(spark, hr).collect()
    assert {entry.benefit_id for row in benefit_rows for entry in row.enrollments} == {
        None
    }


def test_small_and_large_lookup_paths_produce_same_samples(spark, odd, monkeypatch):
    expected = facts.expand_training(spark, odd.path).collect()
    monkeypatch.setattr(facts, "SHORT_LOOKUP_ROWS", 2)
    assert_rows(facts.expand_training(spark, odd.path), expected)


@pytest.mark.parametrize(
    "job",
    [
        facts.load_survey_responses,
        facts.load_initial_reviews,
        facts.expand_training,
        facts.expand_benefits,
        backfill.backfill_reviews,
    ],
)
def test_sampling_depends_on_seed_not_partitioning(spark, odd, job):
    hr = Warehouse.open(spark, odd.path)
    expected = job(spark, hr).collect()
    repartitioned = Warehouse.of(
        spark, **{table.name: hr[table.name].repartition(3) for table in ALL_TABLES}
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert_rows(job(spark, repartitioned), expected)
    assert sorted(map(repr, job(spark, hr, seed=1).collect())) != sorted(
        map(repr, expected)
    )


def test_backfill(spark, dataset, output):
    reviewed_months = defaultdict(set)
    for employee_id, review_date in dataset.rows(
        "SELECT employee_id, review_date FROM performance_reviews"
    ):
        reviewed_months[employee_id].add(month_start(review_date))
    candidates = get_reviewer_candidates(dataset, allow_self=False)

    plan = backfill.backfill_reviews(spark, dataset.path, output).collect()
    assert sorted(row.employee_id for row in plan) == sorted(candidates)
    for (
        employee_id,
        num_reviewed_months,
        sampled_months,
        reviewer_id,
        added_reviews,
    ) in plan:
        assert num_reviewed_months == len(reviewed_months[employee_id] & set(WINDOW))
        assert 2 <= len(sampled_months) <= 4 and sampled_months == sorted(
            set(sampled_months) & set(WINDOW)
        )
        assert reviewer_id in (candidates[employee_id][1] or {None})
        assert [month_start(review.review_date) for review in added_reviews] == sorted(
            set(sampled_months) - reviewed_months[employee_id]
        )
        assert all(
            review_date.day <= 28
            and period == f"{review_date:%Y-%m}"
            and 1 <= score <= 5
            for review_date, period, score in added_reviews
        )
    employee_months = [
        (row.employee_id, month) for row in plan for month in row.sampled_months
    ]
    assert_rows(backfill.sample_months(spark, dataset.path), employee_months)

    existing_rows = dataset.rows("FROM performance_reviews")
    first_id = max((row[0] for row in existing_rows), default=0) + 1
    new_rows = [
        (row.employee_id, row.reviewer_id, *review)
        for row in sorted(plan)
        for review in row.added
    ]
    expected = existing_rows + [
        (review_id, *row, "Auto-generated review")
        for review_id, row in enumerate(new_rows, first_id)
    ]
    assert_rows(Store(spark, output).read("performance_reviews"), expected)


def test_backfill_is_idempotent_across_restarts_and_reruns(
    spark, odd, output, stop_at_commit
):
    with pytest.raises(stop_at_commit(1)):
        backfill.backfill_reviews(spark, odd.path, output)
    num_added = sum(
        len(row.added)
        for row in backfill.backfill_reviews(spark, odd.path, output).collect()
    )
    assert not any(
        row.added
        for row in backfill.backfill_reviews(spark, odd.path, output).collect()
    )
    assert (
        Store(spark, output).read("performance_reviews").count()
        == len(odd.rows("FROM performance_reviews")) + num_added
    )


@pytest.mark.parametrize(
    ("job", "changed", "flag"),
    [
        (pseudonymize_names, ["first_name", "last_name", "email"], "renamed"),
        (repair_job_ids, ["job_id"], "repaired"),
    ],
)
def test_updates_preserve_other_columns_and_are_idempotent(
    spark, odd, output, job, changed, flag
):
    replacements = ", ".join(f"result.{column} AS {column}" for column in changed)
    expected_sql = f"""SELECT employees.* REPLACE ({replacements})
                   FROM employees JOIN ({DEFINITIONS[job.__name__]}) AS result USING (employee_id)"""
    for is_first_run in (True, False):
        assert job(spark, odd.path, output).where(flag).isEmpty() != is_first_run
        assert_matches_sql(Store(spark, output).read("employees"), odd, expected_sql)


def test_duplicate_lookup_names_do_not_duplicate_employees(spark):
    hr = warehouse(
        spark,
        hr_extract=make_records("employee_number department", (7, "Sales")),
        departments=make_records(
            "department_id department_name", (5, "Sales"), (3, "Sales")
        ),
    )
    assert collect_tuples(
        load_employees(spark, hr).select("employee_id", "department_id")
    ) == [(7, 3)]


def test_rejected_extract_rows_are_quarantined_with_all_columns(spark, odd, output):
    load_employees(spark, odd.path, output)
    quarantine_df = Store(spark, output).read("extract_quarantine")
    assert_matches_sql(
        quarantine_df, odd, "FROM {{judged_extract}} WHERE verdict <> 'accepted'"
    )
    assert {row.verdict for row in quarantine_df.collect()} == {
        "missing_number",
        "conflicting_number",
        "too_long",
    }


def test_build_warehouse(spark, dataset, output):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    summary = build_warehouse(spark, dataset.path, output).collect()
    assert set(checkpoint_dir.iterdir()) == checkpoints_before
    assert_rows(
        [row[:9] for row in summary], dataset.rows(DEFINITIONS["built_employees"])
    )
    assert all(
        1 <= row.benefit_rows <= 3 and 2 <= row.review_rows <= 5 for row in summary
    )

    hr = Warehouse.open(spark, output)
    assert all(hr[table.name].schema == table.struct for table in WAREHOUSE_TABLES)
    assert {row.violations for row in audit_unique(spark, output).collect()} == {0}
    assert collect_tuples(hr.surveys) == [(1, "Engagement", 3, 2025)]
    assert (hr.training_programs.count(), hr.benefits.count()) == (3, 5)
    assert hr.employees.where(
        "first_name like 'First%' or last_name like 'Last%'"
    ).isEmpty()
    employees = collect_tuples(
        hr.employees.select("employee_id", "department_id", "job_level")
    )
    candidates = {
        is_initial: brute_force_reviewer_candidates(employees, allow_self=is_initial)
        for is_initial in (True, False)
    }
    reviews = hr.performance_reviews.collect()
    for table in FACT_TABLES:
        rows = sorted(hr[table.name].select("employee_id", table.key).collect())
        assert [key for _, key in rows] == list(range(1, len(rows) + 1))
    assert all(
        r.reviewer_id
        in (candidates[r.review_date == RUN_DATE][r.employee_id][1] or {None})
        for r in reviews
    )


def test_build_is_atomic_and_deterministic(spark, odd, output):
    def read_snapshot():
        hr = Warehouse.open(spark, output)
        return {
            table.name: sorted(hr[table.name].collect()) for table in WAREHOUSE_TABLES
        }

    build_warehouse(spark, odd.path, output)
    initial_snapshot = read_snapshot()
    with pytest.raises(ConstraintViolation, match="employees.last_name"):
        build_warehouse(
            spark,
            odd.path,
            output,
            seed=1,
            pools=NamePools(["A"], ["B"], ["C"], ["D" * 51]),
        )
    assert read_snapshot() == initial_snapshot
    appended = append_reviews(spark, odd.path, output).collect()
    build_warehouse(spark, odd.path, output)
    assert read_snapshot() == initial_snapshot
    assert appended
    assert_rows(append_reviews(spark, odd.path, output), appended)
