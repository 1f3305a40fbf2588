"""Jobs that write all ten warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.defaults import REVIEW_HISTORY_MONTHS, RUN_DATE, SEED
from crewlens.functions.arithmetic import coalesce_zero
from crewlens.functions.names import SYNTHETIC_NAME_POOLS, NamePools
from crewlens.operators.ordering import with_offsets
from crewlens.operators.profiling import profile_columns, union_all
from crewlens.plans.audits.constraints import enforce_constraints
from crewlens.plans.building import facts, lookups
from crewlens.plans.building.backfill import BACKFILL_COMMENT, ReviewWindow
from crewlens.plans.building.employees import (
    build_employees,
    with_pseudonyms,
    with_repaired_job_ids,
)
from crewlens.plans.building.extract import validate_and_split_extract
from crewlens.plans.building.reviewers import Roster
from crewlens.plans.shared import SURVEY_SCORES, with_labels
from crewlens.plans.writing import APPENDED_SUBMISSIONS
from crewlens.schema import (
    BENEFITS,
    DEPARTMENTS,
    EMPLOYEE_BENEFITS,
    EMPLOYEE_TRAINING,
    EMPLOYEES,
    JOB_ROLES,
    PERFORMANCE_REVIEWS,
    SURVEY_RESPONSES,
    SURVEYS,
    TRAINING_PROGRAMS,
    WAREHOUSE_TABLES,
    Table,
)
from crewlens.session import run_concurrently
from crewlens.sources.scratch import Scratch
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse


def build_warehouse(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
    seed: int = SEED,
    pools: NamePools = SYNTHETIC_NAME_POOLS,
    programs: Sequence[Sequence] = lookups.STARTER_PROGRAMS,
    benefits: Sequence[Sequence] = lookups.STARTER_BENEFITS,
) -> DataFrame:
    """Build the ten warehouse tables from the source's ``hr_extract`` and return a per-employee summary.

    Follows write-audit-publish: the audited tables are committed together with the quarantined extract rows. A
    build that is interrupted or fails an audit publishes nothing, and reruns are idempotent.
    """
    store = Store(spark, output)
    target = Warehouse(spark, lambda table: store.read(table.name))
    extract = validate_and_split_extract(
        Warehouse.open(spark, source).hr_extract, store
    )
    window = ReviewWindow(run_date, REVIEW_HISTORY_MONTHS)

    def write(table: Table, df: DataFrame) -> DataFrame:
        return store.replace(table.name, table.conform(df.select(table.columns)))

    def write_lookup(table: Table) -> DataFrame:
        return write(table, lookups.derive_lookup(table, extract, save=scratch.save))

    def write_employees() -> None:
        departments, jobs = run_concurrently(
            spark, partial(write_lookup, DEPARTMENTS), partial(write_lookup, JOB_ROLES)
        )
        pseudonymized = with_pseudonyms(
            build_employees(extract, departments, jobs), pools
        )
        write(EMPLOYEES, with_repaired_job_ids(pseudonymized, extract, jobs))

    def write_facts() -> None:
        # Department ids are assigned in name order, so sorting by name gives the same roster order as sorting by id.
        employees = extract.withColumnsRenamed(
            {"employee_number": "employee_id", "department": "department_id"}
        )
        fact_plan, roster, surveys_df, programs_df, benefits_df = run_concurrently(
            spark,
            lambda: scratch.save(_build_fact_plan(extract, window, seed)),
            lambda: Roster(employees, scratch.save),
            lambda: write(SURVEYS, lookups.create_engagement_survey(spark, run_date)),
            lambda: write(
                TRAINING_PROGRAMS,
                lookups.create_static_lookup(spark, TRAINING_PROGRAMS, programs),
            ),
            lambda: write(
                BENEFITS, lookups.create_static_lookup(spark, BENEFITS, benefits)
            ),
        )
        response_id = [(F.col("responses_before") + 1).alias("response_id")]
        training_id = [facts.enrollment_id("trainings_before")]
        benefit_id = [facts.enrollment_id("benefits_before")]
        run_concurrently(
            spark,
            lambda: write(
                PERFORMANCE_REVIEWS,
                _build_reviews(fact_plan, roster, window, run_date, seed),
            ),
            lambda: write(
                SURVEY_RESPONSES,
                facts.generate_responses(
                    fact_plan, surveys_df, run_date, seed, response_id
                ),
            ),
            lambda: write(
                EMPLOYEE_TRAINING,
                facts.generate_training_enrollments(
                    fact_plan, programs_df, run_date, seed, training_id
                ),
            ),
            lambda: write(
                EMPLOYEE_BENEFITS,
                facts.generate_benefit_enrollments(
                    fact_plan, benefits_df, run_date, seed, benefit_id
                ),
            ),
        )

    with Scratch(spark) as scratch:
        run_concurrently(spark, write_employees, write_facts)
    enforce_constraints(target)
    store.drop(APPENDED_SUBMISSIONS)
    store.commit()
    return _build_employee_summary(target, run_date)


def store_tables(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Copy the ten tables losslessly, register them as views, and return a profile of every stored column.

    Nothing is written if any table fails schema validation. Writing a warehouse back to its own location
    consolidates each table's files into a single directory.
    """
    hr = Warehouse.open(spark, source)
    store = Store(spark, output)
    validated_dfs = run_concurrently(
        spark, *[partial(hr.verified, table) for table in WAREHOUSE_TABLES]
    )
    tables_to_write = zip(WAREHOUSE_TABLES, validated_dfs, strict=True)
    run_concurrently(
        spark,
        *[partial(store.replace, table.name, df) for table, df in tables_to_write],
    )
    store.commit()
    target = Warehouse.open(spark, store.folder)
    target.register_views()
    names = [table.name for table in WAREHOUSE_TABLES]
    return union_all(
        profile_columns(target[name]).select(F.lit(name).alias("table_name"), "*")
        for name in names
    )


def _build_fact_plan(extract: DataFrame, window: ReviewWindow, seed: int) -> DataFrame:
    """Return each employee's source metrics and row offset in each fact table.

    Row counts are known up front, so ids are assigned as facts are generated and each fact is written only once.
    """
    metric_cols = [
        *facts.SURVEY_SCORE_MAPPING,
        "performance_rating",
        "training_times_last_year",
    ]
    employees = extract.select(
        F.col("employee_number").alias("employee_id"), *metric_cols
    )
    counts = {
        "responses_before": F.lit(1),
        "reviews_before": F.size("months") + 1,
        "trainings_before": F.greatest("training_times_last_year", F.lit(0)),
        "benefits_before": facts.benefit_count(seed),
    }
    fact_plan = with_offsets(
        employees.withColumn("months", window.earlier_sampled_months(seed)),
        ["employee_id"],
        counts,
    )
    # Each valid extract row maps to exactly one employee, so there are no duplicates to distinguish.
    return fact_plan.withColumns({"copies": F.lit(1), "copy": F.lit(1)})


def _build_reviews(
    fact_plan: DataFrame,
    roster: Roster,
    window: ReviewWindow,
    run_date: date,
    seed: int,
) -> DataFrame:
    """Build each employee's backfilled reviews and run-date review, with ids in date order."""
    first_id = F.col("reviews_before") + 1
    ratings = fact_plan.join(roster.choices(allow_self=True), "employee_id")
    last_id = (first_id + F.size("months")).alias("review_id")
    assignments = fact_plan.join(roster.pick(seed, allow_self=False), "employee_id")
    backfilled = assignments.select(
        "*", F.posexplode("months").alias("position", "month")
    ).select(
        (first_id + F.col("position")).alias("review_id"),
        "employee_id",
        "reviewer_id",
        F.lit(BACKFILL_COMMENT).alias("comments"),
        window.generated_review(seed, F.col("month")).alias("review"),
    )
    initial_reviews = facts.generate_initial_reviews(
        ratings, roster, run_date, seed, [last_id]
    )
    return initial_reviews.unionByName(
        backfilled.select("*", "review.*").drop("review")
    )


def _build_employee_summary(hr: Warehouse, run_date: date) -> DataFrame:
    initial_score = F.max(
        F.when(F.col("review_date") == F.lit(run_date), F.col("score"))
    ).alias("initial_score")
    employee_metrics = [
        hr.survey_responses.select("employee_id", *SURVEY_SCORES),
        hr.performance_reviews.groupBy("employee_id").agg(
            initial_score, F.count("*").alias("review_rows")
        ),
        hr.employee_training.groupBy("employee_id").agg(
            F.count("*").alias("training_rows")
        ),
        hr.employee_benefits.groupBy("employee_id").agg(
            F.count("*").alias("benefit_rows")
        ),
    ]
    summary = with_labels(hr, hr.employees)
    for metrics in employee_metrics:
        summary = summary.join(metrics, "employee_id", "left")
    return summary.select(
        "employee_id",
        "department_id",
        "department_name",
        "job_id",
        "job_title",
        *SURVEY_SCORES,
        "initial_score",
        *[
            coalesce_zero(count_col).alias(count_col)
            for count_col in ("training_rows", "benefit_rows", "review_rows")
        ],
    )
