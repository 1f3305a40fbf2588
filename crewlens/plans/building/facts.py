"""Generate survey response, review and enrollment facts from the HR extract.

The extract has one value per employee for each metric and no history, so dates, reviewers, programs and statuses
are randomly generated. Output is deterministic for a given input, run date and seed. Expressions passed as
``keep`` are evaluated on the generated rows and prepended to the output columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.defaults import RUN_DATE, SEED
from crewlens.functions.constants import constant_array
from crewlens.functions.draws import KeyedRandom
from crewlens.functions.periods import quarter_of
from crewlens.operators.expand import repeat_rows
from crewlens.operators.joins import lookup_join
from crewlens.operators.ordering import add_row_numbers, with_offsets
from crewlens.plans.building.lookups import ENGAGEMENT_SURVEY
from crewlens.plans.building.reviewers import Roster
from crewlens.schema import COMPLETION_STATUSES, EMPLOYEE_BENEFITS, ID
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse

# Maps the extract's satisfaction columns to survey score columns.
SURVEY_SCORE_MAPPING = {
    "environment_satisfaction": "engagement_score",
    "job_satisfaction": "satisfaction_score",
}

# Lookback windows for generated dates, in days up to and including the run date.
RESPONSE_DAYS = 180
TRAINING_DAYS = 365
BENEFIT_DAYS = 1460

BENEFITS_PER_EMPLOYEE = (1, 3)
ACTIVE_BENEFIT_PERCENT = 85

SHORT_LOOKUP_ROWS = 10_000


def load_survey_responses(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE, seed: int = SEED
) -> DataFrame:
    """Convert each extract row of a known employee to a response to this quarter's engagement survey, if any."""
    hr = Warehouse.open(spark, source)
    answers = _count_values_per_employee(
        hr.hr_extract, list(SURVEY_SCORE_MAPPING), hr.employees.select("employee_id")
    )
    return generate_responses(
        repeat_rows(answers, F.col("copies"), "copy"), hr.surveys, run_date, seed
    )


def load_initial_reviews(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE, seed: int = SEED
) -> DataFrame:
    """Convert each extract row of a known employee to a review on the run date, preferring a more senior reviewer."""
    hr = Warehouse.open(spark, source)
    roster = Roster(hr.employees)
    ratings = _count_values_per_employee(
        hr.hr_extract, ["performance_rating"], roster.choices(allow_self=True)
    )
    return generate_initial_reviews(
        repeat_rows(ratings, F.col("copies"), "copy"), roster, run_date, seed
    )


def expand_training(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE, seed: int = SEED
) -> DataFrame:
    """Expand each known employee's training count in the extract into that many enrollments over the past year."""
    hr = Warehouse.open(spark, source)
    counts = _count_values_per_employee(
        hr.hr_extract, ["training_times_last_year"], hr.employees.select("employee_id")
    )
    return generate_training_enrollments(counts, hr.training_programs, run_date, seed)


def expand_benefits(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
    seed: int = SEED,
) -> DataFrame:
    """Write one to three enrollments per employee to ``employee_benefits`` and return them grouped by employee."""
    hr = Warehouse.open(spark, source)
    store = Store(spark, output)
    employees = with_offsets(
        hr.employees.select("employee_id"),
        ["employee_id"],
        {"offset": benefit_count(seed)},
    )
    enrollments = generate_benefit_enrollments(
        employees, hr.benefits, run_date, seed, [enrollment_id("offset")]
    )
    written = store.replace(
        EMPLOYEE_BENEFITS.name,
        EMPLOYEE_BENEFITS.conform(enrollments.drop("enrollment_no")),
    )
    store.commit()
    entries = F.collect_list(
        F.struct("benefit_id", "enrollment_date", "status")
    )  # At most three per employee.
    return written.groupBy("employee_id").agg(
        F.sort_array(entries).alias("enrollments")
    )


def assign_ids(spark: SparkSession, source: Source, start: int = 1) -> DataFrame:
    """Assign consecutive new ids to reviews, ordered by date, employee and existing id."""
    reviews = Warehouse.open(spark, source).performance_reviews.select(
        "review_id", "employee_id", "review_date"
    )
    sort_cols = ["review_date", F.asc_nulls_last("employee_id"), "review_id"]
    return add_row_numbers(reviews, sort_cols, "new_id", start).select(
        "review_id", "new_id"
    )


def benefit_count(seed: int) -> Column:
    return KeyedRandom(seed, "employee_id").between(
        "benefit count", *BENEFITS_PER_EMPLOYEE
    )


def enrollment_id(offset: str) -> Column:
    return (F.col(offset) + F.col("enrollment_no")).alias("record_id")


def generate_responses(
    answers: DataFrame,
    surveys: DataFrame,
    run_date: date,
    seed: int,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Generate one response per extract row. ``employee_id`` and ``copy`` distinguish duplicate answers."""
    current_surveys = surveys.where(
        (F.col("survey_type") == ENGAGEMENT_SURVEY)
        & (F.col("survey_quarter") == quarter_of(run_date))
        & (F.col("survey_year") == run_date.year)
    )
    survey_id = F.lit(current_surveys.agg(F.min("survey_id")).first()[0]).cast("bigint")
    rng = KeyedRandom(seed, "employee_id", *SURVEY_SCORE_MAPPING, "copy")
    return answers.where(survey_id.isNotNull()).select(
        *keep,
        "employee_id",
        survey_id.alias("survey_id"),
        *[
            F.col(source_col).alias(score_col)
            for source_col, score_col in SURVEY_SCORE_MAPPING.items()
        ],
        rng.recent_day("response date", run_date, RESPONSE_DAYS).alias("response_date"),
    )


def generate_initial_reviews(
    ratings: DataFrame,
    roster: Roster,
    run_date: date,
    seed: int,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Generate one review per extract row. The input must include ``copy`` and the ``Roster.choices`` columns."""
    return roster.draw(
        ratings, seed, "first reviewer", ["employee_id", "performance_rating", "copy"]
    ).select(
        *keep,
        "employee_id",
        "reviewer_id",
        F.lit(run_date).alias("review_date"),
        F.lit(f"{run_date.year}-Q{quarter_of(run_date)}").alias("review_period"),
        F.col("performance_rating").alias("score"),
        F.lit(None).cast("string").alias("comments"),
    )


def generate_training_enrollments(
    counts: DataFrame,
    programs: DataFrame,
    run_date: date,
    seed: int,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Generate enrollments from deduplicated extract rows, where ``copies`` is each row's occurrence count."""
    training_count = F.col("training_times_last_year")
    row_id = ["employee_id", "training_times_last_year", "repeat"]
    enrollments = repeat_rows(counts, F.col("copies") * training_count, "repeat")
    enrollments = enrollments.withColumn(
        "enrollment_no", ((F.col("repeat") - 1) % training_count + 1).cast("int")
    )
    rng = KeyedRandom(seed, *row_id)
    return _with_random_lookup_key(
        enrollments, programs, "training_id", seed, row_id
    ).select(
        *keep,
        "employee_id",
        "enrollment_no",
        "training_id",
        rng.recent_day("training date", run_date, TRAINING_DAYS).alias(
            "enrollment_date"
        ),
        rng.choice("training status", COMPLETION_STATUSES).alias("completion_status"),
    )


def generate_benefit_enrollments(
    employees: DataFrame,
    benefits: DataFrame,
    run_date: date,
    seed: int,
    keep: Sequence[Column] = (),
) -> DataFrame:
    enrollments = employees.withColumn(
        "enrollment_no", F.explode(F.sequence(F.lit(1), benefit_count(seed)))
    )
    row_id = ["employee_id", "enrollment_no"]
    rng = KeyedRandom(seed, *row_id)
    is_active = rng.below("benefit status", 100) < ACTIVE_BENEFIT_PERCENT
    return _with_random_lookup_key(
        enrollments, benefits, "benefit_id", seed, row_id
    ).select(
        *keep,
        *row_id,
        "benefit_id",
        rng.recent_day("benefit date", run_date, BENEFIT_DAYS).alias("enrollment_date"),
        F.when(is_active, "Active").otherwise("Cancelled").alias("status"),
    )


def _count_values_per_employee(
    extract: DataFrame, value_cols: Sequence[str], employees: DataFrame
) -> DataFrame:
    """Return the distinct extract values for each given employee, with their occurrence count as ``copies``.

    Aggregating before the join avoids skew from duplicates and lets each copy be numbered for its own random values.
    """
    counts = extract.groupBy(
        F.col("employee_number").alias("employee_id"), *value_cols
    ).agg(F.count("*").alias("copies"))
    return counts.join(employees, "employee_id")


def _with_random_lookup_key(
    rows: DataFrame, lookup: DataFrame, key: str, seed: int, row_id: Sequence[str]
) -> DataFrame:
    """Add a key sampled at random from the lookup table, or null if the table is empty.

    Keys of a small lookup are inlined in the plan as an array literal. A larger lookup is indexed and joined.
    """
    rng = KeyedRandom(seed, *row_id)
    keys = sorted(value for (value,) in lookup.select(key).take(SHORT_LOOKUP_ROWS + 1))
    if len(keys) <= SHORT_LOOKUP_ROWS:
        return rows.withColumn(
            key, F.get(constant_array(keys, ID), rng.below(key, len(keys)).cast("int"))
        )
    indexed_lookup = add_row_numbers(lookup.select(key), [key], "_entry", start=0)
    rows_with_index = rows.withColumn("_entry", rng.below(key, lookup.count()))
    return lookup_join(rows_with_index, indexed_lookup, "_entry", row_id=row_id).drop(
        "_entry"
    )
