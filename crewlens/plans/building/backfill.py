"""Backfill review history for the months leading up to the run date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crewlens.defaults import REVIEW_HISTORY_MONTHS, RUN_DATE, SEED
from crewlens.functions.constants import constant_array
from crewlens.functions.draws import KeyedRandom
from crewlens.functions.periods import month_number, month_start
from crewlens.plans.building.reviewers import Roster
from crewlens.plans.writing import append_rows, ensure_copy
from crewlens.schema import PERFORMANCE_REVIEWS, SCORE_RANGE
from crewlens.session import run_concurrently
from crewlens.sources.scratch import materialize
from crewlens.sources.store import Store
from crewlens.sources.warehouse import Source, Warehouse

MONTHS_PER_EMPLOYEE = (2, 4)
MIN_DAYS_IN_MONTH = 28
BACKFILL_COMMENT = "Auto-generated review"


class ReviewWindow:
    """The run date's month and the preceding ``months_back`` months, indexed from 0 (the oldest)."""

    def __init__(self, run_date: date, months_back: int):
        if months_back < 0:
            raise ValueError("months_back must not be negative")
        self._size = months_back + 1
        self._start = F.lit(month_start(run_date, -months_back))
        self._end = F.lit(month_start(run_date, 1))
        self._labels = [
            f"{month_start(run_date, offset):%Y-%m}"
            for offset in range(-months_back, 1)
        ]

    def first_day(self, month: Column) -> Column:
        return F.add_months(self._start, month)

    def label(self, month: Column) -> Column:
        return F.get(constant_array(self._labels, StringType()), month)

    def with_review_counts(self, employees: DataFrame, reviews: DataFrame) -> DataFrame:
        """Add ``review_counts``, an array of monthly counts. Using an array shuffles only one row per employee."""
        reviews_in_window = reviews.where(
            (F.col("review_date") >= self._start) & (F.col("review_date") < self._end)
        )
        counts = (
            reviews_in_window.select(
                "employee_id",
                (month_number("review_date") - month_number(self._start)).alias(
                    "month"
                ),
            )
            .groupBy("employee_id")
            .agg(
                F.array(
                    *[
                        F.count_if(F.col("month") == month)
                        for month in range(self._size)
                    ]
                ).alias("review_counts")
            )
        )
        zeros = F.array_repeat(F.lit(0).cast("bigint"), self._size)
        return employees.join(counts, "employee_id", "left").withColumn(
            "review_counts", F.coalesce("review_counts", zeros)
        )

    def sampled_months(self, seed: int) -> Column:
        """Sample two to four distinct months per ``employee_id``, sorted in ascending order."""
        rng = KeyedRandom(seed, "employee_id")
        months = rng.without_replacement(
            "month", self._size, min(self._size, max(MONTHS_PER_EMPLOYEE))
        )
        return F.sort_array(
            F.slice(months, 1, rng.between("month count", *MONTHS_PER_EMPLOYEE))
        )

    def earlier_sampled_months(self, seed: int) -> Column:
        """Return the sampled months that need a backfill when the only existing review is on the run date."""
        return F.array_remove(self.sampled_months(seed), self._size - 1)

    def generated_review(self, seed: int, month: Column) -> Column:
        """Generate the review date, period and score for an ``employee_id`` in the given month."""
        rng = KeyedRandom(seed, "employee_id", month)
        day_offset = rng.between("review day", 0, MIN_DAYS_IN_MONTH - 1)
        return F.struct(
            F.date_add(self.first_day(month), day_offset).alias("review_date"),
            self.label(month).alias("review_period"),
            rng.between("review score", *SCORE_RANGE).alias("score"),
        )


def employee_month_grid(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    months_back: int = REVIEW_HISTORY_MONTHS,
) -> DataFrame:
    """Count reviews for every employee and month in the review window, including months with no reviews."""
    hr = Warehouse.open(spark, source)
    window = ReviewWindow(run_date, months_back)
    review_counts = window.with_review_counts(
        hr.employees.select("employee_id"), hr.performance_reviews
    )
    return review_counts.select(
        "employee_id", F.posexplode("review_counts").alias("month", "reviews")
    ).select(
        "employee_id", window.first_day(F.col("month")).alias("month_start"), "reviews"
    )


def sample_months(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    months_back: int = REVIEW_HISTORY_MONTHS,
    seed: int = SEED,
) -> DataFrame:
    """Return the two to four months sampled for each employee's backfill, one row per employee and month."""
    window = ReviewWindow(run_date, months_back)
    employees = Warehouse.open(spark, source).employees
    months = employees.select(
        "employee_id", F.explode(window.sampled_months(seed)).alias("month")
    )
    return months.select(
        "employee_id", window.first_day(F.col("month")).alias("month_start")
    )


def backfill_reviews(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_date: date = RUN_DATE,
    months_back: int = REVIEW_HISTORY_MONTHS,
    seed: int = SEED,
) -> DataFrame:
    """Append a generated review to ``performance_reviews`` for each sampled month in which an employee has none.

    Returns one row per employee: how many months were reviewed before, the sampled months, the reviewer, and the
    reviews added. The months depend only on the employee, date and seed, so a second run adds nothing.
    """
    store = Store(spark, output)
    hr = Warehouse.open(spark, source).overlaid(store)
    window = ReviewWindow(run_date, months_back)
    plan, _ = run_concurrently(
        spark,
        lambda: plan_backfill(
            Roster(hr.employees), hr.performance_reviews, window, seed
        ),
        lambda: ensure_copy(store, hr, PERFORMANCE_REVIEWS),
    )
    append_rows(
        store,
        PERFORMANCE_REVIEWS,
        expand_backfill_plan(plan),
        ["employee_id", "review_date"],
    )
    store.commit()
    return plan


def plan_backfill(
    roster: Roster, reviews: DataFrame, window: ReviewWindow, seed: int
) -> DataFrame:
    """Determine the reviews to add, using per-employee arrays to avoid building an employee-month grid."""
    employees = window.with_review_counts(roster.pick(seed, allow_self=False), reviews)
    unreviewed_months = F.filter(
        "sampled", lambda month: F.get("review_counts", month) == 0
    )
    return materialize(
        employees.withColumn("sampled", window.sampled_months(seed)).select(
            "employee_id",
            F.size(F.array_remove("review_counts", 0)).alias("reviewed_months"),
            F.transform("sampled", window.first_day).alias("sampled_months"),
            "reviewer_id",
            F.transform(
                unreviewed_months, lambda month: window.generated_review(seed, month)
            ).alias("added"),
        )
    )


def expand_backfill_plan(plan: DataFrame) -> DataFrame:
    """Explode the plan into one row per new review, with every review table column except the id."""
    return plan.select(
        "employee_id",
        "reviewer_id",
        F.inline("added"),
        F.lit(BACKFILL_COMMENT).alias("comments"),
    )
