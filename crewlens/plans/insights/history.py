"""Employee history: point-in-time snapshots, engagement declines, and scores before and after training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.defaults import RUN_DATE
from crewlens.functions.arithmetic import coalesce_zero
from crewlens.functions.people import is_leaver
from crewlens.functions.periods import past_quarter_ends
from crewlens.operators.joins import lookup_join
from crewlens.operators.latest import latest_record
from crewlens.plans.shared import RESPONSE_ORDER, REVIEW_ORDER, SURVEY_SCORES
from crewlens.sources.warehouse import Source, Warehouse


def quarter_end_snapshots(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE, quarters: int = 4
) -> DataFrame:
    """Return each employee's latest scores and training count as of each of the last ``quarters`` quarter ends.

    One aggregation per fact table covers all snapshot dates, so fact rows are not duplicated per snapshot.
    """
    hr = Warehouse.open(spark, source)
    quarter_ends = [F.lit(day) for day in past_quarter_ends(run_date, quarters)]

    def aggregate_by_employee(
        facts: DataFrame, output_col: str, snapshot_aggs: list[Column]
    ) -> DataFrame:
        return facts.groupBy("employee_id").agg(
            F.array(*snapshot_aggs).alias(output_col)
        )

    reviews = aggregate_by_employee(
        hr.performance_reviews,
        "review",
        [
            latest_record(REVIEW_ORDER, ["score"], where=F.col("review_date") <= end)[
                "score"
            ]
            for end in quarter_ends
        ],
    )
    trainings = aggregate_by_employee(
        hr.employee_training,
        "trainings",
        [F.count_if(F.col("enrollment_date") <= end) for end in quarter_ends],
    )
    responses = aggregate_by_employee(
        hr.survey_responses,
        "response",
        [
            latest_record(
                RESPONSE_ORDER, SURVEY_SCORES, where=F.col("response_date") <= end
            )
            for end in quarter_ends
        ],
    )
    employees = hr.employees.select("employee_id")
    for history in (reviews, trainings, responses):
        employees = employees.join(history, "employee_id", "left")
    quarter_index = F.col("quarter")
    return employees.select(
        "*", F.posexplode(F.array(*quarter_ends)).alias("quarter", "snapshot_date")
    ).select(
        "employee_id",
        "snapshot_date",
        F.get("review", quarter_index).alias("latest_perf_score"),
        coalesce_zero(F.get("trainings", quarter_index)).alias("trainings_count"),
        F.get("response", quarter_index)["engagement_score"].alias("latest_engagement"),
        F.get("response", quarter_index)["satisfaction_score"].alias(
            "latest_satisfaction"
        ),
    )


def engagement_decline_alerts(
    spark: SparkSession, source: Source, threshold: float = 1.0
) -> DataFrame:
    """Return current employees whose latest engagement score is at least ``threshold`` below their prior average."""
    hr = Warehouse.open(spark, source)
    engagement_stats = (
        hr.survey_responses.where(F.col("engagement_score").isNotNull())
        .groupBy("employee_id")
        .agg(
            latest_record(RESPONSE_ORDER, ["engagement_score"]).alias("latest"),
            F.sum("engagement_score").alias("total"),
            (F.count("*") - 1).alias("earlier_responses"),
        )
    )
    latest_score = F.col("latest.engagement_score")
    prior_count = F.col("earlier_responses")
    prior_sum = F.col("total") - latest_score
    declines = engagement_stats.where(
        (prior_count > 0)
        & (prior_sum - latest_score * prior_count >= threshold * prior_count)
    )
    return declines.join(
        hr.employees.where(~is_leaver()).select("employee_id"), "employee_id"
    ).select(
        "employee_id",
        "latest.response_date",
        latest_score.alias("latest_engagement"),
        (prior_sum / prior_count).alias("earlier_avg"),
        "earlier_responses",
    )


def training_before_after(spark: SparkSession, source: Source) -> DataFrame:
    """Compare review scores before and after each program's completed enrollments.

    "Before" is the last scored review on or before the enrollment date and "after" is the next, with no time limit.
    """
    hr = Warehouse.open(spark, source)
    programs = hr.training_programs.select("training_id", "title")
    completed = hr.employee_training.where(F.col("completion_status") == "Completed")
    completed = lookup_join(
        completed, programs, "training_id", "left_semi", row_id="record_id"
    )
    completion_counts = completed.groupBy("training_id").agg(
        F.count("*").alias("completions")
    )
    weight = F.col("completions")
    score_before = F.col("before")
    score_after = F.col("after")
    score_changes = (
        _asof_join_reviews(completed, hr.performance_reviews)
        .groupBy("training_id")
        .agg(
            F.sum(weight).alias("pairs"),
            (F.sum(weight * score_before) / F.sum(weight)).alias("avg_before"),
            (F.sum(weight * score_after) / F.sum(weight)).alias("avg_after"),
            F.sum(F.when(score_after > score_before, weight)).alias("improved"),
        )
    )
    return (
        programs.join(completion_counts, "training_id", "left")
        .join(score_changes, "training_id", "left")
        .fillna(0, ["completions", "pairs", "improved"])
    )


def _asof_join_reviews(enrollments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``completions`` with their ``before`` and ``after`` scores, using a backward and forward as-of join.

    Both sides are pre-aggregated to one row per employee, day and program. This bounds each window partition by
    the number of days and programs, regardless of how many input rows an employee has.
    """
    review_events = reviews.select(
        "employee_id", F.col("review_date").alias("day"), "review_id", "score"
    ).dropna()
    enrollment_events = enrollments.select(
        "employee_id", F.col("enrollment_date").alias("day"), "training_id"
    ).dropna()
    daily_events = (
        review_events.unionByName(enrollment_events, allowMissingColumns=True)
        .groupBy("employee_id", "day", "training_id")
        .agg(
            F.min_by("score", "review_id").alias("first_score"),
            F.max_by("score", "review_id").alias("last_score"),
            F.count("training_id").alias("completions"),
        )
    )
    # Reviews have a null training_id, so they sort before same-day enrollments. Both frames start at unbounded
    # preceding and take a single pass; an unbounded following frame would be recomputed for every row.
    window = Window.partitionBy("employee_id").rowsBetween(Window.unboundedPreceding, 0)
    asc_window = window.orderBy("day", "training_id")
    desc_window = window.orderBy(F.desc("day"), F.desc("training_id"))
    return daily_events.select(
        "training_id",
        "completions",
        F.last("last_score", ignorenulls=True).over(asc_window).alias("before"),
        F.last("first_score", ignorenulls=True).over(desc_window).alias("after"),
    ).dropna()
