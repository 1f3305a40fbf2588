"""Department scorecards, performance time series and forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.defaults import RECENT_TRAINING_DAYS, RUN_DATE
from crewlens.functions.arithmetic import coalesce_zero, percentage
from crewlens.functions.people import is_active_benefit, is_leaver
from crewlens.functions.periods import month_number, month_start
from crewlens.functions.totals import pooled_mean, subtotals
from crewlens.plans.shared import (
    sum_totals,
    get_latest_reviews,
    roll_up_to_department,
    get_recently_trained_ids,
    compute_response_totals,
)
from crewlens.sources.warehouse import Source, Warehouse


def department_scorecard(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    days: int = RECENT_TRAINING_DAYS,
) -> DataFrame:
    """Return each department's headcount, attrition, sentiment, latest scores, and training and benefit coverage."""
    hr = Warehouse.open(spark, source)
    covered_employees = (
        hr.employee_benefits.where(is_active_benefit()).select("employee_id").distinct()
    )
    employees = (
        hr.employees.join(
            compute_response_totals(hr.survey_responses), "employee_id", "left"
        )
        .join(
            get_latest_reviews(hr.performance_reviews, "score"), "employee_id", "left"
        )
        .join(
            get_recently_trained_ids(hr, run_date, days).withColumn(
                "trained", F.lit(True)
            ),
            "employee_id",
            "left",
        )
        .join(
            covered_employees.withColumn("covered", F.lit(True)), "employee_id", "left"
        )
    )
    headcount = F.count("*")
    metrics = employees.groupBy("department_id").agg(
        headcount.alias("headcount"),
        percentage(F.count_if(is_leaver()), headcount).alias("attrition_pct"),
        pooled_mean("engagement_score").alias("avg_engagement"),
        pooled_mean("satisfaction_score").alias("avg_satisfaction"),
        F.avg("score").alias("avg_latest_score"),
        percentage(F.count("trained"), headcount).alias("trained_pct"),
        percentage(F.count("covered"), headcount).alias("benefit_pct"),
    )
    return hr.departments.join(metrics, "department_id", "left").withColumn(
        "headcount", coalesce_zero("headcount")
    )


def department_performance_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return a dense monthly series of mean scores per department, with a 3-month rolling mean and prior-year value."""
    hr = Warehouse.open(spark, source)
    # Each window partition holds at most one row per calendar month.
    window = Window.partitionBy("department_name").orderBy("month")
    fill_until = F.coalesce(F.add_months(F.lead("month").over(window), -1), "month")
    observed = _compute_monthly_totals(hr, hr.performance_reviews).withColumns(
        {"since": F.col("month"), "until": fill_until}
    )
    is_observed = F.col("month") == F.col("since")
    months = observed.withColumn(
        "month", F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH")))
    ).select(
        "department_name",
        "month",
        F.when(is_observed, F.col("score_count")).otherwise(0).alias("scored_reviews"),
        F.when(is_observed, F.col("score_sum")).alias("total"),
    )
    avg_score = F.try_divide("total", "scored_reviews")
    rolling_window = window.rowsBetween(-2, 0)
    return months.select(
        "department_name",
        "month",
        "scored_reviews",
        avg_score.alias("avg_score"),
        F.try_divide(
            F.sum("total").over(rolling_window),
            F.sum("scored_reviews").over(rolling_window),
        ).alias("rolling_avg_score"),
        F.lag(avg_score, 12).over(window).alias("prior_year_avg_score"),
    )


def performance_forecast(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE, horizon: int = 3
) -> DataFrame:
    """Forecast each department's mean score for the next ``horizon`` months as a linear trend plus seasonality.

    Only months completed before the run date are used, equally weighted. Departments with fewer than two are omitted.
    """
    hr = Warehouse.open(spark, source)
    past_reviews = hr.performance_reviews.where(
        F.col("review_date") < F.lit(month_start(run_date))
    )
    points = _compute_monthly_totals(hr, past_reviews).select(
        "department_name",
        (month_number("month") - month_number(F.lit(run_date))).alias("x"),
        (F.col("score_sum") / F.col("score_count")).alias("y"),
    )
    slope = F.regr_slope("y", "x")
    intercept = F.regr_intercept("y", "x")
    forecasts = []
    for months_ahead in range(1, horizon + 1):
        same_season = (F.col("x") - months_ahead) % 12 == 0
        season_x, season_y = (F.avg(F.when(same_season, F.col(axis))) for axis in "xy")
        trend = intercept + slope * months_ahead
        seasonal_effect = coalesce_zero(season_y - (intercept + slope * season_x))
        forecasts.append(
            F.struct(
                F.lit(month_start(run_date, months_ahead)).alias("month"),
                F.count("*").cast("int").alias("months_used"),
                trend.alias("trend_score"),
                (trend + seasonal_effect).alias("forecast_score"),
            )
        )
    fitted = points.groupBy("department_name").agg(
        F.array(*forecasts).alias("forecasts")
    )
    return fitted.select("department_name", F.inline("forecasts")).where(
        F.col("months_used") >= 2
    )


def _compute_monthly_totals(hr: Warehouse, reviews: DataFrame) -> DataFrame:
    """Compute score subtotals for each ``department_name`` and ``month`` with at least one scored review."""
    employee_totals = (
        reviews.where(F.col("score").isNotNull())
        .groupBy("employee_id", F.trunc("review_date", "month").alias("month"))
        .agg(*subtotals("score"))
    )
    return sum_totals(
        roll_up_to_department(hr, employee_totals, ["month"]).drop("department_id"),
        ["department_name", "month"],
    )
