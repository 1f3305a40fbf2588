"""Business definitions shared by the reports, such as leaver, tenure band and recent enrollment."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name() -> Column:
    return F.concat("first_name", F.lit(" "), "last_name").alias("full_name")


def has_gender(gender: str) -> Column:
    """Check whether the gender column matches ``gender``, ignoring ASCII case. Whitespace is not trimmed."""
    return F.col("gender").rlike(rf"(?i)\A{gender}\z")


def is_leaver() -> Column:
    """Check whether attrition is exactly 'Yes'. Never returns null."""
    return F.col("attrition").eqNullSafe("Yes")


def attrition_flag() -> Column:
    return is_leaver().cast("int").alias("attrit_flag")


def tenure_band() -> Column:
    """Bucket tenure into '0-1', '2-4' or '5+' years. Null tenure falls into '5+'."""
    years = F.col("years_at_company")
    return (
        F.when(years < 2, "0-1")
        .when(years < 5, "2-4")
        .otherwise("5+")
        .alias("tenure_band")
    )


def is_active_benefit() -> Column:
    """Check whether the status is exactly 'Active'. Never returns null."""
    return F.col("status").eqNullSafe("Active")


def is_recent_enrollment(run_date: date, lookback_days: int) -> Column:
    """Check whether the enrollment date is at most ``lookback_days`` before the run date. Future dates also count."""
    return F.col("enrollment_date") >= F.lit(run_date - timedelta(days=lookback_days))
