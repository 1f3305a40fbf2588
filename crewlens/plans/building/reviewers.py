"""Assign a random reviewer to each employee without enumerating all pairs of colleagues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.defaults import SEED
from crewlens.functions.arithmetic import coalesce_zero
from crewlens.functions.draws import KeyedRandom
from crewlens.operators.joins import lookup_join
from crewlens.operators.ordering import add_row_numbers
from crewlens.sources.scratch import Save, materialize
from crewlens.sources.warehouse import Source, Warehouse


def pick_reviewer(spark: SparkSession, source: Source, seed: int = SEED) -> DataFrame:
    """Assign each employee a random senior in their department, falling back to any member, including themselves."""
    return Roster(Warehouse.open(spark, source).employees).pick(seed, allow_self=True)


def pick_other_reviewer(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Assign each employee a random senior in their department, falling back to any other member."""
    return Roster(Warehouse.open(spark, source).employees).pick(seed, allow_self=False)


class Roster:
    """Employees indexed by a consecutive row number (``seat``), ordered by department and then job level.

    Each department is a contiguous index range, with an employee's seniors at the end of it. A reviewer is chosen
    by sampling an index from a range and looking up that employee. This takes one join, whereas comparing all
    pairs would be quadratic in department size. A null job level is neither senior nor junior to any other.
    """

    def __init__(self, employees: DataFrame, save: Save = materialize):
        sort_cols = ["department_id", "job_level", "employee_id"]
        self._seats = add_row_numbers(
            employees.select(*sort_cols), sort_cols, "seat", save=save
        )
        levels = self._seats.groupBy("department_id", "job_level")
        self._levels = save(
            levels.agg(
                F.min("seat").alias("level_start"), F.max("seat").alias("level_end")
            )
        )

    def pick(self, seed: int, allow_self: bool) -> DataFrame:
        """Return one row per employee with the ``reviewer_id``, selection ``basis`` and number of ``candidates``."""
        purpose = "reviewer" if allow_self else "other reviewer"
        assignments = self.draw(
            self.choices(allow_self), seed, purpose, ["employee_id"]
        )
        return assignments.select("employee_id", "reviewer_id", "basis", "candidates")

    def choices(self, allow_self: bool) -> DataFrame:
        """Return one row per employee with the index range of their candidate reviewers."""
        department_ranges = self._levels.groupBy("department_id").agg(
            F.min("level_start").alias("start"), F.max("level_end").alias("end")
        )
        employees = lookup_join(
            self._seats,
            self._levels,
            ["department_id", "job_level"],
            "left",
            row_id="seat",
        )
        employees = lookup_join(
            employees, department_ranges, "department_id", "left", row_id="seat"
        )
        senior_count = F.col("end") - F.col("level_end")
        peer_count = coalesce_zero(F.col("end") - F.col("start") + int(allow_self))
        has_senior = coalesce_zero(senior_count) > 0
        return employees.select(
            "employee_id",
            F.when(has_senior, "senior")
            .when(peer_count > 0, "peer")
            .otherwise("none")
            .alias("basis"),
            F.when(has_senior, senior_count).otherwise(peer_count).alias("candidates"),
            F.when(has_senior, F.col("level_end") + 1)
            .otherwise(F.col("start"))
            .alias("first_seat"),
            F.when(~has_senior & F.lit(not allow_self), F.col("seat")).alias(
                "skipped_seat"
            ),
        )

    def draw(
        self, df: DataFrame, seed: int, purpose: str, row_id: Sequence[str]
    ) -> DataFrame:
        """Add a random ``reviewer_id``, or null if there is no candidate. Requires the columns from ``choices``."""
        sampled_index = F.col("first_seat") + KeyedRandom(seed, *row_id).below(
            purpose, F.col("candidates")
        )
        reviewer_index = F.when(
            sampled_index >= F.col("skipped_seat"), sampled_index + 1
        ).otherwise(sampled_index)
        reviewers = self._seats.select(
            "seat", F.col("employee_id").alias("reviewer_id")
        )
        return lookup_join(
            df.withColumn("seat", reviewer_index),
            reviewers,
            "seat",
            "left",
            row_id=row_id,
        )
