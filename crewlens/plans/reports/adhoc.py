"""Read-only ad-hoc SQL queries against the warehouse."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from crewlens.sources.warehouse import Source, Warehouse

STRONG_REVIEWS_BY_DEPARTMENT = """
WITH strong AS (
    SELECT employee_id, count(*) AS reviews
    FROM performance_reviews
    WHERE review_date >= :since AND score >= :min_score
    GROUP BY employee_id
)
SELECT department_name,
       sum(reviews) AS reviews,
       sum(CASE WHEN startswith(last_name, :prefix) THEN reviews ELSE 0 END) AS prefix_reviews
FROM strong
JOIN employees USING (employee_id)
JOIN departments USING (department_id)
GROUP BY department_name
"""
STRONG_REVIEWS_PARAMETERS = {"since": date(2025, 1, 1), "min_score": 4, "prefix": "O'"}

_EXPLAIN = re.compile(
    r"EXPLAIN(\s+(EXTENDED|FORMATTED|CODEGEN|COST)\b)?", re.IGNORECASE
)


def run_sql(
    spark: SparkSession,
    source: Source,
    sql: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL query against the ten tables, with ``:name`` markers bound to ``parameters``.

    Values are bound as literals, which prevents SQL injection. Only queries, their ``EXPLAIN``, ``DESCRIBE`` and
    ``SHOW`` are allowed. If ``sql`` is omitted, runs an example query that counts high-scoring reviews per
    department since the start of 2025.
    """
    if sql is None:
        sql = STRONG_REVIEWS_BY_DEPARTMENT
        parameters = {**STRONG_REVIEWS_PARAMETERS, **(parameters or {})}
    Warehouse.open(spark, source).register_views()
    try:
        _require_read_only(spark, sql)
        return spark.sql(sql, args=dict(parameters or {}))
    except ParseException as error:
        raise ValueError(f"not a valid read-only query: {error}") from error
    except AnalysisException as error:
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            raise ValueError(
                f"no value was given for :{error.getMessageParameters()['name']}"
            ) from error
        raise


def _require_read_only(spark: SparkSession, sql: str) -> None:
    """Parse the statement to verify that it is read-only, since ``spark.sql`` executes commands eagerly."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    plan = parser.parsePlan(sql)
    node_name = plan.nodeName()
    if node_name == "ExplainCommand":
        _require_read_only(
            spark, sql[_EXPLAIN.search(sql, plan.origin().startIndex().get()).end() :]
        )
    elif not node_name.startswith(("Describe", "Show")):
        try:
            parser.parseQuery(sql)
        except ParseException as error:
            # This is a single valid statement, so it is a query if parseQuery fails only on the trailing semicolon.
            if error.getMessageParameters().get("error") != "';'":
                raise
