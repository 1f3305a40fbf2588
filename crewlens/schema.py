"""Table schemas and the constraints that Parquet cannot enforce.

Readers, writers, validation and audits all use these definitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Expected values for coded columns, by convention.
ATTRITION_VALUES = ("Yes", "No")
COMPLETION_STATUSES = ("Completed", "In Progress", "Not Started")
BENEFIT_STATUSES = ("Active", "Cancelled")
SCORE_RANGE = (1, 5)
REVIEW_PERIOD_PATTERN = r"\A[0-9]{4}-(Q[1-4]|0[1-9]|1[0-2])\z"

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), INT, ID]


class SchemaMismatch(ValueError):
    """Raised when data does not match the target table's schema."""


@dataclass(frozen=True)
class Field:
    """A column and its constraints. For a foreign key, ``parent`` names the referenced table."""

    name: str
    type: DataType
    max_length: int | None = None
    required: bool = False
    unique: bool = False
    parent: str | None = None

    def accepts(self, source_type: DataType) -> bool:
        """Return whether every value of ``source_type`` can be stored in this column without loss."""
        if source_type in _INTEGERS_BY_WIDTH and self.type in _INTEGERS_BY_WIDTH:
            return _INTEGERS_BY_WIDTH.index(source_type) <= _INTEGERS_BY_WIDTH.index(
                self.type
            )
        return source_type in (self.type, NullType())


@dataclass(frozen=True)
class Table:
    """A table's name and columns. In warehouse tables, the first column is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def length_limits(self) -> dict[str, int]:
        return {
            field.name: field.max_length for field in self.fields if field.max_length
        }

    def conform(self, df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Reorder and cast columns to the declared schema.

        Columns in ``extra_cols`` are passed through before the declared ones. Raises ``SchemaMismatch`` if a column
        is missing, is unexpected or has a type that cannot be safely widened.
        """
        dtypes = {column.name: column.dataType for column in df.schema}
        errors = [
            f"unexpected column {name}"
            for name in dtypes
            if name not in [*extra_cols, *self.columns]
        ]
        for field in self.fields:
            if field.name not in dtypes:
                errors.append(f"missing column {field.name}")
            elif not field.accepts(dtypes[field.name]):
                errors.append(
                    f"{field.name} is {dtypes[field.name].simpleString()}, not {field.type.simpleString()}"
                )
        if errors:
            raise SchemaMismatch(f"{self.name}: {'; '.join(errors)}")
        casts = {
            f.name: F.col(f.name).cast(f.type)
            for f in self.fields
            if dtypes[f.name] != f.type
        }
        return df.select(*extra_cols, *[casts.get(name, name) for name in self.columns])


def _table(name: str, *fields: Field) -> Table:
    return Table(name, fields)


def _key(name: str) -> Field:
    return Field(name, ID, required=True, unique=True)


DEPARTMENTS = _table(
    "departments",
    _key("department_id"),
    Field("department_name", TEXT, 100, required=True, unique=True),
)
JOB_ROLES = _table(
    "job_roles",
    _key("job_id"),
    Field("job_title", TEXT, 100, required=True, unique=True),
)
EMPLOYEES = _table(
    "employees",
    _key("employee_id"),
    Field("first_name", TEXT, 50, required=True),
    Field("last_name", TEXT, 50, required=True),
    Field("email", TEXT, 120),
    Field("gender", TEXT, 20),
    Field("marital_status", TEXT, 20),
    Field("department_id", ID, parent="departments"),
    Field("job_id", ID, parent="job_roles"),
    Field("job_level", INT),
    Field("education_field", TEXT, 100),
    Field("education", INT),
    Field("years_at_company", INT),
    Field("monthly_income", INT),
    Field("attrition", TEXT, 10),
)
PERFORMANCE_REVIEWS = _table(
    "performance_reviews",
    _key("review_id"),
    Field("employee_id", ID, parent="employees"),
    Field("reviewer_id", ID, parent="employees"),
    Field("review_date", DATE, required=True),
    Field("review_period", TEXT, 20),
    Field("score", INT),
    Field("comments", TEXT),
)
SURVEYS = _table(
    "surveys",
    _key("survey_id"),
    Field("survey_type", TEXT, 50, required=True),
    Field("survey_quarter", INT),
    Field("survey_year", INT),
)
SURVEY_RESPONSES = _table(
    "survey_responses",
    _key("response_id"),
    Field("employee_id", ID, parent="employees"),
    Field("survey_id", ID, parent="surveys"),
    Field("engagement_score", INT),
    Field("satisfaction_score", INT),
    Field("response_date", DATE, required=True),
)
TRAINING_PROGRAMS = _table(
    "training_programs",
    _key("training_id"),
    Field("title", TEXT, 100, required=True),
    Field("topic", TEXT, 100),
    Field("duration_hours", INT),
)
EMPLOYEE_TRAINING = _table(
    "employee_training",
    _key("record_id"),
    Field("employee_id", ID, parent="employees"),
    Field("training_id", ID, parent="training_programs"),
    Field("enrollment_date", DATE, required=True),
    Field("completion_status", TEXT, 20),
)
BENEFITS = _table(
    "benefits",
    _key("benefit_id"),
    Field("benefit_name", TEXT, 100, required=True),
    Field("benefit_type", TEXT, 50),
    Field("description", TEXT),
)
EMPLOYEE_BENEFITS = _table(
    "employee_benefits",
    _key("record_id"),
    Field("employee_id", ID, parent="employees"),
    Field("benefit_id", ID, parent="benefits"),
    Field("enrollment_date", DATE, required=True),
    Field("status", TEXT, 20),
)

# The two input tables are unvalidated. Their constraints describe what the warehouse requires on load.
HR_EXTRACT = _table(
    "hr_extract",
    Field("age", INT),
    Field("attrition", TEXT, 10),
    Field("business_travel", TEXT),
    Field("daily_rate", INT),
    Field("department", TEXT, 100),
    Field("distance_from_home", INT),
    Field("education", INT),
    Field("education_field", TEXT, 100),
    Field("employee_count", INT),
    _key("employee_number"),
    Field("environment_satisfaction", INT),
    Field("gender", TEXT, 20),
    Field("hourly_rate", INT),
    Field("job_involvement", INT),
    Field("job_level", INT),
    Field("job_role", TEXT, 100),
    Field("job_satisfaction", INT),
    Field("marital_status", TEXT, 20),
    Field("monthly_income", INT),
    Field("monthly_rate", INT),
    Field("num_companies_worked", INT),
    Field("over18", TEXT),
    Field("over_time", TEXT),
    Field("percent_salary_hike", INT),
    Field("performance_rating", INT),
    Field("relationship_satisfaction", INT),
    Field("standard_hours", INT),
    Field("stock_option_level", INT),
    Field("total_working_years", INT),
    Field("training_times_last_year", INT),
    Field("work_life_balance", INT),
    Field("years_at_company", INT),
    Field("years_in_current_role", INT),
    Field("years_since_last_promotion", INT),
    Field("years_with_curr_manager", INT),
)
REVIEW_INBOX = _table(
    "review_inbox",
    Field("submission_id", ID, unique=True),
    Field("received_at", TIMESTAMP),
    Field("review_id", ID),
    *PERFORMANCE_REVIEWS.fields[1:],
)

WAREHOUSE_TABLES = (
    DEPARTMENTS,
    JOB_ROLES,
    EMPLOYEES,
    PERFORMANCE_REVIEWS,
    SURVEYS,
    SURVEY_RESPONSES,
    TRAINING_PROGRAMS,
    EMPLOYEE_TRAINING,
    BENEFITS,
    EMPLOYEE_BENEFITS,
)
FACT_TABLES = (
    PERFORMANCE_REVIEWS,
    SURVEY_RESPONSES,
    EMPLOYEE_TRAINING,
    EMPLOYEE_BENEFITS,
)
INPUT_TABLES = (HR_EXTRACT, REVIEW_INBOX)
ALL_TABLES = WAREHOUSE_TABLES + INPUT_TABLES
TABLES_BY_NAME = {table.name: table for table in ALL_TABLES}
