"""Placeholder names, pseudonyms and email addresses."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewlens.functions.people import has_gender

EMAIL_DOMAIN = "example.com"


@dataclass(frozen=True)
class NamePools:
    """First names by gender, and last names, used to generate pseudonyms."""

    female: Sequence[str]
    male: Sequence[str]
    neutral: Sequence[str]
    last: Sequence[str]

    def __post_init__(self) -> None:
        if not all((self.female, self.male, self.neutral, self.last)):
            raise ValueError("every name pool needs at least one name")


def generate_synthetic_names(prefix: str, count: int) -> tuple[str, ...]:
    """Generate up to 260 obviously fake names: the prefix plus a two-letter suffix (aa to aj, ba to bj, ...)."""
    return tuple(
        prefix + ascii_lowercase[i // 10] + ascii_lowercase[i % 10]
        for i in range(count)
    )


SYNTHETIC_NAME_POOLS = NamePools(
    generate_synthetic_names("Fe-", 30),
    generate_synthetic_names("Ma-", 30),
    generate_synthetic_names("Ne-", 20),
    generate_synthetic_names("O'", 40),
)


def placeholder_identity(employee_id: Column) -> dict[str, Column]:
    """Build placeholder name and email columns from the employee id."""
    id_string = employee_id.cast("string")
    return {
        "first_name": F.concat(F.lit("First"), id_string),
        "last_name": F.concat(F.lit("Last"), id_string),
        "email": F.concat(F.lit("employee"), id_string, F.lit(f"@{EMAIL_DOMAIN}")),
    }


def has_placeholder_name() -> Column:
    """Check whether the first or last name starts with its placeholder prefix, ignoring ASCII case only."""
    return F.col("first_name").rlike(r"(?i)\Afirst") | F.col("last_name").rlike(
        r"(?i)\Alast"
    )


def pseudonymous_identity(employee_id: Column, pools: NamePools) -> dict[str, Column]:
    """Derive pseudonymous name and email columns from the id and gender only, so they are stable across runs."""

    def pick_name(pool: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(pool)),
            F.pmod(employee_id % len(pool) - 1, F.lit(len(pool))).cast("int"),
        )

    first_name = (
        F.when(has_gender("female"), pick_name(pools.female))
        .when(has_gender("male"), pick_name(pools.male))
        .otherwise(pick_name(pools.neutral))
    )
    last_name = pick_name(pools.last)
    return {
        "first_name": first_name,
        "last_name": last_name,
        "email": standard_email(first_name, last_name, employee_id),
    }


def standard_email(
    first_name: Column, last_name: Column, employee_id: Column
) -> Column:
    """Build ``first.last<id>@domain`` from the lowercased ASCII letters of each name."""
    local_part = [
        _normalize_name(first_name),
        F.lit("."),
        _normalize_name(last_name),
        employee_id.cast("string"),
    ]
    return F.concat(*local_part, F.lit(f"@{EMAIL_DOMAIN}"))


def _normalize_name(name: Column) -> Column:
    return F.translate(
        F.regexp_replace(name, "[^A-Za-z]+", ""), ascii_uppercase, ascii_lowercase
    )
