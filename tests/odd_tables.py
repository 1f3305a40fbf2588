"""A small HR dataset covering the edge cases that the schema allows. All names and text are synthetic.

Includes negative IDs, IDs beyond 32 bits, hot keys with a third of the rows, tied dates, orphaned foreign keys,
text that needs CSV escaping, and a reviewer graph with a long chain and cycles of several lengths.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

from crewlens.schema import HR_EXTRACT
from tests.support import make_records

EDGE_CASE_TEXT = [
    "",
    " ",
    "NULL",
    "Sales",
    "sales",
    "Sales ",
    'a "quoted", name',
    "two\nlines",
    "carriage\r\nreturn",
    "back\\slash\\",
    "Café",
    "Café",
    "～",
    "\U0001f600" * 10,
]
BUSY_EMPLOYEE = 7
BUSY_REVIEWER = 8
STRANGER = 999_999
CHAIN = list(range(1000, 1040))
CYCLES = [[2001, 2000], [2012, 2010, 2011], [2020 + n * 4 % 9 for n in range(9)]]
EMPLOYEE_IDS = [-31, -1, 0, *range(1, 120), 2**31, 2**40 + 5, 2**62]

# Days before the run date, at and adjacent to the query cutoffs.
DAYS_AGO = (-40, 0, 0, 46, 47, 100, 136, 137, 227, 319, 365, 366, 561, 562, 700)
DATES = [date(2025, 8, 15) - timedelta(days=days_ago) for days_ago in DAYS_AGO]


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        "departments": make_records(
            "department_id department_name",
            *zip([-2, *range(1, 13), 2**35], EDGE_CASE_TEXT),
        ),
        "job_roles": make_records(
            "job_id job_title", *enumerate(EDGE_CASE_TEXT[::2], start=3)
        ),
        "surveys": make_records(
            "survey_id survey_type survey_quarter survey_year",
            (9, "Engagement", 3, 2025),
            (4, "Engagement", 3, 2025),
            (2, "engagement", 3, 2025),
            (1, "Engagement", None, None),
        ),
        "training_programs": make_records(
            "training_id title", *enumerate([*EDGE_CASE_TEXT[:7], "Sales"], start=1)
        ),
        "benefits": make_records(
            "benefit_id benefit_name",
            (1, "Meals"),
            (2, "Meals"),
            (5, "meals"),
            (2**33, "Unused"),
        ),
        "employees": [
            _make_employee(rng, employee_id)
            for employee_id in [*EMPLOYEE_IDS, *CHAIN, *sum(CYCLES, [])]
        ],
        "performance_reviews": _assign_ids_with_duplicates(
            "review_id", [_make_review(rng) for _ in range(700)] + _make_hierarchy()
        ),
        "survey_responses": _assign_ids_with_duplicates(
            "response_id", [_make_response(rng) for _ in range(700)]
        ),
        "employee_training": _assign_ids_with_duplicates(
            "record_id", [_make_enrollment(rng) for _ in range(500)]
        ),
        "employee_benefits": _assign_ids_with_duplicates(
            "record_id", [_make_enrollment(rng) for _ in range(400)]
        ),
        "hr_extract": _make_extract(rng),
    }
    tables["review_inbox"] = _make_inbox(
        rng, [review["review_id"] for review in tables["performance_reviews"]]
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _assign_ids_with_duplicates(id_column: str, rows: list[dict]) -> list[dict]:
    return [
        {id_column: 3 * n - 10 + (2**36 if n % 5 == 0 else 0), **row}
        for n, row in enumerate(rows + rows[:10])
    ]


def _random_employee_id(rng: random.Random, hot_key: int = BUSY_EMPLOYEE) -> int | None:
    return rng.choices(
        [hot_key, None, STRANGER, rng.choice(EMPLOYEE_IDS)], [33, 5, 3, 59]
    )[0]


def _random_score(rng: random.Random) -> int | None:
    return rng.choice([None, -7, 0, 1, 2, 2, 3, 3, 3, 4, 4, 5, 12])


def _make_employee(rng: random.Random, employee_id: int) -> dict:
    return {
        "employee_id": employee_id,
        "first_name": rng.choice(
            [
                f"First{employee_id}",
                "fIRSTborn",
                " First",
                "Firſt",
                "Ta-Lun",
                "Kim",
                *EDGE_CASE_TEXT,
            ]
        ),
        "last_name": rng.choice(
            [f"Last{employee_id}", "O'Zen", "o'zen", *EDGE_CASE_TEXT]
        ),
        "email": rng.choice([None, "", "shared@example.com"]),
        "gender": rng.choice(
            [None, "", "Female", "FEMALE", "male", "Male ", "male\n", "Other"]
        ),
        "marital_status": rng.choice([None, "Single"]),
        "department_id": {1: 11, 2: 10, 3: 10}.get(
            employee_id, rng.choice([1] * 6 + [None, 77, -2, 2**35, *range(2, 9)])
        ),
        "job_id": rng.choice([3, 3, 3, 4, 5, 6, 9, 50, None, None]),
        "job_level": rng.choice([None, -1, 1, 1, 1, 2, 5]),
        "years_at_company": rng.choice([None, -1, 0, 1, 2, 4, 5, 9, 19]),
        "monthly_income": rng.choice(
            [None, 0, 0, 3000, 3000, *rng.sample(range(1000, 9000), 5), 100_000]
        ),
        "attrition": rng.choice(
            [None, "Yes", "Yes", "Yes", "yes", "Yes ", "No", "No", "No"]
        ),
    }


def _make_review(rng: random.Random) -> dict:
    return {
        "employee_id": _random_employee_id(rng),
        "reviewer_id": _random_employee_id(rng, BUSY_REVIEWER),
        "review_date": rng.choice(DATES),
        "review_period": rng.choice(
            [
                None,
                "2025-Q1",
                "2025-12",
                "2025-13",
                "2025-Q1\n",
                "\U0001f600" * 20,
                "x" * 21,
            ]
        ),
        "score": _random_score(rng),
        "comments": rng.choice([None, "long " * 2000, *EDGE_CASE_TEXT]),
    }


def _make_hierarchy() -> list[dict]:
    """Build reviews forming each cycle, plus a chain of lower IDs that leads into the largest cycle."""
    edges = list(zip(CHAIN, [*CHAIN[1:], CYCLES[-1][3]]))
    for cycle in CYCLES:
        edges += zip(cycle, cycle[1:] + cycle[:1])
    return [
        {
            "employee_id": a,
            "reviewer_id": b,
            "review_date": date(2025, 5, 5),
            "score": 3,
        }
        for a, b in edges
    ]


def _make_response(rng: random.Random) -> dict:
    return {
        "employee_id": rng.choice([_random_employee_id(rng)] * 30 + [STRANGER + 1]),
        "survey_id": rng.choice([None, 4, 4, 2, 9, 70]),
        "engagement_score": _random_score(rng),
        "satisfaction_score": _random_score(rng),
        "response_date": rng.choice(DATES),
    }


def _make_enrollment(rng: random.Random) -> dict:
    return {
        "employee_id": _random_employee_id(rng),
        "training_id": rng.choice([None, 1, 1, 1, 2, 4, 8, 60]),
        "benefit_id": rng.choice([None, 1, 1, 2, 5, 60]),
        "enrollment_date": rng.choice(DATES + DATES[-4:] * 3),
        "completion_status": rng.choice(
            [None, "Completed", "Completed", "completed", "In Progress", ""]
        ),
        "status": rng.choice([None, "Active", "Active", "Active ", "Cancelled"]),
    }


def _make_extract(rng: random.Random) -> list[dict]:
    def make_row(employee_number: int | None) -> dict:
        return {
            **_make_employee(rng, 0),
            "employee_number": employee_number,
            "age": rng.choice([None, 30, 41, 52]),
            "department": rng.choice(
                [None, "New", "d" * 100, "d" * 101, *EDGE_CASE_TEXT, *["Sales"] * 8]
            ),
            "job_role": rng.choice([None, *EDGE_CASE_TEXT]),
            "attrition": rng.choice(
                [None, "Yes", "No", "No", "No", "\U0001f600" * 10, "Yes        "]
            ),
            "environment_satisfaction": _random_score(rng),
            "job_satisfaction": _random_score(rng),
            "performance_rating": _random_score(rng),
            "training_times_last_year": rng.choice([None, -2, 0, 1, 2, 3, 40]),
        }

    rows = [
        make_row(number)
        for number in [
            *EMPLOYEE_IDS[:100],
            *EMPLOYEE_IDS[-3:],
            *range(500, 520),
            None,
            None,
            *[BUSY_EMPLOYEE] * 60,
        ]
    ]
    swapped_nulls = [
        {"employee_number": 600, "age": 1},
        {"employee_number": 600, "daily_rate": 1},
    ]
    return (
        rows
        + [rows[20]] * 60
        + rows[:5]
        + swapped_nulls
        + [dict.fromkeys(HR_EXTRACT.columns)] * 2
    )


def _make_inbox(rng: random.Random, review_ids: list[int]) -> list[dict]:
    midnight = datetime(2025, 8, 1, tzinfo=timezone.utc)
    timestamps = [
        midnight + timedelta(days=d, microseconds=m)
        for d in (0, 1, 12)
        for m in (-1, 0)
    ]
    target_review_ids = [None] * 12 + [review_ids[0]] * 6 + [2**50, 2**50 + 1]
    rows = [
        {
            **_make_review(rng),
            "submission_id": 2**34 - 7 * n,
            "received_at": rng.choice(timestamps),
            "review_id": rng.choice(target_review_ids + rng.sample(review_ids[:30], 6)),
            "review_date": rng.choice([None, date(1999, 1, 1), *DATES]),
        }
        for n in range(300)
    ]
    return rows + rows[:20] + [rows[50]] * 150
