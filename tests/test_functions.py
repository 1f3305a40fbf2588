from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from crewlens.functions.arithmetic import rounded_ratio
from crewlens.functions.draws import KeyedRandom
from crewlens.functions.names import (
    NamePools,
    generate_synthetic_names,
    pseudonymous_identity,
    standard_email,
)
from crewlens.functions.periods import month_start, past_quarter_ends
from crewlens.functions.probability import chi_square_p_value, student_t_p_value
from crewlens.sources.literal import literal_table
from tests.support import assert_uniform, collect_tuples


def evaluate(spark, rows, schema, expression):
    return [
        value
        for (value,) in literal_table(spark, rows, schema).select(expression).collect()
    ]


def test_rounded_ratio_matches_decimal_rounding(spark):
    cases = [
        (total, count) for total in range(-210, 211) for count in (1, 3, 8, 200, 201)
    ]
    cases += [
        (2**63 - 1, 10**12),
        (1_005 * 10**13, 10**16),
        (1_005 * 10**13 - 1, 10**16),
    ]
    expected = [
        float((Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for total, count in cases
    ]
    ratio = rounded_ratio(F.col("total"), F.col("count"))
    assert evaluate(
        spark, [*cases, (0, 0), (None, 0)], "total bigint, count bigint", ratio
    ) == [*expected, None, None]


def test_random_draws_are_uniform_and_independent(spark):
    rng = KeyedRandom(1, "id")
    other_rng = KeyedRandom(2, "id")
    draws_df = spark.range(20_000).select(
        rng.between("a", 1, 4), rng.choice("b", "xyz"), other_rng.between("a", 1, 4)
    )
    assert_uniform(Counter(collect_tuples(draws_df)).values(), 4 * 3 * 4)


def test_sampling_without_replacement_is_uniform(spark):
    samples_df = spark.range(6000).select(
        KeyedRandom(1, "id").without_replacement("a", 5, 3)
    )
    sample_counts = Counter(tuple(sample) for (sample,) in samples_df.collect())
    assert set(sample_counts) == set(permutations(range(5), 3))
    assert_uniform(sample_counts.values(), 60)


def test_sampling_from_empty_range_returns_null(spark):
    assert spark.range(1).select(KeyedRandom(1, "id").below("a", 0)).first()[0] is None


def test_emails_keep_only_ascii_letters(spark):
    email = standard_email(F.col("first"), F.col("last"), F.col("id"))
    employees = [("Ta-Lun", "O'Zen", 7), ("李", "ÉKK 3", -2)]
    assert evaluate(
        spark, employees, "first string, last string, id bigint", email
    ) == [
        "talun.ozen7@example.com",
        ".k-2@example.com",
    ]


def test_pseudonyms_cycle_through_custom_name_pools(spark):
    pools = NamePools(
        female=["Ana", "Bea", "Cy"],
        male=["Dov"],
        neutral=["Eli", "Fen"],
        last=["Gray", "Holt"],
    )
    email = pseudonymous_identity(F.col("id"), pools)["email"]
    employees = [
        (1, "FEMALE"),
        (4, "female"),
        (0, "Female"),
        (2, "Male"),
        (2, "Male "),
        (-(2**63), None),
    ]
    local_parts = [
        address.split("@")[0]
        for address in evaluate(spark, employees, "id bigint, gender string", email)
    ]
    assert local_parts == [
        "ana.gray1",
        "ana.holt4",
        "cy.holt0",
        "dov.holt2",
        "fen.holt2",
        f"fen.holt{-(2**63)}",
    ]


def test_name_pools():
    assert generate_synthetic_names("Fe-", 30)[12] == "Fe-bc"
    with pytest.raises(ValueError):
        NamePools(["a"], [], ["b"], ["c"])


def test_periods_cross_year_boundaries():
    assert month_start(date(2025, 8, 15), -18) == date(2024, 2, 1)
    assert month_start(date(2024, 12, 31), 1) == date(2025, 1, 1)
    assert past_quarter_ends(date(2025, 1, 1), 2) == [
        date(2024, 9, 30),
        date(2024, 12, 31),
    ]


def test_student_t_p_values_match_reference_values(spark):
    cases = [
        (2.228138851986274, 10.0),
        (-1.0, 1.0),
        (0.0, 5.0),
        (1.959963984540054, 1e13),
        (30.0, 500.0),
        (None, None),
    ]
    p = evaluate(
        spark,
        cases,
        "t double, dof double",
        student_t_p_value(F.col("t"), F.col("dof")),
    )
    assert p[:4] == pytest.approx([0.05, 0.5, 1.0, 0.05], rel=1e-9)
    assert p[4:] == [0.0, None]


def test_student_t_does_not_use_normal_approximation_for_large_samples(spark):
    p = evaluate(
        spark,
        [(1e9 - 1,), (1e9 + 1,), (1e15,)],
        "dof double",
        student_t_p_value(F.lit(7.0), F.col("dof")),
    )
    assert p[1] / p[0] == pytest.approx(1, abs=1e-12)
    assert p[1] / p[2] - 1 == pytest.approx(6.2e-7, rel=0.05)


def test_chi_square_p_values_match_reference_values(spark):
    cases = [(3.841458820694124,), (0.0,), (500.0,), (None,)]
    p = evaluate(spark, cases, "chi2 double", chi_square_p_value(F.col("chi2")))
    assert p == [pytest.approx(0.05, rel=1e-9), 1.0, 0.0, None]
