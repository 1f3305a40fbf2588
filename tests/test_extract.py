"""Tests for extract classification and merging: shuffle counts, recomputation, skew and invalid rows."""

import pytest

from crewlens import Warehouse
from crewlens.plans.building.extract import classify_extract_rows
from crewlens.plans.intake.staff import merge_extract
from tests.support import (
    assert_rows,
    make_records,
    settings,
    with_read_counter,
    warehouse,
)
from tests.test_skew import max_task_share

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_classification_shuffles_full_rows_once(spark, capsys):
    classify_extract_rows(
        warehouse(
            spark, hr_extract=[{"employee_number": n} for n in range(100)]
        ).hr_extract
    ).explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert len(shuffles) == 2 and not any("monthly_income" in line for line in shuffles)


def test_merge_is_computed_once_for_output_table_and_result(spark, output):
    hr = warehouse(
        spark,
        employees=make_records("employee_id", [1], [2]),
        hr_extract=make_records("employee_number", [2], [3]),
    )
    employees_df, read_counter = with_read_counter(hr.employees)
    merged_df = merge_extract(
        spark,
        Warehouse.of(spark, employees=employees_df, hr_extract=hr.hr_extract),
        output,
    )
    assert_rows(
        merged_df.select("employee_id", "action"),
        [(1, "absent"), (2, "unchanged"), (3, "inserted")],
    )
    assert read_counter.value == 2


@pytest.mark.parametrize("others", [0, 100], ids=["hot numbers", "ordinary numbers"])
def test_classifies_duplicates_conflicts_and_nulls_regardless_of_skew(spark, others):
    expected = [
        (1, None, 3, "accepted"),
        (2, None, 2, "conflicting_number"),
        (2, "", 1, "conflicting_number"),
        (3, "x" * 21, 2, "too_long"),
        (None, None, 2, "missing_number"),
        (None, "", 1, "missing_number"),
        *[
            (employee_number, None, 1, "accepted")
            for employee_number in range(10, 11 + others)
        ],
    ]
    rows = [
        (employee_number, gender)
        for employee_number, gender, copies, _ in expected
        for _ in range(copies)
    ]
    classified_df = classify_extract_rows(
        warehouse(
            spark, hr_extract=make_records("employee_number gender", *rows)
        ).hr_extract
    )
    assert_rows(
        classified_df.select("employee_number", "gender", "copies", "verdict"), expected
    )


def test_hot_key_rows_are_distributed_across_tasks(spark):
    null_row_df = warehouse(spark, hr_extract=[{}]).hr_extract.drop(
        "employee_number", "age"
    )
    skewed_key_expr = (
        "case id % 3 when 0 then 5 when 1 then null else id + 10 end as employee_number"
    )
    extract_df = (
        spark.range(6000)
        .selectExpr(skewed_key_expr, "int(id) as age")
        .crossJoin(null_row_df)
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert max_task_share(classify_extract_rows(extract_df)) < 1 / 6
