"""What cleaning, erasing and releasing leave in their output folders. Their results are held to SQL elsewhere."""

import pytest
from pyspark.sql import DataFrameWriter

from crewlens import Store, Warehouse
from crewlens.plans.audits.cleaning import clean_warehouse
from crewlens.plans.privacy.erasure import IncompleteErasure, erase_employees
from crewlens.plans.privacy.release import release_deidentified_dataset
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_rows,
    make_records,
    settings,
    with_read_counter,
    warehouse,
    write_dataset,
)


def test_fixes_can_make_repeats_and_a_second_cleaning_finds_nothing(spark, output):
    enrollments = [
        (1, 1, 7, " ACTIVE"),
        (2, 1, 8, "Active"),
        (3, 9, None, "Active\t"),
        (4, 9, None, "Active\t"),
    ]
    benefits = make_records("record_id employee_id benefit_id status", *enrollments)
    log = clean_warehouse(
        spark,
        warehouse(spark, employees=[{"employee_id": 1}], employee_benefits=benefits),
        output,
    )
    assert_rows(
        log.drop("table_name"),
        [
            (1, "benefit_id", "reference", "7", None),
            (1, "status", "label", " ACTIVE", "Active"),
            (2, "record_id", "repeat", "2", "1"),
            *[(row_id, "employee_id", "reference", "9", None) for row_id in (3, 4)],
        ],
    )
    assert_rows(
        Warehouse.open(spark, output).employee_benefits.select("record_id"),
        [(1,), (3,), (4,)],
    )
    assert_rows(
        Store(spark, output).read("employee_benefits_repeats"),
        [(2, 1, 8, None, "Active", 1)],
    )
    assert clean_warehouse(spark, output, output).isEmpty()


def test_cleaning_does_not_broadcast_many_ids_from_small_files(
    spark, output, tmp_path_factory, monkeypatch
):
    enrollments = [(n, n // 2) for n in range(20_001)]
    tables = {
        "employees": [{"employee_id": n} for n in range(10_000)],
        "employee_benefits": make_records("record_id employee_id", *enrollments),
    }
    source = write_dataset(tmp_path_factory.mktemp("ids"), tables)
    write = DataFrameWriter.parquet
    broadcasts = []

    def watching(writer, *arguments, **options):
        nodes = [writer._df._jdf.queryExecution().sparkPlan()]
        while nodes:
            node = nodes.pop()
            nodes += [node.children().apply(n) for n in range(node.children().size())]
            if node.nodeName() == "BroadcastHashJoin":
                side = node.buildPlan().logicalLink().get()
                datasets = spark._jvm.org.apache.spark.sql.classic.Dataset
                broadcasts.append(datasets.ofRows(spark._jsparkSession, side).count())
        return write(writer, *arguments, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watching)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        log = clean_warehouse(spark, source.path, output)
    assert_rows(log.groupBy("fix").count(), [("repeat", 10_000), ("reference", 1)])
    assert max(broadcasts) == 1


def test_cleaning_reads_a_table_once_to_check_its_references_and_once_to_mend_it(
    spark, output
):
    reviews = make_records(
        "review_id employee_id reviewer_id", (1, 1, 1), (2, 1, 1), (3, 1, 8), (4, 9, 1)
    )
    hr = warehouse(spark, employees=[{"employee_id": 1}], performance_reviews=reviews)
    rows, reads = with_read_counter(hr.performance_reviews)
    log = clean_warehouse(
        spark,
        Warehouse.of(spark, employees=hr.employees, performance_reviews=rows),
        output,
    )
    assert_rows(
        log.select("row_id", "column_name"),
        [(2, "review_id"), (3, "reviewer_id"), (4, "employee_id")],
    )
    assert reads.value == 2 * len(reviews)


@pytest.mark.parametrize("sizes", [{}, NO_BROADCAST_SETTINGS])
def test_cleaning_drops_by_id_where_ids_are_repeated_and_keeps_null_ids(
    spark, output, sizes
):
    firsts = [(1, 1, None, "Active")] * 2
    repeats = [(2, 1, None, "active"), (3, 1, 7, "Active"), (3, 1, 7, "Active")]
    same_ids = [(2, 1, None, "Cancelled"), (2, None, None, " cancelled")]
    others = [(None, 1, None, "ACTIVE"), (4, None, None, None), (5, None, None, None)]
    benefits = make_records(
        "record_id employee_id benefit_id status", *firsts, *repeats, *same_ids, *others
    )
    with settings(spark, sizes):
        hr = warehouse(
            spark, employees=[{"employee_id": 1}], employee_benefits=benefits
        )
        log = clean_warehouse(spark, hr, output)
    dropped = [
        (row_id, "record_id", "repeat", str(row_id), "1") for row_id in (2, 3, 3)
    ]
    assert_rows(
        log.drop("table_name"),
        [*dropped, (None, "status", "label", "ACTIVE", "Active")],
    )
    store = Store(spark, output)
    kept = [*firsts, (None, 1, None, "Active"), *others[1:]]
    assert_rows(store.read("employee_benefits").drop("enrollment_date"), kept)
    quarantined = [(*row, 1) for row in [*repeats, *repeats[1:], *same_ids]]
    assert_rows(
        store.read("employee_benefits_repeats").drop("enrollment_date"), quarantined
    )


def test_an_erasure_settles_and_is_not_complete_while_old_files_name_the_person(
    spark, output
):
    hr = warehouse(
        spark,
        employees=make_records("employee_id", [1], [2]),
        performance_reviews=make_records(
            "review_id employee_id reviewer_id", (1, 1, 2), (2, 2, 1)
        ),
        survey_responses=make_records("response_id employee_id", (1, 1)),
    )
    for changes in (4, 0):
        report = erase_employees(
            spark, hr, output, hr.employees.where("employee_id = 1")
        ).collect()
        assert sum(row.deleted + row.unlinked for row in report) == changes
    erased = Warehouse.open(spark, output)
    assert_rows(
        erased.performance_reviews.select("review_id", "employee_id", "reviewer_id"),
        [(2, 2, None)],
    )
    assert_rows(
        erased.survey_responses.select("response_id", "employee_id"), [(1, None)]
    )
    with pytest.raises(IncompleteErasure, match="employees/000001"):
        erase_employees(spark, hr, output, hr.employees)


def test_small_groups_are_pooled_and_the_last_few_withheld(spark, output):
    staff = [(1, 1, 0), (2, 1, 1), (3, 1, 3), (4, 1, 9), (5, 2, 9)]
    hr = warehouse(
        spark,
        job_roles=make_records("job_id job_title", (1, "Clerk"), (2, "Chief")),
        employees=make_records("employee_id job_id years_at_company", *staff),
    )
    released = release_deidentified_dataset(spark, hr, output, k=2)
    assert_rows(
        released.select("masked", "job_title", "tenure_band"),
        [(0, "Clerk", "0-1"), (1, "Clerk", None)] * 2,
    )
    assert Store(spark, output).paths("deidentified_dataset") == [
        f"{output}/deidentified_dataset"
    ]
    assert_rows(
        Store(spark, output).read("deidentified_stages"), [(0, 2), (1, 2), (None, 1)]
    )
