"""Tests for stores, scratch tables, CSV and JDBC."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crewlens import Store
from crewlens.plans.building.extract import ingest_extract_csv
from crewlens.plans.building.warehouse import store_tables
from crewlens.schema import (
    DEPARTMENTS,
    HR_EXTRACT,
    TEXT,
    WAREHOUSE_TABLES,
    SchemaMismatch,
)
from crewlens.sources.literal import literal_table
from crewlens.sources.scratch import ScratchTable, materialize, get_shared_folder
from tests.odd_tables import EDGE_CASE_TEXT
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    assert_rows,
    settings,
    collect_tuples,
    write_dataset,
)


def make_key_value_df(spark, *rows):
    return literal_table(spark, rows, "key int, value string")


def test_commit_publishes_changes_atomically(spark, output):
    writer = Store(spark, output)
    writer.replace("a", make_key_value_df(spark, (1, "old")))
    writer.commit()
    reader = Store(spark, output)
    writer.replace("a", make_key_value_df(spark, (1, "new")))
    writer.append("b", make_key_value_df(spark, (2, "new")))
    assert "b" not in Store(spark, output)
    writer.commit()
    assert [collect_tuples(Store(spark, output).read(name)) for name in "ab"] == [
        [(1, "new")],
        [(2, "new")],
    ]
    assert collect_tuples(reader.read("a")) == [(1, "old")]


def test_unused_paths_lists_only_replaced_and_uncommitted_folders(spark, output):
    store = Store(spark, output)
    store.replace("a", make_key_value_df(spark, (1, "old")))
    replaced_paths = store.paths("a")
    store.route(
        make_key_value_df(spark, (1, "a"), (2, "b")),
        F.col("value"),
        {"a": ["key"], "b": ["key"], "c": ["key"]},
    )
    store.commit()
    store.append("d", make_key_value_df(spark, (1, "never committed")))
    Path(output, "notes", "kept by hand").mkdir(parents=True)
    assert Store(spark, output).unused_paths() == replaced_paths + store.paths("d")
    assert [collect_tuples(Store(spark, output).read(name)) for name in "abc"] == [
        [(1,)],
        [(2,)],
        [],
    ]


def test_second_concurrent_writer_fails_to_commit(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_data_files_contain_only_current_rows_after_upserts(spark, output):
    store = Store(spark, output)
    for step in range(5):
        store.upsert(
            "t",
            make_key_value_df(spark, (step, f"last {step}"), (step + 1, None)),
            "key",
        )
    store.append("t", make_key_value_df(spark, (9, "appended")))
    expected = [*[(n, f"last {n}") for n in range(5)], (5, None), (9, "appended")]
    assert_rows(store.read("t"), expected)
    assert_rows(spark.read.parquet(*store.paths("t")), expected)
    assert len(store.paths("t")) == 2


def test_only_affected_key_ranges_are_read_and_rewritten(spark, output, monkeypatch):
    monkeypatch.setattr("crewlens.sources.key_ranges.ROWS_PER_FILE", 10)
    store = Store(spark, output)
    initial_rows = dict.fromkeys(range(0, 100, 2), "old")
    store.upsert("t", make_key_value_df(spark, *initial_rows.items()), "key")
    store.commit()
    initial_paths = set(store.paths("t"))
    store = Store(spark, output)
    changes = {-5: "new", 2: "new", 3: "new", 39: "between two files", 98: "new"}
    store.upsert(
        "t",
        make_key_value_df(spark, *changes.items()),
        "key",
        removed=make_key_value_df(spark, (4, None)),
    )
    assert_rows(
        store.read("t"),
        [row for row in (initial_rows | changes).items() if row[0] != 4],
    )
    assert (len(initial_paths), len(initial_paths & set(store.paths("t")))) == (5, 3)
    matched_df = store.read_keys(
        "t", make_key_value_df(spark, (40, None), (41, None)).select("key")
    )
    assert (
        collect_tuples(matched_df) == [(40, "old")]
        and len(matched_df.inputFiles()) == 1
    )


def test_store_opens_at_latest_commit(spark, output):
    for version in range(12):
        store = Store(spark, output)
        assert store.version == version
        store.commit()


def test_append_rejects_mismatched_schema(spark):
    store = Store(spark)
    store.replace("t", make_key_value_df(spark, (1, "a")))
    with pytest.raises(SchemaMismatch):
        store.append("t", spark.range(1))


def test_scratch_tables_use_shared_folder_and_are_cleaned_up(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    shared_folder = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.is_relative_to(shared_folder)
        for path in get_input_paths(materialize(spark.range(3)))
    )
    with ScratchTable(spark) as scratch:
        first_df = scratch.save(spark.range(3))
        second_df = scratch.save(first_df.select((F.col("id") + 1).alias("id")))
        assert_rows(second_df, [(1,), (2,), (3,)])
        assert not any(path.exists() for path in get_input_paths(first_df))
    assert not any(path.exists() for path in get_input_paths(second_df))


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_conform_widens_types_and_rejects_incompatible_schemas(spark):
    int_id_df = literal_table(
        spark, [("Sales", 1)], "department_name string, department_id int"
    )
    assert DEPARTMENTS.conform(int_id_df).schema == DEPARTMENTS.struct
    fractional_id_df = int_id_df.withColumn("department_id", F.lit(1.5))
    for invalid_df in (
        int_id_df.drop("department_id"),
        int_id_df.withColumn("x", F.lit(1)),
        fractional_id_df,
    ):
        with pytest.raises(SchemaMismatch):
            DEPARTMENTS.conform(invalid_df)


def test_stored_tables_round_trip(spark, dataset, output):
    profile_df = store_tables(spark, dataset.path, output)
    expected = []
    for table in WAREHOUSE_TABLES:
        assert_matches_sql(spark.table(table.name), dataset, f"FROM {table.name}")
        for field in table.fields:
            values = dataset.values(f"SELECT {field.name} FROM {table.name}")
            total_length = (
                sum(len(text or "") for text in values) if field.type == TEXT else None
            )
            expected.append(
                (table.name, field.name, len(values), values.count(None), total_length)
            )
    assert_rows(profile_df, expected)
    assert_rows(store_tables(spark, output, output), expected)


def test_store_tables_writes_nothing_on_any_schema_mismatch(spark, tmp_path, output):
    dataset = write_dataset(tmp_path, {})
    invalid_benefits = dataset.relation(
        "SELECT 1::BIGINT AS benefit_id, 'Meals' AS name"
    )
    invalid_benefits.write_parquet(str(tmp_path / "benefits.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column benefit_name"):
        store_tables(spark, dataset.path, output)
    assert not Path(output).exists()


def test_csv_export_round_trips_text_in_spark_and_python(spark):
    rows = list(
        enumerate(
            [
                None,
                *EDGE_CASE_TEXT,
                "\r",
                '"',
                '""',
                '\\"',
                "#",
                "\\N",
                "\t",
                "x" * 50_000,
            ]
        )
    )
    store = Store(spark)
    assert_rows(store.export("t", make_key_value_df(spark, *rows)), rows)
    python_rows = []
    for path in Path(store.paths("t")[0]).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            python_rows += [
                (int(record["key"]), record["value"]) for record in csv.DictReader(file)
            ]
    assert_rows(python_rows, [(key, value or "") for key, value in rows])


def make_extract_line(**values):
    return ",".join(values.get(column, "") for column in HR_EXTRACT.columns)


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ingest_quarantines_malformed_records(
    spark, tmp_path, output, multiline, line_end
):
    valid_lines = [
        make_extract_line(
            age="30", attrition='""', department='" a, ""b"" "', gender="NULL"
        ),
        make_extract_line(),
    ] * 2
    # Intentionally malformed test records.
    malformed_lines = [
        make_extract_line(age="unknown"),
        make_extract_line(daily_rate="99999999999"),
        "30,No",
        make_extract_line() + ",1",
    ]
    csv_path = tmp_path / "extract.csv"
    csv_path.write_bytes(
        line_end.join(
            [",".join(HR_EXTRACT.columns), *valid_lines, *malformed_lines, ""]
        ).encode()
    )
    for _ in range(2):
        ingested_df = ingest_extract_csv(spark, str(csv_path), output, multiline)
    assert ingested_df.schema == HR_EXTRACT.struct
    expected = [(30, "", ' a, "b" ', "NULL"), (None, None, None, None)] * 2
    assert_rows(
        ingested_df.select("age", "attrition", "department", "gender"), expected
    )
    assert_rows(
        Store(spark, output).read("extract_malformed"),
        [(f"file:{csv_path}", line) for line in malformed_lines],
    )


@pytest.mark.parametrize("column", ["department", "years_with_curr_manager"])
def test_ingest_isolates_records_with_unclosed_quotes_and_splits_large_files(
    spark, tmp_path, output, column
):
    multiline_values = [
        "two\nlines",
        "\n",
        ',\r\n\r\n"',
        f"a\n{make_extract_line(age='1')}\nb",
        f"{',' * 17}\n{',' * 17}",
    ]
    departments = {
        n: multiline_values[n // 100 % 5] if n % 50 == 49 else "Sales"
        for n in range(1000)
    }
    quoted_departments = {
        n: '"' + name.replace('"', '""') + '"' if n % 50 == 49 else name
        for n, name in departments.items()
    }
    lines = [
        make_extract_line(employee_number=str(n), department=name)
        for n, name in quoted_departments.items()
    ]
    # Intentionally malformed test records.
    lines[10] = lines[30] = make_extract_line(**{column: '"7'})
    csv_path = tmp_path / "extract.csv"
    csv_path.write_bytes("\n".join([",".join(HR_EXTRACT.columns), *lines]).encode())
    with settings(
        spark, {**NO_BROADCAST_SETTINGS, "spark.sql.files.maxPartitionBytes": "7k"}
    ):
        ingested_df = ingest_extract_csv(spark, str(csv_path), output)
    assert_rows(
        ingested_df.select("employee_number", "department"),
        [row for row in departments.items() if row[0] not in (10, 30)],
    )
    assert_rows(
        Store(spark, output).read("extract_malformed").select("raw_record"),
        [(lines[10],)] * 2,
    )
    assert len(ingested_df.inputFiles()) > 1


def test_ingest_applies_column_name_mapping(spark, tmp_path):
    column_mapping = {
        name.title().replace("_", ""): name for name in HR_EXTRACT.columns
    }
    (tmp_path / "extract.csv").write_text(
        ",".join(column_mapping) + "\n" + make_extract_line(employee_number="7")
    )
    assert_rows(
        ingest_extract_csv(spark, str(tmp_path), column_names=column_mapping).select(
            "employee_number"
        ),
        [(7,)],
    )


@pytest.mark.parametrize(
    "header",
    [
        HR_EXTRACT.columns[::-1],
        HR_EXTRACT.columns[:-1],
        ["years", *HR_EXTRACT.columns[1:]],
    ],
)
def test_ingest_rejects_file_with_mismatched_header(spark, tmp_path, output, header):
    (tmp_path / "sound.csv").write_text(
        ",".join(HR_EXTRACT.columns) + "\n" + make_extract_line()
    )
    (tmp_path / "other.csv").write_text(",".join(header) + "\n" + make_extract_line())
    with pytest.raises(Exception, match="CSV header"):
        ingest_extract_csv(spark, f"{tmp_path}/*.csv", output)
    assert "hr_extract" not in Store(spark, output)
