"""Readers and writers for RFC 4180 CSV files with a header. All text round-trips losslessly.

Null is encoded as an empty field and the empty string as a pair of quotes. There is no null sentinel in the files.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crewlens.operators.joins import lookup_join
from crewlens.operators.ordering import add_running_sums
from crewlens.schema import SchemaMismatch
from crewlens.sources.scratch import Scratch

RAW_RECORD = "raw_record"
SOURCE_FILE = "source_file"

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads both empty fields and text equal to nullValue as null. A random nullValue that appears in no file
# preserves empty strings. With enforceSchema disabled, every file's header must match the schema.
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "nullValue": uuid.uuid4().hex,
    "enforceSchema": False,
}

_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"(?![^,])'


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**_DIALECT).csv(path)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read CSV files in FAILFAST mode: the first malformed record fails the job."""
    return (
        spark.read.schema(schema).options(**_READ_OPTIONS, mode="FAILFAST").csv(paths)
    )


def read_csv_leniently(
    spark: SparkSession,
    path: str,
    schema: StructType,
    scratch: Scratch,
    multiline: bool = True,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files, preserving the text of malformed records in ``raw_record`` (null for valid records).

    Large files are split across tasks, and an unclosed quote only invalidates its own line. Supporting line breaks
    in values (``multiline``) requires a shuffle. Headers must match the schema, directly or via ``column_mapping``.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
    )
    lines = scratch.save(lines)
    data_lines = _validate_and_drop_headers(
        lines, schema, column_mapping or {}, scratch
    )
    records = (
        _merge_multiline_records(data_lines, len(schema), scratch)
        if multiline
        else data_lines
    )
    records = records.select(
        SOURCE_FILE, _strip_carriage_return(F.col("text")).alias("text")
    ).where(F.col("text") != "")

    options = {
        **_DIALECT,
        "nullValue": _READ_OPTIONS["nullValue"],
        "columnNameOfCorruptRecord": RAW_RECORD,
    }
    parse_schema = StructType([*schema.fields, StructField(RAW_RECORD, StringType())])
    parsed = records.withColumn(
        "fields", F.from_csv("text", parse_schema.simpleString(), options)
    )
    has_unclosed_quote = _has_odd_quotes() & F.isnotnull(
        _count_delimiters(F.concat("text", F.lit('"')))
    )
    is_malformed = has_unclosed_quote | F.isnotnull(F.col("fields")[RAW_RECORD])
    value_cols = [F.col("fields")[name].alias(name) for name in schema.names]
    return parsed.select(
        *value_cols, F.when(is_malformed, F.col("text")).alias(RAW_RECORD), SOURCE_FILE
    )


def _validate_and_drop_headers(
    lines: DataFrame, schema: StructType, mapping: Mapping[str, str], scratch: Scratch
) -> DataFrame:
    """Validate each file's header against the schema and return the remaining lines."""
    first_blocks = lines.where(F.col("block") == 0).groupBy(SOURCE_FILE)
    headers = scratch.save(
        first_blocks.agg(
            F.min("line").alias("line"), F.min_by("text", "line").alias("text")
        )
    )
    for text, file in headers.groupBy("text").agg(F.min(SOURCE_FILE)).toLocalIterator():
        header_cols = [
            mapping.get(name, name).lower()
            for name in next(csv.reader(text.splitlines()), [])
        ]
        if header_cols != [name.lower() for name in schema.names] or "\r" in text[:-1]:
            raise SchemaMismatch(
                f"The CSV header of {file} differs from the declared columns: {text[:1000]!r}"
            )
    return lines.join(headers, "line", "left_anti")


def _merge_multiline_records(
    lines: DataFrame, num_columns: int, scratch: Scratch
) -> DataFrame:
    """Merge the lines of each multiline record into one row, leaving other lines unchanged.

    Only a line with an odd quote count can start or end a multiline record. The lines from one such line to the
    next form a span (numbered in the ``stretch`` column), which is a record if it is well-formed and has the expected
    field count. A span opened by a stray quote fails that check, so the error does not propagate to later records.
    """
    odd_quotes = F.col("odd")
    text = F.col("text")
    quote = F.lit('"')
    span_id = F.col("stretch")
    flagged = lines.withColumn("odd", _has_odd_quotes())
    indexed = scratch.save(
        add_running_sums(
            flagged,
            [SOURCE_FILE],
            ["block", "line"],
            {"stretch": odd_quotes.cast("int")},
        )
    )
    nonfinal_text = F.when(odd_quotes, F.concat(text, quote)).otherwise(
        F.concat(quote, text, quote)
    )
    final_text = F.concat(quote, _strip_carriage_return(text))
    parts = indexed.select(
        SOURCE_FILE,
        span_id,
        F.lit(False).alias("ends"),
        _count_delimiters(nonfinal_text).alias("commas"),
    )
    parts = parts.union(
        indexed.where(odd_quotes).select(
            SOURCE_FILE, span_id - 1, odd_quotes, _count_delimiters(final_text)
        )
    )
    is_record = (
        F.bool_or("ends")
        & (F.count("commas") == F.count("*"))
        & (F.sum("commas") == num_columns - 1)
    )
    keys = [SOURCE_FILE, "stretch"]
    valid_spans = scratch.save(
        parts.where(span_id > 0)
        .groupBy(keys)
        .agg(is_record.alias("sound"))
        .where("sound")
    )

    # Adjacent spans share a line. If both are valid, keep the odd-numbered one, as a well-formed file would.
    overlaps = valid_spans.where(span_id % 2 == 1).withColumn(
        "stretch", F.explode(F.array(span_id - 1, span_id + 1))
    )
    # Map each record to its first line, its inner lines and its closing line, which has the next span's ID.
    line_keys = ((span_id, True), (span_id, False), (span_id + 1, True))
    key_array = F.array(
        *[
            F.struct(span.alias("stretch"), F.lit(is_odd).alias("odd"))
            for span, is_odd in line_keys
        ]
    )
    lookup = valid_spans.join(overlaps, keys, "left_anti").select(
        SOURCE_FILE, span_id.alias("record"), F.inline(key_array)
    )
    assigned = lookup_join(
        indexed, scratch.save(lookup), [*keys, "odd"], "left", row_id="line"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "text")))[
        "text"
    ]
    merged = (
        assigned.dropna(subset="record")
        .groupBy(SOURCE_FILE, "record")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    return (
        assigned.where(F.isnull("record"))
        .select(SOURCE_FILE, text)
        .union(merged.drop("record"))
    )


def _has_odd_quotes() -> Column:
    return (
        F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    ) % 2 == 1


def _count_delimiters(text: Column) -> Column:
    """Count the commas outside quoted fields, or return null if the text contains a misplaced quote."""
    unquoted_text = F.regexp_replace(text, _QUOTED_FIELD, "")
    return F.when(
        ~unquoted_text.contains('"'), F.regexp_count(unquoted_text, F.lit(","))
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
