"""Spark source and sink for WARC files. Executors stream the files on any file system that Arrow supports."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.tasks import Columns, map_batches, releasing_shuffles
from crewlens.llm.warc_records import (
    CorruptRecordError,
    build_gzip_member,
    build_header_block,
    read_records,
)
from crewlens.operators.joins import lookup_join
from crewlens.sources.files import Location
from crewlens.sources.scratch import Scratch

_RECORD_SCHEMA = (
    "path string, offset long, record_type string, target_uri string, headers map<string, string>, "
    "http_headers map<string, string>, payload binary, error string"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 22
_BATCH_ROWS = 2000


def read_warc(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read the ``.warc.gz`` files under ``path`` as one row per record, validating framing and digests.

    The columns are ``path``, ``offset``, ``record_type``, ``target_uri``, ``headers``, ``http_headers``, ``payload``
    and ``error``. A corrupt record fails the job if ``strict``; otherwise its ``error`` is set and the rest of the
    file is still read. Files are assigned to tasks by size, and each task buffers a few megabytes or one record at a
    time. A directory without archives yields no rows. Chunked HTTP bodies are reassembled, but their content
    encoding is not decoded.
    """

    def read_file(uri: str) -> Iterator[tuple]:
        fs, file_path = FileSystem.from_uri(uri)
        with fs.open_input_file(file_path) as file:
            for record in read_records(io.BufferedReader(file, _BUFFER_BYTES)):
                if record.error and strict:
                    raise CorruptRecordError(
                        f"{uri} at byte {record.offset}: {record.error}"
                    )
                metadata = record.headers.get("warc-type"), record.headers.get(
                    "warc-target-uri"
                )
                yield uri, record.offset, *metadata, record.headers, record.http_headers, record.payload, record.error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for uri in batch["uri"].to_pylist()
            for row in read_file(uri)
        ):
            rows.append(row)
            buffered_bytes += len(row[-2] or b"")
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield zip(*rows, strict=True)
                rows, buffered_bytes = [], 0
        if rows:
            yield zip(*rows, strict=True)

    archives = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return map_batches(
        archives.select(F.col("_metadata.file_path").alias("uri")),
        read_partition,
        _RECORD_SCHEMA,
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
) -> int:
    """Write one record per ``page_id``, ``url`` and ``html`` row to an empty directory and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as a
    ``response`` and its duplicates as ``revisit`` records. Rows that share the smallest ID are all responses, and
    null IDs sort last. A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. IDs are
    stored in the ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID`` fields.

    Each task writes a hidden temporary file and renames it after its partition, so task retries are idempotent.
    """
    spark = pages.sparkSession
    target = Location(spark, output_dir)
    if target.children():
        raise FileExistsError(f"{output_dir} is not empty.")
    target.make_folder()
    uri = target.uri
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, dir_path = FileSystem.from_uri(uri)
        temp_path = f"{dir_path}/_{uuid.uuid4().hex}.draft"
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for batch in chain([first_batch], batches):
                for start in range(0, len(batch), 256):
                    file.write(
                        b"".join(
                            _serialize_page(page, date)
                            for page in batch.slice(start, 256).to_pylist()
                        )
                    )
                record_count += len(batch)
        fs.move(
            temp_path, f"{dir_path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        )
        yield [[record_count]]

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url"), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    with releasing_shuffles(spark), Scratch(spark) as scratch:
        originals = scratch.save(
            _find_revisit_targets(
                captures.where(F.length("payload") >= min_revisit_bytes)
            )
        )
        joined = lookup_join(
            captures, originals, "digest", "left", row_id=["page_id", "url"]
        )
        return (
            map_batches(joined, write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def page_columns() -> list[Column]:
    """Return columns that extract the page metadata stored by ``write_warc`` from the output of ``read_warc``."""
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    content_length = F.col("http_headers")["content-length"].cast("long")
    return [
        headers["warc-page-id"].cast("long").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        F.col("record_type"),
        headers["warc-refers-to-page-id"].cast("long").alias("refers_to"),
    ]


def _find_revisit_targets(captures: DataFrame) -> DataFrame:
    groups = captures.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), F.count("*").alias("pages")
    )
    return groups.where(F.col("pages") > 1).drop("pages")


def _serialize_page(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    http_header = build_header_block("HTTP/1.1 200 OK", http_fields)
    if page["original_id"] in (None, page["page_id"]):
        return build_gzip_member(fields, http_header + page["payload"])
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(page["original_id"], page["digest"]),
        "WARC-Refers-To-Page-ID": page["original_id"],
    }
    return build_gzip_member(fields, http_header)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}').urn}>"
