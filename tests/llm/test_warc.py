"""WARC round-trip and corrupt archive tests. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from crewlens.llm.warc import page_columns, read_warc, write_warc
from crewlens.llm.warc_records import build_gzip_member, read_records
from crewlens.sources.literal import literal_table
from tests.llm.support import sort_rows, generate_text
from tests.support import NO_BROADCAST_SETTINGS, settings

NOON = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)
PAGES = [
    *((n, f"https://example.com/{n}", "é" * 50) for n in range(300, 100, -1)),
    *((n, "https://example.com/small", "x" * 99) for n in (1, 2)),
    (3, None, None),
    (4, "https://example.com/\r\nWARC-Type: forged", ""),
    (5, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (6, "https://example.com/long", generate_text(6, 300_000)),
    *[(7, "https://example.com/twice", "y" * 200)] * 2,
    (None, "https://example.com/no-id", "y" * 200),
]


def make_pages(spark, rows):
    df = literal_table(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return df.select(
        "*", *[F.lit(1).alias(name) for name in ("digest", "payload", "original_id")]
    )


def make_external_record(block, length=None, digest=None):
    """Build a record in a third-party crawler's format, with a folded header line and a Base32 SHA-1 digest."""
    encoded_digest = base64.b32encode(hashlib.sha1(digest or block).digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n\tb\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: %d"
    return gzip.compress(
        header % (encoded_digest, length or len(block))
        + b"\r\n\r\n"
        + block
        + b"\r\n\r\n"
    )


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_SETTINGS])
def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path, session):
    output_dir = tmp_path / "with space"
    with settings(spark, session):
        assert write_warc(make_pages(spark, PAGES), str(output_dir), NOON) == len(PAGES)
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = min(n for n, _, other_html in PAGES if other_html == html and n)
        record_fields = (
            ("revisit", original_id, b"")
            if len(payload) >= 100 and page_id != original_id
            else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    assert sort_rows(
        read_warc(spark, str(output_dir)).select(*page_columns(), "payload").collect()
    ) == sort_rows(expected)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.iterdir()
    )
    assert decompressed.count(b"\r\nWARC-Date: 2025-01-01T12:00:00Z\r\n") == len(PAGES)
    with pytest.raises(FileExistsError):
        write_warc(make_pages(spark, PAGES), str(output_dir), NOON)


def test_round_trip_with_empty_input(spark, output):
    assert write_warc(make_pages(spark, []), output, NOON) == 0
    assert read_warc(spark, output).isEmpty()


def test_reads_external_records_with_offsets():
    blocks = [b"", random.Random(0).randbytes(100_000), b"0" * 3_000_000, b"last"]
    members = [make_external_record(block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [
        (record.payload, record.error, record.headers["note"]) for record in records
    ] == [(block, None, "a b") for block in blocks]
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(4)
    ]


@pytest.mark.parametrize(
    "damaged",
    [
        make_external_record(b"block", length=3),
        make_external_record(b"block", length=30),
        make_external_record(b"block", digest=b"another"),
        build_gzip_member({"WARC-Payload-Digest": "sha256:00"}, b"block"),
        make_external_record(b"block")[:-6] + b"\xff" * 6,
        make_external_record(b"block")[:40],
        gzip.compress(b"no record\r\n\r\n"),
        b"noise \x1f\x8b\x08 noise" * 3000,
    ],
    ids=[
        "short",
        "long",
        "block digest",
        "payload digest",
        "checksum",
        "cut",
        "foreign",
        "noise",
    ],
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged):
    records = list(
        read_records(
            io.BytesIO(
                make_external_record(b"before")
                + damaged
                + make_external_record(b"after")
                + damaged
            )
        )
    )
    assert [record.payload if not record.error else None for record in records] == [
        b"before",
        None,
        b"after",
        None,
    ]


def test_corrupt_record_fails_job_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_external_record(b"whole") + make_external_record(b"cut")[:30]
    )
    assert [
        row.error is None
        for row in read_warc(spark, str(tmp_path), strict=False).collect()
    ] == [True, False]
    with pytest.raises(PythonException, match="ends inside a record"):
        read_warc(spark, str(tmp_path)).collect()
