"""Test HTTP payload parsing in WARC records. All messages are synthetic, and some are intentionally malformed."""

import hashlib
import io

import pytest

from crewlens.llm.warc_records import build_gzip_member, read_records

CHUNKED = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
CHUNKS = b"3\r\n<p>\r\nB;note=1\r\none\r\n\r\ntwo.\r\n0\r\nExpires: never\r\n\r\n"
PAGE = b"<p>one\r\n\r\ntwo."


def round_trip_record(block, digest_input):
    fields = {
        "WARC-Type": "response",
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(digest_input).hexdigest()}",
    }
    (record,) = read_records(io.BytesIO(build_gzip_member(fields, block)))
    return record


@pytest.mark.parametrize("blank_line", [b"\n\n", b"\r\n\n", b"\n\r\n"])
def test_headers_accept_bare_lf_line_endings(blank_line):
    record = round_trip_record(
        b"HTTP/1.0 200 OK\nServer: very\n old\r\nContent-Type: text/html"
        + blank_line
        + PAGE,
        PAGE,
    )
    assert (record.payload, record.error) == (PAGE, None)
    assert record.http_headers == {"server": "very old", "content-type": "text/html"}


@pytest.mark.parametrize("digested", [PAGE, CHUNKS])
def test_decodes_chunked_body_with_digest_of_raw_or_decoded_payload(digested):
    record = round_trip_record(CHUNKED + CHUNKS, digested)
    assert (record.payload, record.error) == (PAGE, None)


def test_digest_mismatch_reports_error():
    assert (
        round_trip_record(CHUNKED + CHUNKS, b"other").error
        == "warc-payload-digest does not match"
    )


@pytest.mark.parametrize(
    "body",
    [
        PAGE,
        b"",
        CHUNKS[:20],
        b"2\r\n<p>\r\n0\r\n\r\n",
        b"f" * 40 + b"\r\n",
        b"0\r\nhits",
    ],
)
def test_malformed_chunked_body_is_unchanged(body):
    record = round_trip_record(CHUNKED + body, body)
    assert (record.payload, record.error) == (body, None)


def test_chunked_body_without_transfer_encoding_header_is_unchanged():
    assert (
        round_trip_record(b"HTTP/1.1 200 OK\r\n\r\n" + CHUNKS, CHUNKS).payload == CHUNKS
    )
