"""Serialization and parsing of WARC records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24

# HTTP wire format (RFC 9112): header lines may end in a bare line feed, and the body may be chunked.
_HTTP_HEADER_END = re.compile(rb"\n\r?\n|\Z")
_HTTP_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
_HTTP_TRAILER = re.compile(rb"(?:[^\r\n:]+:[^\r\n]*\r\n)*(?:\r\n)?")


class CorruptRecordError(Exception):
    """Raised when the bytes at an archive offset do not form a complete, valid record."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record, possibly partial if ``error`` is set. Header names are lowercased."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def build_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting null fields and percent-encoding line breaks in values."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped_lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    return "\r\n".join([first_line, *escaped_lines]).encode() + _BLANK_LINE


def build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    framing = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    return zlib.compress(
        build_header_block("WARC/1.1", {**fields, **framing}) + block + _BLANK_LINE,
        1,
        _GZIP_FORMAT,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive in order, keeping only one in memory at a time.

    A corrupt byte range yields a single record with ``error`` set, and reading resumes at the next valid gzip member.
    """
    source, recovering = _ChunkReader(stream), False
    while source.peek():
        offset = source.offset
        try:
            record, recovering = _read_record(_GzipMemberReader(source), offset), False
        except (CorruptRecordError, zlib.error) as error:
            source.seek_member(offset + 1)
            if recovering:
                continue
            record, recovering = Record(offset, error=str(error)), True
        yield record


class _ChunkReader:
    """Reads compressed bytes in chunks, seeking backwards only to recover from corruption."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._chunk = b""
        self.offset = 0

    def peek(self) -> bytes:
        self._chunk = self._chunk or self._stream.read(_CHUNK_BYTES)
        return self._chunk

    def advance(self, num_bytes: int) -> None:
        self._chunk, self.offset = self._chunk[num_bytes:], self.offset + num_bytes

    def seek_member(self, offset: int) -> None:
        self._stream.seek(offset)
        self._chunk, self.offset = b"", offset
        while (magic_pos := self._chunk.find(_GZIP_MAGIC)) < 0 and (
            next_chunk := self._stream.read(_CHUNK_BYTES)
        ):
            self.advance(max(0, len(self._chunk) - len(_GZIP_MAGIC)))
            self._chunk += next_chunk
        self.advance(magic_pos if magic_pos >= 0 else len(self._chunk))


class _GzipMemberReader:
    """Decompresses one gzip member lazily, so a record's declared length bounds its memory use."""

    def __init__(self, source: _ChunkReader):
        self._source = source
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)
        self._ready = bytearray()

    def read_header(self) -> bytes:
        while (end := self._ready.find(_BLANK_LINE)) < 0:
            if len(self._ready) > _MAX_HEADER_BYTES or not self._inflate():
                raise CorruptRecordError("the header has no end")
        return self.read(end + len(_BLANK_LINE))

    def read(self, num_bytes: int) -> bytes:
        while len(self._ready) < num_bytes and self._inflate():
            pass
        content = bytes(self._ready[:num_bytes])
        del self._ready[:num_bytes]
        return content

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        chunk = self._source.peek()
        if not chunk:
            raise CorruptRecordError("the archive ends inside a record")
        self._ready += self._inflater.decompress(chunk, 8 * _CHUNK_BYTES)
        unconsumed = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        self._source.advance(len(chunk) - len(unconsumed))
        return True


def _read_record(member: _GzipMemberReader, offset: int) -> Record:
    header = member.read_header()
    if not header.startswith(b"WARC/1."):
        raise CorruptRecordError("the gzip member is no WARC record")
    fields = _parse_header_fields(header)
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(length) > 18:
        raise CorruptRecordError("the record has no valid Content-Length")
    block = member.read(int(length))
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise CorruptRecordError(
            "the gzip member does not end where Content-Length says"
        )

    http_fields, body = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        header_end = _HTTP_HEADER_END.search(block).end()
        http_fields = _parse_header_fields(block[:header_end])
        body = block[header_end:]
    payload = (
        _decode_chunked_body(body)
        if http_fields.get("transfer-encoding", "").lower().endswith("chunked")
        else body
    )
    error = _check_digest(fields, "warc-block-digest", block)
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    if (
        fields.get("warc-type") != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    ):
        # The standard hashes the de-chunked payload, but many crawlers hash the raw body.
        if not error and _check_digest(fields, "warc-payload-digest", payload):
            error = _check_digest(fields, "warc-payload-digest", body)
    return Record(offset, fields, http_fields, payload, error)


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding. Return the body unchanged if its framing is invalid or incomplete."""
    chunks, position = [], 0
    while size_match := _HTTP_CHUNK_SIZE.match(body, position):
        start = size_match.end()
        end = size_match.end() + int(size_match[1], 16)
        if start == end:
            return b"".join(chunks) if _HTTP_TRAILER.fullmatch(body, end) else body
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[start:end])
        position = end + 2
    return body


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields = {}
    text = header.decode(errors="replace").replace("\r\n", "\n")
    for line in text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


def _check_digest(
    fields: Mapping[str, str], field_name: str, content: bytes
) -> str | None:
    """Verify a hex or Base32 ``algorithm:value`` digest. Return an error message, or None if valid or absent."""
    if field_name not in fields:
        return None
    algorithm, _, expected = fields[field_name].lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return f"{field_name} has an unknown algorithm"
    digest = hashlib.new(algorithm, content).digest()
    if expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("="):
        return None
    return f"{field_name} does not match"
