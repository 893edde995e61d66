"""Serialization and streaming parsing of WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

LINE_END = b"\r\n"
RECORD_END = 2 * LINE_END

_MAX_HEADER_BYTES = 1 << 20
_READ_CHUNK_BYTES = 1 << 20


class MalformedRecordError(ValueError):
    """Raised when the next WARC record in a stream is invalid or truncated."""


@dataclass(frozen=True)
class Record:
    """A record's header fields, keyed by lowercase name, and raw bytes. Consume ``chunks`` before the next record."""

    fields: Mapping[str, str]
    chunks: Iterator[bytes]


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as written after ``sha1:`` in WARC files."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line. Fields set to None are omitted."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + RECORD_END


def parse_header(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into fields keyed by lowercase name. Leading whitespace marks a continuation line."""
    fields, name = {}, None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line:
            raw_name, _, value = line.partition(":")
            fields[name := raw_name.strip().lower()] = value.strip()
    return fields


def split_http_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into header fields and payload. Accepts the bare LF line endings that some servers send."""
    header, *payload = re.split(rb"\n\r?\n", block, maxsplit=1)
    return parse_header(header), b"".join(payload)


def parse_integer(value: str | None) -> int | None:
    """Parse a field as a 64-bit integer, returning None if it is missing, invalid or out of range."""
    return (
        int(value)
        if re.fullmatch("-?[0-9]{1,32}", value or "") and -(2**63) <= int(value) < 2**63
        else None
    )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next header, skipping blank lines between records. Returns empty bytes at the end of the stream."""
    while (header := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if header and not header.startswith(b"WARC/"):
        raise MalformedRecordError(f"expected a record, found {header[:20]!r}")
    while header and not header.endswith((b"\n\r\n", b"\n\n")):
        line = stream.readline(_MAX_HEADER_BYTES)
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise MalformedRecordError("a header does not end")
        header += line
    return header


def _iter_record_chunks(
    stream: BinaryIO, header: bytes, length: int
) -> Iterator[bytes]:
    yield header
    while length:
        if not (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
            raise MalformedRecordError("a record is cut off")
        length -= len(chunk)
        yield chunk
    if stream.readline(len(LINE_END)).strip(LINE_END):
        raise MalformedRecordError(
            "a record does not end where its Content-Length says"
        )
    yield RECORD_END


def scan_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records in a decompressed stream, framed by Content-Length regardless of block contents."""
    while header := _read_header(stream):
        fields = parse_header(header)
        length = parse_integer(fields.get("content-length"))
        if length is None or length < 0:
            raise MalformedRecordError("a record has no valid Content-Length")
        yield Record(fields, _iter_record_chunks(stream, header, length))
