"""WARC round-trip and byte-level tests, using synthetic pages and corrupted archives."""

import base64
import gzip
import hashlib
import json
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from clicksieve.llm import warc
from clicksieve.llm.warc import (
    mark_revisits,
    normalize_archives,
    read_index,
    read_records,
    write_archives,
)
from tests import support

CAPTURED_AT = datetime(2024, 5, 6, tzinfo=UTC)
EDGE_CASE_PAGES = [
    (1001, None, None),
    (1000, "http://a.example/x y\r\nWARC-Type: é", ""),
    (1002, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\x00😀\r\n\r\n"),
    (1003, "http://a.example/long", "long " * 600_000),
    *[(-5, "http://a.example/twice", "a page with copies")] * 2,
    (None, None, "a page with copies"),
    *[(None, None, "a page without any id")] * 2,
    *[(2000 + copy, "http://hot.example", "a page with copies") for copy in range(40)],
]


def _make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).coalesce(3)
    return pages_df.withColumns(
        dict.fromkeys(["payload", "digest", "refers_to", "salt"], F.lit("clash"))
    )


def _round_trip(spark, rows, base_dir, min_revisit_bytes=0):
    raw_dir = str(base_dir / "whole é%20")
    seekable_dir = str(base_dir / "seekable é%20")
    written = write_archives(
        mark_revisits(_make_pages_df(spark, rows), min_revisit_bytes),
        raw_dir,
        CAPTURED_AT,
    ).collect()
    normalized = normalize_archives(spark, raw_dir, seekable_dir).collect()
    assert {(row.archive, row.records) for row in written} == {
        (row.archive, row.records) for row in normalized
    }
    assert not any(row.error for row in normalized)
    return read_records(read_index(spark, seekable_dir), seekable_dir).collect()


def _make_external_record(number):
    block = f"note {number}\n".encode() * number
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: urn:\r\n {number}\r\nContent-Length: {len(block)}"
    return b"\r\n\r\n".join([header.encode(), block, b""])


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_round_trip_preserves_pages(
    spark, small_dir, tmp_path, either_join, min_revisit_bytes
):
    rows = [
        (row["page_id"], row["url"], row["html"])
        for row in support.read_records(small_dir, "pages")
    ] + EDGE_CASE_PAGES
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            (
                i
                for i, _, other in rows
                if (other or "") == (html or "") and i is not None
            ),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = (
            original_id not in (None, page_id) and len(payload) >= min_revisit_bytes
        )
        content = (
            ("revisit", original_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        expected[page_id, len(payload), digest, *content] += 1
    actual = _round_trip(spark, rows, tmp_path, min_revisit_bytes)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert Counter(tuple(row[name] for name in columns) for row in actual) == expected
    urls = {row.page_id: row.url for row in actual}
    assert (urls[1001], urls[1000]) == (
        "about:blank",
        "http://a.example/x%20y%0D%0AWARC-Type:%20%C3%A9",
    )


def test_normalize_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    records = [_make_external_record(number) for number in range(300)]
    stream = b"".join(records)
    sources = {
        "whole": gzip.compress(stream),
        "cut-anywhere": gzip.compress(stream[:777]) + gzip.compress(stream[777:]),
        "truncated": gzip.compress(stream)[:-200],
        "garbled": gzip.compress(b"".join(records[:9]) + b"not a record\r\n"),
        "empty": b"",
    }
    (source := tmp_path / "source").mkdir()
    for name, content in sources.items():
        (source / f"{name}.warc.gz").write_bytes(content)
    target = tmp_path / "target"
    reports = {
        row.archive.split(".")[0]: row
        for row in normalize_archives(spark, str(source), str(target)).collect()
    }

    assert {name for name, report in reports.items() if report.error} == {
        "truncated",
        "garbled",
    }
    assert [reports[name].records for name in ("whole", "cut-anywhere", "garbled")] == [
        300,
        300,
        9,
    ]
    assert 200 < reports["truncated"].records < 300
    for report in reports.values():
        archive = (target / report.archive).read_bytes()
        index = map(
            json.loads,
            (target / f"{report.archive}.index.jsonl").read_text().splitlines(),
        )
        members = [archive[entry["offset"] :][: entry["length"]] for entry in index]
        assert b"".join(members) == archive
        assert [gzip.decompress(member) for member in members] == records[
            : report.records
        ]

    index_df = read_index(spark, str(target)).filter(
        "archive = 'whole.warc.gz' AND url IN ('urn: 2', 'urn: 3', 'urn: 7')"
    )
    payloads = sorted(
        row.payload for row in read_records(index_df, str(target)).collect()
    )
    assert payloads == [f"note {number}\n".encode() * number for number in (2, 3, 7)]
    with pytest.raises(FileExistsError):
        normalize_archives(spark, str(source), str(target))


def test_tolerates_malformed_headers_and_reports_invalid_content_length(
    spark, tmp_path
):
    def make_record(block, length, extra_headers=""):
        header = f"WARC/1.0\r\nContent-Type: application/http\r\n{extra_headers}Content-Length: {length}"
        return b"\r\n\r\n".join([header.encode(), block, b""])

    message = b"HTTP/1.0 200 OK\nServer: old\n\nfirst\r\n\r\nsecond"
    valid_record = make_record(message, len(message), f"Page-ID: {2**63}\r\n")
    (source := tmp_path / "source").mkdir()
    for name, length in {"short": len(message) - 3, "absurd": "9" * 5000}.items():
        (source / f"{name}.warc.gz").write_bytes(
            gzip.compress(valid_record + make_record(message, length))
        )
    target = str(tmp_path / "target")
    reports = normalize_archives(spark, str(source), target).collect()
    assert [(row.records, "Content-Length" in row.error) for row in reports] == [
        (1, True)
    ] * 2
    records = read_records(read_index(spark, target), target).collect()
    assert [(row.page_id, row.payload) for row in records] == [
        (None, b"first\r\n\r\nsecond")
    ] * 2


def test_failed_task_publishes_no_output_and_retry_is_idempotent(tmp_path, monkeypatch):
    records = [_make_external_record(number) for number in range(20)]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (target := tmp_path / "target").mkdir()
    task_args = ("a.warc.gz", tmp_path.as_uri(), target.as_uri(), 6)
    original_scan = warc.scan_records

    def fail_after_first_record(stream):
        yield next(original_scan(stream))
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warc, "scan_records", fail_after_first_record)
        warc._normalize_archive(*task_args)
    assert not list(target.glob("a.*"))
    assert warc._normalize_archive(*task_args) == warc._normalize_archive(*task_args)
    assert gzip.decompress((target / "a.warc.gz").read_bytes()) == b"".join(records)


def test_empty_table(spark, tmp_path):
    assert _round_trip(spark, [], tmp_path) == []


def test_archive_paths_preserve_special_characters_and_subdirectories(spark, tmp_path):
    names = [
        "crawl 01.warc.gz",
        "é+%20.warc.gz",
        "a.warc.gz",
        "segment 1/a.warc.gz",
        "day=2/deeper/a.warc.gz",
    ]
    for number, name in enumerate(names, start=1):
        path = tmp_path / "source" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(_make_external_record(number)))
    target = str(tmp_path / "target")
    report = normalize_archives(spark, str(tmp_path / "source"), target).collect()
    assert {(row.archive, row.records, row.error) for row in report} == {
        (name, 1, None) for name in names
    }
    records = read_records(read_index(spark, target), target).collect()
    assert sorted(row.payload_bytes for row in records) == [7, 14, 21, 28, 35]
