"""Web archives: writing pages as WARC, making whole-file gzip archives seekable, and reading them in parallel.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start. Normalization
decompresses each such archive once, rewrites every record as a separate gzip member, and stores the member offsets in
a sidecar index. Any number of tasks can then share an archive, and fetching a record takes a single read.

Tasks stream archives through PyArrow's file systems (``file``, ``hdfs``, ``s3``, ``gs``). They write to a hidden
temporary file and rename it on completion, so a failed or retried attempt never exposes a partial archive.
"""

import gzip
import io
import itertools
import json
import posixpath
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clicksieve.llm.arrays import bounded_slices
from clicksieve.llm.rows import join_groups, get_shuffle_partitions
from clicksieve.llm.text import text_or_empty, text_slices
from clicksieve.llm.warc_format import (
    RECORD_END,
    MalformedRecordError,
    format_header,
    parse_integer,
    scan_records,
    sha1_base32,
    split_http_message,
)
from clicksieve.sources import files
from clicksieve.sources.scratch import materialize

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"

# Approximate size of each contiguous byte range that a task reads from an indexed archive.
READ_RANGE_BYTES = 4 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_CORRUPTION_ERRORS = (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error)

_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
_REPORT_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    file_system, path = files.hadoop_path(spark, folder)
    return file_system.resolvePath(path).toUri().toASCIIString()


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the output folder and return its full URI. It must be empty so stale files do not mix with new ones."""
    file_system, path = files.hadoop_path(spark, folder)
    file_system.mkdirs(path)
    if len(file_system.listStatus(path)):
        raise FileExistsError(f"{folder} is not empty")
    return _resolve_uri(spark, folder)


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as sink:
        yield sink
    file_system.create_dir(posixpath.dirname(f"{path}/{name}"))
    file_system.move(temp_path, f"{path}/{name}")


def _compress_gzip_member(chunks: Iterable[bytes], level: int) -> Iterator[bytes]:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    yield from map(compressor.compress, chunks)
    yield compressor.flush()


def mark_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Mark pages (``page_id``, ``url``, ``html``) with duplicate payloads as revisits.

    Returns ``page_id``, ``url``, ``payload`` and ``refers_to``, which is set only for revisits. Among identical
    payloads of at least ``min_revisit_bytes``, the page with the smallest id is the response and the others refer to
    it. A null ``html`` is an empty payload. Rows that share the response's id are also responses. A row with a null
    id is a revisit if an identical payload has an id. Other columns are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    pages = pages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    groups = pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    groups = groups.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("group_size")
    ).where("group_size > 1")
    joined_df = join_groups(pages, materialize(groups), "digest", F.col("page_id"))
    return joined_df.select(
        "page_id", "url", "payload", F.nullif("first_id", "page_id").alias("refers_to")
    )


def _serialize_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["refers_to"]
    digest = sha1_base32(payload)

    def make_record_id(page_id: int | None) -> str:
        return (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}/{date}')}>"
        )

    block = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original_id),
            "Refers-To-Page": original_id,
        }
    return (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + RECORD_END
    )


def write_archives(
    records: DataFrame, folder: str, captured_at: datetime, level: int = 6
) -> DataFrame:
    """Write the output of :func:`mark_revisits` to a new folder, as one whole-file gzip archive per partition.

    Returns ``archive``, ``records``, ``bytes`` and ``error`` per file; empty partitions are skipped. Page ids are stored
    in extension fields. A null URL becomes ``about:blank``, and spaces, control characters and non-ASCII characters
    in URLs are percent-encoded.
    """
    target_uri = _create_output_folder(records.sparkSession, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["payload"])
        )
        pages = (page for rows in slices for page in rows.to_pylist())
        if (first_page := next(pages, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():05d}{ARCHIVE_SUFFIX}"
        counter = itertools.count()
        with _open_atomic_output(target_uri, name) as sink:
            serialized = (
                _serialize_page_record(page, date)
                for page, _ in zip(itertools.chain([first_page], pages), counter)
            )
            size = sum(map(sink.write, _compress_gzip_member(serialized, level)))
        yield pa.RecordBatch.from_pylist(
            [{"archive": name, "records": next(counter), "bytes": size}], _REPORT_SCHEMA
        )

    return materialize(
        records.mapInArrow(write_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def _normalize_archive(name: str, source: str, target: str, level: int) -> dict:
    file_system, path = FileSystem.from_uri(source)
    report = {"archive": name, "records": 0, "bytes": 0, "error": None}
    with (
        file_system.open_input_stream(
            f"{path}/{name}", compression=None, buffer_size=_BUFFER_BYTES
        ) as compressed,
        _open_atomic_output(target, name + INDEX_SUFFIX) as index,
        _open_atomic_output(target, name) as archive,
    ):
        try:
            for record in scan_records(gzip.GzipFile(fileobj=compressed, mode="rb")):
                member = b"".join(_compress_gzip_member(record.chunks, level))
                entry = {
                    "archive": name,
                    "offset": report["bytes"],
                    "length": archive.write(member),
                    "record_type": record.fields.get("warc-type"),
                    "record_id": record.fields.get("warc-record-id"),
                    "url": record.fields.get("warc-target-uri"),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                report["records"] += 1
                report["bytes"] += len(member)
        except _CORRUPTION_ERRORS as error:
            report["error"] = str(error)
    return report


def normalize_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` in ``source`` to a new folder, with one gzip member per record and a sidecar index.

    Source gzip members need not align with records. Headers and blocks are preserved byte for byte, and a task buffers
    one compressed record at a time. Returns ``archive``, ``records``, ``bytes`` and ``error`` per file. For a corrupt
    archive, the complete records before the corruption are kept and ``error`` describes the failure. Archives in
    subfolders keep their relative paths.
    """
    folder_uris = _resolve_uri(
        spark, files.require_path(spark, source, "archives")
    ), _create_output_folder(spark, target)
    listing = spark.read.load(
        source,
        "binaryFile",
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
    )
    relative_path = F.substr(
        "path", F.lit(len(files.qualify_path(spark, source).rstrip("/")) + 2)
    ).alias("name")

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalize_archive(name, *folder_uris, level)
                for name in batch["name"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    return materialize(
        listing.select(relative_path).mapInArrow(
            normalize_partition, from_arrow_schema(_REPORT_SCHEMA)
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's sidecar indexes: ``archive``, ``offset``, ``length``, ``record_type``, ``record_id``, ``url``."""
    return spark.read.json(
        folder,
        _INDEX_SCHEMA,
        mode="FAILFAST",
        pathGlobFilter=f"*{INDEX_SUFFIX}",
        recursiveFileLookup=True,
    )


def _parse_member(member: bytes) -> dict:
    record = next(scan_records(io.BytesIO(zlib.decompress(member, _GZIP_WBITS))))
    fields = record.fields
    payload = b"".join(list(record.chunks)[1:-1])
    http_headers = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = split_http_message(payload)
    if fields.get("warc-type") == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        payload_fields = {
            "payload_bytes": parse_integer(http_headers.get("content-length")),
            "payload_digest": digest,
        }
    else:
        payload_fields = {
            "payload_bytes": len(payload),
            "payload_digest": sha1_base32(payload),
            "payload": payload,
        }
    return {
        "page_id": parse_integer(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "refers_to": parse_integer(fields.get("refers-to-page")),
        **payload_fields,
    }


def _read_members(archive: pa.NativeFile, entries: Iterable[dict]) -> Iterator[bytes]:
    """Yield the gzip members for index entries sorted by offset, coalescing adjacent members into a single read."""
    entries = list(entries)
    cumulative_bytes = itertools.accumulate(
        (entry["length"] for entry in entries), initial=0
    )
    for _, run in itertools.groupby(
        zip(entries, cumulative_bytes), lambda pair: pair[0]["offset"] - pair[1]
    ):
        adjacent = [entry for entry, _ in run]
        buffer = io.BytesIO(
            archive.read_at(
                sum(entry["length"] for entry in adjacent), adjacent[0]["offset"]
            )
        )
        yield from (buffer.read(entry["length"]) for entry in adjacent)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by rows of :func:`read_index`. Filter the index first to read a subset.

    Returns ``page_id``, ``url``, ``record_id``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``
    (SHA-1 in base32) and ``payload``. A revisit has a null payload, with the size and digest of the original payload.
    Every member's checksum is verified. An empty index gives no rows.
    """
    folder_uri = _resolve_uri(index.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for row_slice in bounded_slices(
                batch["length"].to_numpy(), READ_RANGE_BYTES
            ):
                for name, entries in itertools.groupby(
                    batch[row_slice].to_pylist(), itemgetter("archive")
                ):
                    with file_system.open_input_file(f"{path}/{name}") as archive:
                        yield pa.RecordBatch.from_pylist(
                            list(map(_parse_member, _read_members(archive, entries))),
                            _RECORD_SCHEMA,
                        )

    ranges = index.select("archive", "offset", "length")
    ranges = ranges.repartition(
        get_shuffle_partitions(index),
        "archive",
        F.expr(f"offset div {READ_RANGE_BYTES}"),
    )
    return ranges.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
