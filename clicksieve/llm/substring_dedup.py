"""Corpus-wide substring deduplication using recompression.

Spark matches symbol hashes across the whole corpus in two rounds:

1. Texts are recompressed. If a long symbol also occurs earlier, all windows inside it are confirmed repeats. Windows
   with a duplicate anchor become candidates, and windows with a unique anchor are ruled out.
2. The unconfirmed candidates, which are short repeats and the boundaries of long ones, are hashed in full and matched
   in the same way.

These rounds shuffle only hashes and positions. Each task first deduplicates map-side and emits one occurrence per
hash, so even a passage shared by a third of all documents adds little shuffle volume. The texts themselves are
shuffled once, by id, and that shuffle is reused for both rounds and the final removal step.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.arrays import (
    list_array,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    struct_array,
)
from clicksieve.llm.recompression import (
    HashedRanges,
    Level,
    find_symbols,
    hash_windows,
    hash_words,
)
from clicksieve.llm.rows import pack_rows, get_shuffle_partitions, unpack_rows
from clicksieve.llm.text import (
    apply_in_slices,
    limit_arrow_batch_size,
    text_or_empty,
    text_slices,
)

# Bytes of input text per bucket. All hashes in a bucket are matched together in memory.
BUCKET_TEXT_BYTES = 16 << 20

# Shuffles use one partition per bucket up to this limit. Beyond it, a task processes several buckets sequentially.
MAX_PARTITIONS = 100_000

# A task deduplicates and flushes its buffer once it holds this many entries.
SEND_ENTRIES = 250_000

# Anchor and symbol entries are hashes to match. Suspect (candidate) and repeat entries are verdicts on window ranges.
_ANCHOR, _SYMBOL, _SUSPECT, _REPEAT = range(4)
_VERDICT_BY_KIND = np.array([_SUSPECT, _REPEAT], np.int8)

_VERDICT_FIELDS = {
    "id": "bigint",
    "mark": "bigint",
    "first": "int",
    "count": "int",
    "kind": "tinyint",
}
_ENTRY_FIELDS = {"name": "bigint", "surname": "bigint", **_VERDICT_FIELDS}
_NUMPY_TYPES = {"bigint": np.int64, "int": np.int32, "tinyint": np.int8}
_ENTRY_DTYPE = np.dtype(
    [(name, _NUMPY_TYPES[sql_type]) for name, sql_type in _ENTRY_FIELDS.items()],
    align=True,
)
_MAX_ID = 2**63 - 1


def _build_entries(
    texts: pa.RecordBatch, offsets: np.ndarray, found: HashedRanges, kind: int
) -> np.ndarray:
    """Convert ranges with batch-relative word offsets into entries with document-relative offsets."""
    doc_indices = np.searchsorted(offsets, found.first, "right") - 1
    entries = np.empty(len(doc_indices), _ENTRY_DTYPE)
    entries["name"], entries["surname"] = found.names.view(np.int64).T
    entries["id"], entries["mark"] = (
        texts["id"].to_numpy()[doc_indices],
        texts["mark"].to_numpy()[doc_indices],
    )
    entries["first"], entries["count"], entries["kind"] = (
        found.first - offsets[doc_indices],
        found.count,
        kind,
    )
    return entries


def _positions_to_ranges(positions: np.ndarray, offsets: np.ndarray) -> HashedRanges:
    """Merge sorted positions into contiguous ranges with zeroed hashes, splitting at text boundaries."""
    starts = np.flatnonzero(
        run_start_mask(
            positions - np.arange(len(positions)),
            np.searchsorted(offsets, positions, "right"),
        )
    )
    return HashedRanges(
        np.zeros((len(starts), 2), np.uint64),
        positions[starts],
        np.diff(starts, append=len(positions)),
    )


def _coverage_mask(
    verdicts: pa.Array, offsets: np.ndarray, kind: int, padding: int = 0
) -> np.ndarray:
    """Return a mask of the positions covered by verdicts of ``kind``, each extended to the right by ``padding``."""
    first, count, kinds = (
        field.to_numpy() for field in pc.list_flatten(verdicts).flatten()
    )
    text_starts = np.repeat(
        offsets[:-1], pc.list_value_length(verdicts).fill_null(0).to_numpy()
    )
    starts = (text_starts + first)[kinds == kind]
    size = offsets[-1] + 1
    stops = starts + count[kinds == kind] + padding
    return (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
        )[:-1]
        > 0
    )


def _resolve_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Match entries by hash and return all verdicts, existing and new, and the first occurrence of each hash."""
    hash_indices = np.flatnonzero(entries["kind"] < _SUSPECT)
    hash_indices = hash_indices[np.argsort(entries["name"][hash_indices])]
    is_run_start = run_start_mask(entries["name"][hash_indices])
    is_unique = is_run_start & np.append(is_run_start[1:], True)
    matches = entries[hash_indices[~is_unique]]
    matches = matches[
        np.lexsort(
            [
                matches[field]
                for field in ("first", "mark", "id", "kind", "surname", "name")
            ]
        )
    ]
    # Duplicate rows count as one document, so deduplicate their entries.
    matches = matches[run_start_mask(*(matches[field] for field in _ENTRY_FIELDS))]

    is_first = run_start_mask(matches["name"], matches["surname"], matches["kind"])
    new_verdicts = matches[~is_first | (matches["kind"] == _ANCHOR)]
    new_verdicts["name"], new_verdicts["surname"], new_verdicts["kind"] = (
        0,
        0,
        _VERDICT_BY_KIND[new_verdicts["kind"]],
    )
    verdicts = np.concatenate([entries[entries["kind"] >= _SUSPECT], new_verdicts])
    return verdicts, np.concatenate(
        [entries[np.sort(hash_indices[is_unique])], matches[is_first]]
    )


def _pack_buckets(entries: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Resolve entries locally and pack them into one row per bucket.

    Hash entries are bucketed by hash value; verdicts can go to any bucket.
    """
    verdicts, hash_entries = _resolve_entries(entries)
    bucket_keys = [
        mix64((verdicts["id"] ^ verdicts["mark"]).view(np.uint64)),
        hash_entries["name"].view(np.uint64),
    ]
    bucket_ids = (np.concatenate(bucket_keys) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    entries = np.concatenate([verdicts, hash_entries])[
        np.argsort(bucket_ids, kind="stable")
    ]
    unique_bucket_ids, sizes = np.unique(bucket_ids, return_counts=True)
    columns = {name: list_array(entries[name].copy(), sizes) for name in _ENTRY_FIELDS}
    return pa.record_batch({"bucket": unique_bucket_ids.astype(np.int64), **columns})


def _match_bucket(parcels: pa.Table) -> pa.Table:
    """Match the packed entries of one bucket and return its verdicts, with adjacent ranges merged."""
    columns = [pc.list_flatten(parcels[name]).to_numpy() for name in _ENTRY_FIELDS]
    verdicts, _ = _resolve_entries(np.asarray(np.rec.fromarrays(columns, _ENTRY_DTYPE)))
    verdicts = verdicts[
        np.lexsort([verdicts[field] for field in ("first", "kind", "mark", "id")])
    ]
    offsets = lengths_to_offsets(verdicts["count"])
    is_run_start = run_start_mask(
        verdicts["id"],
        verdicts["mark"],
        verdicts["kind"],
        verdicts["first"] - offsets[:-1],
    )
    merged = verdicts[is_run_start]
    merged["count"] = np.diff(offsets[np.append(is_run_start, True)])
    return pa.table({name: merged[name].copy() for name in _VERDICT_FIELDS})


def _run_match_round(
    texts: DataFrame,
    emit_entries: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    buckets: int,
    partitions: int,
) -> DataFrame:
    """Match the entries that ``emit_entries`` yields per slice of texts, and return each document's ``verdicts``."""

    def bucket_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty(0, _ENTRY_DTYPE)]
        num_buffered = 0
        for batch in batches:
            for row_slice in text_slices(_get_batch_texts(batch)):
                buffer.append(np.concatenate(list(emit_entries(batch[row_slice]))))
                if (num_buffered := num_buffered + len(buffer[-1])) >= SEND_ENTRIES:
                    yield _pack_buckets(np.concatenate(buffer), buckets)
                    buffer, num_buffered = buffer[:1], 0
        yield _pack_buckets(np.concatenate(buffer), buckets)

    # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
    packed_schema = ", ".join(
        [
            "bucket bigint",
            *(f"{name} array<{sql_type}>" for name, sql_type in _ENTRY_FIELDS.items()),
        ]
    )
    packed = texts.sortWithinPartitions("id", "mark").mapInArrow(
        bucket_entries, packed_schema
    )
    verdict_schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in _VERDICT_FIELDS.items()
    )
    verdicts = (
        packed.repartition(partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_match_bucket, verdict_schema)
    )
    by_document = verdicts.repartition(partitions, "id", "mark").groupBy("id", "mark")
    return by_document.agg(
        F.collect_list(F.struct("first", "count", "kind")).alias("verdicts")
    )


def _get_batch_texts(batch: pa.RecordBatch) -> pa.Array:
    return pc.struct_field(batch["row"], "text").cast(pa.binary())


def _hash_batch_words(batch: pa.RecordBatch) -> tuple[Level, np.ndarray]:
    return hash_words([text or b"" for text in _get_batch_texts(batch).to_pylist()])


def _emit_symbol_entries(batch: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    words, offsets = _hash_batch_words(batch)
    anchors, unanchored, long_symbols = find_symbols(words, offsets, window)
    yield _build_entries(batch, offsets, anchors, _ANCHOR)
    yield _build_entries(
        batch, offsets, _positions_to_ranges(unanchored, offsets), _SUSPECT
    )
    yield _build_entries(batch, offsets, long_symbols, _SYMBOL)


def _emit_candidate_entries(batch: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    batch = batch.filter(batch["verdicts"].is_valid())
    words, offsets = _hash_batch_words(batch)
    is_candidate, is_repeat = (
        _coverage_mask(batch["verdicts"], offsets, kind) for kind in (_SUSPECT, _REPEAT)
    )
    yield _build_entries(
        batch,
        offsets,
        hash_windows(words, np.flatnonzero(is_candidate & ~is_repeat), window),
        _SYMBOL,
    )
    yield _build_entries(
        batch,
        offsets,
        _positions_to_ranges(np.flatnonzero(is_repeat), offsets),
        _REPEAT,
    )


def _remove_repeated_words(
    texts: pa.Array, verdicts: pa.Array, window: int
) -> pa.Array:
    words = [text.split() for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(doc_words) for doc_words in words])
    removed = _positions_to_ranges(
        np.flatnonzero(_coverage_mask(verdicts, offsets, _REPEAT, window - 1)), offsets
    )
    doc_indices = np.searchsorted(offsets, removed.first, "right") - 1
    starts = removed.first - offsets[doc_indices]
    for doc_index, start, count in reversed(
        list(zip(doc_indices.tolist(), starts.tolist(), removed.count.tolist()))
    ):
        del words[doc_index][start : start + count]
    spans = struct_array(first_word=starts, words=removed.count)
    return struct_array(
        kept=pa.array(map(b" ".join, words), pa.binary()),
        n_words=np.diff(offsets),
        n_removed=np.diff(offsets) - [len(doc_words) for doc_words in words],
        removed=list_array(spans, np.bincount(doc_indices, minlength=len(texts))),
    )


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one; windows are compared on the
    original input. Adds ``kept_text`` (the remaining words, joined by single spaces), ``n_words``, ``n_removed``, and
    ``removed``, the deleted spans (zero-based ``first_word``, and ``words``). Sequences are compared by 128-bit hash.

    A null text has no words, and nothing is removed from a text shorter than a window. Rows with a null id sort last.
    Different texts with the same id are ordered by hash, and rows with the same id and text count as one document:
    they get the same result and are not repeats of each other. Result columns replace input columns of the same name.
    Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    limit_arrow_batch_size(documents)
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID))
    total_bytes, num_duplicate_ids = documents.agg(
        F.sum(F.octet_length("text")), F.count("*") - F.count_distinct(doc_id)
    ).first()
    buckets = max(
        get_shuffle_partitions(documents),
        math.ceil((total_bytes or 0) / BUCKET_TEXT_BYTES),
    )
    partitions = min(buckets, MAX_PARTITIONS)
    # The text hash is shuffled with every entry. If ids are unique, zero it out so that it compresses away.
    text_hash = F.xxhash64(text_or_empty()).bitwiseAND(-1 if num_duplicate_ids else 0)
    texts = pack_rows(documents, id=doc_id, mark=text_hash).repartition(
        partitions, "id", "mark"
    )

    def join_verdicts(verdicts: DataFrame) -> DataFrame:
        return texts.join(verdicts.hint("merge"), ["id", "mark"], "left")

    candidates = join_verdicts(
        _run_match_round(
            texts,
            lambda batch: _emit_symbol_entries(batch, window),
            buckets,
            partitions,
        )
    )
    repeats = join_verdicts(
        _run_match_round(
            candidates,
            lambda batch: _emit_candidate_entries(batch, window),
            buckets,
            partitions,
        )
    )
    schema = "kept binary, n_words bigint, n_removed bigint, removed array<struct<first_word bigint, words bigint>>"
    inputs = text_or_empty("row.text").cast("binary"), F.col("verdicts")
    deduped = apply_in_slices(
        lambda texts, verdicts: _remove_repeated_words(texts, verdicts, window),
        schema,
        *inputs,
    )
    rows = repeats.select("row", deduped.alias("cut")).selectExpr(
        "row", "cut.*", "string(cut.kept) AS kept_text"
    )
    return unpack_rows(rows, "kept_text", "n_words", "n_removed", "removed")
