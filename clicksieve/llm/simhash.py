"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002) and bit-sliced comparison.

Two fingerprints within Hamming distance ``r`` agree on at least one of any ``r + 1`` disjoint bit sets, so Spark
buckets the distinct fingerprints by each set. Oversized buckets are split recursively on their remaining bits, without
losing any pair. Tasks compare the members of a bucket on bit planes and emit at most one edge per member.
"""

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.arrays import run_start_mask
from clicksieve.llm.bit_slices import find_bucket_roots, unpack_bits
from clicksieve.llm.rows import join_groups, keep_one_per_group, row_key
from clicksieve.llm.text import apply_in_slices, limit_arrow_batch_size, text_or_empty
from clicksieve.operators.components import component_roots
from clicksieve.sources.scratch import materialize

SHINGLE_SEED = 42

# Buckets with more distinct fingerprints than this are split further before comparison.
BUCKET_FINGERPRINTS = 8192

_SHINGLES_PER_BATCH = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        itertools.islice(words, shift, None)
        for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted)),
        itertools.repeat(SHINGLE_SEED),
    )
    hashes = np.fromiter(hashes, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a BIGINT fingerprint in which each bit is set if it is set in the XXH64 of over half the word shingles.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; a null or blank text gives zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text or b"", shingle_words)
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    return apply_in_slices(compute_fingerprints, "bigint", text.cast("binary"))


def _refine_masks(mask: int, radius: int) -> list[int]:
    """Split the unset bits of a signed mask round-robin into ``radius + 1`` bands and extend the mask by each."""
    unset_bits = [bit for bit in range(64) if not mask >> bit & 1]
    bit_values = [-(2**bit) if bit == 63 else 2**bit for bit in unset_bits]
    return [mask + sum(bit_values[band :: radius + 1]) for band in range(radius + 1)]


def _assign_buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Assign distinct fingerprints to size-bounded buckets so that any two within ``radius`` share a ``bucket``."""
    # More than 2^radius distinct fingerprints differ in enough bits for every refined mask to gain at least one.
    capacity = max(BUCKET_FINGERPRINTS, 2**radius)
    pending, masks, finalized = (
        fingerprints.withColumn("mask", F.lit(0).cast("bigint")),
        {0},
        [],
    )
    while True:
        refined = {mask: _refine_masks(mask, radius) for mask in masks}
        map_args = ", ".join(
            f"{mask}L, array({', '.join(f'{m}L' for m in children)})"
            for mask, children in refined.items()
        )
        bucketed = pending.selectExpr(
            "fingerprint", f"explode(map({map_args})[mask]) AS mask"
        )
        bucketed = bucketed.selectExpr(
            "fingerprint", "struct(mask, fingerprint & mask AS bits) AS bucket"
        )
        sizes = bucketed.groupBy("bucket").agg(F.count("*").alias("group_size"))
        oversized = materialize(sizes.filter(F.col("group_size") > capacity))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, bucketed)
        bucketed = join_groups(bucketed, oversized, "bucket", F.col("fingerprint"))
        finalized.append(bucketed.filter("group_size IS NULL").drop("group_size"))
        pending = materialize(
            bucketed.filter("group_size IS NOT NULL").select(
                "fingerprint", "bucket.mask"
            )
        )
        masks = set(itertools.chain(*refined.values()))


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (mask, bits, fingerprint) rows so that no bucket is split across batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_start = np.flatnonzero(run_start_mask(rows[0], rows[1]))[-1]
        yield rows[:, :last_start]
        buffer = rows[:, last_start:]
    yield buffer


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for masks, bits, fingerprints in _rebatch_by_bucket(batches):
        roots = find_bucket_roots(
            fingerprints.view(np.uint64), run_start_mask(masks, bits), radius
        ).view(np.int64)
        is_non_root = roots != fingerprints
        yield pa.record_batch(
            {"src": fingerprints[is_non_root], "dst": roots[is_non_root]}
        )


def build_fingerprint_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Build edges (``src``, ``dst``) with the same connected components as the graph of all pairs within ``radius``.

    ``fingerprints`` must be materialized and have distinct ``fingerprint`` values.
    """
    if not 0 <= radius <= 15:
        raise ValueError("radius must lie between 0 and 15 bits")
    members = _assign_buckets(fingerprints.select("fingerprint"), radius).select(
        "bucket.*", "fingerprint"
    )
    sorted_members = members.repartition("mask", "bits").sortWithinPartitions(
        "mask", "bits", "fingerprint"
    )
    return sorted_members.mapInArrow(
        partial(_link_buckets, radius), "src bigint, dst bigint"
    )


def _mark_components(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    limit_arrow_batch_size(documents)
    fingerprint = simhash(text_or_empty(), shingle_words)
    hashed = materialize(
        documents.select(row_key().alias("row_key"), fingerprint.alias("fingerprint"))
    )
    distinct = hashed.groupBy("fingerprint").agg(
        F.min("row_key.id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct = materialize(distinct)

    roots = component_roots(
        build_fingerprint_edges(distinct, radius)
    ).withColumnRenamed("node", "fingerprint")
    matched = distinct.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    matched = materialize(matched.withColumn("root", F.coalesce("root", "fingerprint")))
    components = matched.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("group_size")
    )
    matched = join_groups(
        matched, materialize(components), "root", F.col("fingerprint")
    )
    groups = materialize(
        matched.selectExpr(
            "fingerprint", "root AS group", "component_id", "copies AS group_size"
        )
    )

    hashed = join_groups(hashed, groups, "fingerprint", F.col("row_key")).withColumn(
        "doc_id", F.col("row_key.id")
    )
    return hashed.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits; ``component_id`` is the smallest
    id in a document's connected component. Null and blank texts have fingerprint zero and are matched like any other.
    Rows with a null id still connect other rows, and a component with only null ids has a null ``component_id``.
    Duplicate rows get the same result. Empty input gives empty output, and other columns are ignored.
    """
    hex_digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    labeled = _mark_components(documents, shingle_words, radius)
    return labeled.select("doc_id", hex_digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one unmodified row with the smallest id from each component of :func:`find_near_duplicates`."""
    members = _mark_components(documents, shingle_words, radius).filter(
        "group IS NOT NULL"
    )
    return keep_one_per_group(
        documents, members.withColumn("kept", F.expr("doc_id <=> component_id"))
    )
