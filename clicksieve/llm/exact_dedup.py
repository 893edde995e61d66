"""Exact deduplication by a tree merge of sorted digest runs.

Each partition sorts its digests into runs with one entry per distinct text. The runs are then merged in shuffle rounds.
Nodes are numbered in base ``fan_in``; in each round, nodes whose ids differ in one digit range-partition their runs
among each other, and every node merges what it receives. Each digest range is thus aggregated through its own binomial
tree, and since the trees have different roots, the digests stay evenly distributed across nodes.
Hot keys cause no skew: a text that makes up a third of the corpus is still one entry per run.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.arrays import run_start_mask
from clicksieve.llm.rows import (
    join_groups,
    broadcast_if_small,
    keep_one_per_group,
    row_key,
)
from clicksieve.llm.text import ascii_lower, text_or_empty
from clicksieve.sources.scratch import materialize

# Approximate maximum number of entries per node; determines the depth of the merge tree.
NODE_ENTRIES = 500_000

_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "S32"),
        ("witness", "i8"),
        ("rank", "i8"),
        ("has_id", "?"),
        ("copies", "i8"),
    ]
)
_MAX_RANK = np.iinfo(np.int64).max
_RUNS_SCHEMA = "node bigint, run binary"


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same digest, so the job fails instead of dropping one of them."""


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _merge_runs(runs: Sequence[np.ndarray]) -> np.ndarray:
    """Merge runs, keeping the minimum rank per digest. Equal digests must have the same ``witness`` checksum."""
    entries = np.concatenate(runs)
    # The stable string sort is a natural merge sort: it detects presorted runs and only merges them.
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    is_group_start = run_start_mask(entries["digest"])
    if np.any(run_start_mask(entries["witness"]) & ~is_group_start):
        raise DigestCollisionError("texts with one digest differ in length or checksum")
    starts = np.flatnonzero(is_group_start)
    merged = entries[starts]
    for field, reducer in (
        ("rank", np.minimum),
        ("has_id", np.logical_or),
        ("copies", np.add),
    ):
        merged[field] = reducer.reduceat(entries[field], starts)
    return merged


def _merge_serialized_runs(runs: pa.Table) -> np.ndarray:
    return _merge_runs(
        [np.frombuffer(run, _ENTRY_DTYPE) for run in runs["run"].to_pylist()]
    )


def _partition_run(run: np.ndarray, node: int, level: int, fan_in: int) -> pa.Table:
    """Partition a run by digit ``level`` of its digests and route each part to the peer node with that digit."""
    place_value = fan_in**level
    leading_bits = np.ascontiguousarray(run["digest"]).view(">u4")[::8].astype(np.int64)
    digits = (leading_bits * place_value * fan_in >> 32) % fan_in
    starts = np.flatnonzero(run_start_mask(digits))
    target_nodes = node + (digits[starts] - node // place_value % fan_in) * place_value
    return pa.table(
        {
            "node": target_nodes,
            "run": [part.tobytes() for part in np.split(run, starts[1:])],
        }
    )


def _tree_aggregate_digests(digests_df: DataFrame, fan_in: int) -> DataFrame:
    """Aggregate ``digest``, ``witness`` and ``rank`` rows into the minimum rank and size of each duplicate group."""
    row_count, num_levels = digests_df.count(), 2
    while fan_in**num_levels * NODE_ENTRIES < row_count:
        num_levels += 1

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            entries = np.ones(len(batch), _ENTRY_DTYPE)
            entries["digest"], entries["witness"] = (
                batch["digest"].to_pylist(),
                batch["witness"],
            )
            entries["rank"], entries["has_id"] = (
                batch["rank"].fill_null(_MAX_RANK),
                batch["rank"].is_valid(),
            )
            run = _merge_runs([entries])
            leaf_node = xxhash.xxh64_intdigest(run.tobytes()) % fan_in**num_levels
            yield from _partition_run(run, leaf_node, 0, fan_in).to_batches()

    def make_merge_step(level: int) -> Callable[[pa.Table], pa.Table]:
        return lambda runs: _partition_run(
            _merge_serialized_runs(runs), runs["node"][0].as_py(), level, fan_in
        )

    def finalize_groups(runs: pa.Table) -> pa.Table:
        run = _merge_serialized_runs(runs)
        run = run[run["copies"] > 1]
        digest = pa.array(run["digest"].astype("V32").tolist(), pa.binary())
        rank = pa.array(run["rank"].copy(), mask=~run["has_id"])
        return pa.table(
            {"digest": digest, "keep_rank": rank, "group_size": run["copies"].copy()}
        )

    runs_df = digests_df.mapInArrow(build_sorted_runs, _RUNS_SCHEMA)
    for level in range(1, num_levels):
        runs_df = runs_df.groupBy("node").applyInArrow(
            make_merge_step(level), _RUNS_SCHEMA
        )
    return runs_df.groupBy("node").applyInArrow(
        finalize_groups, "digest binary, keep_rank bigint, group_size bigint"
    )


def _verify_group_texts(
    documents: DataFrame, text: Column, marked_df: DataFrame
) -> None:
    """Verify that the texts in each duplicate group are byte-identical by comparing their min and max."""
    members_df = materialize(
        marked_df.filter("group_size > 1").select("row_key", "digest").distinct()
    )
    duplicates_df = documents.select(row_key().alias("row_key"), "text").join(
        broadcast_if_small(members_df), "row_key"
    )
    by_digest = duplicates_df.select("digest", text.alias("text")).groupBy("digest")
    collision_count = (
        by_digest.agg((F.min("text") != F.max("text")).alias("mixed"))
        .filter("mixed")
        .count()
    )
    if collision_count:
        raise DigestCollisionError(
            f"{collision_count} digests stand for more than one text"
        )


def _mark_duplicates(
    documents: DataFrame,
    normalize: Callable[[Column], Column],
    keep_largest: bool,
    fan_in: int,
    compare_texts: bool,
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    text = normalize(text_or_empty())
    checksum = F.xxhash64(F.octet_length("text"), "text")
    texts_df = documents.select(row_key().alias("row_key"), text.alias("text"))
    digests_df = materialize(
        texts_df.select(
            "row_key", _digest(F.col("text")).alias("digest"), checksum.alias("witness")
        )
    )

    # Flipping all bits reverses the sort order of ids, and flipping them again restores the id.
    xor_mask = F.lit(-1 if keep_largest else 0)
    doc_id = F.col("row_key.id")
    ranked_df = digests_df.select(
        "digest", "witness", doc_id.bitwiseXOR(xor_mask).alias("rank")
    )
    groups_df = materialize(_tree_aggregate_digests(ranked_df, fan_in))
    keep_id = F.when(F.isnull("group_size"), doc_id).otherwise(
        F.col("keep_rank").bitwiseXOR(xor_mask)
    )
    marked_df = join_groups(digests_df, groups_df, "digest", F.col("row_key")).select(
        "row_key",
        "digest",
        doc_id.alias("doc_id"),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        doc_id.eqNullSafe(keep_id).alias("kept"),
    )
    if compare_texts:
        _verify_group_texts(documents, text, marked_df)
    return marked_df


def find_exact_duplicates(
    documents: DataFrame,
    normalize: Callable[[Column], Column] = ascii_lower,
    keep_largest: bool = False,
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Rows are grouped by normalized text, and each group keeps its smallest id, or its largest with
    ``keep_largest``. Every merge verifies equal digests by length and a second hash. ``compare_texts`` also compares
    duplicates byte by byte, at the cost of a second scan. A failed check raises :class:`DigestCollisionError`.

    Null text is treated as empty. A row with a null id is kept only if all ids in its group are null; ``keep_id`` is
    then null. Repeated rows all count towards ``group_size`` and get the same result. Empty input returns no rows, and
    other columns are ignored.
    """
    marked_df = _mark_duplicates(
        documents, normalize, keep_largest, fan_in, compare_texts
    )
    return marked_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame,
    normalize: Callable[[Column], Column] = ascii_lower,
    keep_largest: bool = False,
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, unchanged. Repeated rows are returned only once."""
    marked_df = _mark_duplicates(
        documents, normalize, keep_largest, fan_in, compare_texts
    )
    return keep_one_per_group(
        documents,
        marked_df.filter("group_size > 1").withColumnRenamed("digest", "group"),
    )
