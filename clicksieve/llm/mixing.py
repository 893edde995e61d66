"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Each source's documents are concatenated in a seeded random order and split into blocks. Blocks are allocated by
highest quotient, and the allocation sequence is split into shards, which gives every shard an integer quota per
source without accumulating rounding error. Each source fills its quotas by sampling blocks cyclically from a seeded
offset: every block is equally likely, none is repeated before all are used, and at most three documents per source
are split.
"""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.random import DEFAULT_SEED, uniform
from clicksieve.llm.apportionment import compute_capped_shares, allocate_sainte_lague
from clicksieve.llm.rows import pack_rows, get_shuffle_partitions, unpack_rows
from clicksieve.llm.text import text_or_empty, word_count
from clicksieve.sources.scratch import materialize

# Size limit for the quota table (one entry per source and shard), which is built on the driver and broadcast.
MAX_QUOTAS = 2_000_000

# Approximate maximum number of documents per range of a source. One task computes each range's running total.
DOCUMENTS_PER_RANGE = 20_000

Source = str | None
Weights = Mapping[Source, float]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for weighted source mixing.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources sorted by code
    point, nulls last. Omitted sources have zero weight. The mix contains ``share`` of the total tokens, with each
    source capped at ``max_epochs`` epochs. Blocks have ``block_tokens`` tokens; a source's last block is truncated
    to meet its target.
    """

    weights: Weights | Callable[[Sequence[Source]], Weights]
    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 2048
    shards: int = 24
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.share < 0 or min(self.max_epochs, self.block_tokens, self.shards) < 1:
            raise ValueError(
                "share must not be negative; max_epochs, block_tokens and shards must be positive"
            )


def plan_quotas(source_sizes: Mapping[Source, int], config: MixConfig) -> pa.Table:
    """Return one row per source, in input order, with its token target, cumulative shard quotas and last block size."""
    source_weights = (
        config.weights(list(source_sizes))
        if callable(config.weights)
        else config.weights
    )
    weights = [Fraction(source_weights.get(source, 0)) for source in source_sizes]
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    token_counts = list(source_sizes.values())
    caps = [config.max_epochs * size for size in token_counts]
    targets = compute_capped_shares(
        Fraction(config.share) * sum(token_counts), weights, caps
    )

    block_size = config.block_tokens
    block_counts = [-(-size // block_size) for size in token_counts]
    # A full epoch includes the source's partial last block; the remainder of the target is filled with full blocks.
    epoch_splits = [
        divmod(round(target), max(size, 1))
        for target, size in zip(targets, token_counts)
    ]
    target_blocks = [
        epochs * count + Fraction(remainder, block_size)
        for (epochs, remainder), count in zip(epoch_splits, block_counts)
    ]
    max_blocks = [math.ceil(target) for target in target_blocks]
    total_blocks = sum(max_blocks)
    allocations = [
        allocate_sainte_lague(
            target_blocks, max_blocks, total_blocks * (shard + 1) // config.shards
        )
        for shard in range(config.shards)
    ]
    start_blocks = [
        random.Random(f"{config.seed}/{name}").randrange(max(1, size // block_size))
        for name, size in source_sizes.items()
    ]
    int_columns = {
        "source_no": range(len(token_counts)),
        "source_size": token_counts,
        "block_tokens": [block_size] * len(token_counts),
        "last_tokens": [
            remainder % block_size or block_size for _, remainder in epoch_splits
        ],
        "blocks": block_counts,
        "start_block": start_blocks,
    }
    return pa.table(
        {
            **{
                name: pa.array(values, pa.int64())
                for name, values in int_columns.items()
            },
            "target": pa.array(map(float, targets), pa.float64()),
            "quota_ends": pa.array(zip(*allocations), pa.list_(pa.int64())),
        }
    )


def _range_partition_sources(
    df: DataFrame, num_shards: int
) -> tuple[DataFrame, list[Source]]:
    """Index the sources and range-partition each by its seeded order. The range count does not affect results."""
    counts = dict(
        df.groupBy("source").count().limit(MAX_QUOTAS // num_shards + 1).collect()
    )
    if len(counts) * num_shards > MAX_QUOTAS:
        raise ValueError(
            f"sources times shards must not exceed {MAX_QUOTAS}; mix coarser classes of sources"
        )
    sources = sorted(counts, key=lambda source: (source is None, source))
    range_size = min(
        DOCUMENTS_PER_RANGE,
        math.ceil(sum(counts.values()) / (4 * get_shuffle_partitions(df))),
    )
    lookup_columns = {
        "name": pa.array(sources, pa.string()),
        "source_no": pa.array(range(len(sources)), pa.int64()),
        "stretches": pa.array(
            [math.ceil(counts[source] / range_size) for source in sources], pa.int64()
        ),
    }
    lookup_df = df.sparkSession.createDataFrame(pa.table(lookup_columns))
    df = df.join(F.broadcast(lookup_df), F.expr("source <=> name"))
    return (
        df.withColumn("stretch", F.floor(F.col("draw") * F.col("stretches"))),
        sources,
    )


def _sampled_spans(max_epochs: int) -> Column:
    """Return a document's token spans that overlap sampled blocks, with one entry each time a block is sampled."""
    start = F.col("start")
    end = F.col("start") + F.col("size")
    block_size = F.col("block_tokens")
    full_blocks = F.expr("source_size div block_tokens")

    def get_block_spans(block: Column) -> Column:
        epoch_offset = F.when(
            block < full_blocks, F.pmod(block - F.col("start_block"), full_blocks)
        ).otherwise(block)
        span_start = F.greatest(start, block * block_size)
        quota = F.element_at("quota_ends", -1)
        sample_indices = F.transform(
            F.sequence(F.lit(0), F.lit(max_epochs - 1)),
            lambda epoch: epoch * F.col("blocks") + epoch_offset,
        )

        def count_tokens(sample_idx: Column) -> Column:
            sampled_tokens = (
                F.when(sample_idx < quota - 1, block_size)
                .when(sample_idx < quota, F.col("last_tokens"))
                .otherwise(0)
            )
            return F.least(end, block * block_size + sampled_tokens) - span_start

        return F.transform(
            F.filter(sample_indices, lambda sample_idx: count_tokens(sample_idx) > 0),
            lambda sample_idx: F.struct(
                F.size(
                    F.filter("quota_ends", lambda quota_end: quota_end <= sample_idx)
                ).alias("shard"),
                sample_idx.alias("block"),
                (span_start - start).alias("first_token"),
                count_tokens(sample_idx).alias("tokens"),
            ),
        )

    blocks = F.expr(
        "IF(size > 0, sequence(start div block_tokens, (start + size - 1) div block_tokens), array())"
    )
    return F.flatten(F.transform(blocks, get_block_spans))


def select_blocks(
    df: DataFrame, source: Column, size: Column, key: Column, config: MixConfig
) -> DataFrame:
    """Sample token blocks and add the columns ``size``, ``source_size``, ``target``, ``pieces`` and ``taken``.

    ``source_size`` and ``target`` are per-source token counts. ``pieces`` lists the row's sampled spans: shard,
    block index within the source, first token and token count. ``taken`` is the sum of those token counts. Each
    source meets its target to the nearest token, and no row is sampled more than ``max_epochs`` times. Order within
    a source depends only on the seed and ``key``, so results are deterministic under any partitioning.

    Null is treated as a separate source. A null or negative size counts as zero, and such rows are never sampled.
    Duplicate rows and keys are kept and sort adjacently. Input columns that share a name with an output column are
    overwritten. Empty input produces empty output.
    """
    size = F.greatest(size.cast("bigint"), F.lit(0))
    df = pack_rows(
        df,
        source=source.cast("string"),
        size=size,
        key=key,
        draw=uniform(config.seed, key),
    )
    df, sources = _range_partition_sources(df, config.shards)

    range_totals = materialize(
        df.groupBy("source_no", "stretch").agg(F.sum("size").alias("tokens"))
    )
    source_sizes = dict(range_totals.groupBy("source_no").sum("tokens").collect())
    quotas = plan_quotas(
        {source: source_sizes[source_no] for source_no, source in enumerate(sources)},
        config,
    )
    range_offset = F.sum("tokens").over(
        Window.partitionBy("source_no").orderBy("stretch")
    ) - F.col("tokens")
    df = df.join(
        range_totals.select("source_no", "stretch", range_offset.alias("before")),
        ["source_no", "stretch"],
    )

    range_window = Window.partitionBy("source_no", "stretch").orderBy(
        "draw", "key", "size"
    )
    running_total = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = df.withColumn("start", F.col("before") + running_total - F.col("size"))
    df = df.join(F.broadcast(df.sparkSession.createDataFrame(quotas)), "source_no")
    sampled_tokens = F.aggregate(
        "pieces", F.lit(0).cast("bigint"), lambda acc, span: acc + span["tokens"]
    )
    df = df.withColumn("pieces", _sampled_spans(config.max_epochs)).withColumn(
        "taken", sampled_tokens
    )
    return unpack_rows(df, "size", "source_size", "target", "taken", "pieces")


def mix_sort_key() -> Column:
    """Return the hash key that determines a document's position in its source's seeded order."""
    return F.xxhash64("doc_id", "text")


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Resample documents by ``source``, counting words as tokens and emitting each row once per time it is sampled.

    The few partially sampled documents at the boundaries of a source's selection are rounded to whole copies. Null
    and blank texts have no tokens and are dropped. See :func:`select_blocks` for other edge cases.
    """
    packed = pack_rows(
        documents,
        source=F.col("source"),
        size=word_count(text_or_empty()),
        key=mix_sort_key(),
    )
    selected = select_blocks(
        packed, F.col("source"), F.col("size"), F.col("key"), config
    )
    num_copies = F.expr("int((2 * taken + size) div greatest(2 * size, 1))")
    return unpack_rows(
        selected.select("row", F.explode(F.array_repeat(F.lit(True), num_copies)))
    )
