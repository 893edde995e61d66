"""Neighbor feature aggregation, the message-passing step of graph convolutions.

Each node row includes its adjacency list. Click graphs are symmetric, so each node sends its values to its own
neighbors, and one aggregation by receiver completes a hop. The edge relations bound every node's degree, so there
are no hot receiver keys.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.numeric import dot
from clicksieve.operators.graph import NEIGHBORS
from clicksieve.operators.node_blocks import IS_DONE, NodeBlocks

SENDER = "sender"
LEAKY_SLOPE = 0.2


def messages(nodes: DataFrame, *values: Column | str) -> DataFrame:
    """Return one row per edge with the receiver's ``click_id``, the ``sender`` and the sender's values."""
    return nodes.select(
        F.explode(NEIGHBORS).alias("click_id"), F.col("click_id").alias(SENDER), *values
    )


def gather_messages(
    receivers_df: DataFrame, nodes: DataFrame, *values: Column | str
) -> DataFrame:
    """Return the incoming :func:`messages` for a subset of nodes by joining their adjacency lists to ``nodes``."""
    edges_df = receivers_df.select("click_id", F.explode(NEIGHBORS).alias(SENDER))
    return edges_df.join(nodes.select(F.col("click_id").alias(SENDER), *values), SENDER)


def neighbor_mean(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the unweighted mean of each feature over the neighbors of each ``click_id``."""
    means = [F.expr(f"sum(`{name}`) / count(*)").alias(name) for name in features]
    return messages(nodes, *features).groupBy("click_id").agg(*means)


def with_neighbor_mean(
    receivers_df: DataFrame,
    senders_df: DataFrame,
    names: Mapping[str, str],
    receiver_filter: Column,
) -> DataFrame:
    """Filter the receivers by a predicate on ``click_id`` and add their neighbor means, aliased using ``names``.

    After a join by id, neighbors are spread across partitions, so messages are shuffled without map-side
    aggregation, which would only cause spills.
    """
    messages_df = (
        messages(senders_df, *names)
        .drop(SENDER)
        .filter(receiver_filter)
        .repartition("click_id")
    )
    means_df = messages_df.groupBy("click_id").agg(
        *[
            F.expr(f"sum(`{name}`) / count(*)").alias(alias)
            for name, alias in names.items()
        ]
    )
    return receivers_df.filter(receiver_filter).join(means_df, "click_id")


def neighbor_means(
    nodes: DataFrame, features: Sequence[str], hops: int
) -> list[DataFrame]:
    """Apply :func:`neighbor_mean` repeatedly to materialized nodes, returning one DataFrame per hop.

    Messages are only shuffled for nodes that :class:`.NodeBlocks` cannot compute locally.
    """

    def aggregate_mean(
        values: np.ndarray, receivers: np.ndarray, senders: np.ndarray
    ) -> np.ndarray:
        sums = [
            np.bincount(receivers, column[senders], len(column)) for column in values
        ]
        return sums / np.bincount(receivers, minlength=values.shape[1])

    blocks = NodeBlocks(nodes, features, aggregate_mean)
    hop_dfs = []
    senders_df = blocks.border(0)
    for hop in range(1, hops + 1):
        shuffled_df = neighbor_mean(senders_df, features)
        border_df = blocks.border(hop)
        hop_dfs.append(blocks.done(hop, features).unionByName(shuffled_df))
        pending_df = border_df.filter(~F.col(IS_DONE)).drop(*features)
        senders_df = border_df.filter(IS_DONE).unionByName(
            pending_df.join(shuffled_df, "click_id")
        )
    return hop_dfs


def smoothed_features(
    nodes: DataFrame, features: Sequence[str], hops: int
) -> DataFrame:
    """Union the results of :func:`neighbor_means` into a DataFrame with one row per click and ``hop``."""
    hop_results = enumerate(neighbor_means(nodes, features, hops), start=1)
    hop_dfs = [
        df.select("click_id", F.lit(hop).alias("hop"), *features)
        for hop, df in hop_results
    ]
    return reduce(DataFrame.union, hop_dfs)


def degree_normalized_sum(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """For each click ``i``, sum ``x[j] / sqrt(degree[i] * degree[j])`` over its neighbors ``j``."""
    sqrt_degree = F.sqrt(F.size(NEIGHBORS))
    scaled_df = nodes.select(
        "click_id",
        NEIGHBORS,
        *[(F.col(name) / sqrt_degree).alias(name) for name in features],
    )
    sums = [F.expr(f"sum(`{name}`) / sqrt(count(*))").alias(name) for name in features]
    return messages(scaled_df, *features).groupBy("click_id").agg(*sums)


def attention_sum(
    nodes: DataFrame, features: Sequence[str], attention: Sequence[float]
) -> DataFrame:
    """Sum each click's neighbor features, weighted by the softmax of ``attention . leaky_relu(x[i] + x[j])``.

    ``nodes`` must be materialized. The maximum logit is subtracted first to keep the weights finite. Messages are
    only shuffled for nodes that :class:`.NodeBlocks` cannot compute locally.
    """

    def aggregate_attention(
        values: np.ndarray, receivers: np.ndarray, senders: np.ndarray
    ) -> np.ndarray:
        num_nodes = values.shape[1]
        pair_sums = (column[receivers] + column[senders] for column in values)
        logits = sum(
            np.maximum(x, x * LEAKY_SLOPE) * coef
            for x, coef in zip(pair_sums, attention)
        )
        max_logits = np.full(num_nodes, -np.inf)
        np.maximum.at(max_logits, receivers, logits)
        weights = np.exp(logits - max_logits[receivers])
        sums = [
            np.bincount(receivers, weights * msg, num_nodes)
            for msg in (receivers == senders, *values[:, senders])
        ]
        return sums / np.bincount(receivers, weights, num_nodes)

    blocks = NodeBlocks(nodes, features, aggregate_attention)
    shuffled_df = _attention_sum_with_shuffle(blocks.border(0), features, attention)
    return blocks.done(1, ["self_weight", *features]).unionByName(shuffled_df)


def _attention_sum_with_shuffle(
    nodes: DataFrame, features: Sequence[str], attention: Sequence[float]
) -> DataFrame:
    """Compute attention sums, reusing one partitioning by receiver for the join, window and aggregation."""
    receivers_df = nodes.select(
        "click_id", *[F.col(name).alias(f"own_{name}") for name in features]
    )
    pair_sums = [F.col(name) + F.col(f"own_{name}") for name in features]
    logit = dot([F.greatest(x, x * LEAKY_SLOPE) for x in pair_sums], attention).alias(
        "affinity"
    )
    scored_df = (
        messages(nodes, *features)
        .join(receivers_df, "click_id")
        .select("click_id", SENDER, logit, *features)
    )
    max_logit = F.max("affinity").over(Window.partitionBy("click_id"))
    weighted_df = scored_df.withColumn("weight", F.exp(F.col("affinity") - max_logit))
    return weighted_df.groupBy("click_id").agg(
        F.expr(f"sum(if({SENDER} = click_id, weight, 0)) / sum(weight)").alias(
            "self_weight"
        ),
        *[
            F.expr(f"sum(weight * `{name}`) / sum(weight)").alias(name)
            for name in features
        ],
    )
