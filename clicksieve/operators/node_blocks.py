"""Block-local message passing, which avoids a shuffle for nodes that are co-located with their neighbors.

Feature tables are sorted by IP address, and most edges connect two clicks from the same address. A node is *done*
(computed locally) within its block of consecutive rows if all its neighbors are in that block and were done at the
previous hop. The data layout only affects how many nodes are computed locally; the rest receive their messages
through a shuffle.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.operators.graph import NEIGHBORS

IS_DONE = "is_done"
BATCHES_PER_BLOCK = 10

#: Maps the values (one array per column) and each edge's receiver and sender indices to the values after one hop.
HopFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class NodeBlocks:
    """Propagates ``features`` within blocks of nodes, applying ``step`` once per hop.

    ``nodes_df`` must be materialized and have symmetric adjacency lists.
    """

    def __init__(
        self, nodes_df: DataFrame, features: Sequence[str], step: HopFunction
    ) -> None:
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_batches in batched(batches, BATCHES_PER_BLOCK):
                yield pa.record_batch(
                    {"block": [pickle.dumps(pa.concat_batches(block_batches))]}
                )

        feature_cols = [F.col(name).cast("double") for name in features]
        typed_df = nodes_df.select(
            F.col("click_id").cast("bigint"),
            F.col(NEIGHBORS).cast("array<bigint>"),
            *feature_cols,
        )
        blocks_df = typed_df.mapInArrow(serialize_blocks, "block binary")
        # Every pass must see the same blocks, and only an RDD preserves its input splits across query plans.
        self._packed = nodes_df.sparkSession.createDataFrame(
            blocks_df.rdd, blocks_df.schema
        )
        self._features = features
        self._step = step

    def done(self, hops: int, output_cols: Sequence[str]) -> DataFrame:
        """Return ``click_id`` and ``output_cols`` for the nodes computed locally through ``hops`` hops."""
        return self._after(hops, output_cols, at_border=False).drop(NEIGHBORS, IS_DONE)

    def border(self, hops: int) -> DataFrame:
        """Return the nodes with neighbors that cannot be computed locally at the next hop.

        Adjacency lists are filtered to those neighbors. Feature values are only valid where ``is_done`` is true.
        """
        return self._after(hops, self._features, at_border=True)

    def _after(
        self, hops: int, output_cols: Sequence[str], at_border: bool
    ) -> DataFrame:
        step = self._step

        def propagate_block(block: pa.RecordBatch) -> pa.RecordBatch:
            ids, adjacency, *columns = block.columns
            num_nodes = len(ids)
            neighbor_ids = adjacency.flatten()
            receivers = np.asarray(adjacency.value_parent_indices())
            values = np.array(list(map(np.asarray, columns)))
            order = np.argsort(ids)
            left, right = (
                np.asarray(ids)[order].searchsorted(neighbor_ids, side)
                for side in ("left", "right")
            )
            senders = order[left.clip(max=num_nodes - 1)]
            # Nulls and duplicate ids fall back to Spark's aggregates.
            is_local = (right - left == 1) & np.isfinite(values).all(axis=0)[senders]
            done_masks = [np.ones(num_nodes, bool)]
            has_edges = np.bincount(receivers, minlength=num_nodes) > 0
            for _ in range(hops + 1):
                done_masks.append(
                    has_edges
                    & (
                        np.bincount(
                            receivers, ~(is_local & done_masks[-1][senders]), num_nodes
                        )
                        == 0
                    )
                )
            with np.errstate(all="ignore"):
                for _ in range(hops):
                    columns = values = step(values, receivers, senders)
            needs_shuffle = ~(is_local & done_masks[-1][senders])
            border_degrees = np.bincount(receivers[needs_shuffle], minlength=num_nodes)
            border_neighbors = pa.ListArray.from_arrays(
                np.append(0, border_degrees.cumsum()).astype(np.int32),
                neighbor_ids.filter(needs_shuffle),
            )
            result = pa.record_batch(
                [ids, border_neighbors, done_masks[hops], *columns],
                ["click_id", NEIGHBORS, IS_DONE, *output_cols],
            )
            return result.filter(border_degrees > 0 if at_border else done_masks[hops])

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                propagate_block(pickle.loads(block.as_buffer()))
                for batch in batches
                for block in batch["block"]
            )

        fields = ["click_id bigint", f"{NEIGHBORS} array<bigint>", f"{IS_DONE} boolean"]
        return self._packed.mapInArrow(
            process_partition,
            ", ".join([*fields, *[f"`{name}` double" for name in output_cols]]),
        )
