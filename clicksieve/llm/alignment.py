"""Cross-tokenizer alignment: which tokens of one tokenizer cover the same bytes as which tokens of another.

Distilling a model into one with another vocabulary, or moving embeddings or span labels across, needs this for each
text, and a corpus-wide table of the ids that go together. Texts are aligned by :mod:`galloping <.galloping>` without
a shuffle. Only id pairs are shuffled, after a map-side count.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.llm.arrays import (
    list_array,
    list_lengths,
    lengths_to_offsets,
    run_start_mask,
    struct_array,
    segment_sums,
)
from clicksieve.llm.rows import pack_rows, unpack_rows
from clicksieve.llm.text import apply_in_slices, apply_per_task, limit_arrow_batch_size
from clicksieve.llm.tokenizer_pair import SegmentAligner, TokenizerPair, split_segments
from clicksieve.sources.scratch import materialize

_PAIRS = "array<struct<a_id int, b_id int, links int>>"

# What an alignment can say of a text; see :func:`align_tokens`.
OUTPUTS = {
    **dict.fromkeys(("a_ids", "b_ids"), "array<int>"),
    **dict.fromkeys(("groups", "links"), "array<struct<a int, b int>>"),
    **dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), "bigint"),
    "notation": "string",
    "pairs": _PAIRS,
}

# The counts of this many of the commonest pairs are broadcast, in 17 bytes each. The others are joined.
MAX_BROADCAST_PAIRS = 1_000_000


class _AlignedTexts:
    """Texts put together from their aligned segments. Each of the :data:`OUTPUTS` is a method."""

    def __init__(self, aligner: SegmentAligner, texts: pa.Array) -> None:
        segments = split_segments(texts)
        self._table, rows = aligner.look_up(segments.values)
        counts = list_lengths(segments)
        is_exact = (
            segment_sums(
                list_lengths(self._table["a_ids"])[rows.to_numpy()] == 0, counts
            )
            == 0
        )
        self._rows = rows.to_numpy()[np.repeat(is_exact, counts)]
        self._counts = counts * is_exact
        lists = "a_ids", "b_ids", "groups", "links"
        self._lengths = {
            name: list_lengths(self._table[name])[self._rows] for name in lists
        }

    def _per_text(self, name: str) -> np.ndarray:
        return segment_sums(self._lengths[name], self._counts)

    def _items(self, name: str) -> pa.Array:
        return self._table[name].take(self._rows).flatten()

    def _places(self, name: str, per_text: bool) -> dict[str, np.ndarray]:
        """The places of paired tokens, counted from the start of their own text or of the first one."""
        items, places = self._items(name), {}
        for side in "ab":
            before = lengths_to_offsets(self._lengths[f"{side}_ids"])
            origins = (
                np.repeat(before[lengths_to_offsets(self._counts)[:-1]], self._counts)
                if per_text
                else 0
            )
            shifts = np.repeat(
                (before[:-1] - origins).astype(np.int32), self._lengths[name]
            )
            places[side] = items.field(side).to_numpy() + shifts
        return places

    def a_ids(self) -> pa.Array:
        return list_array(self._items("a_ids"), self.n_a())

    def b_ids(self) -> pa.Array:
        return list_array(self._items("b_ids"), self.n_b())

    def groups(self) -> pa.Array:
        return list_array(
            struct_array(**self._places("groups", per_text=True)), self.n_groups()
        )

    def links(self) -> pa.Array:
        return list_array(
            struct_array(**self._places("links", per_text=True)), self.n_links()
        )

    def n_a(self) -> np.ndarray:
        return self._per_text("a_ids")

    def n_b(self) -> np.ndarray:
        return self._per_text("b_ids")

    def n_groups(self) -> np.ndarray:
        return self._per_text("groups")

    def n_links(self) -> np.ndarray:
        return self._per_text("links")

    def notation(self) -> pa.Array:
        return pc.binary_join(
            list_array(self._table["notation"].take(self._rows), self._counts), ";"
        )

    def pairs(self) -> pa.Array:
        places = self._places("links", per_text=False)
        a_ids, b_ids = (
            self._items(f"{side}_ids").to_numpy()[places[side]] for side in "ab"
        )
        shape = len(self._counts), a_ids.max(initial=0) + 1, b_ids.max(initial=0) + 1
        keys = np.sort(
            np.ravel_multi_index(
                (np.repeat(np.arange(shape[0]), self.n_links()), a_ids, b_ids), shape
            )
        )
        heads = np.flatnonzero(run_start_mask(keys))
        texts, a_ids, b_ids = np.array(np.unravel_index(keys[heads], shape), np.int32)
        links = np.diff(heads, append=len(keys)).astype(np.int32)
        return list_array(
            struct_array(a_id=a_ids, b_id=b_ids, links=links),
            np.bincount(texts, minlength=shape[0]),
        )


def _align(
    aligner: SegmentAligner, outputs: Sequence[str], texts: pa.Array
) -> pa.Array:
    aligned = _AlignedTexts(aligner, texts)
    return struct_array(**{name: getattr(aligned, name)() for name in outputs})


def align_tokens(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    outputs: Sequence[str] = tuple(OUTPUTS),
) -> DataFrame:
    """Encode a space and each whole text with both tokenizers, and add the chosen ``outputs``:

    - ``a_ids`` and ``b_ids``: the tokens, without special ones.
    - ``groups``: where tokens of both sides end together, the places ``a`` and ``b`` of those two, from 0.
    - ``links``: the places of all pairs of tokens whose bytes overlap.
    - ``n_a``, ``n_b``, ``n_groups`` and ``n_links``: the lengths of these four lists.
    - ``notation``: the groups' ids as ``a1,a2|b1;a3|b2,b3``.
    - ``pairs``: each distinct pair of ``a_id`` and ``b_id`` with its number of ``links``, in ascending order.

    The lists are many times as large as the text, so ask only for what you need. A text has no tokens if it is null,
    empty or no UTF-8, or if the tokens of a side do not spell it, as happens to U+2581. Only the text counts, so
    repeated rows agree. An input column named like an output is replaced. An empty table stays empty.
    """
    if not outputs or set(outputs) - set(OUTPUTS):
        raise ValueError(f"outputs must be some of {', '.join(OUTPUTS)}")
    limit_arrow_batch_size(documents)
    definitions = documents.sparkSession.sparkContext.broadcast(vars(tokenizers))

    def start() -> Callable[[pa.Array], pa.Array]:
        return partial(
            _align, SegmentAligner(TokenizerPair(**definitions.value)), outputs
        )

    text = F.when(F.is_valid_utf8("text"), F.col("text")).otherwise("")
    found = apply_per_task(
        start, ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs), text
    )
    return unpack_rows(
        pack_rows(documents, found=found).select("row", "found.*"), *outputs
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """For each ``a_id`` and ``b_id`` among the rows' ``pairs``, the number of ``documents`` that link them.

    ``is_best`` marks the highest count of each ``a_id``, ties included. Repeated rows count each time.
    """
    counts = (
        aligned.select(F.inline("pairs"))
        .groupBy("a_id", "b_id")
        .agg(F.count("*").alias("documents"))
    )
    return counts.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def _encode_pair_keys(a_ids: pa.Array, b_ids: pa.Array) -> np.ndarray:
    return a_ids.to_numpy().astype(np.int64) << 32 | b_ids.to_numpy()


def _score_common_pairs(common: pd.DataFrame, pairs: pa.Array) -> pa.Array:
    items = pairs.flatten()
    lengths = list_lengths(pairs)
    places = common.index.get_indexer(
        _encode_pair_keys(items.field("a_id"), items.field("b_id"))
    )
    is_common = places >= 0
    links = items.field("links").to_numpy()[is_common]
    per_text = segment_sums(is_common, lengths)
    return struct_array(
        n_best=segment_sums(
            links * common["is_best"].to_numpy()[places[is_common]], per_text
        ),
        count_sum=segment_sums(
            links * common["documents"].to_numpy()[places[is_common]], per_text
        ),
        rare=list_array(items.filter(~is_common), lengths - per_text),
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace each row's ``pairs`` by how usual its links are, according to a stored table of :func:`count_pairs`.

    ``n_best`` counts the links whose pair is best, and ``count_sum`` adds up the counts of all links. Both are 0
    without links, and a pair that the table lacks adds nothing. The commonest pairs are looked up in a broadcast.
    The rest go through a join, in which none is hot: each is rarer than all of those.
    """
    limit_arrow_batch_size(aligned)
    commonest = (
        counts.orderBy(F.desc("documents"), "a_id", "b_id")
        .limit(MAX_BROADCAST_PAIRS)
        .toArrow()
    )
    keys = _encode_pair_keys(commonest["a_id"], commonest["b_id"])
    table = aligned.sparkSession.sparkContext.broadcast(
        commonest.drop(["a_id", "b_id"]).to_pandas().set_axis(keys)
    )
    fields = f"n_best bigint, count_sum bigint, rare {_PAIRS}"
    common = apply_in_slices(
        lambda pairs: _score_common_pairs(table.value, pairs), fields, F.col("pairs")
    )
    others = [F.col(f"`{name}`") for name in aligned.columns if name != "pairs"]
    numbered = F.struct(*others).alias("row"), F.monotonically_increasing_id().alias(
        "row_no"
    )
    rows = materialize(aligned.select(*numbered, common.alias("common")))

    rare = (
        rows.select("row_no", F.inline("common.rare"))
        .join(counts, ["a_id", "b_id"])
        .groupBy("row_no")
    )
    rare = rare.agg(
        F.expr("sum(if(is_best, links, 0)) AS n_best"),
        F.expr("sum(links * documents) AS count_sum"),
    )
    totals = {
        name: F.col(f"common.{name}") + F.coalesce(name, F.lit(0))
        for name in ("n_best", "count_sum")
    }
    return unpack_rows(rows.join(rare, "row_no", "left").withColumns(totals), *totals)
