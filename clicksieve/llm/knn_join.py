"""Exact top-k inner-product search as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate projects all vectors onto a sphere where a higher inner product means a smaller distance (Bachrach
et al., 2014). Queries and data are assigned to the cell of their nearest pivot. Per-cell statistics bound the search
radius of each cell's queries, and a data row is replicated only to the groups of cells whose radius covers it. Groups
and their data are partitioned into blocks of bounded size, each scored with exact integers. Pruning effectiveness
depends on the data: clustered vectors are rarely replicated, while uniform high-dimensional ones go to every group.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clicksieve.functions.random import DEFAULT_SEED, random_bits
from clicksieve.llm.arrays import expand_ranges, list_array, struct_array
from clicksieve.llm.rows import broadcast_if_small
from clicksieve.sources.scratch import materialize

# Minimum number of query groups, so that a small query set is still partitioned by region.
MIN_GROUPS = 8

# Distances on the unit sphere are accurate to about 1e-7; every bound is relaxed by more than that.
_DISTANCE_TOLERANCE = 1e-5
_BATCH_ROWS = 256
_INT64_INFO = np.iinfo(np.int64)
_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "vec_id", "score", "overflow"], pa.int64())
)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``.

    A result that does not fit a BIGINT raises an error, or becomes null if any component is null or non-finite.
    """
    is_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )

    def floor_to_bigint(scaled: Column) -> Column:
        error = F.raise_error(
            F.format_string("the quantized component %s does not fit a BIGINT", scaled)
        )
        return F.when(
            (scaled >= -(2.0**63)) & (scaled < 2.0**63), F.floor(scaled)
        ).when(is_finite, error)

    return F.transform(
        F.transform(vector, lambda component: component.cast("double") * scale),
        floor_to_bigint,
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer vectors to matrix rows, zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros(len(lengths) * width, np.int64)
    matrix[expand_ranges(width * np.arange(len(lengths)), lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix.reshape(len(lengths), width)


def _project_to_unit_sphere(matrix: np.ndarray, max_norm: float | None) -> np.ndarray:
    """Project data scaled by ``max_norm`` onto the unit sphere, or queries (``max_norm=None``) onto its equator."""
    scaled = matrix / (
        max_norm or np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    )
    extra_coord = (
        np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        if max_norm
        else np.zeros(len(matrix))
    )
    return np.column_stack([scaled, extra_coord])


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(pivots).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class VoronoiCells:
    """Voronoi cells of the projected pivots, for up to ``width`` dimensions and data norms up to ``longest``."""

    pivots: np.ndarray
    width: int
    longest: float

    def distances(
        self, vectors: pa.Array, are_queries: bool = False
    ) -> Iterator[np.ndarray]:
        """Yield the distances from each vector to all pivots, in batches."""
        for start in range(0, len(vectors), _BATCH_ROWS):
            matrix = _to_padded_matrix(vectors[start : start + _BATCH_ROWS], self.width)
            yield _pivot_distances(
                _project_to_unit_sphere(matrix, None if are_queries else self.longest),
                self.pivots,
            )


@dataclass(frozen=True)
class QueryGroups:
    """Assignment of cells to query groups, with the search radius (``reach``) around each cell's pivot."""

    first_group: np.ndarray
    group_count: np.ndarray
    reach: np.ndarray

    def needing(self, distances: np.ndarray) -> pa.Array:
        """Return the groups each data row must be replicated to, given its distances to the pivots."""
        rows, cells = np.nonzero(distances <= self.reach)
        num_groups = int((self.first_group + self.group_count).max())
        groups = expand_ranges(self.first_group[cells], self.group_count[cells])
        pair_keys = np.unique(
            np.repeat(rows, self.group_count[cells]) * num_groups + groups
        )
        return list_array(
            pair_keys % num_groups,
            np.bincount(pair_keys // num_groups, minlength=len(distances)),
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, component: acc + F.pow(component, 2)
    )
    df = vectors.select(
        F.col("vec_id").cast("bigint"),
        F.col("vector").cast("array<bigint>"),
        squared_norm.alias("square"),
    )
    return df.filter(F.isnotnull("vec_id") & (F.col("square") < math.inf))


def _build_voronoi_cells(
    data: DataFrame, queries: DataFrame, max_pivots: int, seed: int
) -> VoronoiCells | None:
    row_count, width, max_squared_norm = data.agg(
        F.count("*"), F.max(F.size("vector")), F.max("square")
    ).first()
    if not row_count:
        return None
    width = max(width, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    sample_df = data.orderBy(random_bits(seed, "vec_id"), "vector").limit(
        min(max_pivots, math.isqrt(row_count))
    )
    max_norm = max(math.sqrt(max_squared_norm), 1.0)
    return VoronoiCells(
        _project_to_unit_sphere(
            np.unique(_to_padded_matrix(sample_df.toArrow()["vector"], width), axis=0),
            max_norm,
        ),
        width,
        max_norm,
    )


def _locate(vectors: DataFrame, cells: VoronoiCells, are_queries: bool) -> DataFrame:
    """Add each vector's ``cell`` and its ``distance`` from that cell's pivot."""

    def find_nearest_pivot(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for distances in cells.distances(batch, are_queries):
                yield struct_array(
                    cell=distances.argmin(axis=1), distance=distances.min(axis=1)
                )

    assignment = F.arrow_udf(find_nearest_pivot, "cell bigint, distance double")(
        "vector"
    )
    return vectors.withColumn("place", assignment).select("vec_id", "vector", "place.*")


def _plan_query_groups(
    cells: VoronoiCells,
    query_stats: Sequence[Row],
    nearest_data: pa.Table,
    num_neighbors: int,
    capacity: int,
) -> QueryGroups:
    """Compute each cell's search radius and bin-pack nearby cells into groups, splitting oversized cells.

    At least ``num_neighbors`` data rows lie within ``knn_bound`` of a pivot. A query within ``radius`` of that pivot
    thus has enough neighbors within ``radius + knn_bound``, all within ``2 * radius + knn_bound`` of the pivot.
    """
    pivot_distances = _pivot_distances(cells.pivots, cells.pivots)
    first_group, group_count = np.zeros((2, len(pivot_distances)), np.int64)
    search_radii = np.full(len(pivot_distances), -np.inf)
    unassigned = {stats["cell"]: stats for stats in query_stats}
    capacity = min(
        capacity, math.ceil(sum(stats["queries"] for stats in query_stats) / MIN_GROUPS)
    )
    cell = min(unassigned)
    num_groups = 0
    free_slots = 0
    while unassigned:
        cell = min(sorted(unassigned), key=pivot_distances[cell].__getitem__)
        _, num_queries, radius = unassigned.pop(cell)
        upper_bounds = np.sort(
            pivot_distances[cell, nearest_data["cell"].to_numpy()]
            + nearest_data["distance"].to_numpy()
        )
        knn_bound = (
            upper_bounds[num_neighbors - 1]
            if num_neighbors <= len(upper_bounds)
            else np.inf
        )
        search_radii[cell] = 2 * radius + knn_bound + _DISTANCE_TOLERANCE
        group_count[cell] = math.ceil(num_queries / capacity)
        if num_queries > free_slots:
            num_groups = num_groups + group_count[cell]
            free_slots = capacity
        first_group[cell], free_slots = (
            num_groups - group_count[cell],
            free_slots - num_queries,
        )
    return QueryGroups(first_group, group_count, search_radii)


def _collect_cell_stats(
    queries: DataFrame, data: DataFrame, num_neighbors: int
) -> tuple[list[Row], pa.Table]:
    """Collect each cell's query count and radius, and the pivot distances of its ``num_neighbors`` nearest data ids."""
    stats_df = queries.groupBy("cell").agg(
        F.count("*").alias("queries"), F.max("distance").alias("radius")
    )
    distances_df = (
        data.groupBy("vec_id")
        .agg(F.min(F.struct("distance", "cell")).alias("place"))
        .select("place.*")
    )
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    return (
        stats_df.collect(),
        distances_df.withColumn("place", rank)
        .filter(F.col("place") <= num_neighbors)
        .toArrow(),
    )


def _exact_scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products.

    Doubles are used when safe: they multiply much faster and are exact while every sum stays below 2^53.
    Pairs that could overflow int64 are multiplied as Python integers, in which case the result has object dtype.
    """
    abs_queries = np.abs(queries, dtype=float)
    abs_data = np.abs(data, dtype=float)
    if abs_queries.sum(axis=1).max() * abs_data.max(initial=0) < 2**52:
        return (queries.astype(float) @ data.astype(float).T).astype(np.int64)
    may_overflow = abs_queries @ abs_data.T >= 2**62
    scores = (queries @ data.T).astype(
        object if may_overflow.any() else np.int64, copy=False
    )
    for row in np.flatnonzero(may_overflow.any(axis=1)):
        scores[row, may_overflow[row]] = data[may_overflow[row]].astype(
            object
        ) @ queries[row].astype(object)
    return scores


def _block_top_k(
    queries: pa.Table, data: pa.Table, width: int, k: int, skip_own: bool
) -> pa.Table:
    """Return the top ``k`` rows of a data block for each query in a group.

    Scores outside the int64 range are clamped, with ``overflow`` set to 1 (above) or -1 (below) instead of 0.
    """
    results = [np.empty((len(_CANDIDATE_SCHEMA), 0), np.int64)]
    data = data.sort_by("vec_id")
    data_ids = data["vec_id"].to_numpy()
    matrix = _to_padded_matrix(data["vector"], width)
    for batch in queries.to_batches(_BATCH_ROWS) if len(queries) and len(data) else []:
        query_ids = batch["vec_id"].to_numpy()
        rows = np.arange(len(batch))
        scores = _exact_scores(_to_padded_matrix(batch["vector"], width), matrix)
        sentinel = -math.inf if scores.dtype == object else _INT64_INFO.min
        if skip_own:
            scores[query_ids[:, None] == data_ids] = sentinel
        for _ in range(min(k, len(data))):
            best_indices = scores.argmax(axis=1)
            best_scores = scores[rows, best_indices]
            clamped = np.clip(best_scores, _INT64_INFO.min, _INT64_INFO.max)
            candidates = np.stack(
                [
                    query_ids,
                    data_ids[best_indices],
                    clamped,
                    np.sign(best_scores - clamped),
                ]
            )
            results.append(candidates[:, best_scores != sentinel].astype(np.int64))
            scores[rows, best_indices] = sentinel
    return pa.table(list(np.hstack(results)), schema=_CANDIDATE_SCHEMA)


def replicate(data: DataFrame, cells: VoronoiCells, groups: QueryGroups) -> DataFrame:
    """Replicate each data row to every query ``group`` whose search radius covers it."""

    def find_target_groups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(groups.needing, cells.distances(batch))

    return data.select(
        "vec_id",
        "vector",
        F.explode(F.arrow_udf(find_target_groups, "array<bigint>")("vector")).alias(
            "group"
        ),
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own: bool = True,
    max_pivots: int = 1024,
    group_queries: int = 4096,
    block_rows: int = 16_384,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties go to the smaller id.
    ``skip_own`` excludes rows with the query's own id. The remaining parameters tune performance and never affect
    the result: each task holds about ``group_queries`` queries and ``block_rows`` data rows.

    Rows with a null id, vector or component are dropped. A top-k score that does not fit a BIGINT raises
    an error. Short and empty vectors are zero-padded. Duplicate data rows are separate candidates; queries are
    deduplicated by id, keeping the smallest vector. If either input is empty, the result is empty.
    """
    if min(k, max_pivots, group_queries, block_rows) < 1:
        raise ValueError("k and the sizes must be positive")
    spark = data.sparkSession
    data = materialize(_filter_valid_vectors(data))
    queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    cells = _build_voronoi_cells(data, queries, max_pivots, seed)
    if (
        cells is None
        or (queries := materialize(_locate(queries, cells, True))).isEmpty()
    ):
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )
    num_neighbors = k + skip_own
    groups = _plan_query_groups(
        cells,
        *_collect_cell_stats(queries, _locate(data, cells, False), num_neighbors),
        num_neighbors,
        group_queries,
    )

    def lookup_by_cell(values: np.ndarray) -> Column:
        return F.lit(values)[F.col("cell").cast("int")]

    group = lookup_by_cell(groups.first_group) + F.pmod(
        random_bits(seed, "vec_id"), lookup_by_cell(groups.group_count)
    )
    replicas_df = replicate(data, cells, groups)
    blocks_df = materialize(
        replicas_df.groupBy("group").agg(
            F.ceil(F.count("*") / block_rows).alias("blocks")
        )
    )
    blocks_df = broadcast_if_small(blocks_df)
    query_blocks_df = queries.select("vec_id", "vector", group.alias("group")).join(
        blocks_df, "group"
    )
    query_blocks_df = query_blocks_df.selectExpr(
        "vec_id", "vector", "group", "explode(sequence(0, blocks - 1)) AS block"
    )
    replicas_df = replicas_df.join(blocks_df, "group")
    replicas_df = replicas_df.selectExpr(
        "vec_id", "vector", "group", "pmod(xxhash64(vec_id, vector), blocks) AS block"
    )

    def search_block(query_group: pa.Table, data_block: pa.Table) -> pa.Table:
        return _block_top_k(query_group, data_block, cells.width, k, skip_own)

    cogrouped = query_blocks_df.groupBy("group", "block").cogroup(
        replicas_df.groupBy("group", "block")
    )
    candidates_df = cogrouped.applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score bigint, overflow bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("score"), F.desc("overflow"), "vec_id"
        )
    )
    message = F.format_string(
        "the score of query %d and vector %d does not fit a BIGINT",
        "query_id",
        "vec_id",
    )
    score = (
        F.when(F.col("overflow") == 0, F.col("score"))
        .otherwise(F.raise_error(message))
        .alias("score")
    )
    return (
        candidates_df.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", score)
    )
