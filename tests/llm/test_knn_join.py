"""Tests for the Voronoi-partitioned k-NN join against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clicksieve.llm import knn_join, queries
from clicksieve.llm.knn_join import quantize, top_inner_products
from tests.support import read_records


def _make_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(
        rows, "vec_id bigint, vector array<bigint>"
    ).coalesce(3)
    return vectors_df.withColumns(
        dict.fromkeys(["cell", "group", "square", "score"], F.lit("clash"))
    )


def _brute_force_knn(query_rows, data, k, skip_own=True):
    neighbors = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in data
            if not skip_own or vec_id != query_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbors)


def _run_knn_join(spark, query_rows, data, k, **options):
    return sorted(
        map(
            tuple,
            top_inner_products(
                _make_vectors_df(spark, query_rows),
                _make_vectors_df(spark, data),
                k,
                **options
            ).collect(),
        )
    )


def test_nearest_embeddings_matches_brute_force(spark, small_dir):
    rows = read_records(small_dir, "embeddings")
    data = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]]) for row in rows
    ]
    actual = sorted(map(tuple, queries.nearest_embeddings(spark, small_dir).collect()))
    assert actual == _brute_force_knn(
        [row for row in data if row[0] % 50 == 0], data, 5
    )


def test_clustered_data_has_low_replication_factor(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centers = 1000 * np.eye(12)[rng.integers(12, size=3000)]
    data = list(
        enumerate((centers + rng.normal(0, 3, centers.shape)).astype(int).tolist())
    )
    replicate, replicated_dfs = knn_join.replicate, []
    monkeypatch.setattr(
        knn_join,
        "replicate",
        lambda *args: replicated_dfs.append(replicate(*args)) or replicated_dfs[0],
    )
    assert _run_knn_join(
        spark, data[::20], data, 5, block_rows=100
    ) == _brute_force_knn(data[::20], data, 5)
    assert replicated_dfs[0].select("group").distinct().count() >= 8 and replicated_dfs[
        0
    ].count() < 3 * len(data)


@pytest.mark.parametrize("skip_own", [True, False])
def test_handles_varying_norms_ties_and_skew(spark, skip_own):
    rng = np.random.default_rng(2)
    random_vectors = (
        rng.integers(-4, 5, (600, 3)) * rng.integers(1, 30, (600, 1))
    ).tolist()
    data = list(enumerate(random_vectors + [[90, 90, 90]] * 300))
    actual = _run_knn_join(
        spark, data[::9], data, 4, skip_own=skip_own, group_queries=7, block_rows=150
    )
    assert actual == _brute_force_knn(data[::9], data, 4, skip_own)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0, 0]),
        (2, []),
        (3, [5]),
        (4, [2**30 + 1, -3, 7]),
        (5, [2**30 + 3, 1]),
        (6, [1, 2]),
        (6, [1, 2]),
    ]
    invalid_rows = [(None, [1, 1]), (7, None), (8, [1, None])]
    actual = _run_knn_join(
        spark, valid_rows + invalid_rows + [(6, [9, 9])], valid_rows + invalid_rows, 10
    )
    assert actual == _brute_force_knn(valid_rows[:-1], valid_rows, 10)


def test_query_can_have_more_dimensions_than_data(spark):
    query_rows = [(9, [1, 0, 5])]
    data = [(1, [2, 3]), (2, [4, -1])]
    assert _run_knn_join(spark, query_rows, data, 5) == [(9, 1, 2, 4), (9, 2, 1, 2)]


def test_large_magnitude_embeddings_work_as_queries_and_neighbors(spark, tmp_path):
    rows = list(
        enumerate(np.random.default_rng(3).uniform(-0.5, 0.5, (200, 4)).tolist())
    )
    rows += [
        (250, [1e7, 0.0, 0.25, 0.0]),
        (251, [8e6] * 4),
        (252, [0.0, -1e12, 0.0, 0.5]),
    ]
    invalid_rows = [(300, [1e30, math.nan, 0.0, 0.0]), (None, [1e30] * 4)]
    embeddings_df = spark.createDataFrame(
        rows + invalid_rows, "vec_id bigint, embedding array<double>"
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    data = [
        (vec_id, [math.floor(256 * x) for x in embedding]) for vec_id, embedding in rows
    ]
    actual = sorted(
        map(tuple, queries.nearest_embeddings(spark, str(tmp_path)).collect())
    )
    assert actual == _brute_force_knn(
        [row for row in data if row[0] % 50 == 0], data, 5
    )


def test_scores_are_exact_at_int64_bounds(spark):
    query_rows = [(0, [1, 1, 1])]
    data = [
        (1, [2**63 - 1]),
        (2, [2**63 - 2]),
        (3, [-(2**63)]),
        (4, [2**63 - 1, 7, -(2**63)]),
        (5, [1, 2]),
    ]
    assert _run_knn_join(spark, query_rows, data, 5) == _brute_force_knn(
        query_rows, data, 5
    )


def test_overflow_outside_top_k_is_ignored(spark):
    data = [(9, [2**40, 0]), (1, [3, 1]), (2, [-5, 1]), (3, [-(2**40), 0])]
    assert _run_knn_join(spark, data[:1], data, 2, block_rows=1) == _brute_force_knn(
        data[:1], data, 2
    )


@pytest.mark.parametrize("component", [2**23, 2**30 + 1, -(2**23) - 1])
def test_overflow_in_top_k_raises(spark, component):
    with pytest.raises(
        PySparkException, match="score of query 9 and vector 4 does not fit"
    ):
        _run_knn_join(spark, [(9, [2**40, 0])], [(4, [component, -3]), (6, [1, 2])], 2)


def test_quantize_raises_when_finite_vector_overflows_int64(spark):
    df = spark.createDataFrame([([0.5, 1e30],)], "x array<float>")
    with pytest.raises(PySparkException, match="does not fit"):
        df.select(quantize(F.col("x"), 256)).collect()


def test_quantize_floors_and_maps_non_finite_values_to_null(spark):
    df = spark.createDataFrame(
        [([-0.001, 0.5, math.nan, -math.inf, None, 1e30],)], "x array<float>"
    )
    assert df.select(quantize(F.col("x"), 256)).first()[0] == [
        -1,
        128,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "asked, data", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [])], [(1, [])])]
)
def test_returns_no_rows_without_candidate_pairs(spark, asked, data):
    assert _run_knn_join(spark, asked, data, 5) == []
