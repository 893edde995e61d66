"""Tests for reports on small inputs with hand-computed expected values."""

import math

import pytest
from pyspark.sql import functions as F
from clicksieve.operators import distributions, embeddings, metrics, propagation


def _assert_rows(report_df, expected):
    assert [tuple(row) for row in sorted(report_df.collect())] == [
        pytest.approx(row) for row in expected
    ]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(1, 0.9), (1, 0.6), (0, 0.6), (0, 0.2), (0, 0.2)]
    return spark.createDataFrame(rows, "is_attributed int, score double").withColumn(
        "model", F.lit(1)
    )


def test_curves_have_one_point_for_tied_scores(scored):
    roc = [(1, 0.2, 2, 3, 1, 1), (1, 0.6, 2, 1, 1, 1 / 3), (1, 0.9, 1, 0, 1 / 2, 0)]
    _assert_rows(metrics.roc_curve(scored, ["model"]), roc)
    precision_recall = [
        (1, 0.2, 5, 2 / 5, 1),
        (1, 0.6, 3, 2 / 3, 1),
        (1, 0.9, 1, 1, 1 / 2),
    ]
    _assert_rows(metrics.precision_recall_curve(scored, ["model"]), precision_recall)


def test_classification_report_computes_macro_and_weighted_averages(scored):
    expected = [
        (1, "is_attributed", 2 / 3, 1, 0.8, 2, 0.8),
        (1, "is_not_attributed", 1, 2 / 3, 0.8, 3, 0.8),
        (1, "macro_avg", 5 / 6, 5 / 6, 0.8, 5, 0.8),
        (1, "weighted_avg", 13 / 15, 0.8, 0.8, 5, 0.8),
    ]
    _assert_rows(
        metrics.classification_report(scored, ["model"], F.col("score") >= 0.6),
        expected,
    )


def test_box_plot_fence_is_inclusive_and_histogram_bins_are_left_closed(spark):
    df = spark.createDataFrame(
        [(0, value) for value in (-6, 1, 2, 3, 4, 5, 6, 12, 14)], "part int, x int"
    )
    box_df = distributions.box_statistics(df, ["x"], ["part"])
    _assert_rows(
        box_df.select("q1", "median", "q3", "low_whisker", "high_whisker", "outliers"),
        [(2, 4, 6, 1, 12, 2)],
    )
    _assert_rows(
        distributions.histograms(df, ["x"], 2),
        [("x", 0, -6, 4, 4, 4 / 9), ("x", 1, 4, 14, 5, 5 / 9)],
    )


def test_correlations_use_pairwise_complete_rows(spark):
    df = spark.createDataFrame(
        [(1, 1, 7), (2, 3, 7), (3, 2, 7), (100, None, 7)], "x int, y int, flat int"
    )
    corr = {
        row[:2]: row.correlation
        for row in distributions.correlations(df, df.columns).collect()
    }
    assert (
        corr["x", "x"],
        corr["x", "y"],
        corr["y", "x"],
        corr["x", "flat"],
    ) == pytest.approx((1, 0.5, 0.5, None))


def test_readouts_weight_vectors_by_softmax_attention(spark):
    vectors = [([0.0, 8.0], [2000.0, 1.0]), ([1.0, 4.0], [0.0, 3.0])]
    df = spark.createDataFrame(vectors, ["teacher_emb", "student_emb"])
    expected = [
        ("student", 0, 1000, 2000, 0, 2000),
        ("student", 1, 2, 3, 1, 1),
        ("teacher", 0, 0.5, 1, 0, 0.75),
        ("teacher", 1, 6, 8, 4, 5),
    ]
    _assert_rows(embeddings.compute_readouts(df, [math.log(3), 0.0]), expected)


def test_duplicate_edge_counts_twice_in_degree_and_sum(spark):
    nodes = [(1, [1, 2, 2, 3], 4.0), (2, [2, 1, 1], 6.0), (3, [3, 1], 2.0)]
    sums_df = propagation.degree_normalized_sum(
        spark.createDataFrame(nodes, ["click_id", "neighbors", "x"]), ["x"]
    )
    _assert_rows(
        sums_df,
        [(1, 1 + 12 / 12**0.5 + 2 / 8**0.5), (2, 2 + 8 / 12**0.5), (3, 1 + 4 / 8**0.5)],
    )
