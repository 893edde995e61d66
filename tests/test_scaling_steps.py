"""Optimizations that limit memory, disk and state usage match their unoptimized equivalents."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from clicksieve.columns import BEHAVIOR_FEATURES, CATEGORY_CODES, LABEL
from clicksieve.models import classifier
from clicksieve.models.vectors import one_hot_vectors
from clicksieve.sources.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    materialize_parts,
)
from tests.support import to_frame


def test_multi_pass_hop_means_match_reference(spark, monkeypatch):
    monkeypatch.setattr(classifier, "NODES_PER_PASS", 10)
    ring_df = spark.range(30, numPartitions=1).selectExpr(
        "id AS click_id",
        "array(id, (id + 1) % 30, (id + 29) % 30) AS neighbors",
        *[
            f"double(id * id + {index}) AS {name}"
            for index, name in enumerate(BEHAVIOR_FEATURES)
        ],
        *[f"0 AS {name}" for name in (*CATEGORY_CODES, LABEL)],
    )
    parts = classifier._materialize_train_parts(
        materialize(ring_df), F.col("click_id") < 20, hops=2
    )
    actual_pdf = to_frame(materialize_parts(spark, lambda: parts)).sort_values(
        "click_id"
    )
    assert len(parts) == 3 and actual_pdf["click_id"].tolist() == list(range(20))
    means = np.add.outer(np.arange(30.0) ** 2, range(len(BEHAVIOR_FEATURES)))
    for hop in (1, 2):
        means = (np.roll(means, 1, axis=0) + means + np.roll(means, -1, axis=0)) / 3
        np.testing.assert_allclose(
            actual_pdf[[f"{name}_hop{hop}" for name in BEHAVIOR_FEATURES]], means[:20]
        )


def test_message_passing_is_capped_at_twelve_passes(spark, monkeypatch):
    monkeypatch.setattr(classifier, "NODES_PER_PASS", 1)
    input_exprs = [
        f"0 AS {name}" for name in (*BEHAVIOR_FEATURES, *CATEGORY_CODES, LABEL)
    ]
    nodes_df = spark.range(40, numPartitions=1).selectExpr(
        "id AS click_id", "array(id) AS neighbors", *input_exprs
    )
    assert len(classifier._materialize_train_parts(nodes_df, F.lit(True), hops=1)) == 12


def test_materialize_parts_enables_shuffle_cleanup_and_restores_setting(spark):
    original = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    observed = []

    def generate_parts():
        for start in (0, 3):
            yield materialize_parts(
                spark, lambda: [spark.range(3, numPartitions=1)]
            ).selectExpr(f"id + {start} AS n")
            observed.append(spark.conf.get(SHUFFLE_CLEANUP_SETTING))

    assert sorted(
        row.n for row in materialize_parts(spark, generate_parts).collect()
    ) == list(range(6))
    assert (
        observed == ["true", "true"]
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original
    )


def test_vectors_contain_numeric_features_then_one_hot_categories(spark):
    df = spark.sql(
        "VALUES (1, 0.5D, 0D, 2, 0), (2, -1D, 3D, 0, 1) AS rows(id, x, y, a, b)"
    )
    vectors = one_hot_vectors(df, ["x", "y"], {"a": 3, "b": 2}, "id").collect()
    expected = {1: [0.5, 0, 0, 0, 1, 1, 0], 2: [-1, 3, 1, 0, 0, 0, 1]}
    assert {row.id: row.features.toArray().tolist() for row in vectors} == expected
    with pytest.raises(PythonException, match="outside its vocabulary"):
        one_hot_vectors(df, ["x"], {"a": 2}).collect()
