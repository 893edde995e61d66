"""Test that training on large datasets produces the same trees as Spark ML without refitting any tree."""

from dataclasses import replace

import numpy as np
import pytest
from clicksieve.operators.distributions import bin_edges
from clicksieve.sources.scratch import materialize
from tests.support import to_frame


@pytest.fixture(scope="module")
def sets(spark):
    """Return train and validation sets with imbalanced, noisy labels that depend on all features."""
    features = [
        f"pmod(hash(id, '{name}'), {size}) AS {name}"
        for name, size in (("x", 40), ("y", 9), ("app", 12))
    ]
    label = "int(pmod(hash(id), 300) < x + 5 * y + 30 * (app % 3)) AS is_attributed"
    df = spark.range(3000, numPartitions=1).selectExpr("id", *features)
    df = materialize(
        df.selectExpr("id AS click_id", "x", "nullif(y, 0) AS y", "app", label)
    )
    return df.filter("click_id < 2000"), df.filter("click_id >= 2000")


def collect_scores(model, df):
    return to_frame(model.score(df)).sort_values("click_id")["score"].to_numpy()


def test_dominant_value_does_not_exhaust_bins(spark):
    df = spark.range(100, numPartitions=1).selectExpr(
        "id AS even", "greatest(id, 74) AS tied", "int(id = 0) AS rare"
    )
    assert bin_edges(df, df.columns, 4) == [[24.5, 49.5, 74.5], [74.5, 87.5], [0.5]]
