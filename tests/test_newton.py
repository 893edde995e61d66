"""Test that models fit directly from a training table too large to cache match Spark ML."""

import numpy as np
import pytest

from clicksieve.columns import BEHAVIOR_FEATURES, CATEGORY_CODES, LABEL
from clicksieve.models import classifier
from clicksieve.sources.scratch import materialize


@pytest.fixture(scope="module")
def nodes(spark):
    """Return training nodes with an imbalanced, noisy label that depends on a feature and a category code."""
    df = spark.range(600, numPartitions=2).selectExpr(
        "id AS click_id",
        *[f"sin(id * {i + 1}) AS {name}" for i, name in enumerate(BEHAVIOR_FEATURES)],
        *[f"int(id % {i + 2}) AS {name}" for i, name in enumerate(CATEGORY_CODES)],
        f"int(pmod(hash(id), 100) < 12 + 10 * sin(id) + 8 * (id % 2)) AS {LABEL}",
        "'train' AS split",
    )
    return materialize(df)


def coefficients(model):
    return np.concatenate(
        [*model.hop_weights, *model.code_weights.values(), [model.intercept]]
    )


def test_uncached_fit_matches_spark_ml(nodes, monkeypatch):
    monkeypatch.setattr(classifier, "TOLERANCE", 1e-12)
    expected_models = classifier.fit_classifiers(nodes, [0.1, 0.01], hops=0)
    monkeypatch.setattr(classifier, "MAX_CACHED_EXAMPLES", 0)
    monkeypatch.delattr(classifier, "LogisticRegression")
    for actual, expected in zip(
        classifier.fit_classifiers(nodes, [0.1, 0.01], hops=0),
        expected_models,
        strict=True,
    ):
        np.testing.assert_allclose(
            coefficients(actual), coefficients(expected), atol=1e-5
        )
        assert actual.iterations <= 8 and actual.train_clicks == 600


def test_uncached_fit_raises_when_not_converged(nodes, monkeypatch):
    monkeypatch.setattr(classifier, "MAX_CACHED_EXAMPLES", 0)
    monkeypatch.setattr(classifier, "MAX_ITERATIONS", 1)
    with pytest.raises(classifier.ConvergenceError):
        classifier.fit_classifiers(nodes, [0.01], hops=0)
