"""Test that block-local propagation plus cross-block message passing matches full-graph propagation."""

from functools import partial

import numpy as np
import pytest

from clicksieve.operators import propagation
from tests.support import to_frame


@pytest.fixture
def ring(spark):
    """Return a 30-node ring graph in three blocks, with one edge crossing each block boundary."""
    neighbors = "array(id, (id + 1) % 30, (id + 29) % 30) AS neighbors"
    return spark.range(30, numPartitions=3).selectExpr(
        "id AS click_id", neighbors, "9 * sin(id) AS x"
    )


@pytest.fixture
def sent(monkeypatch):
    """Capture the message DataFrames that are shuffled during propagation."""
    message_dfs, original = [], propagation.messages
    monkeypatch.setattr(
        propagation,
        "messages",
        lambda *args: message_dfs.append(original(*args)) or message_dfs[-1],
    )
    return message_dfs


def _stack_circular_shifts(values):
    return np.array(list(map(partial(np.roll, values), (0, 1, -1))))


def test_neighbor_means_use_message_passing_only_near_block_boundaries(ring, sent):
    actual = to_frame(propagation.smoothed_features(ring, ["x"], hops=3)).sort_values(
        "click_id"
    )
    means = 9 * np.sin(np.arange(30))
    for hop in (1, 2, 3):
        means = _stack_circular_shifts(means).mean(axis=0)
        np.testing.assert_allclose(
            actual.loc[actual["hop"] == hop, "x"], means, atol=1e-12
        )
    assert [df.count() for df in sent] == [18, 36, 54]


def test_neighbor_means_match_message_passing_for_nulls_and_duplicate_ids(spark):
    records = [
        (1, [1, 2], None),
        (2, [2, 1], 4.0),
        (3, [3], 1.0),
        (3, [3], 2.0),
        (4, [4], None),
        (5, [5], 7.0),
    ]
    nodes = spark.createDataFrame(
        records, "click_id bigint, neighbors array<bigint>, x double"
    ).coalesce(1)
    (means,) = propagation.neighbor_means(nodes, ["x"], hops=1)
    assert sorted(means.collect()) == [
        (1, 2.0),
        (2, 2.0),
        (3, 1.5),
        (4, None),
        (5, 7.0),
    ]


def test_attention_uses_message_passing_only_at_block_boundaries(ring, sent):
    actual = to_frame(propagation.attention_sum(ring, ["x"], [0.5])).sort_values(
        "click_id"
    )
    values = _stack_circular_shifts(9 * np.sin(np.arange(30)))
    weights = np.exp(0.5 * np.maximum(values + values[0], 0.2 * (values + values[0])))
    np.testing.assert_allclose(actual["self_weight"], weights[0] / weights.sum(axis=0))
    np.testing.assert_allclose(actual["x"], np.average(values, axis=0, weights=weights))
    assert [df.count() for df in sent] == [18]
