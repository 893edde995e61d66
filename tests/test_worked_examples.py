"""Small edge-case tests with hand-computed expected values."""

import math

import pytest
from pyspark.sql import functions as F

from clicksieve.operators import embeddings, metrics

WEEK_SECONDS = 604_800


def _with_timestamp(df, name):
    return df.withColumn(name, F.timestamp_seconds(name))


def test_threshold_sweep_spans_score_range_and_handles_single_score(spark):
    rows = [
        ("spread", 0, 0.0),
        ("spread", 1, 0.3),
        ("spread", 0, 0.6),
        ("spread", 1, 0.8),
        ("flat", 1, 0.5),
    ]
    scored_df = spark.createDataFrame(
        rows, "model string, is_attributed int, score double"
    )
    sweep = {
        row[:2]: row[2:]
        for row in metrics.sweep_thresholds(scored_df, ["model"]).collect()
    }
    assert len(sweep) == 600
    assert sweep["spread", 0] == pytest.approx((0.01, 2 / 3, 1, 4 / 5))
    assert sweep["spread", 150] == pytest.approx(
        (0.01 + 150 * 0.7899 / 299, 1 / 2, 1 / 2, 1 / 2)
    )
    assert sweep["spread", 299] == pytest.approx((0.7999, 1, 1 / 2, 2 / 3))
    assert sweep["flat", 0] == pytest.approx((0.5001, 0, 0, 0))
    assert sweep["flat", 299] == pytest.approx((0.4999, 1, 1, 1))


def test_objective_terms_for_three_1d_embeddings(spark):
    """The center is 2, so the distances are 2, 1 and 3, the radius is 2, and the anomaly scores are 0, -3 and 5."""
    nodes = [(1, [1.0], [0.0], 0.0), (2, [1.0], [1.0], -3.0), (3, [3.0], [5.0], 5.0)]
    schema = "click_id bigint, teacher_emb array<double>, student_emb array<double>, teacher_logit double"
    clicks_df = spark.createDataFrame(
        [(1, 1), (2, None)], "click_id bigint, is_attributed int"
    )
    terms = embeddings.objective_terms(
        spark.createDataFrame(nodes, schema), clicks_df, size=1
    ).first()
    sphere = 4 + 2 * 5 / 3
    distill = 5 / 3
    focal = 0.75 * 0.25 * math.log(2)
    assert tuple(terms) == pytest.approx(
        (3, sphere, distill, 0, focal, focal + sphere / 100 + distill / 20), abs=1e-9
    )
