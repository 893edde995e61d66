"""Test that graph training and scoring shuffle narrow rows and promptly clean up intermediate tables."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicksieve.columns import BEHAVIOR_FEATURES, CATEGORY_CODES, LABEL
from clicksieve.models import classifier

MODEL = classifier.ClickClassifier(
    0.1, [[weight] * len(BEHAVIOR_FEATURES) for weight in (0.1, -0.2, 0.3)], {}
)


@pytest.fixture
def ring(spark):
    return spark.range(30, numPartitions=1).selectExpr(
        "id AS click_id",
        "array(id, (id + 1) % 30, (id + 29) % 30) AS neighbors",
        *[f"sin(id * {i}) AS {name}" for i, name in enumerate(BEHAVIOR_FEATURES)],
        *[f"int(id % 2) AS {name}" for name in (*CATEGORY_CODES, LABEL)],
        "CASE WHEN id < 20 THEN 'train' WHEN id < 25 THEN 'val' ELSE 'test' END AS split",
    )


def _explode_edges(nodes):
    return nodes.select(
        F.col("click_id").alias("src"), F.explode("neighbors").alias("dst")
    )


def _list_scratch_folders(spark):
    return set(os.listdir(spark.conf.get("spark.checkpoint.dir")))


def test_fit_cleans_up_materialized_training_data(spark, ring):
    folders_before = _list_scratch_folders(spark)
    (model,) = classifier.fit_classifiers(ring, [1.0], hops=0)
    assert model.train_clicks == 20 and _list_scratch_folders(spark) == folders_before
