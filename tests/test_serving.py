"""Tests for serving JSON scoring requests and for the velocity rule."""

import math

import pytest

from clicksieve.columns import BEHAVIOR_FEATURES
from clicksieve.models.classifier import ClickClassifier
from clicksieve.plans import feature_store
from clicksieve.sources.tables import read_table
from tests import request_rules
from tests.support import assert_same_rows

# Fixed means and standard deviations of the 15 serving features, in BEHAVIOR_FEATURES order.
MEANS = (9, 7, 50, 2, 100, 50, 500, 7, 7, 0.5, 0.5, 3, 5, 15, 2)
DEVIATIONS = (6, 1, 150, 3, 250, 100, 1000, 3, 3, 1.5, 1.5, 10, 20, 40, 3)


def _standardize(click):
    feature_stats = zip(BEHAVIOR_FEATURES, MEANS, DEVIATIONS, strict=True)
    return {
        name: (click[name] - mean) / (stddev + 1e-6)
        for name, mean, stddev in feature_stats
    }


def _expected_response(click, raw_score):
    count = click["ip_click_count"]
    risk = min(1.0, raw_score + max(0, (count - 10) / 100))
    tier = "MEDIUM_CHALLENGE" if risk >= 0.5845 or count >= 15 else "LOW_ALLOW"
    return {
        **click,
        "ip_count": count,
        "raw_score": raw_score,
        "fraud_probability": round(risk, 4),
        "is_fraud": risk >= 0.5845 or count >= 40,
        "risk_tier": "HIGH_BLOCK" if risk >= 0.7 or count >= 60 else tier,
    }


def test_accepted_clicks_match_reference(spark, awkward_dir):
    assert_same_rows(
        feature_store.parse_score_requests(spark, awkward_dir),
        request_rules.classify_requests(awkward_dir)[0],
    )
