"""Velocity rule that derives a risk score, fraud flag and action from a model score and the IP's click count."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.functions.numeric import clip, zero_if_missing

LOW_ALLOW = "LOW_ALLOW"
MEDIUM_CHALLENGE = "MEDIUM_CHALLENGE"
HIGH_BLOCK = "HIGH_BLOCK"

# Risk score thresholds: the first flags and challenges a click, the second blocks it.
DECISION_THRESHOLD = 0.5845
BLOCK_RISK = 0.70

# Per-IP click counts: the penalty-free limit, then the thresholds to challenge, flag and block.
PENALTY_FREE_CLICKS = 10
CHALLENGE_CLICKS = 15
FLAG_CLICKS = 40
BLOCK_CLICKS = 60

CLICKS_PER_FULL_PENALTY = 100
REPORTED_DECIMALS = 4


def risk_decision(
    raw_score: Column, ip_count: Column, threshold: float = DECISION_THRESHOLD
) -> dict[str, Column]:
    """Return the unrounded ``risk`` and the derived ``fraud_probability``, ``is_fraud`` and ``risk_tier`` columns."""
    penalty = F.greatest(
        (ip_count - PENALTY_FREE_CLICKS) / CLICKS_PER_FULL_PENALTY, F.lit(0.0)
    )
    risk = clip(zero_if_missing(raw_score) + penalty, 0.0, 1.0)
    tier = (
        F.when((risk >= BLOCK_RISK) | (ip_count >= BLOCK_CLICKS), HIGH_BLOCK)
        .when((risk >= threshold) | (ip_count >= CHALLENGE_CLICKS), MEDIUM_CHALLENGE)
        .otherwise(LOW_ALLOW)
    )
    return {
        "risk": risk,
        "fraud_probability": F.bround(risk, REPORTED_DECIMALS),
        "is_fraud": (risk >= threshold) | (ip_count >= FLAG_CLICKS),
        "risk_tier": tier,
    }
