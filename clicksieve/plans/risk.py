"""Velocity rule decisions and telemetry for calls to the scoring service."""

from pyspark.sql import DataFrame, SparkSession

from clicksieve.functions.risk import DECISION_THRESHOLD
from clicksieve.operators import velocity
from clicksieve.sources.tables import read_table


def _read_inference_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inference_log")


def velocity_risk_tiers(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute each call's risk score, fraud flag and risk tier from its raw score and its IP's running call count."""
    return velocity.decide_calls(
        _read_inference_log(spark, data_dir), threshold
    ).select(*velocity.DECISION_COLUMNS)


def velocity_escalation_report(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Count allowed, challenged and blocked calls per IP, and report its first challenge and first block."""
    return velocity.escalation_by_address(
        _read_inference_log(spark, data_dir), threshold
    )


def tier_transitions(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the calls at which an IP moves to a higher or lower risk tier."""
    return velocity.tier_changes(_read_inference_log(spark, data_dir), threshold)


def batch_score_summary(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the click count, fraud count and fraud rate per batch request.

    Non-batch calls also increment the velocity counters.
    """
    return velocity.summarize_batches(
        velocity.decide_calls(_read_inference_log(spark, data_dir), threshold)
    )


def serving_telemetry(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return serving metrics: predictions and fraud flags per tier, total flags and the latest risk score."""
    return velocity.summarize_tiers(
        velocity.decide_calls(_read_inference_log(spark, data_dir), threshold)
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative histogram of inference latency."""
    return velocity.cumulative_latencies(_read_inference_log(spark, data_dir))
