"""Exact-size random samples of the click log, reproducible for a given seed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicksieve.columns import EVENT_TIME, LABEL
from clicksieve.functions.random import DEFAULT_SEED
from clicksieve.operators.sampling import (
    balanced_selection,
    fixed_size_samples,
    stratified_samples,
)
from clicksieve.operators.splits import positional_split
from clicksieve.plans.inputs import load_materialized_clicks


def fixed_size_sample(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (20, 20_000, 100_000),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw one uniform sample of the valid clicks for each requested size."""
    samples = fixed_size_samples(load_materialized_clicks(spark, data_dir), sizes, seed)
    return samples.select("sample_size", "click_id", "ip", LABEL, EVENT_TIME)


def downsample_majority(
    spark: SparkSession,
    data_dir: str,
    negative_ratio: float = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep all positive (converting) clicks and randomly sample ``negative_ratio`` negatives per positive."""
    clicks = load_materialized_clicks(spark, data_dir)
    return clicks.filter(balanced_selection(clicks, negative_ratio, seed)).select(
        "click_id", "ip", LABEL, EVENT_TIME
    )


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (1_000, 100_000),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw one evaluation sample of the test split for each requested size, stratified by label."""
    clicks = load_materialized_clicks(spark, data_dir)
    samples = stratified_samples(
        clicks.filter(positional_split(clicks) == "test"), sizes, seed
    )
    return samples.select("sample_size", "click_id", LABEL, EVENT_TIME)
