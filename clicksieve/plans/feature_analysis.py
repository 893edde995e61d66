"""Feature distributions, per-class comparisons and correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.columns import BEHAVIOR_FEATURES, LABEL
from clicksieve.operators import distributions
from clicksieve.operators.features import with_whole_log_counts
from clicksieve.operators.group_features import BOOSTING_FEATURE_NAMES
from clicksieve.operators.training_sets import LABELED
from clicksieve.plans.inputs import load_features, load_materialized_clicks
from clicksieve.plans.tree_features import boosting_feature_set

REPETITION_COUNTS = ("ip_click_count", "ip_unique_apps", "app_channel_count")

# Cap cumulative counts so that large values do not compress the box plot scale.
MAX_BOX_PLOT_CUMCOUNT = 18


def _load_labeled_tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return boosting_feature_set(spark, data_dir).filter(F.col("origin") == LABELED)


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each behavior feature."""
    return distributions.summarize(load_features(spark, data_dir), BEHAVIOR_FEATURES)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate percentiles of each behavior feature in bounded memory."""
    return distributions.approximate_quantiles(
        load_features(spark, data_dir), BEHAVIOR_FEATURES, percentiles
    )


def behavior_box_stats(
    spark: SparkSession, data_dir: str, count_cols: Sequence[str] = REPETITION_COUNTS
) -> DataFrame:
    """Compute per-class box plot statistics of count features, to compare real users with click farms."""
    counts_df = with_whole_log_counts(
        load_materialized_clicks(spark, data_dir), count_cols
    )
    return distributions.box_statistics(counts_df, count_cols, [LABEL])


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class quartiles, whiskers and outlier counts of each tree feature."""
    capped = {
        name: F.least(name, F.lit(MAX_BOX_PLOT_CUMCOUNT))
        for name in BOOSTING_FEATURE_NAMES
        if "cumcount" in name
    }
    features = _load_labeled_tree_features(spark, data_dir).withColumns(capped)
    return distributions.box_statistics(features, BOOSTING_FEATURE_NAMES, [LABEL])


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the tree features and the label."""
    return distributions.correlations(
        _load_labeled_tree_features(spark, data_dir), [*BOOSTING_FEATURE_NAMES, LABEL]
    )


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram of each tree feature."""
    return distributions.histograms(
        _load_labeled_tree_features(spark, data_dir), BOOSTING_FEATURE_NAMES, bins
    )
