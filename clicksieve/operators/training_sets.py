"""The tree model's data: labeled and unlabeled clicks pooled, bucketed by address, split and down-sampled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.columns import CLICK_ORDER, EVENT_TIME, LABEL
from clicksieve.concurrency import run_concurrently
from clicksieve.functions.random import DEFAULT_SEED
from clicksieve.operators.group_features import (
    BOOSTING_FEATURE_NAMES,
    BOOSTING_FEATURES,
    with_day_and_hour,
    with_group_features,
)
from clicksieve.operators.ranking import RankIndex
from clicksieve.operators.sampling import balanced_selection
from clicksieve.operators.validation import filter_valid_clicks
from clicksieve.sources.scratch import (
    materialize,
    scratch_scope,
    repartition_small_scan,
)

LABELED = "labeled"
UNLABELED = "unlabeled"

IP_BUCKETS = 20
NO_BUCKET = -1
MAX_VAL_CLICKS_PER_BUCKET = 250_000
VAL_FRACTION_DIVISOR = 5

# The two logs number their clicks separately; within a second, labeled clicks come first.
POOL_ORDER = (EVENT_TIME, "origin_no", "click_id")


def ip_bucket(buckets: int = IP_BUCKETS) -> Column:
    """The bucket that holds the whole history of a click's address."""
    return (
        F.when(F.col("ip") >= 0, F.col("ip") % buckets).otherwise(NO_BUCKET).cast("int")
    )


def union_with_origin(labeled: DataFrame, unlabeled: DataFrame) -> DataFrame:
    """Both logs as one table with an ``origin``; a column that one of them lacks is null there."""
    return labeled.withColumn("origin", F.lit(LABELED)).unionByName(
        unlabeled.withColumn("origin", F.lit(UNLABELED)), allowMissingColumns=True
    )


def pool_clicks(labeled_log: DataFrame, unlabeled_log: DataFrame) -> DataFrame:
    """A stored table of the valid clicks of both raw logs, so that features see all known traffic."""
    labeled = filter_valid_clicks(repartition_small_scan(labeled_log, "click_id"))
    pool = materialize(
        union_with_origin(labeled, filter_valid_clicks(unlabeled_log, labeled=False))
    )
    return with_day_and_hour(pool).withColumn(
        "origin_no", (F.col("origin") == UNLABELED).cast("int")
    )


def pooled_features(
    pool: DataFrame, names: Sequence[str] = BOOSTING_FEATURE_NAMES
) -> DataFrame:
    """The tree model's features, or some of them, over the whole pool."""
    return with_group_features(
        pool,
        [feature for feature in BOOSTING_FEATURES if feature.name in names],
        POOL_ORDER,
    )


def _subset_and_sampling_columns(
    bucketed: DataFrame, buckets: int, seed: int | str
) -> dict[str, Column]:
    is_labeled = F.col("origin") == LABELED
    index = RankIndex(bucketed, CLICK_ORDER, F.when(is_labeled, F.col("bucket")))
    sizes = {bucket: index.size(bucket) for bucket in range(buckets)}
    quota = {
        bucket: n - min(MAX_VAL_CLICKS_PER_BUCKET, n // VAL_FRACTION_DIVISOR)
        for bucket, n in sizes.items()
    }
    (is_train,) = index.first(quota)
    # A draw that repeated this condition for each use of its stratum would be too long for the JVM to compile.
    with scratch_scope():
        train = materialize(
            bucketed.filter(is_train).select("click_id", "bucket", LABEL)
        )
        is_selected = balanced_selection(
            train, seed=seed, part=F.col("bucket"), parts=buckets
        )
    return {
        "subset": F.when(is_train, "train").when(is_labeled, "val").otherwise("test"),
        "kept": ~is_train | is_selected,
    }


def build_bucketed_sets(
    pool: DataFrame, buckets: int = IP_BUCKETS, seed: int | str = DEFAULT_SEED
) -> DataFrame:
    """Add ``bucket``, the features within the bucket, ``subset`` and ``kept``.

    The latest fifth of a bucket's labeled clicks validates and keeps its true class mix; of the training clicks,
    only as many negatives are kept as there are positives. Buckets are a property of the result, not a unit of
    work: a bucket that holds a gateway is spread over the cluster like any other.
    """
    bucketed = pool.withColumn("bucket", ip_bucket(buckets))
    featured, choices = run_concurrently(
        pool.sparkSession,
        lambda: with_group_features(
            bucketed, BOOSTING_FEATURES, POOL_ORDER, within=["bucket"]
        ),
        lambda: _subset_and_sampling_columns(bucketed, buckets, seed),
    )
    return featured.withColumns(choices)
