"""Feature engineering for the tree model: group statistics, intervals, transforms and the training sets."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.columns import LABEL, SPLITS
from clicksieve.functions.random import DEFAULT_SEED
from clicksieve.operators.boxcox import BoxCox
from clicksieve.operators.group_features import (
    BOOSTING_CATEGORIES,
    BOOSTING_FEATURE_NAMES,
    GroupFeature,
    with_day_and_hour,
    with_group_features,
)
from clicksieve.operators.normalizing import Normalizer
from clicksieve.operators.scaling import Scaler
from clicksieve.operators.training_sets import (
    LABELED,
    build_bucketed_sets,
    pool_clicks,
    pooled_features,
)
from clicksieve.operators.validation import UNLABELED_CLICK_RULES
from clicksieve.plans.inputs import load_pooled_clicks, load_materialized_clicks
from clicksieve.sources import files
from clicksieve.sources.scratch import materialize, create_scratch_folder, scratch_scope
from clicksieve.sources.tables import read_as, table_path

GROUP_STATISTICS = (
    GroupFeature("var", ("ip", "app", "channel"), "hh"),
    GroupFeature("count", ("ip", "dd", "hh"), "channel"),
    GroupFeature("nunique", ("ip", "device"), "os"),
    GroupFeature("cumcount", ("app",), "channel"),
)
INTERVAL_GROUPS = (
    ("ip", "os", "device", "app"),
    ("ip", "channel"),
    ("ip", "app", "channel"),
)

# Among the distinct counts, only the hourly one is heavy-tailed; the others are bounded by low column cardinality.
HEAVY_TAILED_FEATURES = tuple(
    name
    for name in BOOSTING_FEATURE_NAMES
    if not name.startswith("nunique") or name == "nunique_on_app_grp_by_ip_hh"
)
SKEWED_COUNTS = tuple(
    name for name in HEAVY_TAILED_FEATURES if not name.startswith("nxt_itvl")
)
DEFAULT_POWERS = MappingProxyType(
    {"cnt_grp_by_app_channel": 0.25, "cumcount_on_app_grp_by_ip_device_os": 0.0}
)


def boosting_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tree model's 15 count, distinct and next-click features over pooled labeled and unlabeled clicks."""
    features = pooled_features(load_pooled_clicks(spark, data_dir))
    return features.select("origin", "click_id", LABEL, "hh", *BOOSTING_FEATURE_NAMES)


def group_stat_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[GroupFeature] = GROUP_STATISTICS,
) -> DataFrame:
    """Compute the given group statistics for each valid click, using their generated column names."""
    clicks = with_day_and_hour(load_materialized_clicks(spark, data_dir))
    return with_group_features(clicks, features).select(
        "click_id", *[feature.name for feature in features]
    )


def previous_click_intervals(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[Sequence[str]] = INTERVAL_GROUPS,
) -> DataFrame:
    """For each valid click, compute the seconds since the previous click in each of the given groups."""
    return group_stat_features(
        spark,
        data_dir,
        [GroupFeature("previous_interval", tuple(keys)) for keys in groups],
    )


def boxcox_fit(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Fit the Box-Cox power that best normalizes each skewed count, and save the powers for reuse."""
    pooled_clicks = load_pooled_clicks(spark, data_dir)
    model = BoxCox.fit(pooled_features(pooled_clicks, SKEWED_COUNTS), SKEWED_COUNTS)
    model.save(spark, output_folder or create_scratch_folder(spark, "boxcox"))
    row_count = F.lit(pooled_clicks.count()).cast("bigint").alias("row_count")
    return model.table(spark).select("feature", row_count, "boxcox_lambda")


def boxcox_transform(
    spark: SparkSession,
    data_dir: str,
    powers: Mapping[str, float] | str = DEFAULT_POWERS,
) -> DataFrame:
    """Apply Box-Cox and its inverse. ``powers`` is the path of a saved table, or a mapping that is saved first."""
    if not isinstance(powers, str):
        model = BoxCox(powers)
        powers = create_scratch_folder(spark, "boxcox")
        model.save(spark, powers)
    loaded_model = BoxCox.load(spark, powers)
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"),
            loaded_model.transform(name).alias("transformed"),
            loaded_model.invert(name, loaded_model.transform(name)).alias("restored"),
        )
        for name in loaded_model.powers
    ]
    features = pooled_features(
        load_pooled_clicks(spark, data_dir), list(loaded_model.powers)
    )
    return features.select("origin", "click_id", F.inline(F.array(*feature_structs)))


def normalized_count_features(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Apply Box-Cox and robust scaling to the skewed counts. Both are fitted on labeled clicks and saved."""
    pooled_df = pooled_features(load_pooled_clicks(spark, data_dir), SKEWED_COUNTS)
    features = materialize(pooled_df.select("origin", "click_id", *SKEWED_COUNTS))
    normalizer = Normalizer.fit(
        features.filter(F.col("origin") == LABELED), SKEWED_COUNTS, SKEWED_COUNTS
    )
    normalizer.save(spark, output_folder or create_scratch_folder(spark, "normalizer"))
    return normalizer.apply(features)


def boxcox_scaled_features(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Return the tree model's 15 features, with Box-Cox on skewed counts and robust scaling on heavy-tailed features.

    Both steps are fitted on labeled and unlabeled clicks together, and saved for :func:`run_normalization`.
    """
    features = materialize(boosting_feature_set(spark, data_dir).drop("hh"))
    output_folder = output_folder or create_scratch_folder(spark, "normalizer")
    with scratch_scope():
        Normalizer.fit(features, SKEWED_COUNTS, HEAVY_TAILED_FEATURES).save(
            spark, output_folder
        )
    return Normalizer.load(spark, output_folder).apply(features)


def run_normalization(
    spark: SparkSession, features_path: str, normalizer_folder: str, output_folder: str
) -> DataFrame:
    """Apply saved powers, medians and IQRs to a feature table without refitting, and write it to ``normalized``."""
    features = spark.read.parquet(
        files.require_path(spark, features_path, "the feature table")
    )
    normalized_df = Normalizer.load(spark, normalizer_folder).apply(features)
    return files.write_table(normalized_df, files.join(output_folder, "normalized"))


def robust_scale_features(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Scale heavy-tailed features by median and IQR. The scaler is fitted on labeled clicks, saved and reloaded."""
    features = boosting_feature_set(spark, data_dir)
    output_folder = output_folder or create_scratch_folder(spark, "scaler")
    Scaler.fit_robust(
        features.filter(F.col("origin") == LABELED), HEAVY_TAILED_FEATURES
    ).save(spark, output_folder)
    return (
        Scaler.load(spark, output_folder)
        .apply(features)
        .select("origin", "click_id", *HEAVY_TAILED_FEATURES)
    )


def run_training_set_preparation(
    spark: SparkSession,
    labeled_path: str,
    unlabeled_path: str,
    output_folder: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the tree model's ``train``, ``val`` and ``test`` tables, and the ``rejected_unlabeled`` clicks.

    The tables contain the model inputs but exclude IP and date, which would not generalize to new traffic.
    Returns all pooled clicks with their features, including those dropped by downsampling.
    """
    unlabeled_df = read_as(spark, unlabeled_path, "unlabeled_clicks")
    dataset = build_bucketed_sets(
        pool_clicks(read_as(spark, labeled_path, "ad_clicks"), unlabeled_df), seed=seed
    )
    columns = ["click_id", *BOOSTING_CATEGORIES, *BOOSTING_FEATURE_NAMES, LABEL]
    tables = {
        split: dataset.filter(F.col("kept") & (F.col("subset") == split)).select(
            *columns
        )
        for split in SPLITS
    }
    tables["rejected_unlabeled"] = UNLABELED_CLICK_RULES.rejected(unlabeled_df)
    files.write_tables(output_folder, tables)
    return dataset


def bucketed_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pooled click with its bucket, per-bucket features, split and ``kept`` downsampling flag."""
    paths = table_path(data_dir, "ad_clicks"), table_path(data_dir, "unlabeled_clicks")
    dataset = run_training_set_preparation(
        spark, *paths, create_scratch_folder(spark, "training-sets")
    )
    return dataset.select(
        "origin", "click_id", "bucket", "subset", LABEL, *BOOSTING_FEATURE_NAMES, "kept"
    )
