"""Analysis of exported node embeddings: graph-level readouts, hypersphere anomaly scores and the training objective."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.columns import LABEL
from clicksieve.functions.losses import (
    DEFAULT_LOSS_CONFIG,
    LossConfig,
    alignment_loss,
    cross_entropy,
    focal_loss,
)
from clicksieve.functions.numeric import nested_literal, is_finite
from clicksieve.operators.distributions import quantiles
from clicksieve.sources.scratch import materialize

EMBEDDING_SIZE = 64
NETWORKS = {"teacher": "teacher_emb", "student": "student_emb"}


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _squared_distance(left: Column | str, right: Column | str) -> Column:
    return _array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def filter_valid_embeddings(
    embeddings: DataFrame, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Keep rows where the teacher logit is finite and both embeddings consist of ``size`` finite values."""
    valid_df = embeddings.filter(is_finite(F.col("teacher_logit")))
    for column in NETWORKS.values():
        valid_df = valid_df.filter(
            (F.size(column) == size) & F.forall(column, is_finite)
        )
    return valid_df


def compute_readouts(embeddings: DataFrame, attention: Sequence[float]) -> DataFrame:
    """Compute the mean, max, min and ``softmax(attention . vector)``-weighted sum per network and dimension."""
    vectors = embeddings.select(
        F.explode(
            F.create_map(
                *[c for n, v in NETWORKS.items() for c in (F.lit(n), F.col(v))]
            )
        )
    )
    products = F.zip_with(
        "value",
        nested_literal(list(attention), "array<double>"),
        lambda value, weight: value * weight,
    )
    scored_df = vectors.select(
        F.col("key").alias("network"), "value", _array_sum(products).alias("affinity")
    )
    # Subtract the maximum before exponentiating so the softmax weights cannot overflow.
    max_affinities = nested_literal(
        dict(scored_df.groupBy("network").max("affinity").collect()),
        "map<string,double>",
    )
    weighted_df = scored_df.withColumn(
        "weight", F.exp(F.col("affinity") - F.try_element_at(max_affinities, "network"))
    )
    return (
        weighted_df.select("network", "weight", F.posexplode("value").alias("dim", "x"))
        .groupBy("network", "dim")
        .agg(
            F.avg("x").alias("mean_value"),
            F.max("x").alias("max_value"),
            F.min("x").alias("min_value"),
            (F.sum(F.col("weight") * F.col("x")) / F.sum("weight")).alias(
                "weighted_value"
            ),
        )
    )


def _compute_sphere_center(
    embeddings: DataFrame, loss_config: LossConfig
) -> list[float]:
    """Return the mean student embedding, with near-zero coordinates clamped away from 0 to avoid hypersphere collapse."""
    means = sorted(
        embeddings.select(F.posexplode("student_emb"))
        .groupBy("pos")
        .avg("col")
        .collect()
    )
    return [
        (
            math.copysign(max(abs(mean), loss_config.min_center_coordinate), mean)
            if mean
            else 0.0
        )
        for _, mean in means
    ]


def sphere_scores(
    embeddings: DataFrame,
    loss_config: LossConfig = DEFAULT_LOSS_CONFIG,
    passthrough_cols: Sequence[Column | str] = ("click_id",),
) -> DataFrame:
    """Fit a hypersphere around the student embeddings and score each row by how far outside it lies."""
    center = nested_literal(
        _compute_sphere_center(embeddings, loss_config), "array<double>"
    )
    distances_df = materialize(
        embeddings.select(
            *passthrough_cols,
            F.sqrt(_squared_distance("student_emb", center)).alias("distance")
        )
    )
    radius_rows = quantiles(
        distances_df, ["distance"], {"radius": 1 - loss_config.outside_share}
    ).collect()
    distance = F.col("distance")
    radius = F.lit(radius_rows[0].radius if radius_rows else None).cast("double")
    return distances_df.withColumns(
        {
            "radius": radius,
            "anomaly_score": (distance - radius) * (distance + radius),
            "outside": distance > radius,
        }
    )


def label_losses(
    embeddings: DataFrame,
    clicks: DataFrame,
    loss_config: LossConfig = DEFAULT_LOSS_CONFIG,
) -> DataFrame:
    """Compute mean cross-entropy and focal loss over labeled rows with finite teacher logits, per class and overall."""
    logit = F.col("teacher_logit")
    label = F.col(LABEL)
    labeled_df = embeddings.filter(is_finite(logit)).join(
        clicks.filter(label.isin(0, 1)).select("click_id", LABEL), "click_id"
    )
    groups = F.explode(
        F.array(F.when(label == 1, "positive").otherwise("negative"), F.lit("all"))
    )
    return (
        labeled_df.withColumn("label_group", groups)
        .groupBy("label_group")
        .agg(
            F.count("*").alias("row_count"),
            F.avg(cross_entropy(logit, label)).alias("cross_entropy"),
            F.avg(focal_loss(logit, label, loss_config)).alias("focal_loss"),
        )
    )


def objective_terms(
    embeddings: DataFrame,
    clicks: DataFrame,
    loss_config: LossConfig = DEFAULT_LOSS_CONFIG,
    size: int = EMBEDDING_SIZE,
) -> DataFrame:
    """Return one row with each term of the training objective over all exported nodes, and their weighted total."""
    distill_mse = (_squared_distance("student_emb", "teacher_emb") / size).alias(
        "disagreement"
    )
    scored_df = sphere_scores(
        filter_valid_embeddings(embeddings, size),
        loss_config,
        ["teacher_logit", distill_mse],
    )
    mean_hinge_loss = F.avg(F.greatest("anomaly_score", F.lit(0.0)))
    terms_df = scored_df.agg(
        F.count("*").alias("row_count"),
        (F.max("radius") ** 2 + mean_hinge_loss / loss_config.outside_share).alias(
            "sphere_loss"
        ),
        F.avg("disagreement").alias("distill_loss"),
        alignment_loss(
            F.col("anomaly_score"), F.col("teacher_logit"), loss_config
        ).alias("alignment_loss"),
    )
    mean_focal_loss = (
        label_losses(embeddings, clicks, loss_config)
        .filter("label_group = 'all'")
        .select("focal_loss")
        .scalar()
    )
    total_loss = (
        F.col("focal_loss")
        + loss_config.sphere_weight * F.col("sphere_loss")
        + loss_config.distill_weight * F.col("distill_loss")
        + loss_config.alignment_weight * F.col("alignment_loss")
    )
    return terms_df.withColumn("focal_loss", mean_focal_loss).withColumn(
        "total_loss", total_loss
    )
