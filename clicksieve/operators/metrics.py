"""Exact classification metrics, computed for many models at once.

The metric functions take a DataFrame with ``score`` and label columns, plus the ``group_cols`` that identify each
model or evaluation set.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.columns import LABEL
from clicksieve.functions.numeric import ratio_or_zero, zero_if_missing
from clicksieve.operators.group_stats import group_sum, running_sum
from clicksieve.operators.group_windows import with_group_stats
from clicksieve.operators.joins import lookup_join
from clicksieve.operators.slicing import with_binary_search
from clicksieve.sources.scratch import materialize

ROC_AUC_WEIGHT = 0.4
AVERAGE_PRECISION_WEIGHT = 0.6

DEFAULT_THRESHOLD = 0.5

# Threshold sweep settings: number of points, outer bounds, and margin from the minimum and maximum scores.
SWEEP_POINTS = 300
SWEEP_LIMITS = (0.01, 0.99)
SWEEP_MARGIN = 0.0001
TARGET_PRECISION = 0.8
TARGET_RECALL = 0.8


def clean_scores(df: DataFrame) -> DataFrame:
    """Keep rows labeled 0 or 1 and replace null or NaN scores with 0."""
    return df.filter(F.col(LABEL).isin(0, 1)).withColumn(
        "score", zero_if_missing(F.col("score"))
    )


def composite_score(roc_auc: Column, average_precision: Column) -> Column:
    """Return the model selection score, weighted toward average precision because positives are rare."""
    return ROC_AUC_WEIGHT * roc_auc + AVERAGE_PRECISION_WEIGHT * average_precision


def _class_count_aggregates() -> list[Column]:
    return [
        F.count_if(F.col(LABEL) == 1).alias("pos"),
        F.count_if(F.col(LABEL) == 0).alias("neg"),
    ]


def _cumulative_counts_by_score(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count ``pos`` and ``neg`` at each distinct score, ``tp`` and ``fp`` at or above it, and the class totals."""
    counts_df = materialize(
        scored_df.groupBy(*group_cols, F.col("score").alias("threshold")).agg(
            *_class_count_aggregates()
        )
    )
    stats = [
        running_sum("tp", group_cols, "pos"),
        running_sum("fp", group_cols, "neg"),
        group_sum("positives", group_cols, "pos"),
        group_sum("negatives", group_cols, "neg"),
    ]
    return with_group_stats(
        counts_df.withColumn("highest_first", -F.col("threshold")),
        stats,
        ["highest_first"],
    )


def roc_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the full ROC curve, with one point per distinct score."""
    return _cumulative_counts_by_score(scored_df, group_cols).select(
        *group_cols,
        "threshold",
        F.col("tp").alias("true_positives"),
        F.col("fp").alias("false_positives"),
        F.try_divide("tp", "positives").alias("true_positive_rate"),
        F.try_divide("fp", "negatives").alias("false_positive_rate"),
    )


def precision_recall_curve(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the full precision-recall curve, with one point per distinct score."""
    predicted_positives = F.col("tp") + F.col("fp")
    return _cumulative_counts_by_score(scored_df, group_cols).select(
        *group_cols,
        "threshold",
        predicted_positives.alias("flagged"),
        (F.col("tp") / predicted_positives).alias("precision"),
        F.try_divide("tp", "positives").alias("recall"),
    )


def compute_ranking_metrics(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ROC AUC, average precision, their composite score and lift.

    Tied pairs count as 0.5 in ROC AUC. The metrics are null unless both classes are present.
    """
    pos = F.col("pos")
    tp = F.col("tp")
    positives = F.col("positives")
    negatives = F.col("negatives")
    sums_df = (
        _cumulative_counts_by_score(scored_df, group_cols)
        .groupBy(*group_cols, "positives", "negatives")
        .agg(
            F.sum(F.col("neg") * (tp - pos / 2)).alias("ordered_pairs"),
            F.sum(pos * (tp / (tp + F.col("fp")))).alias("precisions"),
        )
    )
    has_both_classes = (positives > 0) & (negatives > 0)
    roc_auc = F.try_divide("ordered_pairs", positives.cast("double") * negatives)
    average_precision = F.when(has_both_classes, F.try_divide("precisions", positives))
    return sums_df.select(
        *group_cols,
        (positives + negatives).alias("row_count"),
        positives,
        roc_auc.alias("roc_auc"),
        average_precision.alias("average_precision"),
        composite_score(roc_auc, average_precision).alias("composite"),
        F.try_divide(average_precision, positives / (positives + negatives)).alias(
            "lift"
        ),
    )


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def confusion_matrix(
    scored_df: DataFrame, group_cols: Sequence[str], predicted: Column
) -> DataFrame:
    """Compute the confusion matrix with precision, recall, F1 and balanced accuracy, treating 0/0 as 0."""
    actual = F.col(LABEL) == 1
    cells = {
        "tp": predicted & actual,
        "fp": predicted & ~actual,
        "fn": ~predicted & actual,
        "tn": ~predicted & ~actual,
    }
    matrix_df = scored_df.groupBy(*group_cols).agg(
        *[F.count_if(cell).alias(name) for name, cell in cells.items()]
    )
    tp, fp, fn, tn = map(F.col, cells)
    metrics = _precision_recall_f1(tp, fp, fn)
    return matrix_df.withColumns(
        {
            **metrics,
            "balanced_accuracy": (metrics["recall"] + ratio_or_zero(tn, tn + fp)) / 2,
        }
    )


def classification_report(
    scored_df: DataFrame, group_cols: Sequence[str], predicted: Column
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and support-weighted averages."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    negatives = tn + fp
    positives = tp + fn
    total = tp + fp + fn + tn
    neg_metrics = _precision_recall_f1(tn, fn, fp)
    pos_metrics = _precision_recall_f1(tp, fp, fn)
    macro = {
        name: (neg_metrics[name] + metric) / 2 for name, metric in pos_metrics.items()
    }
    weighted = {
        name: (neg_metrics[name] * negatives + pos_metrics[name] * positives) / total
        for name in macro
    }
    report_rows = [
        F.struct(
            F.lit(name).alias("report_row"),
            *[v.alias(k) for k, v in metrics.items()],
            support.alias("support"),
        )
        for name, metrics, support in (
            ("is_not_attributed", neg_metrics, negatives),
            ("is_attributed", pos_metrics, positives),
            ("macro_avg", macro, total),
            ("weighted_avg", weighted, total),
        )
    ]
    accuracy = ((tp + tn) / total).alias("accuracy")
    return confusion_matrix(scored_df, group_cols, predicted).select(
        *group_cols, F.inline(F.array(*report_rows)), accuracy
    )


def sweep_thresholds(
    scored_df: DataFrame, group_cols: Sequence[str], num_points: int = SWEEP_POINTS
) -> DataFrame:
    """Compute precision, recall and F1 at evenly spaced thresholds across each group's score range.

    Rows are binned by the number of thresholds they meet, so only bin counts are shuffled rather than one record
    per row and threshold.
    """
    low, high = F.col("lo"), F.col("hi")

    def get_point(sorted_index: Column) -> Column:
        return F.when(low <= high, sorted_index).otherwise(
            num_points - 1 - sorted_index
        )

    def get_threshold(point: Column) -> Column:
        return low + point * (high - low) / (num_points - 1)

    bounds_df = materialize(
        scored_df.groupBy(*group_cols).agg(
            F.greatest(F.min("score") + SWEEP_MARGIN, F.lit(SWEEP_LIMITS[0])).alias(
                "lo"
            ),
            F.least(F.max("score") - SWEEP_MARGIN, F.lit(SWEEP_LIMITS[1])).alias("hi"),
        )
    )
    joined_df = lookup_join(scored_df, bounds_df, group_cols, ["score"])
    binned_df = with_binary_search(
        joined_df,
        "reached",
        num_points,
        lambda i: get_threshold(get_point(i)) <= F.col("score"),
    )
    all_bins_df = bounds_df.withColumn(
        "reached", F.explode(F.sequence(F.lit(0), F.lit(num_points)))
    )
    counts_df = (
        binned_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy(*all_bins_df.columns)
        .agg(*_class_count_aggregates())
    )

    window = Window.partitionBy(*group_cols)
    tp, fp = (
        F.sum(name).over(window.orderBy(F.desc("reached"))) for name in ("pos", "neg")
    )
    point = get_point(F.col("reached") - 1)
    metrics = _precision_recall_f1(tp, fp, F.sum("pos").over(window) - tp)
    sweep_df = counts_df.withColumns(
        {"point": point, "threshold": get_threshold(point), **metrics}
    )
    return sweep_df.filter("reached > 0").select(
        *group_cols, "point", "threshold", *metrics
    )


def tune_threshold(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Select the sweep ``threshold`` with the best F1, preferring those that meet the precision and recall targets.

    Ties go to the first sweep point. Falls back to ``DEFAULT_THRESHOLD`` if no threshold yields a true positive.
    """
    meets_target = (F.col("precision") >= TARGET_PRECISION) & (
        F.col("recall") >= TARGET_RECALL
    )
    sort_key = F.struct(
        meets_target.alias("meets_target"), "f1", -F.col("point"), "threshold"
    )
    best_df = (
        sweep_thresholds(scored_df, group_cols)
        .groupBy(*group_cols)
        .agg(F.max(sort_key).alias("best"))
    )
    threshold = F.when(F.col("best.f1") > 0, F.col("best.threshold")).otherwise(
        DEFAULT_THRESHOLD
    )
    return best_df.select(
        *group_cols,
        threshold.alias("threshold"),
        "best.meets_target",
        F.col("best.f1").alias("val_f1"),
    )


def evaluate_tuned_threshold(
    validation_df: DataFrame, test_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Tune each model's threshold on its validation rows, then evaluate it on its test rows, if it has any."""
    thresholds_df = materialize(tune_threshold(validation_df, group_cols))
    joined_df = lookup_join(test_df, thresholds_df, group_cols, ["score"], "inner")
    metrics = [
        F.col(name).alias(f"test_{name}") for name in ("precision", "recall", "f1")
    ]
    metrics_df = confusion_matrix(
        joined_df, group_cols, F.col("score") >= F.col("threshold")
    ).select(*group_cols, *metrics)
    return thresholds_df.join(metrics_df, list(group_cols), "left")
