"""Evaluation of trained models from their holdout scores, training runs and exported embeddings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.risk import DECISION_THRESHOLD
from clicksieve.operators import embeddings, metrics
from clicksieve.operators.runs import review_runs
from clicksieve.sources import files
from clicksieve.sources.scratch import create_scratch_folder, scratch_scope
from clicksieve.sources.tables import read_as, read_table, table_path

_MODEL_KEYS = ("model_version",)
_MODEL_EVAL_SET_KEYS = ("model_version", "eval_set")


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.clean_scores(read_table(spark, data_dir, "holdout_scores"))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC, average precision, composite score and lift per model version and evaluation set."""
    return metrics.compute_ranking_metrics(
        _load_scores(spark, data_dir), _MODEL_EVAL_SET_KEYS
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve per model version and evaluation set."""
    return metrics.roc_curve(_load_scores(spark, data_dir), _MODEL_EVAL_SET_KEYS)


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve per model version and evaluation set."""
    return metrics.precision_recall_curve(
        _load_scores(spark, data_dir), _MODEL_EVAL_SET_KEYS
    )


def confusion_metrics(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix and derived rates at the decision threshold."""
    return metrics.confusion_matrix(
        _load_scores(spark, data_dir), _MODEL_EVAL_SET_KEYS, F.col("score") >= threshold
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, predicting the class with the higher probability."""
    return metrics.classification_report(
        _load_scores(spark, data_dir),
        _MODEL_EVAL_SET_KEYS,
        F.col("score") > metrics.DEFAULT_THRESHOLD,
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at 300 thresholds over each model version's validation scores."""
    return metrics.sweep_thresholds(
        _load_scores(spark, data_dir).filter("eval_set = 'val'"), _MODEL_KEYS
    )


@scratch_scope()
def run_threshold_tuning(
    spark: SparkSession, scores_path: str, output_folder: str
) -> DataFrame:
    """Tune each model's threshold on validation scores, evaluate it on test scores, and write a JSON report."""
    scores_df = metrics.clean_scores(read_as(spark, scores_path, "holdout_scores"))
    val_df, test_df = (
        scores_df.filter(F.col("eval_set") == name) for name in ("val", "test")
    )
    report_df = metrics.evaluate_tuned_threshold(val_df, test_df, _MODEL_KEYS)
    path = files.join(output_folder, "threshold_report")
    report_df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return spark.read.schema(report_df.schema).json(path)


def tuned_threshold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's tuned threshold and its test set metrics."""
    return run_threshold_tuning(
        spark,
        table_path(data_dir, "holdout_scores"),
        create_scratch_folder(spark, "thresholds"),
    )


def champion_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each training run's early stopping point, best epoch and quality gate result, and select the champion."""
    return review_runs(read_table(spark, data_dir, "run_metrics"))


def embedding_readouts(
    spark: SparkSession,
    data_dir: str,
    attention: Sequence[float] = (0.125,) * embeddings.EMBEDDING_SIZE,
) -> DataFrame:
    """Pool all node embeddings into graph-level vectors: mean, maximum, minimum and attention-weighted sum."""
    return embeddings.compute_readouts(
        embeddings.filter_valid_embeddings(
            read_table(spark, data_dir, "node_embeddings")
        ),
        attention,
    )


def normality_sphere_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each click by how far its student embedding lies outside the hypersphere of normal clicks."""
    return embeddings.sphere_scores(
        embeddings.filter_valid_embeddings(
            read_table(spark, data_dir, "node_embeddings")
        )
    )


def focal_loss_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy and focal loss of the teacher's logits against the labels, per class and overall."""
    embeddings_df = read_table(spark, data_dir, "node_embeddings")
    return embeddings.label_losses(
        embeddings_df, read_table(spark, data_dir, "ad_clicks")
    )


def calibration_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hypersphere, distillation, alignment and focal training loss terms over all exported nodes."""
    embeddings_df = read_table(spark, data_dir, "node_embeddings")
    return embeddings.objective_terms(
        embeddings_df, read_table(spark, data_dir, "ad_clicks")
    )
