"""Loss functions and configuration for teacher-student training."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.functions.numeric import clip, sigmoid, softplus


@dataclass(frozen=True)
class LossConfig:
    """Hyperparameters for the supervised focal loss and the three terms that calibrate the student to the teacher."""

    focal_gamma: float = 2.0
    focal_alpha: float = 0.75
    focal_margin: float = 1e-6
    outside_share: float = 0.5
    min_center_coordinate: float = 1e-3
    alignment_margin: float = 1e-5
    cosine_weight: float = 0.1
    sphere_weight: float = 0.01
    distill_weight: float = 0.05
    alignment_weight: float = 0.05


DEFAULT_LOSS_CONFIG = LossConfig()


def _true_class_logit(logit: Column, label: Column) -> Column:
    return F.when(label == 1, logit).otherwise(-logit)


def cross_entropy(logit: Column, label: Column) -> Column:
    """Return the negative log-probability of the true class. The result is finite for any finite logit."""
    return softplus(-_true_class_logit(logit, label))


def focal_loss(
    logit: Column, label: Column, config: LossConfig = DEFAULT_LOSS_CONFIG
) -> Column:
    """Return the cross-entropy with positives upweighted and easy examples downweighted (Lin et al., 2017)."""
    true_class_prob = clip(
        sigmoid(_true_class_logit(logit, label)),
        config.focal_margin,
        1 - config.focal_margin,
    )
    class_weight = F.when(label == 1, config.focal_alpha).otherwise(
        1 - config.focal_alpha
    )
    return (
        class_weight
        * (1 - true_class_prob) ** config.focal_gamma
        * cross_entropy(logit, label)
    )


def alignment_loss(
    student_score: Column,
    teacher_logit: Column,
    config: LossConfig = DEFAULT_LOSS_CONFIG,
) -> Column:
    """Aggregate student and teacher probabilities into their mean squared error plus weighted cosine distance."""
    margin = config.alignment_margin
    student, teacher = (
        clip(sigmoid(value), margin, 1 - margin)
        for value in (student_score, teacher_logit)
    )
    cosine_similarity = F.sum(student * teacher) / F.sqrt(
        F.sum(student**2) * F.sum(teacher**2)
    )
    return F.avg((student - teacher) ** 2) + config.cosine_weight * (
        1 - cosine_similarity
    )
