"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence, and noisy-or combines the scores: ``1 - prod(1 - p)``. The model is trained
through that formula on document-level labels, so one insult is not diluted by a long text, and the sentence scores
locate the toxic content. Training also requires clean texts to remain clean when repeated many times, which keeps
the weights of ambiguous features too low to accumulate into false positives.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.functions.random import DEFAULT_SEED, random_bits, uniform
from clicksieve.llm.arrays import list_array, run_start_mask, struct_array
from clicksieve.llm.rows import pack_rows, unpack_rows
from clicksieve.llm.sentences import Sentences
from clicksieve.llm.text import (
    apply_in_slices,
    limit_arrow_batch_size,
    text_or_empty,
    text_slices,
)
from clicksieve.models.classifier import ConvergenceError
from clicksieve.sources import files
from clicksieve.sources.scratch import materialize

THRESHOLD = 0.5

# Minimum lift (toxic over clean frequency) and G statistic for a feature to be selected as a cue.
MIN_LIFT = 3.0
MIN_EVIDENCE = 16.0

# The log-odds of a sentence without cues. It takes roughly ten million such sentences to reach the threshold.
BACKGROUND_LOGIT = -17.0
# Training treats a clean text as a bag of this many copies, while allowing for a fraction of mislabeled texts.
CLEAN_REPEATS = 30
LABEL_NOISE_RATE = 0.01
# The fit has converged when no weight has both a gradient magnitude and a step size above this.
TOLERANCE = 1e-3

_MAX_BUFFERED_COUNTS = 400_000
_SCORES_SCHEMA = (
    "score double, offending array<struct<start bigint, end bigint, score double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model: a sentence's log-odds are ``bias`` plus the weights of its distinct cues (selected features)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write a model as one JSON document."""
    files.write_json(
        spark,
        path,
        {
            "cues": model.cues.tolist(),
            "weights": model.weights.tolist(),
            "bias": model.bias,
        },
    )


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by :func:`save_model`."""
    saved = files.read_json(spark, path)
    return ToxicityModel(
        np.array(saved["cues"], np.int64),
        np.array(saved["weights"], float),
        saved["bias"],
    )


def _sanitize_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _find_sentence_features(
    sentences: Sentences, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, cue index) pairs as two parallel arrays."""
    features, word_indices = sentences.features()
    cue_indices = (
        pc.index_in(features, pa.array(cues, pa.int64())).fill_null(-1).to_numpy()
    )
    sentence_indices = sentences.sentence_of_word[word_indices[cue_indices >= 0]]
    cue_indices = cue_indices[cue_indices >= 0]
    return np.divmod(
        np.unique(sentence_indices * len(cues) + cue_indices), max(len(cues), 1)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial toxic and clean counts per feature, counting each distinct word once per text."""
    buffered_counts = []
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            sentences = Sentences.of(batch["text"][row_slice])
            features, word_indices = sentences.features()
            text_indices = sentences.text_of_sentence[sentences.sentence_of_word]
            is_first = ~pd.Index(
                features[: len(text_indices)] + text_indices
            ).duplicated()[word_indices]
            toxic = batch["toxic"][row_slice].to_numpy()[
                text_indices[word_indices[is_first]]
            ]
            buffered_counts.append(
                _sum_counts(
                    pa.table(
                        {
                            "feature": features[is_first],
                            "toxic": toxic,
                            "clean": 1 - toxic,
                        }
                    )
                )
            )
            if sum(map(len, buffered_counts)) >= _MAX_BUFFERED_COUNTS:
                yield from _sum_counts(pa.concat_tables(buffered_counts)).to_batches()
                buffered_counts = []
    yield from (
        _sum_counts(pa.concat_tables(buffered_counts)).to_batches()
        if buffered_counts
        else []
    )


def _sum_counts(counts: pa.Table) -> pa.Table:
    sums = counts.group_by("feature", use_threads=False).aggregate(
        [("toxic", "sum"), ("clean", "sum")]
    )
    return sums.rename_columns({"toxic_sum": "toxic", "clean_sum": "clean"})


def _sample_labeled_texts(
    documents: DataFrame, labels: DataFrame, max_documents: int, seed: int
) -> DataFrame:
    """Return a materialized, seeded sample of labeled texts, deduplicated by text hash before sampling."""
    valid_labels = labels.where(
        F.col("toxic").cast("bigint").isin(0, 1) & F.isnotnull("doc_id")
    ).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max(F.col("toxic").cast("bigint")).alias("toxic"))
    texts = documents.select("doc_id", _sanitize_text().alias("text"))
    text_hash = F.xxhash64(F.lower("text"))
    hashes = texts.groupBy("doc_id").agg(F.min(text_hash).alias("mark"))
    majority_label = (F.avg("toxic") >= 0.5).cast("bigint").alias("toxic")
    deduplicated = (
        hashes.join(valid_labels, "doc_id")
        .groupBy("mark")
        .agg(F.min("doc_id").alias("doc_id"), majority_label)
    )
    sampled_ids = materialize(
        deduplicated.orderBy(random_bits(seed, "mark")).limit(max_documents)
    )
    grouped_texts = texts.join(F.broadcast(sampled_ids), "doc_id").groupBy(
        "mark", "toxic"
    )
    return materialize(
        grouped_texts.agg(F.min_by("text", F.struct(text_hash, "text")).alias("text"))
    )


def _select_features(sample: DataFrame, toxic: int, clean: int) -> np.ndarray:
    """Select the features that are significantly more frequent per toxic document than per clean document."""
    counts = sample.mapInArrow(
        _count_features, "feature bigint, toxic bigint, clean bigint"
    ).groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    occurrences = F.col("toxic") + F.col("clean")
    total = toxic + clean
    cells = [
        (F.col("toxic"), occurrences * toxic),
        (F.col("clean"), occurrences * clean),
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed * total / margins)).otherwise(0)
        for observed, margins in cells
    )
    candidates = counts.where(
        F.col("toxic") * clean >= MIN_LIFT * F.col("clean") * toxic
    )
    selected = candidates.withColumn("evidence", g_statistic).where(
        F.col("evidence") >= MIN_EVIDENCE
    )
    return np.sort(selected.select("feature").toArrow()["feature"].to_numpy())


def _collect_bags(
    sample: DataFrame, cues: np.ndarray, max_sentence_cues: int, seed: int
) -> pa.Table:
    """Collect each document's label, sentence count and (sentence, cue) pairs to the driver.

    If there are more than ``max_sentence_cues`` pairs, whole documents are downsampled using the seed. A document's
    inclusion probability falls with its pair count, so long texts neither dominate the sample nor all get dropped.
    The ``weight`` of a retained document is the inverse of that probability.
    """

    def build_bags(texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts)
        sentence_indices, cue_indices = _find_sentence_features(sentences, cues)
        text_indices = sentences.text_of_sentence[sentence_indices]
        pairs_per_text = np.bincount(text_indices, minlength=len(texts))
        return struct_array(
            sentences=np.bincount(sentences.text_of_sentence, minlength=len(texts)),
            holders=list_array(
                sentence_indices
                - np.searchsorted(sentences.text_of_sentence, text_indices),
                pairs_per_text,
            ),
            cues=list_array(cue_indices, pairs_per_text),
        )

    bag = apply_in_slices(
        build_bags,
        "sentences bigint, holders array<bigint>, cues array<bigint>",
        F.col("text"),
    )
    bags_df = materialize(
        sample.select("toxic", "mark", bag.alias("bag")).select(
            "toxic", "mark", "bag.*"
        )
    )
    sampling_key = uniform(f"{seed}/thinning", "mark") * F.size("cues")
    ranked = (
        bags_df.select(sampling_key.alias("turn"), F.size("cues").alias("size"))
        .toArrow()
        .sort_by("turn")
    )
    keys_over_limit = ranked["turn"].to_numpy()[
        np.cumsum(ranked["size"].to_numpy(), dtype=np.int64) > max_sentence_cues
    ]
    cutoff = float(keys_over_limit[0]) if len(keys_over_limit) else np.inf
    weight = F.greatest(F.size("cues") / cutoff, F.lit(1.0))
    return (
        bags_df.where(sampling_key < cutoff)
        .withColumn("weight", weight)
        .toArrow()
        .sort_by("mark")
    )


def _hazards(logits: np.ndarray | float) -> np.ndarray:
    """Return ``-log(1 - p)`` per sentence. A document is toxic with probability ``1 - exp(-sum(hazards))``."""
    return np.logaddexp(0, logits)


def _make_gradient_fn(
    bags: pa.Table, l1: float, suspicion: float, repeats: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build the gradient of the L1-penalized noisy-or negative log-likelihood with respect to the cue weights.

    One sentence suffices to explain a toxic label, so an insult that always co-occurs with others would get no weight.
    Each toxic document therefore adds a sentence-level loss of weight ``suspicion``, split among its sentences with cues.
    """
    toxic = bags["toxic"].to_numpy() == 1
    cues = pc.list_flatten(bags["cues"]).to_numpy()
    parent_indices = pc.list_parent_indices(bags["cues"].combine_chunks()).to_numpy()
    is_sentence_start = run_start_mask(
        parent_indices, pc.list_flatten(bags["holders"]).to_numpy()
    )
    sentence_indices = np.cumsum(is_sentence_start) - 1
    bag_indices = parent_indices[is_sentence_start]
    cue_sentence_counts = np.bincount(bag_indices, minlength=len(bags))
    sample_weights = bags["weight"].to_numpy()[bag_indices]
    background_hazards = (
        bags["sentences"].to_numpy() - cue_sentence_counts
    ) * _hazards(BACKGROUND_LOGIT)
    sentence_loss_weights = (
        suspicion * toxic[bag_indices] / cue_sentence_counts[bag_indices]
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        hazards = _hazards(
            BACKGROUND_LOGIT
            + np.bincount(sentence_indices, weights[cues], len(bag_indices))
        )
        bag_hazards = (
            np.bincount(bag_indices, hazards, len(bags)) + background_hazards
        )[bag_indices]
        clean_grad = repeats / (
            1 + LABEL_NOISE_RATE * np.exp(np.minimum(repeats * bag_hazards, 50))
        )
        hazard_grad = np.where(
            toxic[bag_indices], -1 / np.expm1(np.minimum(bag_hazards, 50)), clean_grad
        )
        logit_grad = sample_weights * (
            hazard_grad * -np.expm1(-hazards) - sentence_loss_weights * np.exp(-hazards)
        )
        return np.bincount(cues, logit_grad[sentence_indices], len(weights)) + l1

    return compute_gradient


def _minimize_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray, max_steps: int
) -> np.ndarray:
    """Minimize a loss over non-negative weights using resilient propagation (Igel and Hüsken, 2000).

    Gradients differ by many orders of magnitude, so updates use only their sign, with a separate step size per weight.
    """
    gradient_sign = np.zeros_like(weights)
    step_sizes = np.full_like(weights, 0.5)
    for _ in range(max_steps):
        gradient = gradient_fn(weights)
        gradient[(weights == 0) & (gradient > 0)] = 0
        same_sign = gradient * gradient_sign > 0
        sign_flipped = gradient * gradient_sign < 0
        step_sizes = np.minimum(
            step_sizes * np.select([same_sign, sign_flipped], [1.2, 0.5], 1), 2
        )
        if not np.any((np.abs(gradient) > TOLERANCE) & (step_sizes > TOLERANCE)):
            return weights
        gradient_sign = np.sign(gradient) * ~sign_flipped
        weights = np.maximum(weights - gradient_sign * step_sizes, 0)
    raise ConvergenceError(f"the toxicity model needs over {max_steps} steps")


def _fit_noisy_or(
    bags: pa.Table, cue_count: int, l1: float, suspicion: float, max_steps: int
) -> np.ndarray:
    """Fit the original bags, then refit with repeated clean bags, which from a cold start would suppress useful cues."""
    weights = np.zeros(cue_count)
    for repeats in (1, CLEAN_REPEATS):
        weights = _minimize_rprop(
            _make_gradient_fn(bags, l1, suspicion, repeats), weights, max_steps
        )
    return weights


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    max_sentence_cues: int = 4_000_000,
    l1: float = 0.1,
    suspicion: float = 0.05,
    max_steps: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Train a sentence-level model from documents and their ``labels`` (``doc_id``, ``toxic``).

    The model is fitted on a seeded sample of at most ``max_documents`` labeled, untruncated documents, deduplicated
    case-insensitively. Spark counts all their words and stems, and the discriminative ones are selected as cues.
    Only cue occurrences are collected for the fit; if there are more than ``max_sentence_cues`` (sentence, cue)
    pairs, a second seeded sample reduces them. ``l1`` keeps the model sparse. A higher ``suspicion`` flags more
    sentences that only co-occur with other toxic ones, at the cost of more false positives. Raises
    ``ConvergenceError`` if the fit does not converge within ``max_steps``.

    Null ids and labels other than 0 and 1 are ignored. An id with conflicting labels is toxic, as is a text with at
    least half of its labeled duplicates marked toxic. If several texts share an id, the one with the smallest hash
    is used. Without examples of both classes, the model never predicts toxic.
    """
    limit_arrow_batch_size(documents)
    sample = _sample_labeled_texts(documents, labels, max_documents, seed)
    toxic_count, clean_count = sample.agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ).first()
    if not toxic_count or not clean_count:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
    cues = _select_features(sample, toxic_count, clean_count)
    bags = _collect_bags(sample, cues, max_sentence_cues, seed)
    weights = _fit_noisy_or(bags, len(cues), l1, suspicion, max_steps)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], BACKGROUND_LOGIT)


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    sentences = Sentences.of(texts)
    text_indices = sentences.text_of_sentence
    sentence_indices, cue_indices = _find_sentence_features(sentences, model.cues)
    hazards = _hazards(
        model.bias
        + np.bincount(sentence_indices, model.weights[cue_indices], len(text_indices))
    )
    text_scores = -np.expm1(-np.bincount(text_indices, hazards, len(texts)))
    sentence_scores = -np.expm1(-hazards)

    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, text_indices, sentence_scores)
    is_offending = (text_scores[text_indices] >= THRESHOLD) & (
        sentence_scores >= np.minimum(max_scores[text_indices], THRESHOLD)
    )
    offending = np.intersect1d(np.flatnonzero(is_offending), sentence_indices)
    start, end = sentences.spans(offending)
    spans = struct_array(start=start, end=end, score=sentence_scores[offending])
    return struct_array(
        score=text_scores,
        offending=list_array(
            spans, np.bincount(text_indices[offending], minlength=len(texts))
        ),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the document is toxic), ``predicted`` (0 or 1) and ``offending``.

    For a document predicted toxic, ``offending`` lists the individually toxic sentences, or else the highest-scoring
    one, each with ``start`` and ``end`` (zero-based character offsets, end exclusive) and ``score``. Scores depend only
    on the text, so duplicate rows match. Null texts and texts without words score zero, and long texts are not
    truncated. Existing columns with an output column's name are overwritten. Empty input gives empty output.
    """
    limit_arrow_batch_size(documents)
    scores = apply_in_slices(
        lambda texts: _score_texts(model, texts), _SCORES_SCHEMA, _sanitize_text()
    )
    scored_df = pack_rows(documents, scored=scores).select("row", "scored.*")
    scored_df = scored_df.withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
    return unpack_rows(scored_df, "score", "predicted", "offending")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    scored_df = score_toxicity(pack_rows(documents, text=F.col("text")), model)
    return unpack_rows(scored_df.where("predicted = 0"))
