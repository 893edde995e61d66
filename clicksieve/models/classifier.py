"""Logistic regression click classifier over behavior features, category codes and neighbor feature means.

With hops it is a simplified graph convolution (Wu et al., 2019); without, it scores single clicks at serving time.
Training uses Spark ML, or Newton's method when the training set is too large to cache. The fitted model has a few
thousand coefficients and is evaluated as a plain column expression.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from itertools import accumulate

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.columns import (
    BEHAVIOR_FEATURES,
    CATEGORY_CODES,
    LABEL,
    VOCABULARY_SIZES,
)
from clicksieve.concurrency import map_concurrently
from clicksieve.functions.numeric import sum_columns, nested_literal, sigmoid
from clicksieve.functions.random import DEFAULT_SEED
from clicksieve.functions.risk import DECISION_THRESHOLD
from clicksieve.models.newton import fit_logistic
from clicksieve.models.vectors import (
    as_categorical,
    get_fit_task_count,
    one_hot_vectors,
)
from clicksieve.operators.attacks import NO_ATTACK, Attack, edge_draw, feature_noise
from clicksieve.operators.graph import NEIGHBORS
from clicksieve.operators.profiling import (
    class_sizes,
    smoothed_log_odds,
    class_weight_column,
)
from clicksieve.operators.propagation import (
    SENDER,
    messages,
    gather_messages,
    with_neighbor_mean,
)
from clicksieve.sources import files
from clicksieve.sources.scratch import MultipartTable, materialize_parts, scratch_scope

# A fit converges when the relative change in its objective is below this. Reaching the iteration limit is an error.
TOLERANCE = 1e-7
MAX_ITERATIONS = 5_000

# A hop's messages are several times the size of the node table, so large graphs are processed in passes. Each pass
# scans all nodes, so the pass count is capped. Messages narrower than the feature vector need fewer passes.
NODES_PER_PASS = 1_000_000
MAX_PASSES = 12
# Each Spark ML fit caches its own copy of the examples. Above this total, they are read from storage instead.
MAX_CACHED_EXAMPLES = 3_000_000


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the iteration limit."""


def _weighted_sum(columns: Sequence[str], weights: Sequence[float]) -> Column:
    return F.expr(
        " + ".join(
            f"`{name}` * double('{weight!r}')"
            for name, weight in zip(columns, weights, strict=True)
        )
    )


@dataclass(frozen=True)
class ClickClassifier:
    """A fitted logistic regression model for scoring clicks.

    ``hop_weights[h]`` holds the coefficients of the features averaged over ``h`` hops, and ``code_weights`` those of
    the category codes. ``scaling`` holds each feature's center and scale from training. ``iterations`` and
    ``train_clicks`` record the number of optimizer iterations and training rows.
    """

    intercept: float
    hop_weights: Sequence[Sequence[float]]
    code_weights: Mapping[str, Sequence[float]]
    threshold: float = DECISION_THRESHOLD
    scaling: Mapping[str, Sequence[float]] | None = None
    iterations: int = 0
    train_clicks: int = 0

    @property
    def hops(self) -> int:
        """The number of neighbor aggregation hops."""
        return len(self.hop_weights) - 1

    def own_logit(self) -> Column:
        """Return the logit from the intercept and a click's own features and codes, excluding neighbor terms."""
        code_terms = [
            F.get(nested_literal(weights, "array<double>"), name)
            for name, weights in self.code_weights.items()
        ]
        return (
            sum_columns(
                [_weighted_sum(BEHAVIOR_FEATURES, self.hop_weights[0]), *code_terms]
            )
            + self.intercept
        )

    def without_neighbors(self) -> "ClickClassifier":
        """Return the equivalent zero-hop model for a click with only a self-loop, whose hop means equal its features."""
        return replace(
            self, hop_weights=[[sum(weights) for weights in zip(*self.hop_weights)]]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its threshold as one JSON document."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClickClassifier":
        """Read a saved model."""
        return cls(
            **files.read_json(spark, files.require_path(spark, path, "the saved model"))
        )


def _classifier_from_coefficients(
    intercept: float, coefficients: Sequence[float], hops: int
) -> ClickClassifier:
    offsets = list(
        accumulate(
            [len(BEHAVIOR_FEATURES)] * (hops + 1) + list(VOCABULARY_SIZES.values()),
            initial=0,
        )
    )
    blocks = [list(coefficients[start:end]) for start, end in zip(offsets, offsets[1:])]
    return ClickClassifier(
        intercept, blocks[: hops + 1], dict(zip(CATEGORY_CODES, blocks[hops + 1 :]))
    )


def _hop_feature_names(hop: int) -> list[str]:
    return [f"{feature}_hop{hop}" if hop else feature for feature in BEHAVIOR_FEATURES]


def _numeric_input_names(hops: int) -> list[str]:
    return [name for hop in range(hops + 1) for name in _hop_feature_names(hop)]


def build_pass_filters(
    nodes: DataFrame, message_width: int = len(BEHAVIOR_FEATURES)
) -> list[Column]:
    """Return one filter on the receiving ``click_id`` per pass, for messages of ``message_width`` values.

    ``nodes`` is counted, so it should be materialized.
    """
    full_width_passes = min(MAX_PASSES, math.ceil(nodes.count() / NODES_PER_PASS))
    num_passes = math.ceil(
        full_width_passes * min(1, (message_width + 1) / (len(BEHAVIOR_FEATURES) + 1))
    )
    if num_passes <= 1:
        return [F.lit(True)]
    return [
        F.pmod(F.xxhash64("click_id"), F.lit(num_passes)) == pass_index
        for pass_index in range(num_passes)
    ]


def _materialize_train_parts(
    nodes: DataFrame, is_train: Column, hops: int
) -> list[DataFrame]:
    """Materialize the training nodes in parts, with their neighbor feature means for each hop.

    Every pass of a hop reads all means of the previous hop. For a large graph, each hop's means are therefore
    materialized first and then replaced by examples part by part, so the two are never both stored in full.
    """
    spark = nodes.sparkSession
    train_df = nodes.filter(is_train).select(
        "click_id", *BEHAVIOR_FEATURES, *CATEGORY_CODES, LABEL
    )
    if not hops:
        return MultipartTable(spark, [train_df]).parts
    pass_filters = build_pass_filters(nodes)
    hop_tables = []

    def aggregate_neighbors(
        receivers: DataFrame, senders: DataFrame, hop: int
    ) -> list[DataFrame]:
        column_mapping = dict(zip(_hop_feature_names(hop - 1), _hop_feature_names(hop)))
        return [
            with_neighbor_mean(receivers, senders, column_mapping, pass_filter)
            for pass_filter in pass_filters
        ]

    def generate_example_parts(senders: DataFrame) -> Iterator[DataFrame]:
        is_multi_pass = len(pass_filters) > 1
        if is_multi_pass:
            hop_tables.append(
                MultipartTable(
                    spark,
                    aggregate_neighbors(
                        train_df.select("click_id").distinct(), senders, hops
                    ),
                )
            )
        for pass_index, pass_filter in enumerate(pass_filters):
            part = train_df.filter(pass_filter)
            for hop_table in hop_tables:
                part = part.join(
                    hop_table.parts[pass_index].drop(NEIGHBORS), "click_id"
                )
            yield part if is_multi_pass else aggregate_neighbors(part, senders, hops)[0]
            for hop_table in hop_tables:
                hop_table.remove(pass_index)

    senders, adjacency_df = nodes, nodes.select("click_id", NEIGHBORS)
    for hop in range(1, hops):
        hop_tables.append(
            MultipartTable(spark, aggregate_neighbors(adjacency_df, senders, hop))
        )
        senders = hop_tables[-1].whole()
    return MultipartTable(spark, generate_example_parts(senders)).parts


def _build_regularization_examples(spark: SparkSession, inputs: int) -> DataFrame:
    """Build one positive and one negative pseudo-example per input, with only that input set.

    With weight ``2 s`` each, they shrink its coefficient towards zero like an L2 penalty of strength ``s``. Spark's
    own penalty either under-penalizes rare codes, if standardized, or takes thousands of iterations to converge.
    """
    pairs = spark.range(2 * inputs, numPartitions=1)
    pairs = pairs.select(
        as_categorical(F.expr("id div 2"), "input", inputs),
        F.expr("int(id % 2)").alias(LABEL),
    )
    encoded = (
        OneHotEncoder(inputCol="input", outputCol="features", dropLast=False)
        .fit(pairs)
        .transform(pairs)
    )
    return encoded.withMetadata("features", {}).select("features", LABEL)


@scratch_scope()
def fit_classifiers(
    nodes: DataFrame, regularizations: Sequence[float], hops: int
) -> list[ClickClassifier]:
    """Fit one model per L2 strength on a materialized node table's train split, upweighting the minority class.

    Features from all splits propagate along the edges, but only training labels are read. If those contain a single
    class, there is nothing to separate and the model predicts the smoothed base rate.
    """
    is_train = F.col("split") == "train"
    class_counts = class_sizes(nodes.filter(is_train))
    num_inputs = len(BEHAVIOR_FEATURES) * (hops + 1) + sum(VOCABULARY_SIZES.values())
    if not all(class_counts):
        base_rate_model = _classifier_from_coefficients(
            smoothed_log_odds(*class_counts), [0.0] * num_inputs, hops
        )
        return [
            replace(base_rate_model, train_clicks=sum(class_counts))
            for _ in regularizations
        ]

    spark = nodes.sparkSession
    numeric_cols = _numeric_input_names(hops)
    train_df = reduce(
        DataFrame.union, _materialize_train_parts(nodes, is_train, hops)
    ).drop("click_id")
    inputs = train_df.withColumn("weight", class_weight_column(class_counts)).coalesce(
        get_fit_task_count(sum(class_counts))
    )
    vocab_sizes = dict(zip(CATEGORY_CODES, VOCABULARY_SIZES.values()))
    total_weight = inputs.agg(F.sum("weight")).first()[0]

    def build_classifier(
        regularization: float, coefficients: Sequence[float], iterations: int
    ) -> ClickClassifier:
        if iterations >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"the fit with L2 strength {regularization} needs over {iterations} iterations"
            )
        return replace(
            _classifier_from_coefficients(0.0, coefficients, hops),
            iterations=iterations,
            train_clicks=sum(class_counts),
        )

    if sum(class_counts) * len(regularizations) > MAX_CACHED_EXAMPLES:
        penalties = [
            regularization * total_weight for regularization in regularizations
        ]
        fits = zip(
            regularizations,
            fit_logistic(
                inputs, numeric_cols, vocab_sizes, penalties, TOLERANCE, MAX_ITERATIONS
            ),
        )
        return [
            build_classifier(strength, fit.coefficients.tolist(), fit.iterations)
            for strength, fit in fits
        ]

    examples = one_hot_vectors(inputs, numeric_cols, vocab_sizes, LABEL, "weight")
    pseudo_examples = _build_regularization_examples(spark, num_inputs)

    def fit_with_spark_ml(regularization: float) -> ClickClassifier:
        estimator = LogisticRegression(
            labelCol=LABEL, weightCol="weight", maxIter=MAX_ITERATIONS, tol=TOLERANCE
        )
        prior_df = pseudo_examples.withColumn(
            "weight", F.lit(2 * regularization * total_weight)
        )
        model = estimator.setFitIntercept(False).fit(examples.unionByName(prior_df))
        return build_classifier(
            regularization,
            model.coefficients.toArray().tolist(),
            model.summary.totalIterations,
        )

    return map_concurrently(spark, fit_with_spark_ml, regularizations)


@dataclass(frozen=True)
class Scenario:
    """A model and the attack to apply when scoring with it."""

    model: ClickClassifier
    attack: Attack = NO_ATTACK


def _apply_model_weights(
    nodes: DataFrame,
    models: Sequence[ClickClassifier],
    noise_seed: int | None,
    is_scored: Column,
) -> DataFrame:
    """Reduce each node's features and their noise to one weighted sum each, per model and hop.

    Hop 0 terms are never propagated, so they are computed only for scored nodes. The result is materialized unless
    there are several models and no noise: those terms take more space than the nodes and are cheap to recompute.
    """
    noise_cols = [f"noise_{feature}" for feature in BEHAVIOR_FEATURES]
    if noise_seed is not None:
        nodes = nodes.withColumns(
            {
                name: feature_noise(f, noise_seed)
                for name, f in zip(noise_cols, BEHAVIOR_FEATURES)
            }
        )
    terms = []
    for model_index, model in enumerate(models):
        for hop, weights in enumerate(model.hop_weights):
            clean_term = (
                _weighted_sum(BEHAVIOR_FEATURES, weights) if hop else model.own_logit()
            )
            is_needed = F.lit(True) if hop else is_scored
            terms.append(
                F.when(is_needed, clean_term).alias(f"clean_{model_index}_{hop}")
            )
            if noise_seed is not None:
                terms.append(
                    F.when(is_needed, _weighted_sum(noise_cols, weights)).alias(
                        f"noise_{model_index}_{hop}"
                    )
                )
    weighted_df = nodes.select("click_id", NEIGHBORS, "split", LABEL, *terms)
    if len(models) > 1 and noise_seed is None:
        return weighted_df
    return materialize_parts(nodes.sparkSession, lambda: [weighted_df])


def score_nodes(
    nodes: DataFrame,
    scenarios: Sequence[Scenario],
    splits: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the ``score`` of every node in the given splits for each ``scenario``, indexed from 0.

    The model is linear, so weights are applied before propagation and all scenarios share the shuffles. The first
    hop sends one value per model and one for its noise, regardless of the attacks. Later hops send one per scenario.
    For a large graph, each hop runs in passes and is materialized; for a small one, the last hop goes only to the
    scored nodes. A node whose edges are all dropped gets a neighbor term of zero, as if its neighbors were average.
    With several models, ``nodes`` is read in every pass, so it should be materialized.
    """
    models = list(
        {id(scenario.model): scenario.model for scenario in scenarios}.values()
    )
    (hops,) = {model.hops for model in models}
    is_scored = F.col("split").isin(*splits)
    has_noise = any(scenario.attack.sigma for scenario in scenarios)
    weighted_df = _apply_model_weights(
        nodes, models, seed if has_noise else None, is_scored
    )
    scenario_by_col = {
        f"logit_{index}": scenario for index, scenario in enumerate(scenarios)
    }

    def build_term_sql(scenario: Scenario, hop: int) -> str:
        suffix = f"{models.index(scenario.model)}_{hop}"
        sigma = scenario.attack.sigma
        return (
            f"clean_{suffix} + {sigma} * noise_{suffix}" if sigma else f"clean_{suffix}"
        )

    def average_messages(name: str, attack: Attack) -> Column:
        return F.avg(
            F.when(F.col("draw") >= attack.drop_rate, F.col(name))
            if attack.drop_rate
            else name
        ).alias(name)

    outermost_terms = {
        name: F.expr(build_term_sql(scenario, hops))
        for name, scenario in scenario_by_col.items()
    }
    pass_filters = build_pass_filters(weighted_df, len(scenarios))

    def propagate_hop(hop: int, hop_df: DataFrame) -> Iterator[DataFrame]:
        value_cols = hop_df.drop("click_id", NEIGHBORS).columns
        receivers = weighted_df if hop else weighted_df.filter(is_scored)
        partial_logits = [
            F.expr(f"{build_term_sql(s, hop)} + coalesce({name}, 0)").alias(name)
            for name, s in scenario_by_col.items()
        ]
        for pass_filter in pass_filters:
            messages_df = (
                messages(hop_df, *value_cols)
                if hop or len(pass_filters) > 1
                else gather_messages(receivers, hop_df, *value_cols)
            )
            messages_df = (
                messages_df.filter(pass_filter)
                .repartition("click_id")
                .withColumn("draw", edge_draw("click_id", SENDER, seed))
            )
            grouped = (
                messages_df.withColumns(outermost_terms)
                if hop == hops - 1
                else messages_df
            ).groupBy("click_id")
            means = grouped.agg(
                *[
                    average_messages(name, s.attack)
                    for name, s in scenario_by_col.items()
                ]
            )
            passthrough_cols = [NEIGHBORS] if hop else ["split", LABEL]
            yield receivers.filter(pass_filter).join(means, "click_id").select(
                "click_id", *passthrough_cols, *partial_logits
            )

    hop_df = weighted_df.withColumns(outermost_terms)
    for hop in reversed(range(hops)):
        build_parts = partial(propagate_hop, hop, hop_df)
        hop_df = (
            materialize_parts(nodes.sparkSession, build_parts)
            if len(pass_filters) > 1
            else next(build_parts())
        )
    scores = F.posexplode(
        F.array(*[sigmoid(F.col(name)) for name in scenario_by_col])
    ).alias("scenario", "score")
    return hop_df.filter(is_scored).select("click_id", "split", LABEL, scores)


def materialize_scores(
    nodes: DataFrame,
    scenarios: Sequence[Scenario],
    splits: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Materialize the result of :func:`score_nodes` and clean up the intermediate weighted nodes and messages."""
    return materialize_parts(
        nodes.sparkSession, lambda: [score_nodes(nodes, scenarios, splits, seed)]
    )
