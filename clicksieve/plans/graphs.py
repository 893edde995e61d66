"""Click graph node and edge tables, statistics, communities and feature propagation."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.columns import (
    BEHAVIOR_FEATURES,
    CATEGORY_CODES,
    CLICK_ORDER,
    FREQUENCY_FEATURES,
    LABEL,
    VOCABULARY_SIZES,
)
from clicksieve.functions.random import DEFAULT_SEED
from clicksieve.operators import graph, propagation
from clicksieve.operators.attacks import drop_edges, jitter_features
from clicksieve.operators.communities import Communities, label_components
from clicksieve.operators.features import CLICK_NO, with_whole_log_counts
from clicksieve.operators.graph import (
    CAPPED_GRAPH,
    CHAIN_GRAPH,
    STUDY_GRAPH,
    ClickGraph,
)
from clicksieve.operators.scaling import Scaler, compute_moments
from clicksieve.operators.splits import positional_split
from clicksieve.plans.inputs import (
    load_clicks,
    load_features,
    load_materialized_clicks,
    load_materialized_features,
)
from clicksieve.plans.preprocessing import EDGES, NODES
from clicksieve.sources import files
from clicksieve.sources.scratch import (
    materialize,
    materialize_parts,
    create_scratch_folder,
    scratch_scope,
)

_SMALL_COMMUNITY_RANK = 11
_SUBGRAPH_SAMPLE_CLICKS = 30


def load_nodes_with_neighbors(
    spark: SparkSession, data_dir: str, click_graph: ClickGraph = CAPPED_GRAPH
) -> DataFrame:
    """Load standardized nodes with their adjacency lists. Features and edges share the same shuffles."""
    cols = (
        *dict.fromkeys(
            ("click_id", *BEHAVIOR_FEATURES, *VOCABULARY_SIZES, LABEL, "split")
        ),
        click_graph.neighbors(),
    )
    adjacency_df = materialize_parts(
        spark,
        lambda: [
            load_features(spark, data_dir, extra=click_graph.stats()).select(*cols)
        ],
    )
    nodes = graph.build_model_inputs(adjacency_df)
    return nodes.select(
        "click_id", *BEHAVIOR_FEATURES, *CATEGORY_CODES, LABEL, "split", graph.NEIGHBORS
    )


def _build_edges(
    spark: SparkSession, data_dir: str, click_graph: ClickGraph
) -> DataFrame:
    return click_graph.edges(
        click_graph.link(load_materialized_clicks(spark, data_dir))
    )


def _write_graph_table(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    output_folder: str | None,
    name: str,
) -> DataFrame:
    """Build and write a graph table, then clean up its intermediate scratch tables."""
    path = files.join(output_folder or create_scratch_folder(spark, "graph"), name)
    with scratch_scope():
        return files.write_table(build(), path)


def graph_nodes(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write and return the node table: chronological index, standardized features, category codes, label and split."""

    def build_nodes() -> DataFrame:
        return graph.build_node_table(
            load_materialized_features(spark, data_dir, extra=[CLICK_NO])
        )

    return _write_graph_table(spark, build_nodes, output_folder, NODES)


def capped_click_edges(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write and return the edges of the capped four-relation graph, which links only each group's first clicks."""
    return _write_graph_table(
        spark, lambda: _build_edges(spark, data_dir, CAPPED_GRAPH), output_folder, EDGES
    )


def chain_click_edges(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write and return the edges of the chain multigraph, linking each click to its predecessor in four relations."""
    return _write_graph_table(
        spark, lambda: _build_edges(spark, data_dir, CHAIN_GRAPH), output_folder, EDGES
    )


def study_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the study graph's nodes with seven standardized calendar and frequency features, label and split."""
    clicks = load_materialized_clicks(spark, data_dir)
    counts_df = with_whole_log_counts(clicks, FREQUENCY_FEATURES)
    nodes = materialize(
        counts_df.select(
            "click_id",
            *FREQUENCY_FEATURES,
            LABEL,
            positional_split(clicks).alias("split"),
        )
    )
    return Scaler.from_moments(compute_moments(nodes, FREQUENCY_FEATURES)).apply(nodes)


def study_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edges between consecutive clicks of each IP and of each low-volume ad placement."""
    return _build_edges(spark, data_dir, STUDY_GRAPH)


def bipartite_traffic_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted bipartite graph of traffic sources (ip, device) and ad placements (app, channel)."""
    return graph.bipartite_edges(load_clicks(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and average degree of the three click graphs and of each multigraph relation."""
    return graph.graph_sizes(
        load_materialized_clicks(spark, data_dir),
        [CAPPED_GRAPH, CHAIN_GRAPH, STUDY_GRAPH],
    )


def graph_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distributions of clicks, traffic sources and ad placements."""
    clicks = load_materialized_clicks(spark, data_dir)
    pairs = graph.traffic_pairs(clicks)
    degrees = {
        "click": CAPPED_GRAPH.link(clicks).select(
            F.size(CAPPED_GRAPH.neighbors()).alias("count")
        ),
        "source": pairs.groupBy(*graph.TRAFFIC_SOURCE).count(),
        "placement": pairs.groupBy(*graph.AD_PLACEMENT).count(),
    }
    degree_dfs = [
        nodes.selectExpr(f"'{kind}' AS node_kind", "count AS degree")
        for kind, nodes in degrees.items()
    ]
    return graph.degree_distribution(reduce(DataFrame.union, degree_dfs))


def click_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each click with its connected component in the capped graph."""
    return label_components(load_materialized_clicks(spark, data_dir), CAPPED_GRAPH)


def study_graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each community of clicks connected by shared IPs and low-volume ad placements."""
    return Communities(load_materialized_clicks(spark, data_dir)).profiles()


def community_subgraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract subgraph edges for inspection: the largest community, its first 30 clicks, and the eleventh largest."""
    communities = Communities(load_materialized_clicks(spark, data_dir))
    members = communities.members(1, _SMALL_COMMUNITY_RANK)
    is_largest = F.col("size_rank") == 1
    sample_df = (
        members.filter(is_largest)
        .orderBy(*CLICK_ORDER)
        .limit(_SUBGRAPH_SAMPLE_CLICKS)
        .select("click_id")
    )
    sample_ids = [row.click_id for row in sample_df.collect()]
    subgraph_labels = F.array(
        F.when(is_largest, "largest").otherwise("eleventh"),
        F.when(
            F.col("src").isin(sample_ids) & F.col("dst").isin(sample_ids),
            f"largest_first_{_SUBGRAPH_SAMPLE_CLICKS}",
        ),
    )
    labeled_edges = communities.links(members).select(
        F.explode(subgraph_labels).alias("subgraph"), "*"
    )
    return labeled_edges.filter(F.col("subgraph").isNotNull()).drop("size_rank")


def sampled_neighborhoods(
    spark: SparkSession,
    data_dir: str,
    fan_outs: Sequence[int] = (8, 4),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a bounded random neighborhood around each test click, as in mini-batch training and evaluation."""
    clicks = load_materialized_clicks(spark, data_dir)
    is_test = (positional_split(clicks) == "test").alias("is_test")
    nodes = materialize(
        CAPPED_GRAPH.link(clicks).select("click_id", CAPPED_GRAPH.neighbors(), is_test)
    )
    return graph.sample_neighborhoods(nodes, F.col("is_test"), fan_outs, seed)


def neighbor_mean_features(
    spark: SparkSession, data_dir: str, hops: int = 2
) -> DataFrame:
    """Smooth node features by averaging over each click's neighbors, and return the result of each hop."""
    return propagation.smoothed_features(
        load_nodes_with_neighbors(spark, data_dir), BEHAVIOR_FEATURES, hops
    )


def degree_normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate node features one hop over the multigraph with symmetric degree normalization."""
    return propagation.degree_normalized_sum(
        load_nodes_with_neighbors(spark, data_dir, CHAIN_GRAPH), BEHAVIOR_FEATURES
    )


def attention_neighbor_features(
    spark: SparkSession,
    data_dir: str,
    attention: Sequence[float] = (0.1,) * len(BEHAVIOR_FEATURES),
) -> DataFrame:
    """Aggregate neighbor features with weights computed from the given attention vector."""
    return propagation.attention_sum(
        load_nodes_with_neighbors(spark, data_dir), BEHAVIOR_FEATURES, attention
    )


def edge_drop_attack(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate perturbed copies of the capped graph by dropping edges at five rates."""
    return drop_edges(capped_click_edges(spark, data_dir), seed=seed)


def feature_jitter_attack(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate perturbed test nodes by adding five levels of Gaussian noise to their standardized features."""
    test_nodes = graph.build_model_inputs(
        load_materialized_features(spark, data_dir)
    ).filter("split = 'test'")
    perturbed_nodes = jitter_features(test_nodes, BEHAVIOR_FEATURES, seed=seed)
    return perturbed_nodes.select("click_id", "sigma", LABEL, *BEHAVIOR_FEATURES)
