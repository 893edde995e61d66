"""Click graphs: clicks are nodes, and consecutive clicks that share an IP, placement or device are linked.

A click's neighbors are its predecessor and successor in each relation, so ordered window functions compute them as
columns of its own row. That gives the adjacency list directly: no self join, no pairwise expansion within a group, no
``distinct`` over edges, and at most two links per relation regardless of group size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.columns import (
    BEHAVIOR_FEATURES,
    CATEGORY_CODES,
    CLICK_ORDER,
    EVENT_TIME,
    LABEL,
)
from clicksieve.concurrency import run_concurrently
from clicksieve.functions.random import DEFAULT_SEED, random_bits
from clicksieve.operators import group_stats as stats
from clicksieve.operators.features import IP_ANCHORS, CLICK_NO, category_codes
from clicksieve.operators.group_stats import GroupStat
from clicksieve.operators.group_windows import with_group_stats
from clicksieve.operators.joins import lookup_joins
from clicksieve.operators.scaling import Scaler
from clicksieve.sources.scratch import materialize

NEIGHBORS = "neighbors"
SELF_RELATION = "self"


@dataclass(frozen=True)
class Relation:
    """An edge type that links consecutive clicks sharing ``keys``.

    ``cap`` limits links to the first ``cap`` clicks of each group; groups larger than ``max_group`` get no links.
    """

    name: str
    keys: tuple[str, ...]
    cap: int | None = None
    max_group: int | None = None

    def _column(self, prefix: str) -> str:
        return f"{prefix}_in_{'_'.join(self.keys)}"

    def stats(self) -> list[GroupStat]:
        """Return the group statistics required by :meth:`earlier` and :meth:`later`."""
        required_stats = [
            stats.previous_value(self._column("earlier"), self.keys, "click_id"),
            stats.next_value(self._column("later"), self.keys, "click_id"),
        ]
        if self.cap is not None:
            required_stats.append(stats.running_count(self._column("place"), self.keys))
        if self.max_group is not None:
            required_stats.append(stats.group_count(self._column("size"), self.keys))
        return required_stats

    def first_links(self, clicks: DataFrame) -> DataFrame:
        """Compute :meth:`stats` only for clicks within the cap. Spark drops the rest before the shuffle."""
        window = Window.partitionBy(*self.keys).orderBy(*CLICK_ORDER)
        rank_col = self._column("place")
        capped = clicks.withColumn(rank_col, F.row_number().over(window)).filter(
            F.col(rank_col) <= self.cap
        )
        prev = F.lag("click_id").over(window).alias(self._column("earlier"))
        return capped.select(
            "click_id",
            rank_col,
            prev,
            F.lead("click_id").over(window).alias(self._column("later")),
        )

    def _link(self, direction: str, later_rank_offset: int) -> Column:
        within_limits = F.lit(True)
        if self.cap is not None:
            within_limits &= (
                F.col(self._column("place")) + later_rank_offset <= self.cap
            )
        if self.max_group is not None:
            within_limits &= F.col(self._column("size")) <= self.max_group
        return F.when(within_limits, F.col(self._column(direction)))

    def earlier(self) -> Column:
        """Return the id of the previous linked click, or null."""
        return self._link("earlier", 0)

    def later(self) -> Column:
        """Return the id of the next linked click, or null."""
        return self._link("later", 1)


@dataclass(frozen=True)
class ClickGraph:
    """A set of relations plus a self loop per click. A multigraph keeps parallel edges, one per relation."""

    name: str
    relations: tuple[Relation, ...]
    multigraph: bool = False

    def stats(self) -> list[GroupStat]:
        """Return the statistics of all relations. Clicks with these columns are called *linked* clicks."""
        return [stat for relation in self.relations for stat in relation.stats()]

    def edge_stats(self) -> list[GroupStat]:
        """Return the :meth:`stats` that :meth:`edges` needs; a multigraph reverses lag links instead of using lead."""
        return [
            stat
            for stat in self.stats()
            if not (self.multigraph and stat.span is stats.WindowFrame.LATER)
        ]

    def link(self, clicks: DataFrame) -> DataFrame:
        """Add the link columns to a materialized table of valid clicks.

        A capped relation that cannot share the shuffle by ip links few clicks, so it is added with a lookup join.
        """
        sparse_relations = [
            rel
            for rel in self.relations
            if rel.cap and not rel.max_group and "ip" not in rel.keys
        ]
        shared_stats = [
            stat
            for rel in self.relations
            if rel not in sparse_relations
            for stat in rel.stats()
        ]
        linked, lookups = run_concurrently(
            clicks.sparkSession,
            lambda: with_group_stats(clicks, shared_stats, CLICK_ORDER, IP_ANCHORS),
            lambda: [
                (materialize(rel.first_links(clicks)), ["click_id"])
                for rel in sparse_relations
            ],
        )
        return lookup_joins(linked, lookups, ["click_id"])

    def _ends(self) -> Column:
        return F.array(
            "click_id",
            *[dst for rel in self.relations for dst in (rel.earlier(), rel.later())],
        )

    def neighbors(self) -> Column:
        """Return the adjacency list of a linked click, including its self loop."""
        if self.multigraph:
            return F.array_compact(self._ends()).alias(NEIGHBORS)
        return F.array_except(self._ends(), F.expr("array(bigint(NULL))")).alias(
            NEIGHBORS
        )

    def listed(self, linked: DataFrame) -> DataFrame:
        """Replace the :meth:`stats` columns, which can also reference unlinked clicks, with the adjacency list."""
        return linked.select("*", self.neighbors()).drop(
            *[stat.name for stat in self.stats()]
        )

    def edges(self, linked: DataFrame, *columns: str) -> DataFrame:
        """Build the edge table (``src``, ``dst``) in both directions; a multigraph adds a ``relation`` column.

        ``columns`` are passed through from the source click, or from the later click in a multigraph. Other graphs
        also accept the output of :meth:`listed`.
        """
        if not self.multigraph:
            neighbors = NEIGHBORS if NEIGHBORS in linked.columns else self.neighbors()
            return linked.select(
                F.col("click_id").alias("src"),
                F.explode(neighbors).alias("dst"),
                *columns,
            )
        edges = [f"click_id, click_id, '{SELF_RELATION}'"]
        for name in (relation.name for relation in self.relations):
            edges += [
                f"click_id, by_{name}, '{name}'",
                f"by_{name}, click_id, '{name}'",
            ]
        links = linked.select(
            "click_id",
            *columns,
            *[rel.earlier().alias(f"by_{rel.name}") for rel in self.relations],
        )
        stacked = links.selectExpr(
            f"stack({len(edges)}, {', '.join(edges)}) AS (src, dst, relation)", *columns
        )
        return stacked.dropna(subset=["src", "dst"])


CAPPED_GRAPH = ClickGraph(
    "capped",
    (
        Relation("ip", ("ip",), cap=30),
        Relation("app_channel", ("app", "channel"), cap=20),
        Relation("ip_channel", ("ip", "channel"), cap=20),
        Relation("fingerprint", ("ip", "device", "os"), cap=20),
    ),
)
CHAIN_GRAPH = ClickGraph(
    "chain",
    (
        Relation("ip", ("ip",)),
        Relation("app_channel", ("app", "channel")),
        Relation("ip_channel", ("ip", "channel")),
        Relation("fingerprint", ("ip", "app", "device", "os")),
    ),
    multigraph=True,
)
STUDY_GRAPH = ClickGraph(
    "study",
    (
        Relation("ip", ("ip",)),
        Relation("app_channel", ("app", "channel"), max_group=25),
    ),
)


def build_model_inputs(features: DataFrame, scaler: Scaler | None = None) -> DataFrame:
    """Scale a materialized feature table and add the category codes. Defaults to a standard scaler fit on all rows."""
    scaler = scaler or Scaler.fit_standard(features, BEHAVIOR_FEATURES)
    return scaler.apply(features.withColumns(category_codes()))


def build_node_table(features: DataFrame, scaler: Scaler | None = None) -> DataFrame:
    """Build the node table from a materialized feature table that includes :data:`CLICK_NO`."""
    node_index = (F.col(CLICK_NO.name) - 1).alias("node_index")
    inputs = build_model_inputs(features, scaler)
    return inputs.select(
        "click_id", node_index, *BEHAVIOR_FEATURES, *CATEGORY_CODES, LABEL, "split"
    )


def with_neighbors(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add adjacency lists to nodes from a click graph's edge table. The number of relations bounds each list's size."""
    adjacency = edges.groupBy(F.col("src").alias("click_id")).agg(
        F.collect_list("dst").alias(NEIGHBORS)
    )
    return nodes.join(adjacency, "click_id")


def filter_within_hops(nodes: DataFrame, is_root: Column, hops: int) -> DataFrame:
    """Keep the nodes at most ``hops`` edges from a root. ``nodes`` is a materialized table with adjacency lists."""
    reached = nodes.filter(is_root)
    for _ in range(hops):
        reached = nodes.join(
            reached.select(F.explode(NEIGHBORS).alias("click_id")).distinct(),
            "click_id",
            "left_semi",
        )
    return reached


def graph_sizes(clicks: DataFrame, graphs: Sequence[ClickGraph]) -> DataFrame:
    """Compute node count, edge count and average degree per graph and multigraph relation, without an edge table."""
    linked = with_group_stats(
        clicks,
        [stat for graph in graphs for stat in graph.stats()],
        CLICK_ORDER,
        IP_ANCHORS,
    )
    sizes = []
    for graph in graphs:
        edge_counts = {"all": F.coalesce(F.sum(F.size(graph.neighbors())), F.lit(0))}
        if graph.multigraph:
            edge_counts.update(
                {
                    relation.name: 2 * F.count(relation.earlier())
                    for relation in graph.relations
                }
            )
            edge_counts[SELF_RELATION] = F.count("*")
        sizes += [
            F.struct(
                F.lit(graph.name).alias("graph"),
                F.lit(relation).alias("relation"),
                count.alias("edges"),
            )
            for relation, count in edge_counts.items()
        ]
    counts = linked.agg(
        F.count("*").alias("nodes"), F.array(*sizes).alias("sizes")
    ).select("nodes", F.inline("sizes"))
    return counts.select(
        "graph",
        "relation",
        "nodes",
        "edges",
        F.try_divide("edges", "nodes").alias("average_degree"),
    )


TRAFFIC_SOURCE = ("ip", "device")
AD_PLACEMENT = ("app", "channel")


def traffic_pairs(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks by traffic source and ad placement, and materialize the result."""
    pairs = clicks.groupBy(*TRAFFIC_SOURCE, *AD_PLACEMENT).agg(
        F.count("*").alias("clicks"),
        F.min(EVENT_TIME).alias("first_click"),
        F.max(EVENT_TIME).alias("last_click"),
        F.min("click_id").alias("pair_id"),
    )
    return materialize(pairs)


def bipartite_edges(clicks: DataFrame) -> DataFrame:
    """Build the weighted edges from traffic sources to ad placements, each with the degrees of both endpoints."""
    degrees = [
        stats.group_count("src_degree", TRAFFIC_SOURCE),
        stats.group_count("dst_degree", AD_PLACEMENT),
    ]
    return with_group_stats(
        traffic_pairs(clicks), degrees, ["pair_id"], [TRAFFIC_SOURCE]
    ).select(
        F.concat_ws("_", *TRAFFIC_SOURCE).alias("src_id"),
        F.concat_ws("_", *AD_PLACEMENT).alias("dst_id"),
        "clicks",
        "first_click",
        "last_click",
        "src_degree",
        "dst_degree",
    )


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """Count the nodes with exactly and at least each degree, given one row per node with ``node_kind`` and ``degree``.

    A graph with m edges has at most ``sqrt(2m)`` distinct degrees, which keeps the windows small.
    """
    kind_window = Window.partitionBy("node_kind")
    grouped = degrees.groupBy(
        "node_kind", F.col("degree").cast("bigint").alias("degree")
    )
    return grouped.agg(F.count("*").alias("nodes")).withColumns(
        {
            "nodes_at_least": F.sum("nodes").over(
                kind_window.orderBy(F.desc("degree"))
            ),
            "share": F.col("nodes") / F.sum("nodes").over(kind_window),
        }
    )


def sample_neighborhoods(
    nodes: DataFrame,
    is_root: Column,
    fan_outs: Sequence[int],
    seed: int | str = DEFAULT_SEED,
) -> DataFrame:
    """For each root, sample up to ``fan_outs[h]`` neighbors of every click first reached at hop ``h``.

    ``nodes`` is materialized, with adjacency lists. Sampling is uniform, without replacement and independent per root.
    """

    def with_random_key(dst: Column) -> Column:
        return F.struct(random_bits(seed, "root_id", "src", dst), dst.alias("id"))

    adjacency = nodes.select(F.col("click_id").alias("src"), NEIGHBORS)
    frontier = nodes.filter(is_root).selectExpr(
        "click_id AS root_id", "click_id AS src", NEIGHBORS
    )
    hop_edges: list[DataFrame] = []
    for hop, fan_out in enumerate(fan_outs, start=1):
        keyed_neighbors = F.transform(NEIGHBORS, with_random_key)
        sampled_dst = F.explode(
            F.slice(F.sort_array(keyed_neighbors)["id"], 1, fan_out)
        ).alias("dst")
        hop_edges.append(
            frontier.select("root_id", F.lit(hop).alias("hop"), "src", sampled_dst)
        )
        reached = hop_edges[-1].filter("dst != src").selectExpr("root_id", "dst AS src")
        if hop > 1:
            reached = reached.subtract(
                reduce(DataFrame.union, hop_edges).select("root_id", "src")
            )
        frontier = reached.join(adjacency, "src")
    return reduce(DataFrame.union, hop_edges)
