"""Connected components of the click graphs, and community detection for finding coordinated traffic."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.columns import CLICK_ORDER, LABEL
from clicksieve.operators.components import component_roots, with_root
from clicksieve.operators.features import IP_ANCHORS
from clicksieve.operators.graph import STUDY_GRAPH, ClickGraph
from clicksieve.operators.group_stats import previous_value, running_count
from clicksieve.operators.group_windows import with_group_stats
from clicksieve.operators.joins import lookup_join
from clicksieve.sources.scratch import materialize


def label_components(clicks: DataFrame, graph: ClickGraph) -> DataFrame:
    """Return each click's ``component``, identified by its smallest click id, and that component's size."""
    roots = component_roots(graph.edges(graph.link(clicks)).filter("src < dst"))
    members = materialize(with_root(clicks.select("click_id"), "click_id", roots))
    sizes = members.groupBy("root").agg(
        F.min("click_id").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(members, materialize(sizes), ["root"], ["click_id"]).drop("root")


class Communities:
    """The connected components of the study graph that have at least one edge.

    That graph connects all clicks from an IP in a chain, so components are computed at the IP level. This collapses
    a gateway's millions of clicks into a single node before any iteration starts.
    """

    def __init__(self, clicks: DataFrame) -> None:
        relations = STUDY_GRAPH.relations
        lag_stats = [
            previous_value(
                f"partner_{r.name}", r.keys, f"struct(click_id, ip, {LABEL})"
            )
            for r in relations
        ]
        linked_df = with_group_stats(
            clicks, [*STUDY_GRAPH.stats(), *lag_stats], CLICK_ORDER, IP_ANCHORS
        )
        predecessors = [
            F.when(r.earlier().isNotNull(), F.col(stat.name))
            for r, stat in zip(relations, lag_stats)
        ]
        distinct_predecessors = F.array_distinct(
            F.array_compact(F.array(*predecessors))
        ).alias("earlier")
        self._clicks = materialize(
            linked_df.select("ip", LABEL, *CLICK_ORDER, distinct_predecessors)
        )

    @cached_property
    def _addresses(self) -> DataFrame:
        """Per-IP totals, with the ``root`` IP of the community."""
        cross_ip_edges = self._clicks.selectExpr(
            "ip AS src", "explode(earlier.ip) AS dst"
        ).filter("src != dst")
        totals = self._clicks.groupBy("ip").agg(
            F.min("click_id").alias("community"),
            F.count("*").alias("clicks"),
            F.sum(F.size("earlier")).alias("links"),
            F.sum(LABEL).alias("positives"),
        )
        return materialize(
            with_root(materialize(totals), "ip", component_roots(cross_ip_edges))
        )

    def _totals(self) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("clicks", "links", "positives")]
        return (
            self._addresses.groupBy("root")
            .agg(F.min("community").alias("community"), *sums)
            .filter("links > 0")
        )

    def profiles(self) -> DataFrame:
        """Return the size, size rank, density and conversions of each community, identified by its smallest click id."""
        click_count = F.col("clicks")
        totals = materialize(self._totals().withColumn("largest_first", -click_count))
        return with_group_stats(
            totals, [running_count("size_rank", [])], ["largest_first", "community"]
        ).select(
            "community",
            "size_rank",
            "clicks",
            "links",
            (
                2.0 * F.col("links") / (click_count.cast("double") * (click_count - 1))
            ).alias("density"),
            "positives",
            (F.col("positives") / click_count).alias("positive_rate"),
        )

    def members(self, *size_ranks: int) -> DataFrame:
        """Return the clicks in the communities with the given ranks, each with its ``size_rank``."""
        top_communities = (
            self._totals()
            .orderBy(F.desc("clicks"), "community")
            .limit(max(size_ranks))
            .collect()
        )
        roots = F.lit([row.root for row in top_communities]).cast("array<bigint>")
        ranked_ips = self._addresses.select(
            "ip", F.array_position(roots, F.col("root")).alias("size_rank")
        )
        selected_ips = ranked_ips.filter(F.col("size_rank").isin(*size_ranks))
        return lookup_join(self._clicks, selected_ips, ["ip"], ["click_id"], "inner")

    @staticmethod
    def links(members: DataFrame) -> DataFrame:
        """Return each edge between members once, with ``src < dst``, both endpoint labels and the ``size_rank``."""
        pairs = members.withColumn("other", F.explode("earlier"))
        endpoints: list[Column] = [
            F.struct("click_id", LABEL),
            F.struct("other.click_id", f"other.{LABEL}"),
        ]
        src = F.least(*endpoints)
        dst = F.greatest(*endpoints)
        return pairs.select(
            "size_rank",
            src["click_id"].alias("src"),
            dst["click_id"].alias("dst"),
            src[LABEL].alias("src_label"),
            dst[LABEL].alias("dst_label"),
        )
