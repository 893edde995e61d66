"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2020).

In each step every node merges into the member of its closed neighborhood with the smallest random key.
The graph shrinks by a constant factor in expectation, regardless of topology, so even a chain of a billion clicks
takes a few dozen steps, and all steps together cost little more than the first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.functions.random import random_bits
from clicksieve.operators.joins import lookup_join, lookup_joins
from clicksieve.sources.scratch import materialize, materialize_result


def _replace_with_roots(
    df: DataFrame, node_col: str, roots: DataFrame, id_col: str
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their roots, leaving unmatched nodes unchanged."""
    lookup_df = roots.select(
        F.col("node").alias(node_col), F.col("root").alias("_root")
    )
    return (
        lookup_join(df, lookup_df, [node_col], [id_col])
        .withColumn(node_col, F.coalesce("_root", node_col))
        .drop("_root")
    )


def _contract_edges(edges: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction step and return the node-to-root mapping and the distinct edges between merged nodes."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, other)"
    )
    node_key = random_bits(step, "node")
    neighbor_key = random_bits(step, "other")
    candidate_root = F.when(node_key < neighbor_key, F.col("node")).otherwise(
        F.col("other")
    )
    roots = materialize(
        bidirectional_edges.groupBy("node").agg(
            F.min_by(candidate_root, F.least(node_key, neighbor_key)).alias("root")
        )
    )
    root_lookups = [
        (
            roots.selectExpr(f"node AS {endpoint}", f"root AS {endpoint}_root"),
            [endpoint],
        )
        for endpoint in ("src", "dst")
    ]
    relabeled_edges = lookup_joins(edges, root_lookups, ["src", "dst"]).filter(
        "src_root != dst_root"
    )
    remaining_edges = relabeled_edges.selectExpr(
        "least(src_root, dst_root) AS src", "greatest(src_root, dst_root) AS dst"
    )
    return roots, materialize(remaining_edges.distinct())


def _contract_and_expand(edges: DataFrame) -> DataFrame:
    """Contract until no edges remain, then propagate the final roots back through each step's mapping."""
    edges = materialize(edges.select("src", "dst"))
    root_mappings = []
    while not root_mappings or not edges.isEmpty():
        roots, edges = _contract_edges(edges, len(root_mappings))
        root_mappings.append(roots)
    final_roots = root_mappings.pop()
    while len(root_mappings) > 1:
        final_roots = materialize(
            _replace_with_roots(root_mappings.pop(), "root", final_roots, "node")
        )
    return (
        _replace_with_roots(root_mappings.pop(), "root", final_roots, "node")
        if root_mappings
        else final_roots
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected edges (``src``, ``dst``) to its component's ``root``.

    The root is an arbitrary member of the component. The result is materialized and intermediate tables are removed.
    """
    return materialize_result(edges.sparkSession, lambda: _contract_and_expand(edges))


def with_root(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Add ``root`` to a materialized DataFrame that is unique on ``node_col``. An isolated node is its own root."""
    return _replace_with_roots(
        df.withColumn("root", F.col(node_col)), "root", roots, node_col
    )
