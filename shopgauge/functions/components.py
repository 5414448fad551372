"""Connected components for graphs of any diameter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.functions.joins import skew_safe_join
from shopgauge.session import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` (bigint columns ``a`` and ``b``) with its ``component``.

    Each component is labelled with one of its node IDs. Nodes with only self-loops are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration replaces every node with a low-hash leader, removing at least a
    quarter of the nodes on average. The iteration count therefore grows with the logarithm of the
    largest component's size rather than with its diameter.
    """
    edges = _normalize_edges(edges)
    contractions = []
    while not edges.isEmpty():
        leaders = materialized(_find_leaders(edges, seed=len(contractions)), "leaders")
        contractions.append(leaders)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", leaders), "b", leaders)
        )

    # Later iterations have fewer nodes, so resolving them first keeps the joins small.
    labels = contractions.pop() if contractions else edges.toDF("node", "leader")
    while contractions:
        labels = _relabel_nodes(contractions.pop(), "leader", labels)
    return materialized(labels.withColumnRenamed("leader", "component"), "components")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    canonical_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialized(canonical_edges.distinct(), "edges")


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Follow the lowest-hash neighbour for two hops and pick the lower-hash one as the leader.

    The second hop contracts a star graph in one iteration, regardless of its centre's hash.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    one_hop_df = (
        edges.select(F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour"))
        .groupBy("node")
        .agg(F.min_by("neighbour", hash_node("neighbour")).alias("first"))
    )
    leader = F.when(hash_node("first") < hash_node("second"), F.col("first")).otherwise(
        F.col("second")
    )
    two_hop_df = skew_safe_join(
        one_hop_df, one_hop_df.toDF("first", "second"), ["first"], "inner"
    )
    return two_hop_df.select("node", leader.alias("leader"))


def _relabel_nodes(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    joined_df = skew_safe_join(df, leaders.toDF(node_col, "_leader"), [node_col])
    return joined_df.withColumn(node_col, F.coalesce("_leader", node_col)).drop(
        "_leader"
    )
