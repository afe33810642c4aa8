"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climetrics.session import materialize


def _link_to_least(neighbours: DataFrame, moved: str) -> DataFrame:
    """Link each node ``a``, and those neighbours ``b`` that meet the condition, to the least of them all."""
    least = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (neighbours.join(least, "a").where(moved).select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of the edges (a, b); the root is the least node that can be reached.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its least one, then its smaller neighbours. The number of
    rounds grows with the logarithm of a component's length, the edge table
    doesn't grow, and no step gathers a node's neighbours in one place: minimums
    are pre-aggregated and the joins can be split. Every round is checkpointed,
    so a lost executor costs one round at most. Edges with a null end are ignored.
    """
    edges, before = materialize(edges.where("a <> b").select("a", "b").distinct()), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        both_ways = edges.union(edges.select("b", "a"))
        edges, before = materialize(_link_to_least(_link_to_least(both_ways, "b > a"), "true")), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
