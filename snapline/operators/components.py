"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge to another; ``component`` is its least node.

    Alternates two contractions until the edges no longer change. "Large star" links every larger
    neighbour of a node to the least neighbour of that node; "small star" links the smaller
    neighbours and the node itself to the least of them. Each edge set is a rewrite of the last one,
    never larger, and ends as one star per component. The rounds needed grow with the logarithm of
    the longest chain, so there is no limit on them.

    A node of any degree is reduced by a partial aggregate; the join that spreads its minimum is an
    ordinary equi-join, which adaptive execution splits when the node is hot. Every round is
    checkpointed. Edges with a NULL end or equal ends link nothing and are ignored.
    """
    x, y = F.col(left), F.col(right)
    pairs = edges.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"), (x != y).alias("links"))
    current = pairs.where("links").select("a", "b").distinct().checkpoint()
    state = _fingerprint(current)
    while state[0]:
        current = _small_star(_large_star(current)).checkpoint()
        previous, state = state, _fingerprint(current)
        if state == previous:
            break
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    least = _least_neighbour(edges)
    linked = edges.join(least, edges["b"] == least["node"], "left")
    return linked.select("a", F.coalesce("least", "b").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = _least_neighbour(edges)
    moved = edges.join(least, edges["a"] == least["node"]).where(F.col("b") > F.col("least"))
    kept = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(kept).distinct()


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    """Edge count and an order-free hash of the edges: equal for equal edge sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
