"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import store


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("low"))
    low = F.least("low", "node")
    return (
        both.join(smallest, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("node"), low.alias("other"))
        .where("node <> other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("low"))
    moved = edges.join(smallest, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return moved.union(smallest.select("node", F.col("low").alias("other"))).where("node <> other").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (two columns of one
    orderable type, in any direction): ``root`` is the smallest node that can
    be reached, itself included.

    Alternates two rewrites that pull every node towards its smallest
    neighbour and keep the components as they are, until the edges are stars
    around the roots; the number of passes grows with the logarithm of a
    component's size.  Hubs cost one partial minimum per task.  Loops and
    repeated edges are allowed; an empty table gives an empty result.
    """
    a, b = edges.columns[:2]
    start = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node <> other").distinct()
    current = store(start, "component-edges")
    state = _fingerprint(current.frame)
    while state[0]:
        following = store(_small_star(_large_star(current.frame)), "component-edges")
        current.drop()
        before, current, state = state, following, _fingerprint(following.frame)
        if state == before:
            break
    stars = current.frame
    return stars.select("node", F.col("other").alias("root")).union(
        stars.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    )
