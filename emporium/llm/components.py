"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the links (``a``, ``b``); connected nodes share a root.

    In each round, every node joins the neighbour that comes first in an
    order drawn anew, and joined nodes become one. That leaves a fraction of
    the links, so the rounds grow with the logarithm of the nodes. A node
    linked to a large share of all others is one row per task before the
    shuffle. Links of a node to itself make it a component of its own.
    """
    edges, rounds = stored(links.select("a", "b").distinct(), "links"), []
    while True:
        both = edges.union(edges.select("b", "a")).union(edges.select("a", "a"))
        order = F.xxhash64("b", F.lit(len(rounds)))
        joined = stored(both.groupBy("a").agg(F.min(F.struct(order, "b"))["b"].alias("to")), "joined")
        rounds.append(joined)
        left, right = joined.toDF("a", "to_a"), joined.toDF("b", "to_b")
        edges = stored(edges.join(left, "a").join(right, "b").where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
        if edges.isEmpty():
            break
    roots = rounds.pop()
    for joined in reversed(rounds):
        later = roots.toDF("to", "root")
        roots = joined.join(later, "to", "left").select("a", F.coalesce("root", "to").alias("to"))
    return roots.toDF("node", "root")
