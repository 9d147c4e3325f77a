"""Connected components of a graph too large for one machine.

Alternates two steps that tie every node to smaller neighbours until each
component is a star around its smallest node. Both only send one row per edge,
and a node with very many neighbours is met on the other side by a single row,
so Spark can split it over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfeed.workspace import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Ties each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    near = both.where("other > node").join(least, "node")
    return near.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    rest = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return rest.union(least).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge, as ``node`` and ``root``.

    ``edges`` has two comparable columns, in either order; loops and repeated
    edges change nothing. Each round is checkpointed.
    """
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges, before = checkpointed(edges.distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select("low").distinct()
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots.select("low", "low"))
        edges, before = checkpointed(_small_star(_large_star(edges))), state
