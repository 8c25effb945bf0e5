"""Connected components of an edge table by alternating star contraction.

Each step replaces every node's neighbours by links to the smallest of them,
first for larger neighbours and then for smaller ones, until each node links
only to its component's smallest node.  Steps are joins and aggregates, the
number of steps grows with the logarithm of the component size, and no task
holds a node's neighbour list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction step over edges ``(a, b)`` with ``a > b``."""
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = both.join(lowest, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(id, component)`` for every node of ``edges(a, b)`` that is not its component's smallest.

    Repeated edges, self links and either direction are fine; edges with a null end are ignored.
    """
    edges = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        edges = materialize(_star(_star(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
