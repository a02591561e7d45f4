"""Connected components of a link table, by repeatedly hanging nodes on smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.frames import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node on the node's smallest neighbour (or itself).

    ``edges`` has ``hi`` > ``lo``. With ``larger``, every node moves its larger neighbours;
    otherwise it moves itself and its smaller ones.
    """
    node, other = ("lo", "hi") if larger else ("hi", "lo")
    seen = edges.select(F.col("hi").alias("node"), F.col("lo").alias("near"))
    if larger:
        seen = seen.union(edges.select(F.col("lo").alias("node"), F.col("lo").alias("near")))
    least = seen.groupBy("node").agg(F.min("near").alias("least"))
    moved = edges.join(least, edges[node] == least["node"]).select(F.col(other).alias("a"), "least", F.col(node).alias("b"))
    out = moved.select("a", "least")
    if not larger:
        out = out.union(moved.select("b", "least"))
    return (out.where("a <> least").select(F.greatest("a", "least").alias("hi"), F.least("a", "least").alias("lo"))
            .distinct())


def _unfinished(edges: DataFrame) -> DataFrame:
    """Nodes that keep ``edges`` from being stars: they hang on several nodes, or hang and have others below."""
    ends = (edges.select(F.col("hi").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below"))
            .union(edges.select("lo", F.lit(0), F.lit(1))))
    return ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below")).where("above > 1 or above = 1 and below = 1")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable node of every linked node: ``node``, ``component``.

    ``links`` holds pairs in any order; repeats, nulls and links to itself change nothing.
    Nodes without links do not occur in the result. The number of steps grows with the
    logarithm of a component's diameter, and no component meets in one task.
    """
    edges = (links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .distinct())
    while True:
        edges = materialize(_star(_star(edges, larger=True), larger=False), "component-edges")
        if _unfinished(edges).isEmpty():
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select("lo", "lo").distinct())
