"""Connected components of a graph kept in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quipu.session import materialize


def _linked_to_least(edges: DataFrame, onward: bool) -> DataFrame:
    """Links the neighbours of every node to the least of them and itself:
    those after the node if ``onward``, else those before it and the node."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    joined = edges.join(least, "a")
    if onward:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
        least.select("a", F.col("root").alias("b"))).where("a != b")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node of edges (a, b), a > b, has one root only: the ``b``
    of its edges, itself included where it is one."""
    roots = edges.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("root"))
    several = roots.groupBy("node").agg((F.min("root") < F.max("root")).alias("several"))
    return not several.agg(F.max("several")).first()[0]


def component_roots(links: DataFrame) -> DataFrame:
    """The least node (root) of the component of every node in links (a, b).

    Alternates linking larger and smaller neighbours to the least one until
    every component is a star, which takes few rounds even for long chains and
    none for links that are stars already.  Each round is written out, so
    neither its plan nor the driver grows.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _linked_to_least(both, True).distinct()
        edges = materialize(_linked_to_least(larger, False).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
