"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; component is its smallest node.

    Large-star and small-star steps alternate until nothing changes: each links
    neighbours to the smallest node they can see, which takes a number of
    rounds that grows with the logarithm of the component's size.  Every round
    only takes minima by node, so a node with many neighbours is no bottleneck.
    Edges are checkpointed per round.  Edges with a null end are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    edges = (
        edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct().checkpoint()
    )
    state = None
    while True:
        # Large star: neighbours larger than a node join its smallest neighbour.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (
            both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .distinct()
        )
        # Small star: neighbours smaller than a node, and itself, join the smallest.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = (
            large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .filter("a != b").distinct().checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
