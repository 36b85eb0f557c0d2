"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.workspace import Workspace


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """For every node of `links` (columns a, b) that is not the smallest of its component: node and root.

    Every round hangs each node's larger neighbours, then its smaller ones, on the smallest neighbour, until only
    stars around the roots are left. The number of rounds grows with the logarithm of the longest path.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u")

    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct()
    edges, before = workspace.stash(edges, "links"), None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = smallest(both).filter("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        near = smallest(large)
        small = near.select("u", F.col("m").alias("v")).union(near.select(F.col("v"), F.col("m"))).filter("u <> v").distinct()
        edges = workspace.stash(small, "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
