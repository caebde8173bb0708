"""Connected components with DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from honeylake.session import shared_dir


def link_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is its smallest node.

    Links point from a node to a smaller one. Two steps alternate until nothing
    changes: what points to a node is moved to that node's smallest neighbour, and
    what a node points to is linked to the smallest of it. Each step keeps the
    components and shortens the paths, so that the rounds grow with the logarithm of
    the longest chain. In the end every node points to its component. The steps are
    grouped minimums and joins, which Spark can split for a node with many links.
    Links to null or to the node itself are ignored.
    """
    shared_dir(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a is not null and b is not null and a != b").distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2 ** 31)).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        near = links.union(links.select("b", "a")).groupBy("a").agg(F.min("b").alias("least"))
        near = near.select(F.col("a").alias("b"), F.least("a", "least").alias("least"))
        moved = links.join(near, "b").select("a", F.col("least").alias("b")).distinct()
        least = moved.groupBy("a").agg(F.min("b").alias("least"))
        both = F.explode(F.array("a", "b")).alias("a")
        links = (moved.join(least, "a").select(both, F.col("least").alias("b"))
                 .where("a != b").distinct().checkpoint())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of (node, item) pairs; nodes that share an item are linked.

    Each node is linked to the smallest node of each of its items, so an item with
    many nodes costs one link per node. A node whose items are all its own is its
    own component.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("node", "item").distinct().checkpoint()
    first = edges.groupBy("item").agg(F.min("node").alias("b"))
    linked = link_components(edges.join(first, "item").select(F.col("node").alias("a"), "b"))
    return (edges.select("node").distinct().join(linked, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
