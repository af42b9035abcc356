"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.sources.store import materialize


def _to_least(arcs: DataFrame) -> DataFrame:
    """Arcs (node, peer) with the least peer of each node as ``least``. The
    minimum combines before the shuffle and comes back by a join, which
    adaptive execution can split, so no task holds a hub's arcs."""
    least = arcs.groupBy("node").agg(F.min("peer").alias("least"))
    return arcs.join(least, "node")


def connected_components(links: DataFrame, label: str = "links") -> DataFrame:
    """(node, root) for every node of the undirected ``links`` (a, b), where
    the root is the least node of its component.

    Stars of links are rewired to ever smaller centres until nothing changes,
    in a number of passes that grows with the logarithm of the longest chain.
    Each pass is a table in the shared checkpoint folder. Links with a null
    end and loops are ignored; repeated links are harmless.
    """
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("peer")).distinct())
    state, links = None, materialize(links, label)
    while True:
        both = links.unionByName(links.select(F.col("peer").alias("node"), F.col("node").alias("peer")))
        large = (_to_least(both).where("peer > node")
                 .select(F.col("peer").alias("node"), F.least("node", "least").alias("peer")).distinct())
        pairs = _to_least(large)
        links = materialize(
            pairs.select("node", F.col("least").alias("peer"))
            .union(pairs.where("peer <> least").select("peer", "least")).distinct(), label)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "peer").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select("node", F.col("peer").alias("root")).unionByName(links.select(F.col("peer").alias("node"), F.col("peer").alias("root")).distinct())
        state = now
