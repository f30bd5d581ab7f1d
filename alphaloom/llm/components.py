"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours."""
    return links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))


def connected_components(links: DataFrame, store: Warehouse) -> DataFrame:
    """``node, component`` of every node that has a link; the component is its smallest node.

    ``links`` has LONG columns ``node`` and ``other``.  Each round ties every node's
    larger neighbours to the smallest node around it and then the node itself, which
    leaves components as they are and flattens each to a star around its smallest
    node within a number of rounds logarithmic in its size.  Rounds are stored, so
    the plan doesn't grow, and a node with very many links is only ever reduced to
    a minimum before it is joined.
    """
    links = store.save(links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "links-0")
    before, turn = None, 0
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("component")).unionByName(
                links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before, turn = state, turn + 1
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = store.save(_nearest(both), f"least-{turn}")
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = store.save(large.where("node <> other").distinct(), f"large-{turn}")
        least = store.save(_nearest(large), f"least-small-{turn}")
        small = large.join(least, "node").select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        links = store.save(small.where("node <> other").distinct(), f"links-{turn}")
