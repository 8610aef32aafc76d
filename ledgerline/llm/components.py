"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import reliable_checkpoint


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` but the smallest
    of each component, which is the component's name.

    Every round hangs the neighbours of a node on the smallest of them, first
    over all links and then towards smaller nodes only, until nothing moves.
    Only minima are gathered per node, so a node may have any number of links.
    """
    pair = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = reliable_checkpoint(links.where("a <> b").select(*pair).distinct())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = links.union(links.select("b", "a"))
        large = both.join(_least_neighbour(both), "a").where("b > a")
        large = large.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = _least_neighbour(large)
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = reliable_checkpoint(small.union(least.select("a", F.col("least").alias("b"))).distinct())
