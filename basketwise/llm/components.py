"""Connected components of a large graph, by alternating star contractions.

Each round hangs every node's larger neighbours on its smallest one, then does the
same for its smaller neighbours.  The number of rounds grows with the logarithm of
the longest path.  Links stay distributed and are written between rounds.

The smallest neighbours are written before they meet the links again.  Spark then knows
their size: it sends them to the links if they are few, and otherwise splits the links of a
node that has very many of them over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.sources.sinks import materialize


def _least_neighbours(links: DataFrame) -> DataFrame:
    """(a, m): the smallest neighbour of every node a."""
    return materialize(links.groupBy("a").agg(F.min("b").alias("m")), "component-least")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node reachable.

    Repeated links and links of a node to itself are fine; no links give no rows.
    """
    links = materialize(links.select("a", "b").filter("a <> b").distinct(), "component-links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        larger = both.join(_least_neighbours(both), "a").filter("b > a").select("b", F.least("a", "m").alias("m"))
        down = materialize(larger.toDF("a", "b").distinct(), "component-links")
        least = _least_neighbours(down)
        smaller = down.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "component-links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
