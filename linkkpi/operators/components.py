"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkkpi.session import saved


def components(links: DataFrame, *within: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for each node in ``links`` (a, b).

    Columns ``within`` tell graphs apart that share names of nodes, such as one
    network at several times; the result has them too.

    Each turn links every node's larger neighbours to its smallest neighbour,
    then every node to the smallest of its smaller neighbours.  The graph ends
    as stars around the smallest nodes, after about as many turns as the
    logarithm of the longest path.  Each turn is written to the shared folder;
    only a count and a checksum reach the driver.  Links of a node to itself
    are ignored; no links give no rows.
    """
    node = [*within, "u"]
    links = saved(
        links.where("a != b").select(*within, F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*node, "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(*within, F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(*within, F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = seen
        both = links.union(links.select(*within, F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(*node).agg(F.min("v").alias("m")).select(*node, F.least("u", "m").alias("m"))
        large = both.join(least, node).where("v > u").select(*within, F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy(*node).agg(F.min("v").alias("m"))
        small = large.join(least, node).where("v > m").select(*within, F.col("v").alias("u"), F.col("m").alias("v"))
        links = saved(small.union(least.select(*node, F.col("m").alias("v"))).distinct(), "links")
