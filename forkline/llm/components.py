"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.session import materialize


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang the larger neighbours of each node, then the node itself, on its smallest neighbour."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    # From here on every link points from a larger to a smaller node.
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(lowest, "a").select(F.explode(F.array(F.col("a"), F.col("b"))).alias("a"),
                                           F.col("low").alias("b"))
    return small.filter("a > b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node with a link: the smallest node that it reaches.

    ``links`` has the columns ``a`` and ``b`` of any sortable type; links of a
    node with itself, repeated and null ones count for nothing. Each round is
    written to the shared folder; the number of rounds grows with the logarithm
    of the number of nodes.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    before = None
    while True:
        metrics = (F.count(F.lit(1)).alias("links"),
                   F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("digest"))
        links, state = materialize(links, *metrics, name="components")
        if state == before or not state["links"]:
            break
        before = state
        links = _stars(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
