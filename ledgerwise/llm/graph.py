"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.storage import written


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node links to one root, and no root links further."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("_out"), F.lit(0).alias("_in")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("_out").alias("_out"), F.max("_in").alias("_in"))
            .where("_out + _in > 1").isEmpty())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that links ``a``-``b`` connect it with; roots have no row.

    Each step links every node to the least of its neighbours, first those above
    it, then those below; the links become stars around the roots after a number
    of steps that grows with the logarithm of the longest path. Only minima are
    gathered by node, so a node may have any number of neighbours.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .where("u != v").distinct())
    while not _are_stars(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = written(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = up.groupBy("u").agg(F.min("v").alias("m"))
        edges = written(up.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .union(least).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
