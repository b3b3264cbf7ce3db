"""Connected components of links between integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custos.session import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """For each ``a``, its smallest neighbour or itself."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def _all_stars(links: DataFrame) -> bool:
    """Whether each node hangs below one other at most, and none of those that do has others below it."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs")), F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.hangs").alias("above"), F.min("end.hangs").alias("alone"))
    return nodes.where("above > 1 OR above = 1 AND alone = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(member, root) for each integer in the links (a, b); ``root`` is the smallest of its component.

    Each round hangs every node's larger neighbours below the smallest one
    around it, then does the same with its smaller neighbours, until only stars
    are left. That takes about as many rounds as the logarithm of the longest
    path. Links are never multiplied, and each round ends in a written table.
    Nulls, repeated links and links of a node to itself don't matter.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialize(links.distinct(), "links")
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _nearest(hung)
        lower = hung.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        links = materialize(lower.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    roots = links.select(F.col("b").alias("member"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("member"), F.col("b").alias("root")).unionByName(roots)
