"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pull(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour (or to itself)."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _gather(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; links run from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", "root")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``(node, root)``.

    ``links`` has two columns of comparable node ids; direction, repeats and
    self-links do not matter. Nodes that are their own root, or have no link,
    are not listed. Each pass shuffles only the links and ends in a reliable
    checkpoint; the number of passes grows with the logarithm of the longest
    chain, and a node with very many neighbours is reduced before it is joined.
    The first pass reads ``links`` more than once, so store them before.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    while True:
        links = _gather(_pull(links)).checkpoint()
        # Done when every node has one link, to a node that has none itself.
        ends = links.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
        unsettled = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1")
        if unsettled.count() == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
