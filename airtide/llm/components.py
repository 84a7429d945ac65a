"""Connected components of a link table, kept in Spark from start to end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtide.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node that it reaches.

    Returns ``node, root`` for each node except the roots themselves.  Links
    are undirected; repeated links, self-links and NULL ends are allowed and
    say nothing.  Each step hangs the neighbours of a node below the smallest
    of them, first the larger ones, then the smaller ones, until every tree is
    a star.  The number of steps grows with the logarithm of the longest path.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links, before = written(ordered.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or state[0] == 0:
            return links
        before = state
        links = written(_hang_smaller(_hang_larger(links)), "links")


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("root", "node"))
    lowest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("lowest"))
    return (both.where("root > node").join(lowest, "node")
            .select(F.col("root").alias("node"), F.col("lowest").alias("root")).distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("root").alias("lowest"))
    moved = links.join(lowest, "node").where("root <> lowest").select(F.col("root").alias("node"), "lowest")
    return moved.union(lowest).distinct().toDF("node", "root")
