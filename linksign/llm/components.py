"""Connected components of a graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksign.llm.storage import stored


def _least(pairs: DataFrame) -> DataFrame:
    """Point every neighbour ``b`` of ``a``, and ``a`` itself, at the least of them."""
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    moved = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it can reach, for every node with an edge to a smaller one.

    ``edges`` has two columns of node ids.  Each round points larger
    neighbours, then smaller ones, at the least id around them until nothing
    changes; the number of rounds grows with the logarithm of the graph.
    Counts per node combine before the shuffle, so one node may hold any share
    of the edges.
    """
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    state = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(_least(larger.distinct()), "components")
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = after
