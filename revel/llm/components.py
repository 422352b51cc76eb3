"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revel.llm.batches import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``.  Each round ties the neighbours of a
    node to their smallest one, first those above the node, then those below,
    until nothing changes; the number of rounds grows with the logarithm of
    the longest path.  Returns (id, component); each round is stored under
    ``folder``.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), f"{folder}/round0")
    state, number = None, 0
    while True:
        number += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        above = (both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        # A node that is the smallest of its neighbourhood keeps its own links.
        above = above.filter("a > b").distinct()
        low = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(low, "a").select("a", "b", "low")
        edges = stored(below.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                      F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                       .select("e.*").filter("a > b").distinct(), f"{folder}/round{number}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id") \
                .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = now
