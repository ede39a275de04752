"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns ``node, component``.

    ``links`` has integer columns ``a, b`` in any order, repeats allowed. Nodes
    without a link to another node are left out. Each pass points every node's
    neighbours to the smallest one, first among larger neighbours and then
    among smaller ones; the graph shrinks to one star per component in a
    number of passes that grows with the logarithm of its size. A pass keeps
    one minimum per node, so a node with very many links is summed before the
    shuffle and its links are never held together.
    """
    def turned(edges: DataFrame) -> DataFrame:
        return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
            .where("a > b").distinct()

    edges = saved(turned(links), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"),
                                                             F.col("low").alias("b"))
        large = turned(large.union(lowest.select("a", F.col("low").alias("b"))))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select("b", "low")
        edges = saved(turned(small.toDF("a", "b").union(lowest.toDF("a", "b"))), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())
