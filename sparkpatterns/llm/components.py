"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkpatterns.llm.scratch import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Alternates two steps until every node hangs on the smallest one of its component. The first hangs every larger neighbour of a node
    on the smallest node of its neighbourhood, the second does the same with the smaller
    neighbours. Each step keeps the components and only shortens paths, so the number of rounds
    grows with the logarithm of the longest path. Neighbourhoods are only ever reduced to their
    minimum, never gathered. An empty table and links from a node to itself give their nodes alone.
    """
    own = links.select("a").union(links.select("b")).where("a is not null").distinct()
    edges = written(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        "links",
    )
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        large = written(large, "large-star")
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = written(small.where("u <> v").distinct(), "small-star")
        # done once no node hangs on two others, or on one and holds others itself
        ends = edges.select("u", F.lit(1).alias("below"), F.lit(0).alias("above")).union(edges.select("v", F.lit(0), F.lit(1)))
        unfinished = ends.groupBy("u").agg((F.sum("below") + F.max("above")).alias("ties")).where("ties > 1")
        if not unfinished.agg(F.count(F.lit(1))).first()[0]:
            break
    found = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return own.select(F.col("a").alias("node")).join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
