"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkpatterns.operators.lookups import spread_lookup
from sparkpatterns.sources.storage import RoundTable


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``: the smallest node it can reach.

    Two steps alternate until nothing changes. The first hangs every larger neighbour of a node
    on the smallest node of its neighbourhood, the second does the same with the smaller
    neighbours (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014). Each
    step keeps the components and only shortens paths, so the number of rounds grows with the
    logarithm of the longest path. Neighbourhoods are reduced to their minimum and never
    gathered, and a hub's links are spread over tasks. Links with a NULL end are ignored; a node
    linked only with itself is a component of its own.
    """
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("a"), F.col(b).alias("b"))
    states = RoundTable(links.sparkSession, "component-links")
    # A link (u, v) has u > v; a node alone links to itself, which no step changes.
    edges = states.write(ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    while True:
        both = edges.where("u <> v").unionByName(edges.where("u <> v").select(F.col("v").alias("u"), F.col("u").alias("v")))
        lows = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        larger = spread_lookup(both.where("v > u"), lows, "u", by="v").select(F.col("v").alias("u"), F.col("low").alias("v"))
        alone = edges.where("u = v")
        hung = larger.distinct()
        lows = hung.groupBy("u").agg(F.min("v").alias("low"))
        smaller = spread_lookup(hung, lows, "u", by="v").select(
            F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v")
        )
        edges = states.write(smaller.where("u <> v").unionByName(alone).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    hanging = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return hanging.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
