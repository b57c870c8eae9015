"""Edge-list analytics: undirected contacts and common-neighbour (triangle) counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkpatterns.operators.lookups import spread_lookup


def undirected_edges(df: DataFrame, a: str, b: str, u: str = "u", v: str = "v") -> DataFrame:
    """Distinct undirected edges ``(u, v)`` with ``u < v``; NULL ends and self loops dropped."""
    return (
        df.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.least(a, b).alias(u), F.greatest(a, b).alias(v))
        .distinct()
    )


def common_neighbour_counts(edges: DataFrame, u: str = "u", v: str = "v") -> DataFrame:
    """For each edge ``(u, v)`` (``u < v``, distinct) the number of nodes adjacent to both.

    That number is the count of triangles through the edge. Triangles are listed once each
    by orienting every edge from the endpoint of lower ``(degree, id)`` to the higher one and
    closing the wedges formed by pairs of out-edges (Suri and Vassilvitskii, "Counting
    Triangles and the Curse of the Last Reducer", WWW 2011). Out-degree under this order is
    at most about sqrt(2m), so a hub's wedges stay bounded and the work is O(m^1.5) however
    skewed the degrees are. Each triangle then credits its three edges. Edges on no triangle
    are absent from the result.
    """
    ends = edges.select(F.explode(F.array(F.col(u), F.col(v))).alias("node"))
    degree = ends.groupBy("node").agg(F.count(F.lit(1)).alias("deg"))
    du = degree.select(F.col("node").alias(u), F.col("deg").alias("_du"))
    dv = degree.select(F.col("node").alias(v), F.col("deg").alias("_dv"))
    # a hub's edges are spread over tasks on their way to its degree
    ranked = spread_lookup(spread_lookup(edges, du, u, by=v), dv, v, by=u)
    u_first = F.struct(F.col("_du"), F.col(u)) < F.struct(F.col("_dv"), F.col(v))
    oriented = ranked.select(
        F.when(u_first, F.col(u)).otherwise(F.col(v)).alias("src"),
        F.when(u_first, F.col(v)).otherwise(F.col(u)).alias("dst"),
        F.when(u_first, F.col("_dv")).otherwise(F.col("_du")).alias("dst_deg"),
    )
    left = oriented.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("dst_deg").alias("db"))
    right = oriented.select(F.col("src").alias("a"), F.col("dst").alias("c"), F.col("dst_deg").alias("dc"))
    wedges = left.join(right, "a").where(F.struct("db", "b") < F.struct("dc", "c")).select("a", "b", "c")
    closing = oriented.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    triangles = wedges.join(closing, ["b", "c"])
    credited = triangles.select(
        F.inline(
            F.array(
                F.struct(F.least("a", "b").alias(u), F.greatest("a", "b").alias(v)),
                F.struct(F.least("a", "c").alias(u), F.greatest("a", "c").alias(v)),
                F.struct(F.least("b", "c").alias(u), F.greatest("b", "c").alias(v)),
            )
        )
    )
    return credited.groupBy(u, v).agg(F.count(F.lit(1)).alias("common"))
