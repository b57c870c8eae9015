"""Phone calls between app users: pair totals, callee counts, hubs and shared contacts.

One account makes a few percent of all calls; every query aggregates with map-side combining
before anything is keyed by user, and contact triangles are counted on a degree-ordered graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpatterns.operators.components import connected_components
from sparkpatterns.operators.graphs import common_neighbour_counts, undirected_edges
from sparkpatterns.operators.lookups import spread_lookup
from sparkpatterns.sources import read_table


def _calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "calls")


def call_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of calls and total duration per unordered pair; a NULL end makes the pair (NULL, NULL)."""
    both = F.col("from_id").isNotNull() & F.col("to_id").isNotNull()
    return _calls(spark, data_dir).groupBy(
        F.when(both, F.least("from_id", "to_id")).alias("person1"),
        F.when(both, F.greatest("from_id", "to_id")).alias("person2"),
    ).agg(F.count(F.lit(1)).alias("call_count"), F.sum("duration").cast("long").alias("total_duration"))


CALL_PAIR_TOTALS_SQL = """
SELECT CASE WHEN from_id IS NOT NULL AND to_id IS NOT NULL THEN least(from_id, to_id) END AS person1,
       CASE WHEN from_id IS NOT NULL AND to_id IS NOT NULL THEN greatest(from_id, to_id) END AS person2,
       count(*)::BIGINT AS call_count, sum(duration)::BIGINT AS total_duration
FROM calls GROUP BY 1, 2
"""


def callee_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls received per callee (NULL callee is one row), counting rows with a caller."""
    return _calls(spark, data_dir).groupBy(F.col("to_id").alias("user_id")).agg(
        F.count("from_id").alias("followers_count")
    )


CALLEE_COUNTS_SQL = """
SELECT to_id AS user_id, count(from_id)::BIGINT AS followers_count FROM calls GROUP BY 1
"""


def most_connected_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user at the most call ends (ties to the smallest id), with that count; no row if no calls."""
    ends = _calls(spark, data_dir).select(F.explode(F.array("from_id", "to_id")).alias("id")).where(F.col("id").isNotNull())
    counts = ends.groupBy("id").agg(F.count(F.lit(1)).alias("num"))
    return counts.orderBy(F.col("num").desc(), F.col("id").asc()).limit(1)


MOST_CONNECTED_USER_SQL = """
SELECT id, count(*)::BIGINT AS num FROM (SELECT from_id AS id FROM calls UNION ALL SELECT to_id FROM calls)
WHERE id IS NOT NULL GROUP BY id ORDER BY num DESC, id LIMIT 1
"""


def call_pair_common_contacts(spark: SparkSession, data_dir: str, min_common: int = 3) -> DataFrame:
    """Contact pairs (users who called each other either way) sharing at least ``min_common``
    other contacts."""
    edges = undirected_edges(_calls(spark, data_dir), "from_id", "to_id", "user1_id", "user2_id")
    common = common_neighbour_counts(edges, "user1_id", "user2_id")
    return common.where(F.col("common") >= min_common).select(
        "user1_id", "user2_id", F.col("common").cast("long").alias("common_friend")
    )


def calling_circles(spark: SparkSession, data_dir: str, min_common: int = 3) -> DataFrame:
    """Users with close contacts (contacts that share at least ``min_common`` others), divided into
    circles linked by such contacts: each user's circle, named by its smallest user, and its size."""
    close = call_pair_common_contacts(spark, data_dir, min_common)
    members = connected_components(close, "user1_id", "user2_id").select(
        F.col("node").alias("user_id"), F.col("component").alias("circle_id")
    )
    sizes = members.groupBy("circle_id").agg(F.count(F.lit(1)).alias("circle_size"))
    return spread_lookup(members, sizes, "circle_id", by="user_id").select("user_id", "circle_id", "circle_size")
