"""Daily app activity of players: retention, extremes, medians and active-user counts.

One player holds about a tenth of all activity rows, with many rows per day, so plans reduce
to distinct player-days or use partial aggregates before anything is keyed by player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpatterns.functions.numeric import half_up_ratio
from sparkpatterns.operators.cohorts import cohort_returns, return_flags
from sparkpatterns.operators.ordered import id_bucket, prefix_scan
from sparkpatterns.operators.spines import integer_spine
from sparkpatterns.sources import read_table

#: log2 of the number of HLL buckets; 14 keeps the relative standard error near 0.8%.
HLL_LG_K = 14


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity")


def next_day_retention(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    """Share of players active again ``days`` after their first day, as one row (NULL if empty)."""
    flags = return_flags(_activity(spark, data_dir), "player_id", "event_date", days)
    return flags.agg(half_up_ratio(F.count_if("returned"), F.count(F.lit(1))).alias("fraction"))


NEXT_DAY_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT player_id, event_date FROM activity),
     f AS (SELECT player_id, min(event_date) AS fd FROM d GROUP BY 1),
     r AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.player_id = f.player_id AND d.event_date = f.fd + 1)) AS k
           FROM f)
SELECT CASE WHEN n > 0 THEN CAST(((200 * k + n) // (2 * n)) / 100.0 AS DECIMAL(5,2)) END AS fraction FROM r
"""


def daily_install_retention(spark: SparkSession, data_dir: str, days: int = 1) -> DataFrame:
    """Per install (first activity) day: new players and the share active ``days`` later."""
    flags = return_flags(_activity(spark, data_dir), "player_id", "event_date", days)
    return flags.groupBy(F.col("first_day").alias("install_dt")).agg(
        F.count(F.lit(1)).alias("installs"),
        half_up_ratio(F.count_if("returned"), F.count(F.lit(1))).alias("day1_retention"),
    )


DAILY_INSTALL_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT player_id, event_date FROM activity),
     f AS (SELECT player_id, min(event_date) AS fd FROM d GROUP BY 1),
     g AS (SELECT fd, count(*) AS n,
                  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d WHERE d.player_id = f.player_id AND d.event_date = f.fd + 1)) AS k
           FROM f GROUP BY fd)
SELECT fd AS install_dt, n::BIGINT AS installs, CAST(((200 * k + n) // (2 * n)) / 100.0 AS DECIMAL(5,2)) AS day1_retention FROM g
"""


def never_extreme_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players who never had a day's lowest or highest games count (ties count as extreme).

    Daily bounds hold one row per calendar day, so they are sent to the rows wherever these lie;
    the per-player verdict is a partial aggregate, so the very active player is combined map-side.
    Rows without a games count are never extreme.
    """
    act = _activity(spark, data_dir).select("player_id", "event_date", "games_played")
    bounds = act.groupBy("event_date").agg(F.min("games_played").alias("lo"), F.max("games_played").alias("hi"))
    flagged = act.join(F.broadcast(bounds), "event_date", "left").select(
        "player_id", ((F.col("games_played") == F.col("lo")) | (F.col("games_played") == F.col("hi"))).alias("x")
    )
    calm = flagged.groupBy("player_id").agg(F.max("x").alias("x")).where(~F.coalesce("x", F.lit(False))).select("player_id")
    users = read_table(spark, data_dir, "app_users").select(F.col("users_id").alias("player_id"), "name")
    return calm.join(users, "player_id", "left")


NEVER_EXTREME_PLAYERS_SQL = """
WITH b AS (SELECT event_date, min(games_played) AS lo, max(games_played) AS hi FROM activity GROUP BY 1),
     x AS (SELECT a.player_id, bool_or(a.games_played = b.lo OR a.games_played = b.hi) AS ex
           FROM activity a JOIN b USING (event_date) GROUP BY 1)
SELECT x.player_id, u.name FROM x LEFT JOIN app_users u ON u.users_id = x.player_id WHERE NOT x.ex
"""


def weighted_median_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median games played per (distinct) activity row, from a value-frequency table.

    The median is the mean of the values whose cumulative frequency from either end reaches
    half the total. The cumulative counts are an ordered scan over distinct values, bucketed
    by value range; the count from the top is the total minus the count below.
    """
    freq = _activity(spark, data_dir).distinct().groupBy(F.col("games_played").alias("v")).agg(
        F.count(F.lit(1)).alias("f")
    )
    up = prefix_scan(freq, [F.col("v")], [id_bucket("v")], sums={"up": F.col("f")}, position=None)
    total = freq.agg(F.sum("f")).scalar()
    framed = up.withColumn("t", total).withColumn("down", F.col("t") - F.col("up") + F.col("f"))
    middle = framed.where((F.col("up") * 2 >= F.col("t")) & (F.col("down") * 2 >= F.col("t")))
    return middle.agg(
        half_up_ratio(F.sum("v"), F.count(F.lit(1)), scale=1, precision=10).alias("median")
    )


WEIGHTED_MEDIAN_GAMES_SQL = """
WITH f AS (SELECT games_played AS v, count(*) AS f FROM (SELECT DISTINCT * FROM activity) GROUP BY 1),
     w AS (SELECT v, sum(f) OVER (ORDER BY v) AS up, sum(f) OVER (ORDER BY v DESC) AS down, sum(f) OVER () AS t FROM f),
     m AS (SELECT sum(v) AS s, count(*) AS n FROM w WHERE 2 * up >= t AND 2 * down >= t)
SELECT CASE WHEN n > 0 THEN CAST(((20 * s + n) // (2 * n)) / 10.0 AS DECIMAL(10,1)) END AS median FROM m
"""


def orders_per_visit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visits (distinct player-days) had 0, 1, 2, ... distinct orders that day.

    Every count from 0 to the largest appears; no visits at all gives the single row (0, 0).
    """
    visits = _activity(spark, data_dir).select("player_id", "event_date").distinct()
    placed = (
        read_table(spark, data_dir, "shop_orders")
        .select(F.col("customer_id").alias("player_id"), F.col("order_date").alias("event_date"), "order_id")
        .distinct()
        .groupBy("player_id", "event_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_visit = visits.join(placed, ["player_id", "event_date"], "left").select(
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("transactions_count")
    )
    hist = per_visit.groupBy("transactions_count").agg(F.count(F.lit(1)).alias("visits_count"))
    top = hist.agg((F.coalesce(F.max("transactions_count"), F.lit(0)) + 1).alias("n"))
    spine = integer_spine(top, [], "n").select((F.col("member") - 1).alias("transactions_count"))
    return spine.join(hist, "transactions_count", "left").select(
        "transactions_count", F.coalesce(F.col("visits_count"), F.lit(0)).cast("long").alias("visits_count")
    )


ORDERS_PER_VISIT_HISTOGRAM_SQL = """
WITH v AS (SELECT DISTINCT player_id, event_date FROM activity),
     o AS (SELECT customer_id, order_date, count(DISTINCT order_id) AS n FROM shop_orders GROUP BY 1, 2),
     c AS (SELECT coalesce(o.n, 0) AS k FROM v LEFT JOIN o ON o.customer_id = v.player_id AND o.order_date = v.event_date),
     s AS (SELECT unnest(range(0, (SELECT coalesce(max(k), 0) FROM c) + 1)) AS k)
SELECT s.k::BIGINT AS transactions_count, (SELECT count(*) FROM c WHERE c.k = s.k)::BIGINT AS visits_count FROM s
"""


def approx_daily_active_players(spark: SparkSession, data_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct players per day from HyperLogLog sketches.

    Sketches are built per task and merged, so the estimate needs no shuffle of player ids;
    small days stay in the sketch's exact list mode.
    """
    return _activity(spark, data_dir).groupBy("event_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_k)).cast("double").alias("active_players")
    )


def daily_player_sketches(spark: SparkSession, data_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day, a mergeable HyperLogLog sketch of its players and the day's estimate.

    Stored once, the sketches answer distinct-player questions over any set of days (weeks,
    months, rolling windows) by merging, without reading activity again.
    """
    daily = _activity(spark, data_dir).groupBy("event_date").agg(F.hll_sketch_agg("player_id", lg_k).alias("sketch"))
    return daily.select(
        "event_date", "sketch", F.hll_sketch_estimate("sketch").cast("double").alias("active_players")
    )


def weekly_active_players(spark: SparkSession, data_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct players per ISO week (weeks start on Monday), from merged daily sketches."""
    daily = daily_player_sketches(spark, data_dir, lg_k)
    return daily.groupBy(F.date_trunc("week", F.col("event_date")).cast("date").alias("week_start")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("active_players")
    )


def retention_curve(spark: SparkSession, data_dir: str, offsets: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per install day: new players and the share active again exactly ``k`` days later, for each
    offset ``k`` (columns ``day_<k>_retention``, half up to 2 decimals).

    The share is NULL while day ``k`` lies after the last day of the data."""
    activity = _activity(spark, data_dir)
    flags = cohort_returns(activity, "player_id", "event_date", offsets)
    last_day = activity.agg(F.max("event_date")).scalar()
    return flags.groupBy(F.col("first_day").alias("install_dt")).agg(
        F.count(F.lit(1)).alias("installs"),
        *[
            half_up_ratio(F.count_if(f"returned_{k}"), F.count(F.lit(1))).alias(f"day_{k}_retention")
            for k in offsets
        ],
    ).select(
        "install_dt",
        "installs",
        *[
            F.when(F.date_add("install_dt", k) <= last_day, F.col(f"day_{k}_retention")).alias(f"day_{k}_retention")
            for k in offsets
        ],
    )


RETENTION_CURVE_SQL = """
WITH d AS (SELECT DISTINCT player_id, event_date FROM activity),
     f AS (SELECT player_id, min(event_date) AS fd FROM d GROUP BY 1),
     r AS (SELECT f.player_id, f.fd,
                  EXISTS (SELECT 1 FROM d WHERE d.player_id = f.player_id AND d.event_date = f.fd + 1) AS r1,
                  EXISTS (SELECT 1 FROM d WHERE d.player_id = f.player_id AND d.event_date = f.fd + 7) AS r7,
                  EXISTS (SELECT 1 FROM d WHERE d.player_id = f.player_id AND d.event_date = f.fd + 30) AS r30
           FROM f),
     g AS (SELECT fd, count(*) AS n, count(*) FILTER (WHERE r1) AS k1, count(*) FILTER (WHERE r7) AS k7,
                  count(*) FILTER (WHERE r30) AS k30 FROM r GROUP BY fd)
SELECT fd AS install_dt, n::BIGINT AS installs,
       CASE WHEN fd + 1 <= (SELECT max(event_date) FROM activity) THEN CAST(((200 * k1 + n) // (2 * n)) / 100.0 AS DECIMAL(5,2)) END AS day_1_retention,
       CASE WHEN fd + 7 <= (SELECT max(event_date) FROM activity) THEN CAST(((200 * k7 + n) // (2 * n)) / 100.0 AS DECIMAL(5,2)) END AS day_7_retention,
       CASE WHEN fd + 30 <= (SELECT max(event_date) FROM activity) THEN CAST(((200 * k30 + n) // (2 * n)) / 100.0 AS DECIMAL(5,2)) END AS day_30_retention
FROM g
"""
