"""The staff game league: standings, group winners and winning streaks.

Each match is read once and turned into one result row per side with ``inline``, instead of
scanning the table once per side and taking a union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpatterns.operators.ordered import day_runs, id_bucket, prefix_scan
from sparkpatterns.sources import read_table


def result_rows(matches: DataFrame) -> DataFrame:
    """One row per match side: ``match_id, match_day, player, goals_for, goals_against``."""
    first = F.struct(
        F.col("first_player").alias("player"),
        F.col("first_score").alias("goals_for"),
        F.col("second_score").alias("goals_against"),
    )
    second = F.struct(
        F.col("second_player").alias("player"),
        F.col("second_score").alias("goals_for"),
        F.col("first_score").alias("goals_against"),
    )
    return matches.select("match_id", "match_day", F.inline(F.array(first, second)))


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return result_rows(read_table(spark, data_dir, "game_matches"))


def staff_league_table(spark: SparkSession, data_dir: str, points=(3, 1, 0)) -> DataFrame:
    """Standings per employee who played: matches, points (win, draw, loss), goals and difference.

    A match with a NULL score gives no points and NULL goals add nothing.
    """
    win, draw, loss = points
    r = _results(spark, data_dir)
    gf, ga = F.col("goals_for"), F.col("goals_against")
    pts = F.when(gf > ga, win).when(gf == ga, draw).otherwise(loss)
    table = r.groupBy(F.col("player").alias("team_id")).agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum(pts).cast("long").alias("points"),
        F.sum(gf).cast("long").alias("goal_for"),
        F.sum(ga).cast("long").alias("goal_against"),
    )
    staff = read_table(spark, data_dir, "employee").select(F.col("employee_id").alias("team_id"), F.col("name").alias("team_name"))
    return table.join(staff, "team_id").select(
        "team_id",
        "team_name",
        "matches_played",
        "points",
        "goal_for",
        "goal_against",
        (F.col("goal_for") - F.col("goal_against")).alias("goal_diff"),
    )


STAFF_LEAGUE_TABLE_SQL = """
WITH r AS (SELECT first_player AS p, first_score AS gf, second_score AS ga FROM game_matches
           UNION ALL SELECT second_player, second_score, first_score FROM game_matches),
     t AS (SELECT p, count(*) AS mp, sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS pts,
                  sum(gf) AS gf, sum(ga) AS ga FROM r GROUP BY p)
SELECT e.employee_id AS team_id, e.name AS team_name, mp::BIGINT AS matches_played, pts::BIGINT AS points,
       gf::BIGINT AS goal_for, ga::BIGINT AS goal_against, (gf - ga)::BIGINT AS goal_diff
FROM t JOIN employee e ON e.employee_id = t.p
"""


def league_group_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, the participant with the highest total score; the lowest id wins ties and a
    player without any score ranks last.

    The winner is an arg-max aggregate over a struct key, combined map-side, so a big
    department needs no sort.
    """
    totals = _results(spark, data_dir).groupBy("player").agg(F.sum("goals_for").alias("total"))
    staff = (
        read_table(spark, data_dir, "employee")
        .where(F.col("department_id").isNotNull())
        .select(F.col("employee_id").alias("player"), "department_id")
    )
    best = totals.join(staff, "player").groupBy("department_id").agg(
        F.max(F.struct(F.col("total").isNotNull().alias("has"), F.col("total"), (-F.col("player")).alias("neg"))).alias("b")
    )
    return best.select(F.col("department_id").alias("group_id"), (-F.col("b.neg")).alias("player_id"))


LEAGUE_GROUP_WINNERS_SQL = """
WITH r AS (SELECT first_player AS p, first_score AS s FROM game_matches UNION ALL SELECT second_player, second_score FROM game_matches),
     t AS (SELECT p, sum(s) AS total FROM r GROUP BY p),
     j AS (SELECT e.department_id, t.p, row_number() OVER (PARTITION BY e.department_id ORDER BY t.total DESC NULLS LAST, t.p) AS rn
           FROM t JOIN employee e ON e.employee_id = t.p WHERE e.department_id IS NOT NULL)
SELECT department_id AS group_id, p AS player_id FROM j WHERE rn = 1
"""


def _player_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (player, match) with ``won``; a match against oneself counts once and is won
    if either side's score beats the other."""
    r = _results(spark, data_dir)
    won = F.coalesce(F.col("goals_for") > F.col("goals_against"), F.lit(False))
    return r.groupBy("player", "match_id", "match_day").agg(F.max(won).alias("won"))


def longest_win_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's longest run of consecutive calendar days on which it won a match (0 if none)."""
    pm = _player_matches(spark, data_dir)
    win_days = pm.where("won").select("player", "match_day").distinct()
    runs = day_runs(win_days, "match_day", ["player"])
    best = runs.groupBy("player", "run_key").agg(F.count(F.lit(1)).alias("n")).groupBy("player").agg(F.max("n").alias("n"))
    players = pm.select("player").distinct()
    return players.join(best, "player", "left").select(
        F.col("player").alias("player_id"), F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("longest_streak")
    )


LONGEST_WIN_STREAK_SQL = """
WITH r AS (SELECT first_player AS p, match_day AS d, first_score > second_score AS w FROM game_matches
           UNION ALL SELECT second_player, match_day, second_score > first_score FROM game_matches),
     wd AS (SELECT DISTINCT p, d FROM r WHERE w),
     g AS (SELECT p, d - CAST(row_number() OVER (PARTITION BY p ORDER BY d) AS INTEGER) AS k FROM wd),
     s AS (SELECT p, max(n) AS n FROM (SELECT p, k, count(*) AS n FROM g GROUP BY p, k) GROUP BY p)
SELECT pl.p AS player_id, coalesce(s.n, 0)::INTEGER AS longest_streak
FROM (SELECT DISTINCT p FROM r) pl LEFT JOIN s USING (p)
"""


def longest_match_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's longest run of consecutive won matches, ordered by day then match id,
    whatever the days between them (0 if none).

    Matches are numbered by an ordered scan bucketed by day and match-id range, with a
    running count of wins;
    ``position - wins`` counts the losses so far, which is constant along a winning run.
    """
    pm = _player_matches(spark, data_dir)
    scanned = prefix_scan(
        pm,
        order_by=[F.col("match_day"), F.col("match_id")],
        buckets=[F.col("match_day"), id_bucket("match_id")],
        coarse=lambda b: [b[0]],
        partition_by=["player"],
        sums={"wins": F.col("won").cast("long")},
    )
    runs = scanned.where("won").groupBy("player", (F.col("position") - F.col("wins")).alias("k")).agg(
        F.count(F.lit(1)).alias("n")
    )
    best = runs.groupBy("player").agg(F.max("n").alias("n"))
    players = pm.select("player").distinct()
    return players.join(best, "player", "left").select(
        F.col("player").alias("player_id"), F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("longest_streak")
    )


LONGEST_MATCH_STREAK_SQL = """
WITH r AS (SELECT first_player AS p, match_id AS m, match_day AS d, coalesce(first_score > second_score, false) AS w FROM game_matches
           UNION ALL SELECT second_player, match_id, match_day, coalesce(second_score > first_score, false) FROM game_matches),
     pm AS (SELECT p, m, d, bool_or(w) AS w FROM r GROUP BY p, m, d),
     o AS (SELECT p, w, row_number() OVER (PARTITION BY p ORDER BY d, m)
                  - sum(CASE WHEN w THEN 1 ELSE 0 END) OVER (PARTITION BY p ORDER BY d, m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM pm),
     s AS (SELECT p, max(n) AS n FROM (SELECT p, k, count(*) AS n FROM o WHERE w GROUP BY p, k) GROUP BY p)
SELECT pl.p AS player_id, coalesce(s.n, 0)::INTEGER AS longest_streak
FROM (SELECT DISTINCT p FROM r) pl LEFT JOIN s USING (p)
"""
