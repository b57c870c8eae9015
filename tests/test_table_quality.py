"""The table quality report against plain SQL, column by column, and hot names side by side."""

from __future__ import annotations

import datetime as dt

from sparkpatterns.plans import activity
from sparkpatterns.plans.quality import REFERENCES, table_quality_report
from tests.compare import assert_same_rows
from tests.conftest import duckdb_over
from tests.tables import write_tables


def column_sql(table: str, column: str, reference: tuple[str, str] | None) -> str:
    orphans = f"(SELECT count({column}) FROM {table} WHERE {column} NOT IN (SELECT {reference[1]} FROM {reference[0]}))" if reference else "NULL::BIGINT"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count, {orphans} AS orphan_count
FROM {table}"""


def test_report_matches_sql_also_for_empty_tables(spark, data_root):
    day = dt.date(2024, 1, 1)
    built = write_tables(spark, {"activity": [(1, 1, day, 2), (1, 1, day, 2), (None, 1, day, None)], "app_users": [(2, "A", None, "No", day, None)]})
    for folder in (f"{data_root}/odd", built):
        columns = [(t, c) for t in REFERENCES for c in spark.read.parquet(f"{folder}/{t}.parquet").columns]
        sql = "\nUNION ALL".join(column_sql(t, c, REFERENCES[t].get(c)) for t, c in columns)
        assert_same_rows(table_quality_report(spark, folder), duckdb_over(folder), sql)


def test_players_without_a_games_count_are_never_extreme(spark):
    day = dt.date(2024, 1, 1)
    folder = write_tables(spark, {"activity": [(1, 1, day, None), (2, 1, day, 5), (3, 1, day, 1), (4, 1, day, 3)]})
    assert sorted(r.player_id for r in activity.never_extreme_players(spark, folder).collect()) == [1, 4]
