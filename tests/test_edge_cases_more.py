"""More hand-built inputs with hand-derived answers, one rule of a query per test."""

from __future__ import annotations

import datetime as dt

from sparkpatterns.plans import activity, calls, league, staff
from tests.tables import write_tables
from tests.test_edge_cases import d, emp, rows, ts


def user(uid, name="u", role="client", banned="No", joined=None, brand=None):
    return (uid, name, role, banned, joined or d(1), brand)


def trip(tid, client, driver, status="completed", day=None, dist=None, dur=None):
    return (tid, client, driver, 1, status, day or d(1), dist, dur)


def pay(pid, country="US", state="approved", amount=1, day=None, arrived=None):
    return (pid, country, state, amount, day or d(1), arrived or ts(1))


def test_single_row_day_is_extreme(spark):
    act = [(1, 1, d(1), 5), (2, 1, d(2), 1), (3, 1, d(2), 2), (3, 2, d(2), 2), (4, 1, d(2), 3)]
    folder = write_tables(spark, {"activity": act, "app_users": [user(3, "Cara")]})
    assert rows(activity.never_extreme_players(spark, folder)) == [(3, "Cara")]


def test_league_table_with_null_scores(spark):
    games = [(1, 1, 2, 2, 1, d(1)), (2, 1, 2, 1, 1, d(2)), (3, 1, 3, None, None, d(3)), (4, 9, 1, 0, 5, d(4))]
    staff_rows = [emp(1, "Ann"), emp(2, "Bo"), emp(3, "Cy")]
    folder = write_tables(spark, {"game_matches": games, "employee": staff_rows})
    assert rows(league.staff_league_table(spark, folder)) == [
        (1, "Ann", 4, 7, 8, 2, 6), (2, "Bo", 2, 1, 2, 3, -1), (3, "Cy", 1, 0, None, None, None)]


def test_department_lookups_and_headcount(spark):
    staff_rows = [emp(1, dept=1, mgr=None), emp(2, dept=25, mgr=1), emp(3, dept=None, mgr=1), emp(4, dept=None, mgr=77)]
    folder = write_tables(spark, {"employee": staff_rows, "department": [(1, "Ops", "x")]})
    assert rows(staff.employee_with_department(spark, folder)) == [
        (1, "x", 1, "Ops"), (2, "x", 25, None), (3, "x", None, None), (4, "x", None, None)]
    assert rows(staff.department_headcount(spark, folder)) == [(1, 1), (2, 1), (3, 2), (4, 2)]
    assert rows(staff.managers_with_reports(spark, folder, min_reports=2)) == [(1, "x")]
    assert rows(staff.managers_with_reports(spark, folder, min_reports=3)) == []


def test_callee_counts_and_hub(spark):
    folder = write_tables(spark, {"calls": [(1, 2, 1), (3, 2, 1), (2, 2, 1), (4, None, 1), (5, 1, 1)]})
    assert rows(calls.callee_counts(spark, folder)) == [(1, 1), (2, 3), (None, 1)]
    assert rows(calls.most_connected_user(spark, folder)) == [(2, 4)]
    assert rows(calls.most_connected_user(spark, write_tables(spark, {}))) == []


def test_bonus_rule(spark):
    staff_rows = [emp(1, "Mia", salary=10), emp(3, "ann", salary=20), emp(4, "Bob", salary=30), emp(5, "Zed"),
                  emp(7, "", salary=40)]
    folder = write_tables(spark, {"employee": staff_rows})
    assert rows(staff.employee_bonus(spark, folder)) == [(1, 0), (3, 20), (4, 0), (5, None), (7, 40)]
