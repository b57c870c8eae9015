"""Hand-built inputs with hand-derived answers: empty groups, NULLs, ties, repeats and gaps."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sparkpatterns.plans import activity, calls, league, staff
from tests.tables import write_tables


def d(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def ts(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n, 12, 0)


class _Sorted(list):
    """A row list that compares equal to any list with the same rows in any order."""

    def __eq__(self, other):
        return sorted(self, key=repr) == sorted(other, key=repr)


def rows(df):
    return _Sorted(tuple(r) for r in df.collect())


def emp(eid, name="x", salary=None, dept=None, mgr=None, exp=None, cond=None):
    return (eid, name, salary, dept, mgr, exp, d(1), cond)


def line(order_id, line_no, customer, product, day, qty=1, price="1.00", platform="desktop",
         warehouse="store1", n_lines=1, pref=None):
    return (order_id, line_no, n_lines, customer, product, day, pref, qty, Decimal(price), platform, warehouse)


def test_install_retention_cohorts(spark):
    act = [(1, 1, d(1), 1), (1, 2, d(1), 1), (1, 1, d(2), 1), (2, 1, d(1), 1), (2, 1, d(3), 1), (3, 1, d(2), 1)]
    folder = write_tables(spark, {"activity": act})
    assert rows(activity.daily_install_retention(spark, folder)) == [
        (d(1), 2, Decimal("0.50")), (d(2), 1, Decimal("0.00"))]
    assert rows(activity.next_day_retention(spark, folder)) == [(Decimal("0.33"),)]


def test_retention_of_empty_activity_is_null(spark):
    folder = write_tables(spark, {})
    assert rows(activity.next_day_retention(spark, folder)) == [(None,)]
    assert rows(activity.orders_per_visit_histogram(spark, folder)) == [(0, 0)]


def test_weighted_median_from_frequencies(spark):
    act = [(1, 1, d(1), 1), (1, 2, d(1), 1), (2, 1, d(1), 5), (3, 1, d(1), 9), (3, 1, d(1), 9)]
    folder = write_tables(spark, {"activity": act})
    assert rows(activity.weighted_median_games(spark, folder)) == [(Decimal("3.0"),)]


def test_orders_per_visit_histogram_fills_empty_buckets(spark):
    folder = write_tables(spark, {
        "activity": [(1, 1, d(1), 1), (2, 1, d(2), 1)],
        "shop_orders": [line(o, 1, 2, 1, d(2)) for o in (10, 11, 12)] + [line(12, 1, 2, 1, d(2))],
    })
    assert rows(activity.orders_per_visit_histogram(spark, folder)) == [(0, 1), (1, 0), (2, 0), (3, 1)]


def test_nth_highest_salary(spark):
    folder = write_tables(spark, {"employee": [emp(1, salary=90), emp(2, salary=90), emp(3, salary=80), emp(4)]})
    assert rows(staff.nth_highest_salary(spark, folder, 2)) == [(80,)]
    assert rows(staff.nth_highest_salary(spark, folder, 3)) == [(None,)]
    with pytest.raises(ValueError):
        staff.nth_highest_salary(spark, folder, 0)


def test_top3_keeps_ties_without_skipping_ranks(spark):
    folder = write_tables(spark, {
        "employee": [emp(i, salary=s, dept=1) for i, s in enumerate([9, 9, 8, 7, 6], start=1)],
        "department": [(1, "D", "x")],
    })
    assert sorted(r[3] for r in staff.department_top3_salaries(spark, folder).collect()) == [7, 8, 9, 9]


def test_median_rows_odd_and_even_groups(spark):
    staff_rows = [emp(i, salary=s, dept=1) for i, s in zip(range(1, 5), [1, 2, 3, 4])]
    staff_rows += [emp(i, salary=s, dept=None) for i, s in zip(range(11, 16), [1, 2, 3, 4, 5])]
    folder = write_tables(spark, {"employee": staff_rows})
    assert rows(staff.median_salary_rows(spark, folder)) == [(2, 1, 2), (3, 1, 3), (13, None, 3)]


def test_tiered_budget(spark):
    cands = [emp(1, salary=80000, exp="Senior"), emp(2, salary=30000, exp="Junior"),
             emp(3, salary=40000, exp="Junior"), emp(4, salary=50000, exp="Junior"), emp(5, exp="Junior")]
    folder = write_tables(spark, {"employee": cands})
    assert [tuple(r) for r in staff.tiered_hiring_budget(spark, folder).collect()] == [("Senior", 0), ("Junior", 2)]


def test_tiered_budget_cuts_a_tied_group(spark):
    cands = [emp(i, salary=20000, exp="Senior") for i in range(1, 5)] + [emp(9, salary=10000, exp="Junior")]
    folder = write_tables(spark, {"employee": cands})
    assert [tuple(r) for r in staff.tiered_hiring_budget(spark, folder).collect()] == [("Senior", 3), ("Junior", 1)]


def test_salary_bands_include_empty_and_null(spark):
    folder = write_tables(spark, {"employee": [emp(1, salary=19999), emp(2, salary=20000), emp(3, salary=50000), emp(4)]})
    assert rows(staff.salary_bands(spark, folder)) == [("Average Salary", 3), ("High Salary", 0), ("Low Salary", 1)]


def test_swap_keeps_odd_last(spark):
    folder = write_tables(spark, {"department": [(1, "a", "x"), (2, "b", "x"), (3, "c", "x")]})
    assert rows(staff.swap_adjacent_departments(spark, folder)) == [(1, "b"), (2, "a"), (3, "c")]


def test_condition_prefix_is_token_start_and_case_sensitive(spark):
    staff_rows = [emp(1, cond="DIAB17"), emp(2, cond="X DIAB12"), emp(3, cond="XDIAB1"), emp(4, cond="diab1"), emp(5)]
    folder = write_tables(spark, {"employee": staff_rows})
    assert sorted(r[0] for r in rows(staff.employees_with_condition_prefix(spark, folder))) == [1, 2]


def test_reporting_chain_with_loop_and_unknown_manager(spark):
    staff_rows = [emp(1), emp(2, mgr=1), emp(3, mgr=2), emp(4, mgr=3), emp(5, mgr=99),
                  emp(6, mgr=7), emp(7, mgr=6), emp(8, mgr=6)]
    folder = write_tables(spark, {"employee": staff_rows})
    assert rows(staff.reporting_chain_depth(spark, folder)) == [
        (1, 0, 1), (2, 1, 1), (3, 2, 1), (4, 3, 1), (5, 0, 5), (6, None, None), (7, None, None), (8, None, None)]


def test_call_pairs_and_null_ends(spark):
    folder = write_tables(spark, {"calls": [(1, 2, 10), (2, 1, 5), (3, None, 7)]})
    assert rows(calls.call_pair_totals(spark, folder)) == [(1, 2, 2, 15), (None, None, 1, 7)]


def test_common_contacts_on_complete_graphs(spark):
    k5 = [(a, b, 1) for a in range(1, 6) for b in range(1, 6) if a < b]
    k4 = [(a, b, 1) for a in range(11, 15) for b in range(11, 15) if a < b]
    folder = write_tables(spark, {"calls": k5 + k4 + [(b, a, 1) for a, b, _ in k5] + [(1, 1, 1)]})
    got = rows(calls.call_pair_common_contacts(spark, folder))
    assert got == sorted(((a, b, 3) for a, b, _ in k5), key=repr)


def test_win_streaks_by_day_and_by_match(spark):
    games = [(1, 1, 2, 3, 0, d(1)), (2, 1, 2, 3, 0, d(2)), (3, 2, 1, 0, 3, d(5)), (4, 1, 2, None, None, d(6))]
    folder = write_tables(spark, {"game_matches": games})
    assert rows(league.longest_win_streak(spark, folder)) == [(1, 2), (2, 0)]
    assert rows(league.longest_match_streak(spark, folder)) == [(1, 3), (2, 0)]


def test_group_winner_prefers_scores_then_lowest_id(spark):
    games = [(1, 1, 2, 3, 3, d(1)), (2, 3, 4, None, None, d(1))]
    staff_rows = [emp(1, dept=1), emp(2, dept=1), emp(3, dept=2), emp(4, dept=2)]
    folder = write_tables(spark, {"game_matches": games, "employee": staff_rows})
    assert rows(league.league_group_winners(spark, folder)) == [(1, 1), (2, 3)]
