"""Properties that hold for any input: totals add up, reshaping round-trips, coverage is exact."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sparkpatterns.plans import activity, calls, staff


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_headcount_squares_sum_per_group(spark, folder):
    emp = _table(spark, folder, "employee").select("employee_id", "department_id")
    sizes = Counter(r.department_id for r in emp.collect())
    got = staff.department_headcount(spark, folder).join(emp, "employee_id")
    per_group = defaultdict(int)
    for r in got.collect():
        per_group[r.department_id] += r.team_size
    assert per_group == {k: v * v for k, v in sizes.items()}
    assert got.count() == emp.count()


def test_histogram_counts_every_visit(spark, folder):
    visits = _table(spark, folder, "activity").select("player_id", "event_date").distinct().count()
    hist = activity.orders_per_visit_histogram(spark, folder).collect()
    assert sum(r.visits_count for r in hist) == visits
    assert sorted(r.transactions_count for r in hist) == list(range(len(hist)))


def test_callee_counts_sum_to_calls_with_a_caller(spark, folder):
    with_caller = _table(spark, folder, "calls").where(F.col("from_id").isNotNull()).count()
    assert sum(r.followers_count for r in calls.callee_counts(spark, folder).collect()) == with_caller


def test_bands_cover_every_employee(spark, folder):
    got = staff.salary_bands(spark, folder).collect()
    assert len(got) == 3
    assert sum(r.accounts_count for r in got) == _table(spark, folder, "employee").count()


def test_raising_the_report_threshold_never_adds_rows(spark, folder):
    five = {tuple(r) for r in staff.managers_with_reports(spark, folder, 5).collect()}
    six = {tuple(r) for r in staff.managers_with_reports(spark, folder, 6).collect()}
    assert six <= five


def test_department_lookup_keeps_every_employee(spark, folder):
    assert staff.employee_with_department(spark, folder).count() == _table(spark, folder, "employee").count()


def test_swap_keeps_the_names(spark, folder):
    before = Counter(r.name for r in _table(spark, folder, "department").collect())
    after = Counter(r.name for r in staff.swap_adjacent_departments(spark, folder).collect())
    assert before == after
