"""Queries without a SQL statement of their result, checked against brute force on real tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sparkpatterns.plans import activity, staff


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_daily_active_players_within_bounds(spark, folder):
    act = spark.read.parquet(os.path.join(folder, "activity.parquet"))
    exact = {r[0]: r[1] for r in act.select("event_date", "player_id").distinct().groupBy("event_date").count().collect()}
    got = {r.event_date: r.active_players for r in activity.approx_daily_active_players(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_approx_median_rank_bound(spark, folder):
    emp = spark.read.parquet(os.path.join(folder, "employee.parquet")).select("department_id", "salary").collect()
    groups = defaultdict(list)
    for dept, sal in emp:
        if sal is not None:
            groups[dept].append(sal)
    got = {r.department_id: r.median_salary for r in staff.approx_department_median_salary(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for dept, values in groups.items():
        values.sort()
        c = len(values)
        m = got[dept]
        ranks = [i + 1 for i, v in enumerate(values) if v == m]
        assert ranks, "median must be a present salary"
        assert any(abs(r - c / 2) <= 0.01 * c + 1 for r in ranks)


def _chain_brute_force(links: dict) -> dict:
    out = {}
    for start in links:
        seen, node, depth = {start}, start, 0
        while True:
            parent = links[node]
            if parent is None or parent not in links:
                out[start] = (depth, node)
                break
            if parent in seen:
                out[start] = (None, None)
                break
            seen.add(parent)
            node, depth = parent, depth + 1
    return out


def test_reporting_chain_depth_brute_force(spark, folder):
    links = {
        r.employee_id: r.manager_id
        for r in spark.read.parquet(os.path.join(folder, "employee.parquet")).select("employee_id", "manager_id").collect()
    }
    expected = _chain_brute_force(links)
    got = {r.employee_id: (r.depth, r.top_id) for r in staff.reporting_chain_depth(spark, folder).collect()}
    assert got == expected


def test_weekly_active_players_within_bounds(spark, folder):
    act = spark.read.parquet(os.path.join(folder, "activity.parquet"))
    weeks = act.select(F.date_trunc("week", "event_date").cast("date").alias("w"), "player_id").distinct()
    exact = {r[0]: r[1] for r in weeks.groupBy("w").count().collect()}
    got = {r.week_start: r.active_players for r in activity.weekly_active_players(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for week, n in exact.items():
        assert abs(got[week] - n) <= 0.05 * n
        if n <= 100:
            assert got[week] == n


def test_daily_sketches_carry_the_daily_estimate(spark, folder):
    sketches = {r.event_date: r.active_players for r in activity.daily_player_sketches(spark, folder).collect()}
    daily = {r.event_date: r.active_players for r in activity.approx_daily_active_players(spark, folder).collect()}
    assert sketches == daily
