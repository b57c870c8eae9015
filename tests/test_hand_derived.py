"""Results worked out by hand for small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from sparkpatterns.operators.cohorts import cohort_returns
from sparkpatterns.plans import activity, staff
from tests.tables import write_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def day(k: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=k)


def employees(spark, pay):
    return write_tables(spark, {"employee": [(i, f"e{i}", s, d, None, None, None, None) for i, (d, s) in enumerate(pay, 1)]})


def test_quartiles_with_ties_and_a_null_department(spark):
    folder = employees(spark, [(1, 500)] * 4 + [(None, 900), (2, 100), (2, None), (2, 300)])
    assert rows(staff.department_salary_quartiles(spark, folder)) == sorted(
        [(k, 1, q, 500) for q in (1, 2, 3) for k in (q, q + 1)]
        + [(5, None, q, 900) for q in (1, 2, 3)]
        + [(6, 2, 1, 100), (6, 2, 2, 100), (8, 2, 2, 300), (8, 2, 3, 300)],
        key=str,
    )
    assert rows(staff.median_salary_rows(spark, folder)) == sorted(
        [(2, 1, 500), (3, 1, 500), (5, None, 900), (6, 2, 100), (8, 2, 300)], key=str
    )


def test_headcount_with_a_dominant_department(spark):
    folder = employees(spark, [(1, 1)] * 90 + [(2, 1)] * 3 + [(None, 1)] * 2)
    assert rows(staff.department_headcount(spark, folder)) == sorted(
        [(k, 90) for k in range(1, 91)] + [(k, 3) for k in (91, 92, 93)] + [(94, 2), (95, 2)], key=str
    )


def test_retention_is_unknown_before_the_day_has_come(spark):
    log = [(1, 1, day(0), 1), (1, 1, day(1), 1), (1, 2, day(7), 1), (2, 1, day(0), 1), (3, 1, day(7), 1)]
    got = rows(activity.retention_curve(spark, write_tables(spark, {"activity": log})))
    assert [(d, n, *(None if x is None else float(x) for x in r)) for d, n, *r in got] == [
        (day(0), 2, 0.5, 0.5, None),
        (day(7), 1, None, None, None),
    ]


def test_player_days_are_shuffled_once(spark):
    log = spark.createDataFrame([(1, day(0)), (1, day(1))], "p long, d date")
    plan = cohort_returns(log, "p", "d", (1, 7))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 1 and rows(cohort_returns(log, "p", "d", (1, 7))) == [(1, day(0), True, False)]
