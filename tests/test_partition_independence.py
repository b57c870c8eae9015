"""Order-sensitive queries give the same rows whatever the shuffle partitioning."""

from __future__ import annotations

import os

import pytest

from sparkpatterns.plans import activity, league, staff
from tests.compare import normalise

QUERIES = [
    staff.median_salary_rows,
    staff.tiered_hiring_budget,
    league.longest_match_streak,
    activity.weighted_median_games,
]


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_same_rows_for_any_partition_count(spark, data_root, fn):
    folder = os.path.join(data_root, "odd")
    conf = spark.conf
    saved = {k: conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    results = []
    try:
        for parts, adaptive in (("1", "false"), ("37", "false"), ("8", "true")):
            conf.set("spark.sql.shuffle.partitions", parts)
            conf.set("spark.sql.adaptive.enabled", adaptive)
            results.append(normalise(fn(spark, folder).collect()))
    finally:
        for k, v in saved.items():
            conf.set(k, v)
    assert results[0] == results[1] == results[2]
