"""Seeded random checks of the reusable operators against plain windows or brute force."""

from __future__ import annotations

import random
from fractions import Fraction
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkpatterns.functions.numeric import exact_mean_key, half_up_ratio
from sparkpatterns.operators.graphs import common_neighbour_counts, undirected_edges
from sparkpatterns.operators.intervals import merge_intervals
from sparkpatterns.operators.ordered import consecutive_runs, id_bucket, prefix_scan
from sparkpatterns.operators.spines import integer_spine


@pytest.mark.parametrize("width,coarse", [(1, None), (3, None), (50, None), (1 << 16, None), (1, 7), (3, 2), (50, 1)])
def test_prefix_scan_equals_window(spark, width, coarse):
    rnd = random.Random(width)
    data = [
        (rnd.choice([None, 1, 2, 3]), i, rnd.choice([None, rnd.randint(-5, 20)]))
        for i in rnd.sample(range(1000), 300)
    ]
    df = spark.createDataFrame(data, "g BIGINT, id BIGINT, v BIGINT")
    two_level = None if coarse is None else (lambda b: [F.floor(b[0] / coarse)])
    got = prefix_scan(
        df, [F.col("id")], [id_bucket("id", width)], ["g"], {"run": F.col("v")}, coarse=two_level
    )
    w = Window.partitionBy("g").orderBy("id")
    want = df.select(
        "g", "id", "v",
        F.row_number().over(w).cast("long").alias("position"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_consecutive_runs_match_brute_force(spark):
    rnd = random.Random(7)
    ids = sorted(rnd.sample(range(-50, 400), 200))
    df = spark.createDataFrame([(i,) for i in ids], "id BIGINT")
    got = consecutive_runs(df, "id", width=16).groupBy("run_key").agg(F.min("id"), F.max("id")).drop("run_key")
    runs, start = [], ids[0]
    for a, b in zip(ids, ids[1:] + [None]):
        if b != a + 1:
            runs.append((start, a))
            start = b
    assert sorted(map(tuple, got.collect())) == runs


def test_merge_intervals_is_idempotent_and_covers_the_union(spark):
    rnd = random.Random(3)
    data = []
    for _ in range(300):
        s = rnd.randint(0, 200)
        data.append((rnd.randint(1, 4), s, s + rnd.randint(0, 6)))
    df = spark.createDataFrame(data, "k BIGINT, s BIGINT, e BIGINT")
    once = merge_intervals(df, ["k"], "s", "e", "s", "e")
    twice = merge_intervals(once, ["k"], "s", "e", "s", "e")
    a, b = sorted(map(tuple, once.collect())), sorted(map(tuple, twice.collect()))
    assert a == b
    for k in range(1, 5):
        periods = [(s, e) for kk, s, e in a if kk == k]
        for (s1, e1), (s2, e2) in zip(periods, periods[1:]):
            assert e1 < s2
        covered = {x * 2 for s, e in periods for x in range(s, e + 1)} | {x * 2 + 1 for s, e in periods for x in range(s, e)}
        want = {x * 2 for kk, s, e in data if kk == k for x in range(s, e + 1)} | {
            x * 2 + 1 for kk, s, e in data if kk == k for x in range(s, e)}
        assert covered == want


def test_integer_spine_blocks(spark):
    df = spark.createDataFrame([(1, 10), (2, 0), (3, None), (4, 1)], "k BIGINT, n BIGINT")
    got = integer_spine(df, ["k"], "n", block=3)
    assert sorted(map(tuple, got.collect())) == [(1, i) for i in range(1, 11)] + [(4, 1)]


def test_common_neighbours_match_brute_force(spark):
    rnd = random.Random(11)
    raw = [(rnd.randint(0, 40), rnd.randint(0, 40)) for _ in range(400)] + [(0, i) for i in range(1, 41)]
    df = spark.createDataFrame(raw, "a BIGINT, b BIGINT")
    got = {(r.u, r.v): r.common for r in common_neighbour_counts(undirected_edges(df, "a", "b")).collect()}
    adj = {}
    for a, b in raw:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    want = {}
    for a in adj:
        for b in adj[a]:
            if a < b and len(adj[a] & adj[b]) > 0:
                want[(a, b)] = len(adj[a] & adj[b])
    assert got == want


def test_half_up_ratio_is_exact(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randint(-10**12, 10**12), rnd.randint(1, 10**7)) for _ in range(300)] + [(1, 8), (-1, 8), (57, 200), (0, 3)]
    df = spark.createDataFrame(pairs, "n BIGINT, d BIGINT")
    got = df.select("n", "d", half_up_ratio(F.col("n"), F.col("d"), scale=3, precision=25).alias("r")).collect()
    for n, d, r in got:
        q = (Decimal(abs(n)) / Decimal(d)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
        assert r == (q if n >= 0 else -q)
    assert df.select(half_up_ratio(F.lit(1), F.lit(0))).first()[0] is None


def test_exact_mean_key_orders_close_fractions(spark):
    pairs = [(10**9, 10**9 - 1), (10**9 + 1, 10**9), (7, 3), (14, 6), (-5, 2), (-3, 1), (0, 4)]
    df = spark.createDataFrame(pairs, "s BIGINT, c BIGINT")
    keys = {(s, c): k for s, c, k in df.select("s", "c", exact_mean_key(F.col("s"), F.col("c"))).collect()}
    ordered = sorted(pairs, key=lambda p: keys[p])
    assert ordered == sorted(pairs, key=lambda p: Fraction(*p))
    assert keys[(7, 3)] == keys[(14, 6)]
