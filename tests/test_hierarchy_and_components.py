"""Totals below managers and connected components against brute force, with loops and long chains."""

from __future__ import annotations

import random

import pytest

from sparkpatterns.operators.components import connected_components
from sparkpatterns.operators.hierarchy import totals_below
from sparkpatterns.operators.lookups import spread_lookup
from sparkpatterns.plans import calls, staff
from tests.tables import write_tables


def below(parent: dict[int, int | None], value: dict[int, int | None]) -> dict[int, tuple]:
    found: dict[int, set] = {}
    for start in parent:
        seen, at = set(), parent[start]
        while at in parent and at not in seen:
            seen.add(at)
            if at != start:
                found.setdefault(at, set()).add(start)
            at = parent[at]
    direct = {m: sum(1 for e, p in parent.items() if p == m and e != m) for m in found}
    return {m: (direct[m], len(s), sum(value[e] or 0 for e in s)) for m, s in found.items()}


def forest(seed: int) -> dict[int, int | None]:
    pick = random.Random(seed)
    parent = {k: pick.choice([None, 999, k, *range(max(k, 1))]) if k else None for k in range(40)}
    parent |= {100 + k: 101 + k for k in range(45)}  # a chain that ends at an unknown id
    parent |= {200: 201, 201: 202, 202: 200, 203: 201, 204: 203, 205: 204}  # a loop with a tail
    parent |= {300: 301, 301: 300} | {310 + k: 310 + (k + 1) % 17 for k in range(17)}
    parent |= {400 + k: 0 for k in range(300)}  # a popular manager
    return parent


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_totals_below_match_brute_force(spark, seed):
    parent = forest(seed)
    value = {k: None if k % 7 == 3 else k for k in parent}
    nodes = spark.createDataFrame([(k, p, value[k]) for k, p in parent.items()], "id long, parent long, v long")
    got = {r.id: (r.direct, r.below, r.total) for r in totals_below(nodes, "id", "parent", "v").collect()}
    assert got == below(parent, value)


def test_payroll_matches_brute_force_on_real_staff(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = spark.read.parquet(f"{data_root}/{folder}/employee.parquet").collect()
        want = below({r.employee_id: r.manager_id for r in rows}, {r.employee_id: r.salary for r in rows})
        assert {r[0]: tuple(r)[1:] for r in staff.payroll_below_managers(spark, f"{data_root}/{folder}").collect()} == want


def test_nobody_below_anybody(spark):
    nodes = spark.createDataFrame([(1, None, 5), (2, 2, 5), (3, 9, 5)], "id long, parent long, v long")
    assert totals_below(nodes, "id", "parent", "v").count() == 0
    assert totals_below(nodes.limit(0), "id", "parent", "v").count() == 0


def union_find(links) -> dict[int, int]:
    root = {x: x for pair in links for x in pair}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def test_components_match_union_find(spark):
    pick = random.Random(3)
    links = [(pick.randrange(60), pick.randrange(60)) for _ in range(45)] + [(7, 7), (90, 90)]
    links += [(100 + k, 101 + k) for k in range(60)] + [(500, 501 + k) for k in range(200)]
    frame = spark.createDataFrame([*links, (None, 3), (4, None)], "a long, b long")
    assert {r.node: r.component for r in connected_components(frame).collect()} == union_find(links)
    assert connected_components(frame.limit(0)).count() == 0


def test_circles_along_a_chain_of_close_contacts(spark):
    # Each user calls the next four, so neighbours share three others and one chain holds all;
    # three more users call each other but share only one contact.
    rows = [(k, k + step, 1) for k in range(1, 60) for step in (1, 2, 3, 4)] + [(200, 201, 1), (201, 202, 1), (202, 200, 1), (5, 5, 1), (7, None, 1)]
    folder = write_tables(spark, {"calls": rows + rows[:40]})
    swapped = write_tables(spark, {"calls": [(b, a, d) for a, b, d in rows if b is not None]})
    contacts = {}
    for a, b, _ in rows:
        if b is not None and a != b:
            contacts.setdefault(a, set()).add(b)
            contacts.setdefault(b, set()).add(a)
    close = [(a, b) for a in contacts for b in contacts[a] if a < b and len(contacts[a] & contacts[b]) >= 3]
    circle = union_find(close)
    want = {(u, c, sum(1 for x in circle.values() if x == c)) for u, c in circle.items()}
    assert len(circle) > 50
    for data in (folder, swapped):
        assert {tuple(r) for r in calls.calling_circles(spark, data).collect()} == want


def test_a_key_with_most_rows_is_joined_by_many_tasks(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, id, 1) as key")
    table = spark.range(20_000).selectExpr("id as key", "id * 2 as twice")
    joined = spread_lookup(rows, table, "key", by="id")
    assert joined.where("twice = key * 2").count() == 20_000
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(key" in plan and "_part" in plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r[1] for r in spread_lookup(rows, table, "key", by="id").selectExpr("spark_partition_id() as p").groupBy("p").count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 10_000


def test_hub_edges_are_divided_on_their_way_to_its_degree(spark, data_root):
    plan = calls.call_pair_common_contacts(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("_part#") >= 4
