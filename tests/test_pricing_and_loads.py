"""List prices, price periods, overlaps and repeatable loads against day-by-day brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from sparkpatterns.loads.payments import add_payments, load_clean_payments, read_clean_payments
from sparkpatterns.loads.prices import add_price_changes, price_history
from sparkpatterns.operators.asof import as_of
from sparkpatterns.operators.intervals import overlapping_pairs
from sparkpatterns.plans import customers, pricing
from sparkpatterns.sources.storage import fresh_folder
from tests.tables import write_tables

DAY = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def line(order_id, line_no, product, on, qty=1, price="10.00", pref=None, customer=1):
    return (order_id, line_no, 1, customer, product, on, pref, qty, Decimal(price), "mobile", "store1")


def listed(changes, product, on) -> Decimal:
    """The list price of a product on a day, found by looking at every change."""
    upto = [c for c in changes if c[0] == product and c[2] <= on]
    latest = [c[1] for c in upto if c[2] == max(c[2] for c in upto) and c[1] is not None] if upto else []
    return max(latest, default=Decimal(10))


def random_changes(seed: int) -> list[tuple]:
    pick = random.Random(seed)
    prices = [None, Decimal("10.00"), Decimal("8.50"), Decimal("12.25")]
    changes = [(pick.randrange(4), pick.choice(prices), day(pick.randrange(60))) for _ in range(60)]
    return changes + changes[:7]


def test_every_line_is_compared_with_the_price_of_its_day(spark):
    changes = random_changes(5)
    pick = random.Random(6)
    lines = [line(k, 1, pick.randrange(6), day(pick.randrange(-5, 70)), pick.choice([-1, 1, 3]), pick.choice(["10.00", "8.50", "9"])) for k in range(200)]
    folder = write_tables(spark, {"shop_orders": lines + lines[:20], "price_changes": changes})
    want: dict = {}
    for r in lines:
        price, cell = listed(changes, r[4], r[5]), want.setdefault((r[5].strftime("%Y-%m"), r[4]), [0, 0, 0, 0])
        for k, more in enumerate((1, r[8] != price, r[7] * r[8], r[7] * price)):
            cell[k] += more
    got = {(r.month, r.product_id): list(r)[2:] for r in pricing.list_price_audit(spark, folder).collect()}
    assert got == {k: [*v, v[2] - v[3]] for k, v in want.items()}


def test_refunds_match_a_look_at_every_day(spark):
    changes = random_changes(7)
    pick = random.Random(8)
    lines = []
    for k in range(150):
        on = pick.randrange(-5, 60)
        lines.append(line(k, 1, pick.randrange(6), day(on), pick.choice([0, 1, 2]), pick.choice(["10.00", "8.50", "11"]), pick.choice([None, day(on - 1), day(on), day(on + 40)])))
    folder = write_tables(spark, {"shop_orders": lines, "price_changes": changes})
    want = {}
    for r in lines:
        if r[6] and r[7] > 0:
            prices = [listed(changes, r[4], r[5] + dt.timedelta(days=n)) for n in range((r[6] - r[5]).days + 1)]
            cheaper = [p for p in prices if p < r[8]]
            if cheaper:
                want[r[0]] = (1, min(cheaper), len(cheaper), r[7] * (r[8] - min(cheaper)))
    assert want
    assert {r[0]: tuple(r)[1:] for r in pricing.price_drop_refunds(spark, folder).collect()} == want


def test_each_day_lies_in_one_period_with_its_price(spark):
    changes = random_changes(9)
    folder = write_tables(spark, {"price_changes": changes})
    periods = price_history(spark, folder).collect()
    for product in {c[0] for c in changes}:
        own = sorted((r for r in periods if r.product_id == product), key=lambda r: r.valid_from or dt.date.min)
        assert own[0].valid_from is None and own[-1].valid_to is None
        assert all(a.price != b.price and a.valid_to + dt.timedelta(days=1) == b.valid_from for a, b in zip(own, own[1:]))
        for n in range(-3, 70):
            holds = [r.price for r in own if (r.valid_from or dt.date.min) <= day(n) <= (r.valid_to or dt.date.max)]
            assert holds == [listed(changes, product, day(n))]


def test_back_dated_and_repeated_changes_correct_the_periods(spark):
    changes = random_changes(10)
    schema = "product_id long, new_price decimal(10,2), change_date date"
    whole = price_history(spark, write_tables(spark, {"price_changes": changes}))
    want = {tuple(r) for r in whole.collect()}
    late_first = sorted(changes, key=lambda c: c[2], reverse=True)
    folder = fresh_folder(spark, "prices-test")
    for part in (late_first[:20], late_first[20:], late_first[10:30]):
        add_price_changes(spark.createDataFrame(part, schema), folder)
    again = price_history(spark, write_tables(spark, {"price_changes": changes[:5]}), folder)
    assert {tuple(r) for r in again.collect()} == want and again.count() == len(want)


def payment(k, country, month=1, state="approved"):
    # made-up payments
    return (k, country, state, k * 10, dt.date(2024, month, 3), dt.datetime(2024, month, 4, k % 24))


def test_payments_load_the_same_in_one_run_or_several(spark):
    rows = [payment(k, [" de", "US ", "us", None, "  ", ""][k % 6], 1 + k % 3) for k in range(60)]
    folder = write_tables(spark, {"payments": rows + rows[:9]})
    accepted = {(r.id, r.month, r.country) for r in load_clean_payments(spark, folder).collect()}
    assert accepted == {(k, f"2024-0{1 + k % 3}", ["DE", "US", "US"][k % 6]) for k in range(60) if k % 6 < 3}

    raw = spark.read.parquet(f"{folder}/payments.parquet")
    table = fresh_folder(spark, "payments-test")
    for part in ("id >= 40", "id < 45", "id >= 40", "true"):
        add_payments(raw.where(part), table)
    found = read_clean_payments(spark, table)
    assert found.count() == len(accepted) and {(r.id, r.month, r.country) for r in found.collect()} == accepted
    aside = [r.id for r in read_clean_payments(spark, table, "quarantine").collect()]
    assert sorted(aside) == [k for k in range(60) if k % 6 >= 3]


def test_a_load_that_broke_off_can_be_repeated(spark, monkeypatch):
    from sparkpatterns.loads import payments as loads

    rows = [payment(k, None if k % 4 == 0 else "SE") for k in range(20)]
    raw = spark.read.parquet(f"{write_tables(spark, {'payments': rows})}/payments.parquet")
    table, append = fresh_folder(spark, "payments-test"), loads.append_missing

    def breaks(new, path, *rest):
        if path.endswith("quarantine"):
            raise OSError("made-up failure between the two tables")
        append(new, path, *rest)

    monkeypatch.setattr(loads, "append_missing", breaks)
    try:
        add_payments(raw, table)
    except OSError:
        pass
    monkeypatch.undo()
    add_payments(raw, table)
    assert read_clean_payments(spark, table).count() == 15
    assert read_clean_payments(spark, table, "quarantine").count() == 5


def test_values_are_carried_over_many_empty_stretches(spark):
    log = spark.createDataFrame([("a", 3, 30), ("a", 4, 40), ("b", 50, 500), (None, 7, 70)], "k string, at int, v int")
    points = spark.createDataFrame([(k, at) for k in ("a", "b", "c", None) for at in range(0, 120, 3)], "k string, at int")
    got = {(r.k, r["at"]): r.v for r in as_of(points, log, ["k"], "at", "v", F.floor(F.col("at") / 10)).collect()}

    def want(k, at):
        if k == "a":
            return None if at < 3 else 30 if at < 4 else 40
        return {"b": 500 if at >= 50 else None, "c": None, None: 70 if at >= 7 else None}[k]

    assert got == {(k, at): want(k, at) for k in ("a", "b", "c", None) for at in range(0, 120, 3)}


def test_overlaps_match_brute_force_without_nested_loops(spark):
    pick = random.Random(2)

    def spans(n):
        found = [(k, pick.randrange(3), pick.randrange(200), pick.choice([0, 1, 30, 120, -2])) for k in range(n)]
        return [(k, key, day(a), day(a + size)) for k, key, a, size in found] + [(n, None, DAY, DAY), (n + 1, 1, None, DAY)]

    one, other = spans(60), spans(50)
    left = spark.createDataFrame(one, "x long, key long, a date, b date")
    right = spark.createDataFrame(other, "y long, key long, c date, d date")
    pairs = overlapping_pairs(left, right, "key", ("a", "b"), ("c", "d"), days=16)
    want = sorted(
        (x, y) for x, k, a, b in one for y, m, c, d in other
        if None not in (k, m, a, c) and k == m and a <= b and c <= d and a <= d and c <= b
    )
    assert sorted((r.x, r.y) for r in pairs.collect()) == want
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_one_very_large_order_pairs_its_products_once(spark):
    lines = [line(1, k, k % 90, DAY) for k in range(5000)] + [line(2, 1, 3, DAY), line(2, 2, 4, DAY, -1), line(3, 1, 3, DAY)]
    got = {(r[0], r[1]): (r[2], r[3]) for r in customers.products_bought_together(spark, write_tables(spark, {"shop_orders": lines})).collect()}
    assert len(got) == 90 * 89 // 2
    assert got[3, 4] == (2, 2 * 3 / (3 * 2)) and got[0, 1] == (1, 3.0)


def test_profiles_shuffle_once_after_the_tables_meet(spark, data_root):
    plan = customers.user_profile(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("Union")]
    assert above.count("Exchange") == 1 and "Join" not in above


def test_profiles_add_up_facts_without_sorting_them(spark, data_root):
    plan = customers.user_profile(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    facts = plan[plan.index("Union") :]
    assert "HashAggregate" in facts and "SortAggregate" not in facts and "Sort [" not in facts


def test_all_cohort_revenue_sums_to_the_table(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = customers.cohort_revenue(spark, f"{data_root}/{folder}").collect()
        lines = spark.read.parquet(f"{data_root}/{folder}/shop_orders.parquet").distinct()
        assert sum(r.revenue for r in rows) == lines.selectExpr("sum(quantity * unit_price)").first()[0]
        assert all(r.active_customers == r.cohort_size for r in rows if r.months_since == 0)


def test_subtotals_equal_the_sum_of_their_parts(spark, data_root):
    rows = customers.revenue_subtotals(spark, f"{data_root}/odd").collect()
    finest = [r for r in rows if not (r.all_platforms or r.all_categories or r.all_months)]
    for r in rows:
        parts = [
            x.revenue for x in finest
            if (r.all_platforms or x.platform == r.platform) and (r.all_categories or x.category == r.category) and (r.all_months or x.month == r.month)
        ]
        assert sum(parts) == r.revenue
    assert any(r.platform is None and not r.all_platforms for r in rows)


def test_subtotals_count_orders_and_customers_once_without_copying_lines(spark):
    rng = random.Random(5)
    kinds = {k: rng.choice(["toys", "food", "tools"]) for k in range(8)}
    lines = []
    for n in range(300):
        on, where = day(rng.randrange(90)), rng.choice(["mobile", "desktop", None])
        lines.append((n % 60, n, 1, rng.choice([None, 1, 2, 3]), rng.randrange(10), on, None, 1, Decimal(n), where, "store1"))
    folder = write_tables(spark, {"shop_orders": lines, "product": [(k, "p", kind, None, 1, 1, 1) for k, kind in kinds.items()]})
    want: dict = {}
    for row in lines:
        cell = (row[9], kinds.get(row[4]), f"{row[5]:%Y-%m}")
        for kept in itertools.product((True, False), repeat=3):
            key = (*[c if k else None for c, k in zip(cell, kept)], *[not k for k in kept])
            cents, orders, buyers = want.setdefault(key, [0, set(), set()])
            want[key][0] = cents + row[8]
            orders.add(row[0])
            buyers.update({row[3]} - {None})
    got = customers.revenue_subtotals(spark, folder)
    assert {tuple(r[:6]): tuple(r[6:]) for r in got.collect()} == {k: (c, len(o), len(b)) for k, (c, o, b) in want.items()}
    copied = [x for x in got._jdf.queryExecution().executedPlan().toString().splitlines() if "Expand [" in x]
    assert copied and not any("order_id" in x or "customer_id" in x for x in copied)
