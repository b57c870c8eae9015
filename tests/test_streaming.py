"""The streaming payment summary: late arrivals, re-sent copies, restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from sparkpatterns.streaming import (
    PAYMENTS_SCHEMA,
    payment_bursts,
    read_payment_bursts,
    start_payment_bursts,
    start_payment_summary,
)


def _arrivals():
    # Made-up payments: a copy re-sent in a later file, a payment arriving weeks late, NULL country.
    day = dt.date
    at = dt.datetime
    first = [
        (1, "US", "approved", 10, day(2024, 1, 5), at(2024, 1, 5, 10)),
        (2, "US", "declined", 20, day(2024, 1, 6), at(2024, 1, 6, 9)),
        (3, None, "approved", 5, day(2024, 1, 7), at(2024, 1, 7, 9)),
    ]
    second = [
        (3, None, "approved", 5, day(2024, 1, 7), at(2024, 1, 7, 9)),
        (4, "DE", "approved", 7, day(2024, 2, 1), at(2024, 2, 1, 8)),
    ]
    third = [
        (5, "US", "approved", 1, day(2024, 1, 20), at(2024, 2, 25, 8)),
        (6, "DE", "pending", 3, day(2024, 2, 27), at(2024, 2, 28, 8)),
        (7, "US", "approved", 9, day(2024, 1, 8), at(2024, 1, 9, 8)),  # lands weeks behind the newest
        (1, "US", "approved", 10, day(2024, 1, 5), at(2024, 1, 5, 10)),  # and so does this copy
    ]
    return [first, second, third]


def _run(spark, landing, table, ckpt):
    q = start_payment_summary(spark, f"{landing}/*", table, ckpt, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    return q.recentProgress


def _forget(folder: str, batch: int) -> None:
    for name in (str(batch), f".{batch}.crc"):
        path = os.path.join(folder, name)
        if os.path.exists(path):
            os.remove(path)


def _bursts_by_hand(rows, minutes=30):
    found = {}
    for r in sorted({r[0]: r for r in rows}.values(), key=lambda r: r[5]):
        own = found.setdefault(r[1], [])
        if not own or r[5] - own[-1][1] > dt.timedelta(minutes=minutes):
            own.append([r[5], r[5], 0, 0, 0])
        own[-1][1] = r[5]
        for k, more in enumerate((1, r[2] == "declined", r[3])):
            own[-1][2 + k] += more
    return sorted((str(c), *b) for c, bursts in found.items() for b in bursts)


def test_bursts_grow_and_join_however_late_payments_are_read(spark):
    # Made-up payments, some exactly 30 minutes apart, read newest first in three files.
    pick = random.Random(4)
    start, rows = dt.datetime(2024, 3, 1, 23, 0), []
    for k in range(240):
        at = start + dt.timedelta(minutes=10 * pick.randrange(900), microseconds=pick.choice([0, 0, 1]))
        rows.append((k, pick.choice(["US", "DE", None]), pick.choice(["approved", "declined"]), k, at.date(), at))
    rows += [(900, "SE", "approved", 1, start.date(), start), (901, "SE", "approved", 1, start.date(), start + dt.timedelta(minutes=30))]
    rows += [(902, "FI", "approved", 1, start.date(), start), (903, "FI", "approved", 1, start.date(), start + dt.timedelta(minutes=30, microseconds=1))]
    rows.sort(key=lambda r: r[5], reverse=True)
    base = tempfile.mkdtemp(prefix="bursts-")
    for i, part in enumerate((rows[::2], rows[1::2] + rows[:30:2], rows[:50])):
        spark.createDataFrame(part, PAYMENTS_SCHEMA).coalesce(1).write.parquet(f"{base}/landing/arrival-{i}")
        start_payment_bursts(spark, f"{base}/landing/*", f"{base}/table", f"{base}/checkpoint", available_now=True).awaitTermination()
    columns = ["country", "burst_start", "burst_end", *("payments", "declined_payments", "total_amount")]
    want = _bursts_by_hand(rows)
    for got in (read_payment_bursts(spark, f"{base}/table"), payment_bursts(spark.createDataFrame(rows + rows[:9], PAYMENTS_SCHEMA))):
        assert sorted((str(r[0]), *r[1:]) for r in got.select(columns).collect()) == want
