"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, con, sql: str):
    expected_rel = con.execute(sql)
    names = [d[0] for d in expected_rel.description]
    expected = expected_rel.fetchall()
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(r) for r in spark_df.collect()]
    g, e = normalise(got), normalise(expected)
    if g != e:
        missing = list((e - g).elements())[:10]
        extra = list((g - e).elements())[:10]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
