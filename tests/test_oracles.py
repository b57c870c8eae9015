"""Every query with a ``*_SQL`` constant agrees with that SQL, run by DuckDB on the same files.

Runs on the ``sf0.01`` tables and on ``odd``, a small copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duckdb_over

QUERY_MODULES = [
    "plans.payments",
    "plans.shop",
    "plans.pricing",
    "plans.customers",
    "plans.staff",
    "plans.activity",
    "plans.rides",
    "plans.calls",
    "plans.league",
    "loads.payments",
]


def _cases():
    for mod_name in QUERY_MODULES:
        try:
            mod = importlib.import_module(f"sparkpatterns.{mod_name}")
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(mod, attr), id=f"{mod_name}.{fn.__name__}")


CASES = list(_cases())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb_over(path)
    yield path, con
    con.close()


@pytest.mark.parametrize("fn,sql", CASES)
def test_matches_sql(spark, dataset, fn, sql):
    path, con = dataset
    assert_same_rows(fn(spark, path), con, sql)
