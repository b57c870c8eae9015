"""Every named query, by name, for tools that run queries chosen at run time."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sparkpatterns.loads import payments as payment_load
from sparkpatterns.loads import prices as price_load
from sparkpatterns.plans import activity, calls, customers, league, payments, pricing, quality, rides, shop, staff

MODULES = (payments, shop, pricing, customers, quality, staff, activity, rides, calls, league, payment_load, price_load)


def query_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Public functions of the plan and load modules whose first parameters are ``(spark, data_dir)`` and
    whose other parameters all have defaults."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "data_dir"]:
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return dict(sorted(found.items()))
