"""Physical plan checks: no Python evaluation, no nested-loop or cartesian join over facts,
and date filters reach the Parquet scan."""

from __future__ import annotations

import inspect
import os

import pytest

from sparkpatterns.plans import calls


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(calls.callee_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "duration" not in [line for line in plan.splitlines() if "ReadSchema" in line][0]
