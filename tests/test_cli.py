"""The command-line entry runs a named query with parameters and writes Parquet."""

from __future__ import annotations

import os
import tempfile

from sparkpatterns.__main__ import main
from sparkpatterns.plans import staff
from tests.compare import normalise


def test_cli_runs_a_query_with_parameters(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["nth_highest_salary", folder, out, "n=3"]) == 0
    written = spark.read.parquet(out)
    assert normalise(written.collect()) == normalise(staff.nth_highest_salary(spark, folder, n=3).collect())
