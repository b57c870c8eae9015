"""Spark-native table operators for everyday analytical SQL patterns.

The package is organised by layer:

* ``sources``   - reading the operational tables (batch Parquet and a streaming source).
* ``functions`` - column-expression helpers: exact half-up ratios, month labels, case mapping.
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks (ordered scans, runs,
  interval merging, spines, pivots, triangle counting, pointer jumping).
* ``plans``     - the named queries, each a function of ``(spark, data_dir)`` that binds the
  tables to operators and returns a lazy DataFrame.
* ``streaming`` - the incrementally maintained monthly payment summary.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
