"""Named queries over the operational tables.

Each query is a function ``(spark, data_dir, **parameters) -> DataFrame``. Modules group them
by the table family they read; a ``*_SQL`` constant beside a query states the same result as
plain SQL over views named after the tables, and the test-suite checks the two agree.
"""
