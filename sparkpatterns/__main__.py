"""Run one named query and write its result as Parquet.

    spark-submit -m sparkpatterns QUERY DATA_DIR OUT_DIR [name=value ...]
    python -m sparkpatterns --list

Parameters are given as ``name=value``; values are read as JSON when they parse
(``n=3``, ``tiers=["Senior","Junior"]``) and as plain strings otherwise (``at=2024-08-16``).
The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import json
import sys

from sparkpatterns.plans.catalog import query_catalog


def _value(text: str):
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        return text
    return tuple(value) if isinstance(value, list) else value


def main(argv: list[str] | None = None) -> int:
    catalog = query_catalog()
    parser = argparse.ArgumentParser(prog="python -m sparkpatterns", description="Run a named query.")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    parser.add_argument("query", nargs="?", choices=sorted(catalog))
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("params", nargs="*", help="name=value")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(catalog))
        return 0
    if not (args.query and args.data_dir and args.out_dir):
        parser.error("QUERY, DATA_DIR and OUT_DIR are required")
    params = {}
    for item in args.params:
        name, sep, text = item.partition("=")
        if not sep:
            parser.error(f"parameter {item!r} is not name=value")
        params[name] = _value(text)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sparkpatterns-{args.query}").getOrCreate()
    catalog[args.query](spark, args.data_dir, **params).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
