"""Batch access to the operational tables, one Parquet file (or folder) per table.

Readers only name the table; projection and filters are left to the query so that Catalyst
prunes columns and pushes predicates into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
