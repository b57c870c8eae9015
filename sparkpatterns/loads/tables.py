"""Adding rows to a divided Parquet table at most once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_missing(rows: DataFrame, path: str, key: Sequence[str], divided_by: str) -> None:
    """Append those ``rows`` to the table at ``path`` whose ``key`` it does not hold yet.

    The table is divided into folders by ``divided_by``, which ``key`` must determine. Only the
    folders that occur among ``rows`` are compared, so a run costs what it brings and not what
    was loaded before. A run that broke off can be repeated: what it had stored is found again.
    ``rows`` must hold each key once. NULLs in the key equal each other. One run at a time.
    """
    rows.limit(0).write.partitionBy(divided_by).mode("ignore").parquet(path)
    folders = [r[0] for r in rows.select(divided_by).distinct().collect()]
    there = read_divided(rows.sparkSession, path, rows.schema)
    there = there.where(F.col(divided_by).isin(folders) | F.col(divided_by).isNull())
    columns = list(dict.fromkeys([*key, divided_by]))
    there = there.select([F.col(c).alias(f"_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    new = rows.join(there, same, "left_anti")
    # files of even size: small folders are written by one task, large ones by several
    new.hint("rebalance", F.col(divided_by)).write.partitionBy(divided_by).mode("append").parquet(path)


def read_divided(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path`` with the columns of ``schema`` in their order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema])
