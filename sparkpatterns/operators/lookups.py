"""Equi-joins from rows with skewed keys to a table with one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks over which the rows of one key are spread.
PARTS = 64


def spread_lookup(
    rows: DataFrame, table: DataFrame, key: str, by: str, how: str = "inner", parts: int = PARTS
) -> DataFrame:
    """``rows`` with the columns of the one row of ``table`` that has the same ``key``.

    The rows of a key are divided into ``parts`` by the hash of column ``by``, and the key's table
    row is copied only to those parts that occur. A key with a large share of all rows is thus
    joined by many tasks, while a key with few rows costs no more copies than it has rows.
    ``how`` is ``inner`` or ``left``; NULL keys match nothing.
    """
    divided = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)))
    copies = divided.select(key, "_part").distinct().join(table, key)
    return divided.join(copies, [key, "_part"], how).drop("_part")
