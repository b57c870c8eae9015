"""Top-k and arg-max per group, planned so that a hot group never lands in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_rows(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int, rank_col: str = "rn"
) -> DataFrame:
    """Rows with ``row_number() <= k`` per partition, with the row number in ``rank_col``.

    Filtering on the row number right after the window lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so each map task forwards at most ``k`` rows per
    group and a skewed group costs no more than any other.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def dense_top_k(
    df: DataFrame, partition_by: Sequence[str], value: str, k: int, descending: bool = True
) -> DataFrame:
    """Rows whose ``value`` is among the ``k`` best distinct values of their partition.

    Distinct values are ranked on the (small) table of distinct ``(partition, value)`` pairs,
    then joined back on the full key, so the big table is hashed on the value as well.
    """
    distinct_vals = df.select(*partition_by, value).where(F.col(value).isNotNull()).distinct()
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*partition_by).orderBy(order)
    best = distinct_vals.withColumn("_dr", F.dense_rank().over(w)).where(F.col("_dr") <= k).drop("_dr")
    return df.join(best, [*partition_by, value], "left_semi")
