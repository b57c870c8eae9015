"""Long-to-wide and wide-to-long reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value: str | Column,
    values: Sequence[str],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key, one column per listed pivot value holding ``max(value)``.

    Every key appears, also keys seen only with unlisted pivot values; empty cells are NULL.
    The pivot values are fixed, so no pass over the data is needed to discover them.
    """
    v = F.col(value) if isinstance(value, str) else value
    names = list(names or values)
    return df.groupBy(*keys).agg(
        *[F.max(F.when(F.col(pivot_col) == F.lit(p), v)).alias(n) for p, n in zip(values, names)]
    )


def unpivot_non_null(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """Wide to long: one row per key and listed column whose value is not NULL."""
    long = df.unpivot(list(keys), list(columns), name_col, value_col)
    return long.where(F.col(value_col).isNotNull())
