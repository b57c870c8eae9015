"""The latest value at or before a moment, without a window over all rows of a key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(df: DataFrame, keys: Sequence[str], at: str, bucket: Column, value: str, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` of the same ``keys`` up to and including the row.

    Rows are ordered by ``at``, which should be unique per key. ``bucket`` never decreases along
    ``at`` and divides a key's rows into stretches of bounded size: values are carried inside each
    stretch, and a small table of one row per stretch carries them across. NULL keys are one group.
    """
    keys = list(keys)
    divided = df.withColumn("_stretch", bucket)
    inside = Window.partitionBy(*keys, "_stretch").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    across = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    lasts = divided.groupBy(*keys, "_stretch").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(at))).alias("_last")
    )
    before = lasts.select(
        *[F.col(k).alias(f"_of_{k}") for k in [*keys, "_stretch"]], F.last("_last", ignorenulls=True).over(across).alias("_before")
    )
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in [*keys, "_stretch"]])
    carried = divided.withColumn("_own", F.last(value, ignorenulls=True).over(inside)).join(before, same)
    return carried.select(*df.columns, F.coalesce("_own", "_before").alias(out))


def as_of(points: DataFrame, log: DataFrame, keys: Sequence[str], at: str, value: str, bucket: Column) -> DataFrame:
    """(keys, at, value) for each distinct ``(keys, at)`` of ``points``: the value that ``log``
    (keys, at, value) had then, that is the one of its latest row at or before ``at``.

    ``value`` is NULL before a key's first row. ``log`` holds one row per ``(keys, at)``, without
    NULL values. ``bucket`` is as in :func:`carry_forward`.
    """
    columns = [*keys, at]
    asked = points.select(*columns, F.lit(True).alias("_asked"))
    known = log.select(*columns, F.col(value).alias("_value"))
    moments = asked.unionByName(known, allowMissingColumns=True).groupBy(*columns).agg(
        F.max("_asked").alias("_asked"), F.max("_value").alias("_value")
    )
    return carry_forward(moments, keys, at, bucket, "_value", value).where("_asked").select(*columns, value)
