"""Closed intervals per key: merging them, and finding those that overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    start_out: str = "start_day",
    end_out: str = "end_day",
) -> DataFrame:
    """Merge closed intervals ``[start, end]`` per key into disjoint periods.

    An interval joins the current period when it starts on or before the latest end seen so
    far, so a shared endpoint merges and starting one step later does not. Intervals with the
    same start always merge, so they are first reduced to one row per ``(key, start)`` by an
    aggregate (partial aggregation absorbs hot keys); for dates a key then holds at most one
    row per calendar day, which bounds the ordered window that finds period breaks.
    """
    keys = list(keys)
    per_start = df.groupBy(*keys, start).agg(F.max(end).alias(end))
    w = Window.partitionBy(*keys).orderBy(start)
    latest_before = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    breaks = per_start.withColumn(
        "_new", F.when(latest_before.isNull() | (F.col(start) > latest_before), 1).otherwise(0)
    )
    labelled = breaks.withColumn("_period", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return labelled.groupBy(*keys, "_period").agg(
        F.min(start).alias(start_out), F.max(end).alias(end_out)
    ).drop("_period")


def overlapping_pairs(
    left: DataFrame, right: DataFrame, key: str, left_span: tuple[str, str], right_span: tuple[str, str], days: int = 32
) -> DataFrame:
    """Rows of ``left`` and ``right`` with the same ``key`` whose closed date spans share a day.

    Each span is dealt to the stretches of ``days`` days that it touches, and rows meet in an
    equi-join on key and stretch. A pair that shares several stretches is reported only in the
    first one. A key with very many rows is thus spread over its stretches, and no rows are
    compared that lie further apart than one stretch. Spans with a NULL end, or that end before
    they start, overlap nothing. Apart from ``key``, column names must differ between the sides.
    """

    def stretch(day):
        return F.floor(F.unix_date(day) / F.lit(days))

    def dealt(df: DataFrame, span: tuple[str, str]) -> DataFrame:
        start, end = F.col(span[0]), F.col(span[1])
        return df.where(start <= end).withColumn("_stretch", F.explode(F.sequence(stretch(start), stretch(end))))

    (a, b), (c, d) = left_span, right_span
    met = dealt(left, left_span).join(dealt(right, right_span), [key, "_stretch"])
    overlap = (F.col(a) <= F.col(d)) & (F.col(c) <= F.col(b))
    return met.where(overlap & (F.col("_stretch") == stretch(F.greatest(a, c)))).drop("_stretch")
