"""First-day cohorts and day-N return flags over an activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def return_flags(activity: DataFrame, entity: str, day: str, days: int = 1) -> DataFrame:
    """One row per entity: ``first_day`` and ``returned`` (active on ``first_day + days``).

    Activity is first reduced to distinct entity-days. The return test looks for
    ``(entity, first_day + days)`` among them. Only the small side, one row per entity, is shifted,
    so the entity-days are shuffled once, on both columns, and an entity with very many rows
    spreads over its days. NULL entities are dropped.
    """
    flags = cohort_returns(activity, entity, day, (days,))
    return flags.withColumnRenamed(f"returned_{days}", "returned")


def cohort_returns(activity: DataFrame, entity: str, day: str, offsets: tuple[int, ...]) -> DataFrame:
    """One row per entity: ``first_day`` and a boolean ``returned_<k>`` per offset ``k``.

    Every entity expects one return day per offset, and a single equi-join with the distinct
    entity-days finds those that took place, as in :func:`return_flags`.
    """
    entity_days = activity.where(F.col(entity).isNotNull() & F.col(day).isNotNull()).select(entity, day).distinct()
    firsts = entity_days.groupBy(entity).agg(F.min(day).alias("first_day"))
    expected = firsts.select(
        entity,
        "first_day",
        F.inline(F.array(*[F.struct(F.date_add("first_day", k).alias(day), F.lit(k).alias("offset")) for k in offsets])),
    )
    seen = entity_days.withColumn("seen", F.lit(True))
    found = expected.join(seen, [entity, day], "left")
    return found.groupBy(entity, "first_day").agg(
        *[F.coalesce(F.max(F.when(F.col("offset") == k, F.col("seen"))), F.lit(False)).alias(f"returned_{k}") for k in offsets]
    )
