"""Items that occur together in the same basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(rows: DataFrame, basket: str, item: str) -> DataFrame:
    """(item_a, item_b, together) for each pair of different items, ``item_a < item_b``, that
    share a basket: the number of baskets holding both.

    Repeated items are removed first, so a basket costs as many rows as it has different items,
    however many lines it has. Pairs are counted in the tasks that form them, and only one
    partial count per pair and task is shuffled. NULL baskets and items are ignored.
    """
    items = rows.where(F.col(basket).isNotNull() & F.col(item).isNotNull()).select(basket, item).distinct()
    one, other = items.withColumnRenamed(item, "item_a"), items.withColumnRenamed(item, "item_b")
    pairs = one.join(other, basket).where("item_a < item_b")
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together"))
