"""Bounded samples that do not depend on how rows are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_hashes(rows: DataFrame, most: int, *key: str, distinct: bool = False) -> DataFrame:
    """At most ``most`` of ``rows``, those with the smallest hashes of the columns ``key``.

    A bound on the hash, taken from the number of rows, drops all others where they are read. So
    about twice as many rows as are wanted reach the final sort, however large the table is. With
    ``distinct``, equal rows count once. Copies of a row share a hash, so a table made up
    mostly of copies can give fewer rows than ``most``.
    """
    place = F.xxhash64(*key)
    # the estimate is off by a few percent at most, which the factor of two covers
    size = F.approx_count_distinct(place) if distinct else F.count(F.lit(1))
    found = rows.agg(size).first()[0]
    if found > 2 * most:
        rows = rows.where(place < int(2**64 * (2 * most / found)) - 2**63)
    if distinct:
        rows = rows.distinct()
    return rows.orderBy(place, *key).limit(most)
