"""Reproducible global shuffle of a table into equal shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkpatterns.sources.tables import read_table

#: Rows are numbered inside hash buckets; the table of bucket sizes has this many rows at most.
BUCKETS = 1 << 14
#: Feistel rounds.
ROUNDS = 4
#: Longest cycle walk. A grid of ``side * side`` cells exceeds the row count by at most
#: ``2 * side``, so up to 900 rows no walk can be longer; beyond that the chance that any one
#: row needs more steps is below 10 ** -70, and such a row would fail the job, not be lost.
WALK = 64


def _feistel(x: Column, side: Column, seed: int) -> Column:
    """A bijection of 0 .. side * side - 1: x is split into two digits to the base ``side``, and
    each round replaces one digit by its sum with a hash of the other."""
    left, right = F.floor(x / side).cast("long"), F.pmod(x, side)
    for k in range(ROUNDS):
        left, right = right, F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed + k)), side), side)
    return left * side + right


def permuted(number: Column, rows: Column, side: Column, seed: int) -> Column:
    """Position of row ``number`` after a pseudo-random permutation of 0 .. rows - 1.

    Cells of the grid beyond the last row are walked through until the cycle returns to a row.
    """
    first = _feistel(number, side, seed)
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK)), first, lambda x, _: F.when(x < rows, x).otherwise(_feistel(x, side, seed))
    )
    found = F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("the cycle walk did not end")).cast("long"))
    return F.when(first < rows, first).otherwise(found)


def shuffle_into_shards(rows: DataFrame, order_by: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 .. shards - 1) and ``slot`` (gapless from 0 in each shard).

    Rows get global numbers from their values alone: they are ordered by the hash bucket of the
    ``order_by`` columns, then by those columns. A keyed permutation of the numbers then gives
    each row its place, and place modulo and divided by ``shards`` are shard and slot. Shard
    sizes differ by one row at most, and the same rows, seed and shard count give the same
    shards however the table is partitioned.

    ``order_by`` should tell the rows apart; rows equal in all of it are interchangeable. NULLs
    are values like any other. Existing columns named ``shard`` or ``slot`` are replaced. All
    columns given travel through one shuffle, so pass only those that are needed.
    """
    rows = rows.drop("shard", "slot")
    bucket = F.pmod(F.xxhash64(*order_by), F.lit(BUCKETS)).cast("int")
    counts = rows.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows"))
    ahead = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_ahead"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    within = Window.partitionBy("_bucket").orderBy(*order_by)
    numbered = (
        rows.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(within))
        .join(F.broadcast(offsets), "_bucket")  # BUCKETS rows at most
        .withColumn("_number", F.col("_ahead") + F.col("_local") - 1)
        .withColumn("_side", F.ceil(F.sqrt(F.col("_total").cast("double"))))
        .withColumn("_place", permuted(F.col("_number"), F.col("_total"), F.col("_side"), seed))
    )
    return numbered.select(
        *rows.columns,
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16, seed: int = 20240229) -> DataFrame:
    """Every document's place in a shuffled corpus of ``shards`` shards with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(docs, ["doc_id", "size", "text_crc32"], shards, seed).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
