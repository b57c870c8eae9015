"""Bursts of payments: closely spaced arrivals per country, followed while payments arrive.

Payments are counted per country and time slot as long as the largest pause within a burst. All
payments of a slot belong to one burst, so slots can be summed in any order, whether their
payments come early, late or in several batches. Which slots form a burst is decided when reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkpatterns.streaming.once import payment_stream, read_totals, start_totals

#: The longest pause between two payments of a burst.
GAP = dt.timedelta(minutes=30)
SLOT_TOTALS = ["payments", "declined_payments", "total_amount"]


def _slots(payments: DataFrame, gap: dt.timedelta) -> DataFrame:
    """One row per country and slot: its first and last arrival and its totals."""
    micros = F.unix_micros(F.col("ingest_ts").cast("timestamp"))
    slot = F.floor(micros / F.lit(gap // dt.timedelta(microseconds=1))).alias("slot")
    return payments.groupBy("country", slot).agg(
        F.min("ingest_ts").alias("burst_start"),
        F.max("ingest_ts").alias("burst_end"),
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("state") == "declined").alias("declined_payments"),
        F.sum("amount").alias("total_amount"),
    )


def _bursts(slots: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Slots merged into bursts. A country has at most one row per slot of the calendar here."""
    slots = slots.groupBy("country", "slot").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), *[F.sum(c).alias(c) for c in SLOT_TOTALS]
    )
    by_time = Window.partitionBy("country").orderBy("slot")
    before = F.lag("burst_end").over(by_time)
    opens = before.isNull() | (F.col("burst_start") - before > F.lit(gap))
    numbered = slots.withColumn("opens", opens.cast("int")).withColumn("burst", F.sum("opens").over(by_time))
    return numbered.groupBy("country", "burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), *[F.sum(c).alias(c) for c in SLOT_TOTALS]
    ).drop("burst")


def payment_bursts(payments: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """The bursts of a table of ``payments``; copies count once, and a NULL country is one group."""
    return _bursts(_slots(payments.distinct(), gap), gap)


def start_payment_bursts(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    gap: dt.timedelta = GAP,
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start or resume the burst job over the payment files landing under ``source``.

    See :func:`start_totals` for the folders and triggers. ``gap`` must stay the same for a table.
    """
    stream = payment_stream(spark, source, max_files_per_trigger)
    return start_totals(stream, lambda new: _slots(new, gap), table_dir, checkpoint_dir, available_now, processing_time)


def read_payment_bursts(spark: SparkSession, table_dir: str, gap: dt.timedelta = GAP) -> DataFrame:
    """The current bursts: country, first and last arrival, payments, declined ones and amount."""
    return _bursts(read_totals(spark, table_dir), gap)
