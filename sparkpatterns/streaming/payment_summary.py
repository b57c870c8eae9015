"""Monthly per-country payment summary, kept current while payments arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkpatterns.plans.payments import payment_summary
from sparkpatterns.streaming.once import payment_stream, read_totals, start_totals

SUMMARY_KEYS = ["month", "country"]
SUMMARY_VALUES = ["trans_count", "approved_count", "trans_total_amount", "approved_total_amount"]


def start_payment_summary(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    status: str = "approved",
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start or resume the summary job over the payment files landing under ``source``.

    See :func:`start_totals` for the folders and triggers.
    """
    stream = payment_stream(spark, source, max_files_per_trigger)
    return start_totals(stream, lambda new: payment_summary(new, status), table_dir, checkpoint_dir, available_now, processing_time)


def read_payment_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current summary per ``(month, country)``."""
    return read_totals(spark, table_dir).groupBy(*SUMMARY_KEYS).agg(*[F.sum(c).alias(c) for c in SUMMARY_VALUES])
