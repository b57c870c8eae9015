"""Totals over a stream of payments that count every payment once, however late it arrives.

* Re-sent payments are exact copies and agree on ``ingest_ts``. The ids seen so far are kept in a
  table divided by arrival date first, and a micro-batch reads only the folders of its own dates.
* Each micro-batch writes totals of its new payments under its batch id. Readers add them up.
* A batch that is replayed after a failure ignores what its earlier attempt wrote, and readers take
  one attempt per batch, so restarts neither lose nor double count.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PAYMENTS_SCHEMA = (
    "id BIGINT, country STRING, state STRING, amount BIGINT, trans_date DATE, ingest_ts TIMESTAMP_NTZ"
)
SEEN_SCHEMA = "id BIGINT, arrival_date DATE, batch_id BIGINT, attempt BIGINT"


def payment_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of payments from Parquet files landing under ``source``."""
    reader = spark.readStream.schema(PAYMENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _existing(spark: SparkSession, paths: list[str]) -> list[str]:
    conf, path = spark._jsc.hadoopConfiguration(), spark._jvm.org.apache.hadoop.fs.Path
    return [p for p in paths if path(p).getFileSystem(conf).exists(path(p))]


def _new_payments(batch: DataFrame, seen_dir: str, batch_id: int) -> DataFrame:
    """The payments of a micro-batch, once each, that no earlier batch has counted."""
    spark = batch.sparkSession
    arrived = F.coalesce(F.to_date("ingest_ts"), F.lit("1970-01-01").cast("date"))
    batch = batch.where("id is not null").distinct().withColumn("arrival_date", arrived)
    # as many dates as the landed files span
    dates = [r[0] for r in batch.select("arrival_date").distinct().collect()]
    folders = _existing(spark, [f"{seen_dir}/arrival_date={d}" for d in dates])
    if not folders:
        return batch
    seen = spark.read.schema(SEEN_SCHEMA).option("basePath", seen_dir).parquet(*folders)
    seen = seen.where(F.col("batch_id") < batch_id).select("id", "arrival_date")
    return batch.join(seen, ["id", "arrival_date"], "left_anti")


def start_totals(
    payments: DataFrame,
    totals: Callable[[DataFrame], DataFrame],
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start (or resume, from ``checkpoint_dir``) a job that writes ``totals`` of the streaming
    ``payments`` to ``table_dir``. Both folders should live in shared storage. With
    ``available_now`` the job processes what has landed and stops."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = time.time_ns()
        new = _new_payments(batch, f"{table_dir}/seen", batch_id).persist()
        place = {"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt).cast("long")}
        seen = new.select("id", "arrival_date").withColumns(place)
        # one file for a quiet day, several for a busy one
        seen.hint("rebalance", F.col("arrival_date")).write.partitionBy("arrival_date", *place).mode("append").parquet(f"{table_dir}/seen")
        totals(new).write.parquet(f"{table_dir}/totals/batch_id={batch_id}/attempt={attempt}")
        new.unpersist()

    writer = payments.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The totals of all batches, from the last attempt of each."""
    written = spark.read.parquet(f"{table_dir}/totals")
    last = written.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return written.join(last, ["batch_id", "attempt"], "left_semi")
