"""Intermediate tables in the cluster's shared checkpoint folder.

Writing a result there and reading it back cuts its lineage, so a lost executor costs the
re-read of a file and not the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkpatterns.sources.storage import fresh_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read again."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """As :func:`written`, stored in buckets of ``key``, so that joins on it only move the other side."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
    writer.option("path", path).saveAsTable(table)
    return spark.table(table)
