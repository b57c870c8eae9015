"""The table of list price periods, corrected whenever changes arrive late.

Under the table's folder, ``changes`` keeps every price change once, and ``periods`` holds the
periods that follow from them. Both are divided by product into the same parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpatterns.loads.tables import append_missing, read_divided
from sparkpatterns.plans.pricing import price_periods
from sparkpatterns.sources import read_table
from sparkpatterns.sources.storage import fresh_folder

#: Parts into which the products are divided.
PARTS = 64
CHANGES_SCHEMA = "product_id BIGINT, new_price DECIMAL(10,2), change_date DATE, part INT"
PERIODS_SCHEMA = "product_id BIGINT, valid_from DATE, valid_to DATE, price DECIMAL(10,2), part INT"


def _part():
    return F.pmod(F.xxhash64("product_id"), F.lit(PARTS)).cast("int").alias("part")


def add_price_changes(changes: DataFrame, table_dir: str, default: int | str = 10) -> None:
    """Add ``changes`` (product_id, new_price, change_date) and correct the periods they touch.

    Periods are computed anew, from all changes known, for the parts that hold a product among
    ``changes``. So back-dated changes land where they belong, the order of the runs does not
    matter, and a run that is repeated, or that broke off halfway, ends in the same tables.
    """
    spark = changes.sparkSession
    incoming = changes.select("product_id", "new_price", "change_date").distinct().withColumn("part", _part())
    append_missing(incoming, f"{table_dir}/changes", ["product_id", "new_price", "change_date"], "part")
    parts = [r.part for r in incoming.select("part").distinct().collect()]
    known = read_divided(spark, f"{table_dir}/changes", spark.createDataFrame([], CHANGES_SCHEMA).schema)
    periods = price_periods(known.where(F.col("part").isin(parts)), default).withColumn("part", _part())
    writer = periods.hint("rebalance", F.col("part")).write.partitionBy("part").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(f"{table_dir}/periods")


def price_history(spark: SparkSession, data_dir: str, table_dir: str | None = None, default: int | str = 10) -> DataFrame:
    """Load the price changes of ``data_dir`` into the tables under ``table_dir`` and return every
    product's price periods. Without ``table_dir``, new tables are made in the shared checkpoint folder."""
    table_dir = table_dir or fresh_folder(spark, "price-history")
    add_price_changes(read_table(spark, data_dir, "price_changes"), table_dir, default)
    periods = read_divided(spark, f"{table_dir}/periods", spark.createDataFrame([], PERIODS_SCHEMA).schema)
    return periods.drop("part")
