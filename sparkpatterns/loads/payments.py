"""The clean payments table, divided by month, and the payments set aside on the way.

Under the table's folder, ``payments`` holds every accepted payment once, with a uniform country
code, and ``quarantine`` holds those without a country, as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpatterns.functions.dates import month_label
from sparkpatterns.loads.tables import append_missing, read_divided
from sparkpatterns.sources import read_table
from sparkpatterns.sources.storage import fresh_folder

CLEAN_SCHEMA = (
    "id BIGINT, month STRING, country STRING, state STRING, amount BIGINT, trans_date DATE, ingest_ts TIMESTAMP_NTZ"
)


def add_payments(raw: DataFrame, table_dir: str) -> None:
    """Add the payments of ``raw`` that the tables under ``table_dir`` do not hold yet.

    Re-sent payments are copies that agree on ``id``; each counts once, within a run and between
    runs. The tables are the same after one run over all payments as after several in any order,
    and a repeated run adds nothing.
    """
    rows = raw.dropDuplicates(["id"]).withColumn("month", month_label(F.col("trans_date")))
    columns = ["id", "month", "country", "state", "amount", "trans_date", "ingest_ts"]
    country = F.upper(F.trim("country"))
    accepted = F.coalesce(country != "", F.lit(False))
    append_missing(rows.where(accepted).withColumn("country", country).select(columns), f"{table_dir}/payments", ["id"], "month")
    append_missing(rows.where(~accepted).select(columns), f"{table_dir}/quarantine", ["id"], "month")


def read_clean_payments(spark: SparkSession, table_dir: str, table: str = "payments") -> DataFrame:
    """The accepted payments, or with ``table="quarantine"`` the rejected ones."""
    empty = spark.createDataFrame([], CLEAN_SCHEMA)
    return read_divided(spark, f"{table_dir}/{table}", empty.schema)


def load_clean_payments(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the payments of ``data_dir`` into the tables under ``table_dir`` and return the accepted
    ones. Without ``table_dir``, new tables are made in the shared checkpoint folder."""
    table_dir = table_dir or fresh_folder(spark, "clean-payments")
    add_payments(read_table(spark, data_dir, "payments"), table_dir)
    return read_clean_payments(spark, table_dir)


LOAD_CLEAN_PAYMENTS_SQL = """
SELECT DISTINCT id, strftime(trans_date, '%Y-%m') AS month, upper(trim(country, ' ')) AS country, state, amount, trans_date, ingest_ts
FROM payments WHERE trim(country, ' ') <> ''
"""
