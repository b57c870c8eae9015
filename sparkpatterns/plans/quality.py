"""Checks of the raw tables before a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpatterns.sources import read_table

#: The tables, and for columns that name a row elsewhere the table and column that they refer to.
REFERENCES = {
    "department": {},
    "employee": {"department_id": ("department", "id"), "manager_id": ("employee", "employee_id")},
    "app_users": {},
    "activity": {"player_id": ("app_users", "users_id")},
    "payments": {},
    "chargebacks": {"trans_id": ("payments", "id")},
    "trips": {"client_id": ("app_users", "users_id"), "driver_id": ("app_users", "users_id")},
    "calls": {"from_id": ("app_users", "users_id"), "to_id": ("app_users", "users_id")},
    "product": {},
    "shop_orders": {"customer_id": ("app_users", "users_id"), "product_id": ("product", "product_id")},
    "price_changes": {"product_id": ("product", "product_id")},
    "game_matches": {"first_player": ("employee", "employee_id"), "second_player": ("employee", "employee_id")},
}


def column_profile(table: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """One row per column of ``table``: rows, repeated rows, NULLs, different values and orphans.

    ``references`` holds, for some columns, a one-column table of the values that exist. Each
    column is first counted per value, in the tasks that read it, so a value costs one row
    however common it is, and orphans are found among the different values.
    """
    whole = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("n"))
    rows = whole.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_rows"))
    profiles = []
    for name in table.columns:
        values = table.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        missing = F.lit(None).cast("long")
        if name in references:
            known = references[name].toDF("value").where("value is not null").distinct().withColumn("known", F.lit(True))
            values = values.join(known, "value", "left")
            missing = F.coalesce(F.sum(F.when(F.col("known").isNull() & F.col("value").isNotNull(), F.col("n"))), F.lit(0))
        profiles.append(
            values.agg(
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                F.count("value").alias("distinct_count"),
                missing.alias("orphan_count"),
            ).select(
                F.lit(name).alias("column_name"),
                rows.select("row_count").scalar().alias("row_count"),
                rows.select("repeated_rows").scalar().alias("repeated_rows"),
                "null_count",
                "distinct_count",
                "orphan_count",
            )
        )
    return reduce(DataFrame.unionByName, profiles)


def table_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per table and column with exact counts of rows, repeated rows, missing and different
    values, and of references to rows that do not exist."""
    reports = []
    for name, refers in REFERENCES.items():
        known = {column: read_table(spark, data_dir, table).select(key) for column, (table, key) in refers.items()}
        profile = column_profile(read_table(spark, data_dir, name), known)
        reports.append(profile.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
