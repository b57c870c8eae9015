"""List prices from the change log, and what order lines charged compared with them.

The log is first reduced to one price per product and day with changes: the highest non-NULL
price of that day, or a default where all are NULL. Before its first change a product has the
default price. Repeated changes therefore alter nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkpatterns.functions.dates import month_label
from sparkpatterns.operators.asof import as_of
from sparkpatterns.operators.intervals import overlapping_pairs
from sparkpatterns.plans.shop import order_lines
from sparkpatterns.sources import read_table

PRICE = "decimal(10,2)"


def daily_prices(changes: DataFrame, default: int | str = 10) -> DataFrame:
    """(product_id, day, price) for each day on which a product's price was set."""
    price = F.coalesce(F.max("new_price"), F.lit(default)).cast(PRICE)
    return changes.groupBy("product_id", F.col("change_date").alias("day")).agg(price.alias("price"))


def price_periods(changes: DataFrame, default: int | str = 10) -> DataFrame:
    """(product_id, valid_from, valid_to, price): each product's longest periods with one price.

    The first period has no ``valid_from`` and the last no ``valid_to``. A change to the same price
    starts no period. Windows run over one row per product and day with changes.
    """
    by_day = Window.partitionBy("product_id").orderBy("day")
    before = F.coalesce(F.lag("price").over(by_day), F.lit(default).cast(PRICE))
    starts = daily_prices(changes, default).withColumn("before", before).where("price <> before").drop("before")
    always = changes.select("product_id").distinct().select(
        "product_id", F.lit(None).cast("date").alias("day"), F.lit(default).cast(PRICE).alias("price")
    )
    return starts.unionByName(always).select(
        "product_id",
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(Window.partitionBy("product_id").orderBy(F.col("day").asc_nulls_first())), 1).alias("valid_to"),
        "price",
    )


def list_price_audit(spark: SparkSession, data_dir: str, default: int | str = 10) -> DataFrame:
    """Per month and product: order lines, how many were not sold at the list price of their order
    day, what was charged, what the list prices come to, and the difference.

    Lines are summed per product, day and price first. Prices are looked up once per product and
    day and joined back on both, so a product with very many lines is spread over its days.
    """
    lines = order_lines(spark, data_dir, ["product_id", "order_date", "quantity", "unit_price"])
    sold = lines.groupBy("product_id", F.col("order_date").alias("day"), "unit_price").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")
    )
    log = daily_prices(read_table(spark, data_dir, "price_changes"), default)
    listed = as_of(sold.select("product_id", "day"), log, ["product_id"], "day", "price", bucket=F.year("day"))
    priced = sold.join(listed, ["product_id", "day"]).withColumn("price", F.coalesce("price", F.lit(default).cast(PRICE)))
    charged, at_list = F.sum(F.col("quantity") * F.col("unit_price")), F.sum(F.col("quantity") * F.col("price"))
    return priced.groupBy(month_label(F.col("day")).alias("month"), "product_id").agg(
        F.sum("lines").alias("order_lines"),
        F.sum(F.when(F.col("unit_price") != F.col("price"), F.col("lines")).otherwise(0)).alias("lines_off_list"),
        charged.cast("decimal(20,2)").alias("charged_amount"),
        at_list.cast("decimal(20,2)").alias("list_amount"),
        (charged - at_list).cast("decimal(20,2)").alias("deviation"),
    )


LIST_PRICE_AUDIT_SQL = """
WITH prices AS (SELECT product_id, change_date, coalesce(max(new_price), 10) AS price FROM price_changes GROUP BY ALL),
     priced AS (SELECT lines.*, coalesce(prices.price, 10) AS price
                FROM (SELECT DISTINCT * FROM shop_orders) lines ASOF LEFT JOIN prices
                  ON lines.product_id = prices.product_id AND lines.order_date >= prices.change_date)
SELECT strftime(order_date, '%Y-%m') AS month, product_id, count(*) AS order_lines,
       count(*) FILTER (unit_price <> price) AS lines_off_list,
       CAST(sum(quantity * unit_price) AS DECIMAL(20,2)) AS charged_amount,
       CAST(sum(quantity * price) AS DECIMAL(20,2)) AS list_amount,
       CAST(sum(quantity * (unit_price - price)) AS DECIMAL(20,2)) AS deviation
FROM priced GROUP BY ALL
"""


def price_drop_refunds(spark: SparkSession, data_dir: str, default: int | str = 10) -> DataFrame:
    """Order lines whose product was listed below the price paid on some day between order and
    wished delivery: the lowest list price of those days, the number of cheaper days, and the
    refund, which is the difference for each piece.

    Price periods are matched with the lines' delivery windows by overlap. Lines without a
    usable wished date, and returns, owe nothing.
    """
    lines = order_lines(spark, data_dir, ["product_id", "order_date", "customer_pref_delivery_date", "quantity", "unit_price"])
    windows = lines.where("quantity >= 1 and customer_pref_delivery_date >= order_date")
    bounds = windows.agg(F.min("order_date").alias("first"), F.max("customer_pref_delivery_date").alias("last"))
    changes = read_table(spark, data_dir, "price_changes")
    periods = price_periods(changes, default).select(
        "product_id",
        "price",
        F.coalesce("valid_from", bounds.select("first").scalar()).alias("valid_from"),
        F.coalesce("valid_to", bounds.select("last").scalar()).alias("valid_to"),
    )
    # products without any change have the default price all the time
    unlisted = windows.join(changes.select("product_id").distinct(), "product_id", "left_anti").select(
        *windows.columns, F.lit(default).cast(PRICE).alias("price"), F.col("order_date").alias("valid_from"), F.col("customer_pref_delivery_date").alias("valid_to")
    )
    met = overlapping_pairs(windows, periods, "product_id", ("order_date", "customer_pref_delivery_date"), ("valid_from", "valid_to"))
    shared = F.datediff(F.least("valid_to", "customer_pref_delivery_date"), F.greatest("valid_from", "order_date")) + 1
    cheaper = met.unionByName(unlisted).where("price < unit_price").withColumn("days", shared)
    return (
        cheaper.groupBy("order_id", "line_no", "quantity", "unit_price")
        .agg(F.min("price").alias("lowest_price"), F.sum("days").cast("int").alias("days_cheaper"))
        .select(
            "order_id",
            "line_no",
            "lowest_price",
            "days_cheaper",
            (F.col("quantity") * (F.col("unit_price") - F.col("lowest_price"))).cast("decimal(20,2)").alias("refund"),
        )
    )


PRICE_DROP_REFUNDS_SQL = """
WITH prices AS (SELECT product_id, change_date, coalesce(max(new_price), 10) AS price FROM price_changes GROUP BY ALL),
     days AS (SELECT order_id, line_no, product_id, quantity, unit_price,
                     CAST(unnest(generate_series(order_date, customer_pref_delivery_date, INTERVAL 1 DAY)) AS DATE) AS day
              FROM (SELECT DISTINCT * FROM shop_orders)
              WHERE quantity >= 1 AND customer_pref_delivery_date >= order_date),
     priced AS (SELECT days.*, CAST(coalesce(prices.price, 10) AS DECIMAL(10,2)) AS price
                FROM days ASOF LEFT JOIN prices ON days.product_id = prices.product_id AND days.day >= prices.change_date)
SELECT order_id, line_no, min(price) AS lowest_price, CAST(count(*) AS INTEGER) AS days_cheaper,
       CAST(max(quantity) * (max(unit_price) - min(price)) AS DECIMAL(20,2)) AS refund
FROM priced WHERE price < unit_price GROUP BY order_id, line_no
"""
