"""Customers across tables: profiles, cohorts, scores, and what they buy together."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkpatterns.functions.dates import month_label
from sparkpatterns.functions.numeric import half_up_ratio
from sparkpatterns.operators.baskets import pair_counts
from sparkpatterns.operators.lookups import spread_lookup
from sparkpatterns.operators.ordered import coarse_id_buckets, id_bucket, prefix_scan
from sparkpatterns.plans.shop import from_cents, order_lines, spend_cents
from sparkpatterns.sources import read_table


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share orders: how many, and the ratio of that number to the one
    expected if products were ordered independently (``lift``)."""
    lines = read_table(spark, data_dir, "shop_orders").select("order_id", "product_id")
    per_product = lines.distinct().groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("orders"))
    n = lines.agg(F.count_distinct("order_id").cast("double")).scalar()
    pairs = pair_counts(lines, "order_id", "product_id")
    a = per_product.select(F.col("product_id").alias("item_a"), F.col("orders").alias("orders_a"))
    b = per_product.select(F.col("product_id").alias("item_b"), F.col("orders").alias("orders_b"))
    return pairs.join(a, "item_a").join(b, "item_b").select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("together").alias("orders_together"),
        (F.col("together") * n / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT order_id, list_sort(list(DISTINCT product_id)) AS items FROM shop_orders GROUP BY order_id),
     held AS (SELECT unnest(items) AS item, items FROM baskets),
     pairs AS (SELECT item AS product_a, unnest(list_filter(items, lambda other: other > item)) AS product_b FROM held),
     single AS (SELECT item, count(*) AS orders FROM held GROUP BY item)
SELECT product_a, product_b, count(*) AS orders_together,
       count(*)::DOUBLE * (SELECT count(*) FROM baskets) / (any_value(a.orders)::DOUBLE * any_value(b.orders)) AS lift
FROM pairs JOIN single a ON a.item = product_a JOIN single b ON b.item = product_b
GROUP BY product_a, product_b
"""


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per app user with its activity, rides, orders, spend and calls.

    Every fact table contributes rows in one common shape: a user and the figures known from that
    row. These rows are put under each other and summed once per user, so tables never multiply
    each other's rows, and partial sums absorb a very active user before the shuffle. Roles come
    in afterwards, when a user has one row of figures: text among the sums would make Spark sort
    all facts instead of hashing them.
    """
    users = read_table(spark, data_dir, "app_users").select("users_id", "role", F.lit(True).alias("known"))
    activity = read_table(spark, data_dir, "activity").select("player_id", "event_date").distinct()
    rides = read_table(spark, data_dir, "trips").where("status = 'completed'")
    # divided by order, so that the lines of one order meet once, for their repeats and for their sum
    lines = order_lines(spark, data_dir, ["customer_id", "quantity", "unit_price"])
    orders = lines.groupBy("customer_id", "order_id").agg(F.sum(spend_cents()).alias("cents"))
    calls = read_table(spark, data_dir, "calls")
    one = F.lit(1)
    facts = [
        activity.select(F.col("player_id").alias("users_id"), one.alias("active_days"), F.col("event_date").alias("last_active_date")),
        rides.select(F.col("client_id").alias("users_id"), one.alias("rides_taken")),
        rides.select(F.col("driver_id").alias("users_id"), one.alias("rides_driven")),
        orders.select(F.col("customer_id").alias("users_id"), one.alias("orders"), "cents"),
        calls.select(F.col("from_id").alias("users_id"), one.alias("calls_made")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    counted = ["active_days", "rides_taken", "rides_driven", "orders", "cents", "calls_made"]
    figures = rows.groupBy("users_id").agg(F.max("last_active_date").alias("last_active_date"), *[F.sum(c).alias(c) for c in counted])
    profile = (
        users.unionByName(figures, allowMissingColumns=True)
        .repartition("users_id")
        .groupBy("users_id")
        .agg(
            *[F.max(c).alias(c) for c in ("known", "role", "last_active_date")],
            *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counted],
        )
    )
    return profile.where("known").select(
        "users_id", "role", "active_days", "last_active_date", "rides_taken", "rides_driven", "orders",
        from_cents(F.col("cents")).alias("net_spend"), "calls_made",
    )


USER_PROFILE_SQL = """
SELECT users_id, role,
       (SELECT count(DISTINCT event_date) FROM activity WHERE player_id = users_id) AS active_days,
       (SELECT max(event_date) FROM activity WHERE player_id = users_id) AS last_active_date,
       (SELECT count(*) FROM trips WHERE client_id = users_id AND status = 'completed') AS rides_taken,
       (SELECT count(*) FROM trips WHERE driver_id = users_id AND status = 'completed') AS rides_driven,
       (SELECT count(DISTINCT order_id) FROM shop_orders WHERE customer_id = users_id) AS orders,
       CAST(coalesce((SELECT sum(quantity * unit_price) FROM (SELECT DISTINCT * FROM shop_orders) WHERE customer_id = users_id), 0) AS DECIMAL(20,2)) AS net_spend,
       (SELECT count(*) FROM calls WHERE from_id = users_id) AS calls_made
FROM app_users
"""


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of their first order, followed through every later month: how many still
    buy, the revenue of the month, and what a customer has brought in so far.

    Lines become one row per customer and month first. Months are counted from year 0, so their
    differences are the months since the first order. Months without orders appear as zeros.
    """
    lines = order_lines(spark, data_dir, ["customer_id", "order_date", "quantity", "unit_price"])
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    monthly = lines.groupBy("customer_id", month.alias("month")).agg(F.sum(spend_cents()).alias("cents"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    cells = monthly.withColumn("cohort", cohort).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("cents").alias("cents")
    )
    # From here on there is at most one row per pair of months.
    last = cells.withColumn("last", F.max("month").over(Window.partitionBy(F.lit(0))))
    grid = last.where("month = cohort").select(
        "cohort", F.col("active").alias("size"), F.explode(F.sequence("cohort", "last")).alias("month")
    )
    upto = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(cells, ["cohort", "month"], "left").withColumn("cents", F.coalesce("cents", F.lit(0)))
    first_day = F.make_date(F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1))
    return filled.select(
        month_label(first_day).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        F.col("size").alias("cohort_size"),
        F.coalesce("active", F.lit(0)).alias("active_customers"),
        from_cents(F.col("cents")).alias("revenue"),
        half_up_ratio(F.sum("cents").over(upto), F.col("size"), num_scale=2, precision=20).alias("revenue_per_customer"),
    )


COHORT_REVENUE_SQL = """
WITH lines AS (SELECT customer_id, date_trunc('month', order_date) AS month, quantity * unit_price AS amount,
                      min(date_trunc('month', order_date)) OVER (PARTITION BY customer_id) AS cohort
               FROM (SELECT DISTINCT * FROM shop_orders)),
     months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM lines),
     sizes AS (SELECT cohort, count(DISTINCT customer_id) AS size FROM lines GROUP BY cohort),
     cells AS (SELECT cohort, size, m.month, count(DISTINCT customer_id) AS active, coalesce(sum(amount), 0) AS revenue
               FROM sizes JOIN months m ON m.month >= cohort LEFT JOIN lines USING (cohort, month) GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       size AS cohort_size, active AS active_customers, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(round(CAST(sum(revenue) OVER (PARTITION BY cohort ORDER BY month) AS DOUBLE) / size, 2) AS DECIMAL(20,2)) AS revenue_per_customer
FROM cells
"""


def _seen_first(cells: DataFrame, key: str, dims: Sequence[str], name: str) -> DataFrame:
    """Distinct rows of ``key`` and three ``dims``, with a column ``{name}_{g}`` for every grouping
    id ``g`` of their cube: 1 on one row of each key and group, else 0.

    Adding the column up over a group gives the group's distinct keys. In three orders of the
    dimensions every subset of them is a prefix, so a row only looks at the one before it.
    """
    seen = cells
    for k in range(len(dims)):
        order = [*dims[k:], *dims[:k]]
        seen = seen.withColumn("before", F.lag(F.struct(*order)).over(Window.partitionBy(key).orderBy(*order)))
        for n in range(4) if k == 0 else (1, 2):
            same = [F.col("before").isNotNull(), *[F.col(c).eqNullSafe(F.col(f"before.{c}")) for c in order[:n]]]
            first = F.col(key).isNotNull() & ~reduce(and_, same)
            g = sum(1 << (len(dims) - 1 - dims.index(c)) for c in order[n:])
            seen = seen.withColumn(f"{name}_{g}", first.cast("long"))
    return seen.drop("before")


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and customers by platform, product category and month, with all subtotals.

    ``all_*`` is true where a column is not grouped by, which tells a subtotal from the group of
    lines without a platform or category. Orders and customers count once per group, so each is
    marked on the first of its rows in every group. The marks and the revenue are summed per
    platform, category and month, and only these few sums are combined to subtotals.
    """
    lines = order_lines(spark, data_dir, ["customer_id", "product_id", "order_date", "platform", "quantity", "unit_price"])
    product = read_table(spark, data_dir, "product").select("product_id", F.col("product_category").alias("category"))
    lines = lines.join(product, "product_id", "left").withColumn("month", F.trunc("order_date", "month"))
    dims = {"platform": "all_platforms", "category": "all_categories", "month": "all_months"}
    marks = {name: [f"{name}_{g}" for g in range(1 << len(dims))] for name in ("orders", "customers")}

    def cells(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.groupBy(*dims).agg(*[F.sum(c).alias(c) for c in columns])

    per_order = lines.groupBy("order_id", *dims).agg(F.sum(spend_cents()).alias("cents"))
    per_customer = lines.select("customer_id", *dims).distinct()
    summed = cells(_seen_first(per_order, "order_id", [*dims], "orders"), "cents", *marks["orders"]).unionByName(
        cells(_seen_first(per_customer, "customer_id", [*dims], "customers"), *marks["customers"]), allowMissingColumns=True
    )
    found = summed.cube(*dims).agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in dims.items()],
        from_cents(F.sum("cents")).alias("revenue"),
        *[F.get(F.array(*map(F.sum, of)), F.grouping_id().cast("int")).alias(name) for name, of in marks.items()],
    )
    return found.where("orders > 0").withColumn("month", month_label(F.col("month")))


REVENUE_SUBTOTALS_SQL = """
SELECT platform, product_category AS category, strftime(order_date, '%Y-%m') AS month,
       grouping(platform) = 1 AS all_platforms, grouping(product_category) = 1 AS all_categories,
       grouping(strftime(order_date, '%Y-%m')) = 1 AS all_months,
       CAST(sum(quantity * unit_price) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT * FROM shop_orders) LEFT JOIN product USING (product_id)
GROUP BY CUBE (platform, product_category, strftime(order_date, '%Y-%m')) HAVING count(*) > 0
"""


def customer_rfm_scores(spark: SparkSession, data_dir: str, grades: int = 5) -> DataFrame:
    """Every customer's latest order, number of orders and net spend, each scored from 1 to
    ``grades`` by the share of customers that are strictly worse.

    Customers are counted per value, and the counts are added up in value order by an ordered
    scan, so no window holds all customers. A value that most customers have is joined back by
    many tasks.
    """
    lines = order_lines(spark, data_dir, ["customer_id", "order_date", "quantity", "unit_price"])
    per_order = lines.groupBy("customer_id", "order_id").agg(F.max("order_date").alias("day"), F.sum(spend_cents()).alias("cents"))
    customers = per_order.groupBy("customer_id").agg(
        F.unix_date(F.max("day")).cast("long").alias("recency"), F.count(F.lit(1)).alias("frequency"), F.sum("cents").alias("spend")
    )
    n = customers.agg(F.count(F.lit(1))).scalar()
    scored = customers
    for measure in ("recency", "frequency", "spend"):
        counts = customers.groupBy(measure).agg(F.count(F.lit(1)).alias("n"))
        ordered = prefix_scan(
            counts, [F.col(measure)], [id_bucket(measure)], sums={"upto": F.col("n")}, position=None, coarse=coarse_id_buckets
        )
        score = 1 + F.floor(grades * (F.col("upto") - F.col("n")) / n)
        scored = spread_lookup(scored, ordered.select(measure, score.cast("int").alias(f"{measure}_score")), measure, by="customer_id")
    return scored.select(
        "customer_id",
        F.date_from_unix_date(F.col("recency").cast("int")).alias("last_order_date"),
        F.col("frequency").alias("orders"),
        from_cents(F.col("spend")).alias("net_spend"),
        "recency_score",
        "frequency_score",
        "spend_score",
    )


CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS orders,
                  CAST(sum(quantity * unit_price) AS DECIMAL(20,2)) AS net_spend
           FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY net_spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM c
"""
