"""Sales and performance reports for managers.

All aggregates are partial-then-final (map-side combine), and the top-k steps
(latest 30 days, 10 chart days) run on at most 30 aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.columns import day_label, display_name, name_key
from depotflow.sources.schemas import MONEY

DELIVERED = ("Delivered", "Completed")


def overview_stats(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Headline figures in one row: order count, revenue (0.00 when none) and the
    number of Customer accounts. Orphan and junk-status orders count."""
    # One aggregate over both tables (no join): each row counts toward its own figure.
    o = orders.select(F.lit(1).alias("_order"), F.col("total_amount").alias("_amount"),
                      F.lit(None).cast("string").alias("_role"))
    u = users.select(F.lit(0).alias("_order"), F.lit(None).cast("decimal(18,2)").alias("_amount"),
                     F.col("role").alias("_role"))
    return o.unionByName(u).agg(
        F.coalesce(F.sum("_order"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
        F.count(F.when(F.col("_role") == "Customer", 1)).alias("total_customers"))


OVERVIEW_STATS_SQL = """
SELECT (SELECT count(*) FROM shop_orders) AS total_orders,
       CAST(coalesce((SELECT sum(total_amount) FROM shop_orders), 0) AS DECIMAL(18,2)) AS total_revenue,
       (SELECT count(*) FROM app_users WHERE role = 'Customer') AS total_customers
"""


def daily_sales(orders: DataFrame, days: int = 30) -> DataFrame:
    """Order count and revenue per UTC day for the latest ``days`` dates that have
    orders, latest first. Unpaid and undelivered orders count."""
    return (orders.groupBy(F.to_date("created_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(18,2)").alias("total"))
            .orderBy(F.desc("date"))
            .limit(days))


DAILY_SALES_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS total
FROM shop_orders GROUP BY 1 ORDER BY 1 DESC LIMIT 30
"""


def sales_vs_peak(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest days of a daily series, each as a percentage of the best day
    in the whole series (which may lie outside the ``n`` rows), labelled 'd/M'."""
    whole = Window.partitionBy()  # the series has at most 30 rows
    peak = F.max("total").over(whole)
    pct = F.when((peak != 0) & F.col("total").isNotNull(),
                 F.col("total").cast("double") * F.lit(100.0) / peak.cast("double"))
    return (daily.withColumn("pct", pct)
            .withColumn("label", day_label("date"))
            .orderBy(F.desc("date")).limit(n)
            .select("date", "total", "pct", "label"))


SALES_VS_PEAK_SQL = """
WITH d AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date,
                  CAST(sum(total_amount) AS DECIMAL(18,2)) AS total
           FROM shop_orders GROUP BY 1 ORDER BY 1 DESC LIMIT 30),
p AS (SELECT max(total) AS peak FROM d)
SELECT date, total,
       CASE WHEN peak <> 0 AND total IS NOT NULL
            THEN CAST(total AS DOUBLE) * 100.0 / CAST(peak AS DOUBLE) END AS pct,
       CAST(day(date) AS VARCHAR) || '/' || CAST(month(date) AS VARCHAR) AS label
FROM d, p ORDER BY date DESC LIMIT 10
"""


def sales_dashboard(orders: DataFrame, users: DataFrame, days: int = 30, chart_days: int = 10) -> DataFrame:
    """The reported sales days with chart percentages for the latest ``chart_days``
    and the headline totals repeated on every row. Empty when there are no orders."""
    daily = daily_sales(orders, days)
    chart = sales_vs_peak(daily, chart_days).select("date", "pct", "label")
    stats = overview_stats(orders, users)
    totals = ["total_orders", "total_revenue", "total_customers"]
    # At most 30 day rows and one totals row: the totals are spread over the
    # day rows with a window over that small set, then the totals row is dropped.
    rows = daily.join(chart, "date", "left").unionByName(stats, allowMissingColumns=True)
    whole = Window.partitionBy()
    return (rows.select("date", "orders", "total", "pct", "label", *[F.max(c).over(whole).alias(c) for c in totals])
            .filter(F.col("date").isNotNull())
            .orderBy(F.desc("date")))


SALES_DASHBOARD_SQL = f"""
WITH d AS ({DAILY_SALES_SQL}),
c AS ({SALES_VS_PEAK_SQL}),
s AS ({OVERVIEW_STATS_SQL})
SELECT d.date, d.orders, d.total, c.pct, c.label, s.total_orders, s.total_revenue, s.total_customers
FROM d LEFT JOIN c ON d.date = c.date CROSS JOIN s ORDER BY d.date DESC
"""


def driver_kpi(users: DataFrame, deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Every Driver account with its display name and the number of distinct
    Delivered or Completed orders among its deliveries (an order dispatched twice
    counts once; 0 when none). No rating is produced."""
    done = orders.filter(F.col("status").isin(*DELIVERED)).select(F.col("id").alias("order_id"))
    pairs = (deliveries.filter(F.col("driver_id").isNotNull())
             .select("driver_id", "order_id")
             .join(done, "order_id", "left_semi")
             .distinct())
    counts = pairs.groupBy("driver_id").agg(F.count(F.lit(1)).alias("deliveries"))
    drivers = users.filter(F.col("role") == "Driver").select(
        F.col("id").alias("driver_id"), display_name("full_name", "username").alias("name"))
    return (drivers.join(counts, "driver_id", "left")
            .select("driver_id", "name", F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries")))


DRIVER_KPI_SQL = """
WITH done AS (
  SELECT DISTINCT d.driver_id, d.order_id FROM deliveries d
  WHERE d.driver_id IS NOT NULL
    AND d.order_id IN (SELECT id FROM shop_orders WHERE status IN ('Delivered', 'Completed')))
SELECT u.id AS driver_id,
       CASE WHEN u.full_name IS NULL OR u.full_name = '' THEN u.username ELSE u.full_name END AS name,
       (SELECT count(*) FROM done WHERE done.driver_id = u.id) AS deliveries
FROM app_users u WHERE u.role = 'Driver'
"""


def recent_orders(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` orders with the highest ids, with contact number and address."""
    return orders.select("id", "contact_number", "delivery_address").orderBy(F.desc("id")).limit(k)


RECENT_ORDERS_SQL = """
SELECT id, contact_number, delivery_address FROM shop_orders ORDER BY id DESC LIMIT 5
"""


def product_sales(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue for each month by product, by category and in all, in one table.

    ``level`` says which: 'product', 'category' or 'month'. Categories are compared without outer spaces and
    A-Z case; a null one is a category of its own and differs from a subtotal by its level. Lines without a
    stored order or product are left out.
    """
    dated = orders.select(F.col("id").alias("order_id"), F.trunc("created_at", "month").alias("month"))
    known = products.select(F.col("id").alias("product_id"), name_key("category").alias("category"))
    lines = items.select("order_id", "product_id", "quantity", "price").join(known, "product_id")
    # With a given count Spark does not merge parts that look small only because lines compress well.
    parts = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = lines.repartition(parts, "order_id").join(dated, "order_id")
    # An order counts once at each level: with its first line there. So no task has to hold every order of a level.
    order = Window.partitionBy("order_id", "month").orderBy("category", "product_id")
    first = F.row_number().over(order) == 1
    first_of_category = first | ~F.lag("category").over(order).eqNullSafe(F.col("category"))
    first_of_product = first_of_category | (F.lag("product_id").over(order) != F.col("product_id"))
    lines = lines.select("month", "category", "product_id", "quantity", (F.col("price") * F.col("quantity").cast("decimal(19,0)")).alias("revenue"),
                         first.alias("_month"), first_of_category.alias("_category"), first_of_product.alias("_product"))
    levels = [["month", "category", "product_id"], ["month", "category"], ["month"]]
    sums = (lines.groupingSets([[F.col(c) for c in level] for level in levels], "month", "category", "product_id")
            .agg(F.grouping_id().alias("_level"), *[F.count_if(c).alias(c) for c in ("_month", "_category", "_product")],
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue")))

    def by_level(product, category, month) -> F.Column:
        return F.when(F.col("_level") == 0, product).when(F.col("_level") == 1, category).otherwise(month)

    return sums.select(by_level(F.lit("product"), F.lit("category"), F.lit("month")).alias("level"), "month", "category", "product_id",
                       by_level(F.col("_product"), F.col("_category"), F.col("_month")).alias("orders"), "units", "revenue")


PRODUCT_SALES_SQL = """
WITH l AS (SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, i.product_id, i.order_id, i.quantity, i.price,
                  translate(trim(p.category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS category
           FROM order_items i JOIN shop_orders o ON o.id = i.order_id JOIN products p ON p.id = i.product_id)
SELECT CASE grouping(category, product_id) WHEN 0 THEN 'product' WHEN 1 THEN 'category' ELSE 'month' END AS level,
       month, category, product_id, count(DISTINCT order_id) AS orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(18,2)) AS revenue
FROM l GROUP BY GROUPING SETS ((month, category, product_id), (month, category), (month))
"""


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers keep ordering, by the month of their first order.

    One row for each cohort and month from the cohort's own to the latest with orders: customers (the cohort's size),
    active (those who ordered in the month), revenue and retained (active / customers). Orders without a customer
    are left out; those of removed accounts count.
    """
    months = (orders.where("customer_id is not null")
              .groupBy("customer_id", F.trunc("created_at", "month").alias("month")).agg(F.sum("total_amount").alias("spent")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = (months.withColumn("cohort", first).groupBy("cohort", "month")
              .agg(F.count("*").alias("active"), F.sum("spent").alias("revenue")))
    # From here on there is one row for each pair of months.
    after = F.months_between("month", "cohort").cast("bigint")
    sizes = (active.withColumn("latest", F.max("month").over(Window.partitionBy())).where("month = cohort")
             .select("cohort", F.col("active").alias("customers"),
                     F.explode(F.sequence("cohort", "latest", F.expr("interval 1 month"))).alias("month")))
    return (sizes.join(active, ["cohort", "month"], "left")
            .select("cohort", after.alias("months_after"), "customers", F.coalesce("active", F.lit(0)).alias("active"),
                    F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"))
            .withColumn("retained", F.col("active") / F.col("customers")))


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT customer_id, date_trunc('month', created_at AT TIME ZONE 'UTC') AS month, total_amount,
                  date_trunc('month', min(created_at) OVER (PARTITION BY customer_id) AT TIME ZONE 'UTC') AS cohort
           FROM shop_orders WHERE customer_id IS NOT NULL),
c AS (SELECT cohort, count(DISTINCT customer_id) AS customers FROM o GROUP BY 1),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM o)
SELECT CAST(c.cohort AS DATE) AS cohort, date_diff('month', c.cohort, m.month) AS months_after, customers,
       count(DISTINCT customer_id) AS active, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT customer_id) / customers AS retained
FROM c JOIN m ON m.month >= c.cohort LEFT JOIN o ON o.cohort = c.cohort AND o.month = m.month GROUP BY c.cohort, m.month, customers
"""
