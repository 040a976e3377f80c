"""Report exports to CSV.

The job functions return the exported rows (what reading the file back gives);
``export_*`` write them with the RFC 4180 writer in ``sources.snapshots``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.sources.snapshots import read_csv, write_csv
from depotflow.sources.tables import read_table

SALES_CSV = T.StructType([
    T.StructField("OrderID", T.LongType()), T.StructField("Customer", T.StringType()),
    T.StructField("Amount", T.DecimalType(18, 2)), T.StructField("Status", T.StringType()),
    T.StructField("PaymentMethod", T.StringType()), T.StructField("Date", T.TimestampType())])
INVENTORY_CSV = T.StructType([
    T.StructField("Product", T.StringType()), T.StructField("Quantity", T.LongType()),
    T.StructField("Location", T.StringType())])


def sales_rows(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Every order with a known customer: id, username, amount, status, method and
    time, newest first (ties by id, descending). No date filter is applied."""
    u = users.select(F.col("id").alias("_cid"), F.col("username").alias("Customer"))
    return (orders.join(u, orders["customer_id"] == u["_cid"], "inner")
            .select(F.col("id").alias("OrderID"), "Customer", F.col("total_amount").alias("Amount"),
                    F.col("status").alias("Status"), F.col("payment_method").alias("PaymentMethod"),
                    F.date_trunc("second", "created_at").alias("Date"))
            .orderBy(F.desc("Date"), F.desc("OrderID")))


def inventory_rows(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Inventory rows of known products: name, quantity and centre, by centre then
    name (nulls first), ties by inventory id."""
    p = products.select(F.col("id").alias("_pid"), F.col("name").alias("Product"))
    return (inventory.join(p, inventory["product_id"] == p["_pid"], "inner")
            .select(F.col("id").alias("inventory_id"), "Product", F.col("quantity").alias("Quantity"),
                    F.col("rdc_location").alias("Location"))
            .orderBy(F.asc_nulls_first("Location"), F.asc_nulls_first("Product"), "inventory_id"))


def export_sales_csv(orders: DataFrame, users: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    rows = sales_rows(orders, users)
    write_csv(rows, path, single_file)
    return rows


def export_inventory_csv(inventory: DataFrame, products: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    rows = inventory_rows(inventory, products)
    write_csv(rows.drop("inventory_id"), path, single_file)
    return rows


def read_sales_csv(spark, path):
    return read_csv(spark, path, SALES_CSV)


def read_inventory_csv(spark, path):
    return read_csv(spark, path, INVENTORY_CSV)


def sales_csv_export(spark, root):
    """The rows of the sales export (the file's content, typed)."""
    return sales_rows(read_table(spark, root, "shop_orders"), read_table(spark, root, "app_users"))


def inventory_csv_export(spark, root):
    """The rows of the stock export, with inventory_id to identify them."""
    return inventory_rows(read_table(spark, root, "inventory"), read_table(spark, root, "products"))


SALES_CSV_EXPORT_SQL = """
SELECT o.id AS OrderID, u.username AS Customer, o.total_amount AS Amount, o.status AS Status,
       o.payment_method AS PaymentMethod, date_trunc('second', o.created_at) AS Date
FROM shop_orders o JOIN app_users u ON o.customer_id = u.id
ORDER BY 6 DESC, 1 DESC
"""

INVENTORY_CSV_EXPORT_SQL = """
SELECT i.id AS inventory_id, p.name AS Product, i.quantity AS Quantity, i.rdc_location AS Location
FROM inventory i JOIN products p ON i.product_id = p.id
ORDER BY Location ASC NULLS FIRST, Product ASC NULLS FIRST, inventory_id
"""
