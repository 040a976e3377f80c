"""Merging repeated accounts and products without losing what refers to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.quality import INVENTORY_KEY, dedup_users

#: Columns that name a product or an account, by table.
PRODUCT_REFERENCES = {"inventory": "product_id", "order_items": "product_id", "transfers": "product_id"}
ACCOUNT_REFERENCES = {"shop_orders": "customer_id", "deliveries": "driver_id"}


def survivors(users: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """old_id and new_id of each removed account (same username but for A-Z) and product (same name).
    The lowest id survives; null names never merge."""
    accounts = dedup_users(users).where(~F.col("kept")).select(F.col("id").alias("old_id"), F.col("survivor_id").alias("new_id"))
    named = products.where(F.col("name").isNotNull()).select("id", "name")
    lowest = named.groupBy("name").agg(F.min("id").alias("new_id"))
    return accounts, named.join(lowest, "name").where("id != new_id").select(F.col("id").alias("old_id"), "new_id")


def merge_rows(table: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each set of ``keys``: the lowest-id row with the summed quantity, nulls ignored.
    Rows with a null key stay as they are."""
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    merged = (table.where(keyed).groupBy(*keys)
              .agg(F.min_by(F.struct(*table.columns), "id").alias("_row"), F.sum("quantity").alias("_sum"))
              .select(*[F.col("_sum").alias(c) if c == "quantity" else F.col(f"_row.{c}").alias(c) for c in table.columns]))
    return merged.unionByName(table.where(~keyed))


def merge_duplicates(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The seven stored tables without repeated accounts and products, and the references that moved.

    ``tables`` maps their names to frames. Every reference to a removed row goes to its
    survivor; stock rows and order lines that come to share a key become one. Moved references
    are reported as table, column, id, old_id, new_id.
    """
    accounts, products = survivors(tables["app_users"], tables["products"])
    out, moved = dict(tables), []
    for references, gone in ((PRODUCT_REFERENCES, products), (ACCOUNT_REFERENCES, accounts)):
        for name, column in references.items():
            table = tables[name]
            pointed = table.join(gone, table[column] == gone["old_id"], "left")
            moved.append(pointed.where("old_id is not null").select(F.lit(name).alias("table"), F.lit(column).alias("column"), "id", "old_id", "new_id"))
            out[name] = pointed.withColumn(column, F.coalesce("new_id", column)).select(*table.columns)
    for name, gone in (("products", products), ("app_users", accounts)):
        out[name] = tables[name].join(gone, tables[name]["id"] == gone["old_id"], "left_anti")
    out["inventory"] = merge_rows(out["inventory"], INVENTORY_KEY)
    out["order_items"] = merge_rows(out["order_items"], ["order_id", "product_id"])
    return out, reduce(DataFrame.unionByName, moved)


MERGE_DUPLICATES_SQL = """
WITH a AS (SELECT id AS old_id, min(id) OVER (PARTITION BY translate(username, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
             AS new_id FROM app_users WHERE username IS NOT NULL),
p AS (SELECT id AS old_id, min(id) OVER (PARTITION BY name) AS new_id FROM products WHERE name IS NOT NULL)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS "table", '{column}' AS "column", t.id, old_id, new_id FROM {table} t JOIN {gone} ON t.{column} = old_id WHERE old_id <> new_id"""
    for references, gone in ((PRODUCT_REFERENCES, "p"), (ACCOUNT_REFERENCES, "a")) for table, column in references.items())
