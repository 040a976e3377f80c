"""Tables of an older version brought to today's columns, roles and unique keys.

Every row is kept or reported with the first rule that it breaks and the kept row that has its
value already. Rows that refer to one left out stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.quality import (ITEM_KEY, enforce_item_constraints, enforce_order_constraints,
                                         enforce_user_constraints)
from depotflow.sources.schemas import TABLES, USER_ROLES
from depotflow.sources.snapshots import evolve_schema, publish_snapshot

#: The rules of each table in the order in which they are checked: reason and unique columns.
RULES = {"app_users": [("username", ["username"]), ("email", ["email"])],
         "shop_orders": [("delivery_code", ["delivery_code"])],
         "order_items": [("order_product", ITEM_KEY)],
         "deliveries": []}


def _left_out(name: str, table: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``table`` that are not ``kept``: id, reason and the earlier kept row that has the value."""
    out = table.join(kept.select("id"), "id", "left_anti")
    reasons, holders = [], []
    if name == "app_users":
        bad_role = F.col("role").isNotNull() & ~F.col("role").isin(*USER_ROLES)
        reasons.append(F.when(bad_role, F.struct(F.lit("role").alias("reason"), F.lit(None).cast("bigint").alias("kept_id"))))
    for reason, keys in RULES[name]:
        holder = f"_{reason}"
        held = kept.dropna(subset=keys).select(*keys, F.col("id").alias(holder))
        out = out.join(held, keys, "left")
        reasons.append(F.when(F.col(holder) < F.col("id"), F.struct(F.lit(reason).alias("reason"), F.col(holder).alias("kept_id"))))
        holders.append(holder)
    return out.withColumn("_why", F.coalesce(*reasons)).drop(*holders)


def migrate(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """The tables with today's columns and constraints, the rows left out of each with all their
    columns, and the report of these: table, id, reason, kept_id."""
    constrain = {"app_users": enforce_user_constraints, "shop_orders": enforce_order_constraints,
                 "order_items": enforce_item_constraints}
    kept, left, report = {}, {}, []
    for name, stored in tables.items():
        current = evolve_schema(stored, TABLES[name])
        if name not in constrain:
            kept[name] = current
            continue
        kept[name] = constrain[name](current)
        out = _left_out(name, current, kept[name])
        left[name] = out.drop("_why").select(*current.columns)
        report.append(out.select(F.lit(name).alias("table"), "id", "_why.reason", "_why.kept_id"))
    return kept, left, reduce(DataFrame.unionByName, report)


def publish_migrated_tables(spark: SparkSession, tables: dict[str, DataFrame], out_root: str, base: str | None = None) -> str:
    """Write the migrated tables, the rows left out and their report together as one snapshot."""
    kept, left, report = migrate(tables)
    return publish_snapshot(spark, {**kept, **{f"left_out_{name}": df for name, df in left.items()}, "left_out": report}, out_root, base=base)


#: Accounts are rebuilt in id order, each step carrying the usernames and emails taken so far.
MIGRATE_TABLES_SQL = """
WITH RECURSIVE u AS (SELECT *, row_number() OVER (ORDER BY id) AS k FROM app_users
                     WHERE role IS NULL OR role IN ('Customer', 'Driver', 'RDC', 'Manager')),
r AS (SELECT CAST(0 AS BIGINT) AS k, CAST(MAP {} AS MAP(VARCHAR, BIGINT)) AS names, CAST(MAP {} AS MAP(VARCHAR, BIGINT)) AS emails,
             CAST(NULL AS BIGINT) AS id, CAST(NULL AS BIGINT) AS by_name, CAST(NULL AS BIGINT) AS by_email
      UNION ALL
      SELECT u.k, CASE WHEN n IS NULL AND m IS NULL AND username IS NOT NULL THEN map_concat(names, MAP {username: u.id}) ELSE names END,
             CASE WHEN n IS NULL AND m IS NULL AND email IS NOT NULL THEN map_concat(emails, MAP {email: u.id}) ELSE emails END, u.id, n, m
      FROM r JOIN u ON u.k = r.k + 1, LATERAL (SELECT CASE WHEN username IS NOT NULL THEN names[username] END AS n,
                                                      CASE WHEN email IS NOT NULL THEN emails[email] END AS m) x)
SELECT 'app_users' AS "table", id, 'role' AS reason, CAST(NULL AS BIGINT) AS kept_id FROM app_users
WHERE role NOT IN ('Customer', 'Driver', 'RDC', 'Manager')
UNION ALL SELECT 'app_users', id, CASE WHEN by_name IS NOT NULL THEN 'username' ELSE 'email' END, coalesce(by_name, by_email)
FROM r WHERE by_name IS NOT NULL OR by_email IS NOT NULL
UNION ALL SELECT 'shop_orders', id, 'delivery_code', first FROM
  (SELECT id, min(id) OVER (PARTITION BY delivery_code) AS first FROM shop_orders WHERE delivery_code IS NOT NULL) WHERE id <> first
UNION ALL SELECT 'order_items', id, 'order_product', first FROM
  (SELECT id, min(id) OVER (PARTITION BY order_id, product_id) AS first FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
WHERE id <> first
"""
