"""Nightly cleanup: one cleaning run over catalogue, stock, lines, users and
orders, published together as one snapshot with row counts per table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators import quality
from depotflow.sources.snapshots import publish_snapshot
from depotflow.sources.tables import read_table

CLEANED = ("products", "inventory", "order_items", "app_users", "shop_orders")


def clean_tables(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Cleaned tables, and every removed user id with the reason: ``same_username``, with the
    account that survives it, or ``constraint``.

    products: lowest id per exact name; inventory and order_items: repeated keys
    merged with summed quantities; app_users: case-folded username duplicates
    removed, then the declared constraints enforced on the kept rows; shop_orders:
    first order per delivery code.
    """
    survivors = quality.dedup_users(tables["app_users"])
    kept_users = tables["app_users"].join(survivors.filter("kept").select("id"), "id", "left_semi")
    cleaned = {
        "products": quality.dedup_products(tables["products"]),
        "inventory": quality.consolidate_inventory(tables["inventory"]),
        "order_items": quality.consolidate_order_items(tables["order_items"]),
        "app_users": quality.enforce_user_constraints(kept_users),
        "shop_orders": quality.enforce_order_constraints(tables["shop_orders"]),
    }
    twins = survivors.filter(~F.col("kept")).select("id", "survivor_id", F.lit("same_username").alias("reason"))
    removed = (tables["app_users"].select("id").distinct().join(cleaned["app_users"].select("id"), "id", "left_anti")
               .join(twins, "id", "left").withColumn("reason", F.coalesce("reason", F.lit("constraint"))))
    return cleaned, removed


def row_counts(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    # One aggregate over all inputs and outputs: each row counts for its table and side.
    tagged = None
    for name in CLEANED:
        for side, frames in (("rows_before", before), ("rows_after", after)):
            one = frames[name].select(F.lit(name).alias("table"), F.lit(side).alias("_side"))
            tagged = one if tagged is None else tagged.unionByName(one)
    counts = tagged.groupBy("table").agg(
        F.count(F.when(F.col("_side") == "rows_before", 1)).alias("rows_before"),
        F.count(F.when(F.col("_side") == "rows_after", 1)).alias("rows_after"))
    names = tagged.sparkSession.createDataFrame([(n,) for n in CLEANED], "table string")
    return names.join(counts, "table", "left").select(
        "table", F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"))


def load(spark, root) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in CLEANED}


def run_nightly_cleanup(spark, root: str, out_root: str) -> tuple[str, DataFrame]:
    """Clean, publish every cleaned table and the removed-user report as one
    snapshot under ``out_root``, and return (snapshot folder, row counts)."""
    before = load(spark, root)
    after, removed = clean_tables(before)
    folder = publish_snapshot(spark, {**after, "removed_users": removed}, out_root, base=root)
    published = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in CLEANED}
    return folder, row_counts(before, published)


def nightly_cleanup(spark, root):
    before = load(spark, root)
    after, _ = clean_tables(before)
    return row_counts(before, after)
