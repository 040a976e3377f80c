"""Sharing out stock: which waiting order lines can be filled, and which transfers refill low centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.requests import sum_before
from depotflow.operators.stock import LOW_STOCK_THRESHOLD, key_rows


def allocate_stock(orders: DataFrame, items: DataFrame, inventory: DataFrame) -> DataFrame:
    """What each line of the Pending orders gets of its product's stock, oldest order first.

    Stock is summed over centres; missing, null and negative quantities count as none. A line gets what
    earlier ones leave, found by a running sum that splits products with very many lines.
    """
    pending = orders.where(F.col("status") == "Pending").select(F.col("id").alias("order_id"), "created_at")
    lines = (items.where(F.col("product_id").isNotNull() & (F.col("quantity") >= 1))
             .select("id", "order_id", "product_id", "quantity").join(pending, "order_id"))
    queued = sum_before(lines, ["product_id"], [F.asc("created_at"), F.asc("order_id"), F.asc("id")], "quantity", "before")
    stock = key_rows(inventory).groupBy("product_id").agg(F.sum(F.greatest("quantity", F.lit(0))).alias("stock"))
    left = F.greatest(F.coalesce("stock", F.lit(0)) - F.col("before"), F.lit(0))
    return (queued.join(stock, "product_id", "left").withColumn("allocated", F.least("quantity", left).cast("bigint"))
            .select("id", "order_id", "product_id", "quantity", "allocated", (F.col("quantity") - F.col("allocated")).alias("missing")))


_KEY_ROWS_SQL = """
SELECT product_id, rdc_location, arg_min_null(quantity, id) AS quantity FROM inventory
WHERE product_id IS NOT NULL AND rdc_location IS NOT NULL GROUP BY 1, 2
"""

ALLOCATE_STOCK_SQL = f"""
WITH s AS (SELECT product_id, sum(greatest(coalesce(quantity, 0), 0)) AS stock FROM ({_KEY_ROWS_SQL}) GROUP BY 1),
l AS (SELECT i.id, i.order_id, i.product_id, i.quantity,
             coalesce(sum(i.quantity) OVER (PARTITION BY i.product_id ORDER BY o.created_at, o.id, i.id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM order_items i JOIN shop_orders o ON o.id = i.order_id
      WHERE o.status = 'Pending' AND i.product_id IS NOT NULL AND i.quantity >= 1)
SELECT id, order_id, l.product_id, quantity,
       CAST(least(quantity, greatest(coalesce(stock, 0) - before, 0)) AS BIGINT) AS allocated,
       CAST(quantity - least(quantity, greatest(coalesce(stock, 0) - before, 0)) AS BIGINT) AS missing
FROM l LEFT JOIN s ON s.product_id = l.product_id
"""


def transfer_proposals(inventory: DataFrame, products: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Transfers that lift centres below ``threshold`` with what others hold above it.

    For each product the lacking units stand in one line and the spare units in another, largest
    amounts first. Both lines are cut wherever a centre begins in either; each piece between two cuts has one source
    and one target. So the work grows with a product's centres, not with their pairs or units.
    """
    known = products.select(F.col("id").alias("product_id")).distinct()
    gap = F.col("quantity") - F.lit(threshold)
    apart = (key_rows(inventory).where(gap != 0).join(known, "product_id", "left_semi")
             .select("product_id", "rdc_location", (gap < 0).alias("lacks"), F.abs(gap).alias("units")))
    line = Window.partitionBy("product_id", "lacks").orderBy(F.desc("units"), "rdc_location")
    placed = (apart.withColumn("at", F.coalesce(F.sum("units").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("ends", F.sum("units").over(Window.partitionBy("product_id", "lacks"))))
    cuts = Window.partitionBy("product_id").orderBy("at", "lacks")
    so_far, product = cuts.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("product_id")

    def of(lacks: bool, column: str):
        return F.when(F.col("lacks") == lacks, F.col(column))

    end = F.least(F.max(of(True, "ends")).over(product), F.max(of(False, "ends")).over(product))
    both = F.min("lacks").over(product) != F.max("lacks").over(product)
    pieces = placed.select(
        "product_id", F.last(of(False, "rdc_location"), True).over(so_far).alias("from_rdc"),
        F.last(of(True, "rdc_location"), True).over(so_far).alias("to_rdc"),
        (F.least(F.coalesce(F.lead("at").over(cuts), end), end) - F.col("at")).alias("quantity"), both.alias("both"))
    return pieces.where("both and quantity > 0").select("product_id", "from_rdc", "to_rdc", F.col("quantity").cast("bigint").alias("quantity"))


TRANSFER_PROPOSALS_SQL = f"""
WITH k AS (SELECT k.*, quantity - 15 AS gap FROM ({_KEY_ROWS_SQL}) k WHERE product_id IN (SELECT id FROM products)),
n AS (SELECT product_id, rdc_location, gap < 0 AS lacks, abs(gap) AS units,
             sum(abs(gap)) OVER (PARTITION BY product_id, gap < 0 ORDER BY abs(gap) DESC, rdc_location) AS upto
      FROM k WHERE gap <> 0)
SELECT t.product_id, s.rdc_location AS from_rdc, t.rdc_location AS to_rdc,
       CAST(least(s.upto, t.upto) - greatest(s.upto - s.units, t.upto - t.units) AS BIGINT) AS quantity
FROM n t JOIN n s ON s.product_id = t.product_id AND t.lacks AND NOT s.lacks
WHERE least(s.upto, t.upto) > greatest(s.upto - s.units, t.upto - t.units)
"""
