"""Payments: follow-up lists, reconciliation and the amount and label texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.columns import (amount_text, blank_to_null, grouped_amount_text, iso_utc_millis,
                                         parse_time_text, payment_label)
from depotflow.functions.requests import distinct_requests, last_by_seq


def _customers(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("_cid"), F.col("username").alias("customer_name"))


def unpaid_delivered_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Delivered or Completed orders whose payment is still Pending, for cash collection."""
    o = orders.filter((F.col("payment_status") == "Pending") & F.col("status").isin("Delivered", "Completed"))
    return (o.join(_customers(users), o["customer_id"] == F.col("_cid"), "inner")
            .select("id", "customer_name", "total_amount", "payment_method"))


UNPAID_DELIVERED_ORDERS_SQL = """
SELECT o.id, u.username AS customer_name, o.total_amount, o.payment_method
FROM shop_orders o JOIN app_users u ON o.customer_id = u.id
WHERE o.payment_status = 'Pending' AND o.status IN ('Delivered', 'Completed')
"""


def reconciled_payments(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Paid orders with reference and reconciliation time read from its stored text;
    latest reconciliation first, unknown times last, ties by id. Card orders count
    though they carry no reference or time."""
    o = orders.filter(F.col("payment_status") == "Paid")
    return (o.join(_customers(users), o["customer_id"] == F.col("_cid"), "inner")
            .select("id", "total_amount", "payment_method", "payment_status", "payment_reference",
                    parse_time_text("reconciled_at").alias("reconciled_at"), "customer_name")
            .orderBy(F.desc_nulls_last("reconciled_at"), "id"))


def payment_reconciliation(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Apply payment confirmations: the highest-seq request per order replaces
    status (even null), reference (empty becomes null; null erases the stored one)
    and reconciliation time (null or empty becomes the request time as ISO text).

    A match flag, not ``coalesce(new, old)``, decides replacement, because a null
    in the winning request is a real update.
    """
    reqs = distinct_requests(events, "payment").select(
        "seq", "order_id", "payment_status",
        blank_to_null("payment_reference").alias("payment_reference"),
        F.coalesce(blank_to_null("reconciled_at"), iso_utc_millis("ts")).alias("reconciled_at"))
    last = last_by_seq(reqs.filter(F.col("order_id").isNotNull()), ["order_id"],
                       ["payment_status", "payment_reference", "reconciled_at"])
    last = last.select(F.col("order_id").alias("_oid"), F.lit(True).alias("_hit"),
                       *[F.col(c).alias(f"_n_{c}") for c in ("payment_status", "payment_reference", "reconciled_at")])
    j = orders.join(last, orders["id"] == last["_oid"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    j = j.withColumns({c: F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c))
                       for c in ("payment_status", "payment_reference", "reconciled_at")})
    return j.withColumn("reconciled", hit).drop("_oid", "_hit", "_n_payment_status", "_n_payment_reference",
                                                "_n_reconciled_at")


PAYMENT_RECONCILIATION_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, ts, order_id, payment_status,
                  nullif(payment_reference, '') AS payment_reference,
                  coalesce(nullif(reconciled_at, ''),
                           strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z') AS reconciled_at
           FROM order_events WHERE kind = 'payment'),
w AS (SELECT order_id, arg_max_null(payment_status, seq) AS ps, arg_max_null(payment_reference, seq) AS pr,
             arg_max_null(reconciled_at, seq) AS ra
      FROM r WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.id,
       CASE WHEN w.order_id IS NOT NULL THEN w.ps ELSE o.payment_status END AS payment_status,
       CASE WHEN w.order_id IS NOT NULL THEN w.pr ELSE o.payment_reference END AS payment_reference,
       CASE WHEN w.order_id IS NOT NULL THEN w.ra ELSE o.reconciled_at END AS reconciled_at,
       w.order_id IS NOT NULL AS reconciled
FROM shop_orders o LEFT JOIN w ON w.order_id = o.id
"""


def payment_labels(orders: DataFrame) -> DataFrame:
    """Cash on delivery for method exactly 'Cash', paid by card for any other value."""
    return orders.select("id", "payment_method", payment_label("payment_method").alias("payment_label"))


PAYMENT_LABELS_SQL = """
SELECT id, payment_method,
       CASE WHEN payment_method = 'Cash' THEN '(Cash on Delivery)' ELSE '(Paid (Card))' END AS payment_label
FROM shop_orders
"""


def format_amounts(orders: DataFrame) -> DataFrame:
    """'Rs. 1919.00' and the grouped route-card form 'Rs 12,345.60' per order."""
    return orders.select("id", amount_text("total_amount").alias("amount_text"),
                         grouped_amount_text("total_amount").alias("card_text"))


FORMAT_AMOUNTS_SQL = """
SELECT id,
       CASE WHEN total_amount IS NOT NULL THEN 'Rs. ' || CAST(total_amount AS VARCHAR) END AS amount_text,
       CASE WHEN total_amount IS NOT NULL THEN 'Rs ' || format('{:,.2f}', total_amount) END AS card_text
FROM shop_orders
"""


# Reading the stored time texts: ISO with a final 'Z', 'yyyy-MM-dd HH:mm:ss', or a bare date.
TIME_TEXT_SQL = """CASE
  WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?Z$')
    THEN try_strptime({c}, ['%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%SZ'])
  WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')
    THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime({c}, '%Y-%m-%d') END"""

RECONCILED_PAYMENTS_SQL = f"""
SELECT o.id, o.total_amount, o.payment_method, o.payment_status, o.payment_reference,
       {TIME_TEXT_SQL.format(c="o.reconciled_at")} AS reconciled_at, u.username AS customer_name
FROM shop_orders o JOIN app_users u ON o.customer_id = u.id
WHERE o.payment_status = 'Paid'
ORDER BY 6 DESC NULLS LAST, o.id
"""
