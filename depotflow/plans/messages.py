"""Order confirmation messages and their audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.columns import blank_to_null, fill_default
from depotflow.plans.intake import Intake, place_orders
from depotflow.sources.snapshots import append_text_log, confirmation_log_blocks
from depotflow.sources.tables import read_table

# The confirmation body, as sent to customers. Placeholders in order: delivery
# code, address, contact, item lines, total amount.
BODY_TEMPLATE = (
    "We have your order and are packing it.\n"
    "Delivery code: %s - the driver asks for it at the door.\n"
    "\n"
    "Address: %s\n"
    "Contact: %s\n"
    "\n"
    "%s\n"
    "TOTAL AMOUNT: Rs. %s\n"
)
# One item line: product name ('Product' when none is stored), quantity and unit price.
ITEM_LINE = "- %s (Qty: %s) - Rs. %s"
SUBJECT_PREFIX = "Order Confirmation - #"
MISSING = "Not provided"


def confirmation_recipients(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Order id and recipient email for orders whose customer exists with a
    non-empty email; other orders get no message."""
    recipients = users.filter(blank_to_null("email").isNotNull()).select(F.col("id").alias("_cid"),
                                                                         F.col("email").alias("recipient"))
    return (orders.join(recipients, orders["customer_id"] == recipients["_cid"], "inner")
            .select(F.col("id").alias("order_id"), "recipient"))


def render_confirmations(orders: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """One message per order whose customer has a non-empty email: recipient,
    subject and body listing code, address, contact, lines (by item id) and total.

    Lines are rendered per line, then grouped per order (a group is one order's
    lines) and joined in id order; orders without lines still get a message. ``items`` may
    have a column ``name``; without a name a line says 'Product'.
    """
    name = F.coalesce(blank_to_null("name"), F.lit("Product")) if "name" in items.columns else F.lit("Product")
    line = F.format_string(ITEM_LINE, name, F.col("quantity").cast("string"),
                           F.col("price").cast("decimal(18,2)").cast("string"))
    per_order = (items.select("order_id", F.struct(F.col("id"), line.alias("text")).alias("l"))
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("line_count"), F.sort_array(F.collect_list("l")).alias("lines")))
    recipients = users.filter(blank_to_null("email").isNotNull()).select(F.col("id").alias("_cid"),
                                                                         F.col("email").alias("recipient"))
    o = orders.join(recipients, orders["customer_id"] == recipients["_cid"], "inner")
    o = o.join(per_order, o["id"] == per_order["order_id"], "left")
    body = F.format_string(
        BODY_TEMPLATE, F.col("delivery_code"),
        fill_default("delivery_address", MISSING), fill_default("contact_number", MISSING),
        F.coalesce(F.array_join(F.transform("lines", lambda x: x["text"]), "\n"), F.lit("")),
        F.col("total_amount").cast("decimal(18,2)").cast("string"))
    return o.select(F.col("id").alias("order_id"), "recipient",
                    F.concat(F.lit(SUBJECT_PREFIX), F.col("id").cast("string")).alias("subject"),
                    body.alias("body"), F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    "created_at")


def new_order_confirmations(placed: Intake, users: DataFrame) -> DataFrame:
    """Messages for orders that an intake has just placed, with the product names of their requests."""
    return render_confirmations(placed.orders, placed.named_items, users.unionByName(placed.users))


def placed_confirmations(placed: Intake, users: DataFrame) -> DataFrame:
    """One message for each order that an intake has just placed and whose customer, stored or new, has an email.

    It lists the request's items as they were given, repeated products apart. Missing numbers are left blank.
    """
    def number(c):
        return F.coalesce(c.cast("string"), F.lit(""))

    items = F.transform("items", lambda x: F.format_string(
        ITEM_LINE, F.coalesce(blank_to_null(x["name"]), F.lit("Product")), number(x["quantity"]), number(x["price"])))
    orders = placed.orders.join(placed.requested, placed.orders["id"] == placed.requested["order_id"])
    recipients = confirmation_recipients(placed.orders, users.unionByName(placed.users))
    body = F.format_string(
        BODY_TEMPLATE, F.col("delivery_code"), fill_default("delivery_address", MISSING), fill_default("contact_number", MISSING),
        F.col("items_text"), number(F.col("total_amount")))
    return (orders.withColumn("items_text", F.array_join(items, "\n")).join(recipients, "order_id")
            .select("seq", "order_id", "recipient", "items_text",
                    F.concat(F.lit(SUBJECT_PREFIX), F.col("order_id").cast("string")).alias("subject"), body.alias("body"), "created_at"))


def write_confirmation_log(messages: DataFrame, path: str, at=None) -> None:
    """Append one ruled block per message to the text log at ``path``."""
    stamp = at if at is not None else F.col("created_at")
    append_text_log(confirmation_log_blocks(messages, stamp), path)


def placed_order_confirmations(spark, root):
    """Messages for the orders that the waiting requests place."""
    requests, accounts, orders, items = (read_table(spark, root, n) for n in ("order_requests", "app_users", "shop_orders", "order_items"))
    return placed_confirmations(place_orders(requests, accounts, orders, items), accounts).drop("created_at")


def order_confirmations(spark, root):
    o, i, u = (read_table(spark, root, n) for n in ("shop_orders", "order_items", "app_users"))
    return render_confirmations(o, i, u).drop("created_at")


def _sql_text(template: str, exprs: list[str]) -> str:
    """A SQL concatenation that fills the template's %s slots with ``exprs``
    (null written as 'null', as the Spark formatter does)."""
    parts = template.split("%s")
    out = []
    for i, part in enumerate(parts):
        out.append("'" + part.replace("'", "''") + "'")
        if i < len(exprs):
            out.append(f"coalesce(CAST({exprs[i]} AS VARCHAR), 'null')")
    return " || ".join(out)


ORDER_CONFIRMATIONS_SQL = f"""
WITH r AS (SELECT id AS cid, email FROM app_users WHERE email IS NOT NULL AND email <> ''),
l AS (SELECT order_id, count(*) AS n,
             string_agg({_sql_text(ITEM_LINE, ["'Product'", "quantity", "CAST(price AS DECIMAL(18,2))"])},
                        chr(10) ORDER BY id) AS lines
      FROM order_items GROUP BY order_id)
SELECT o.id AS order_id, r.email AS recipient, '{SUBJECT_PREFIX}' || CAST(o.id AS VARCHAR) AS subject,
       {_sql_text(BODY_TEMPLATE, [
           "o.delivery_code",
           f"CASE WHEN o.delivery_address IS NULL OR o.delivery_address = '' THEN '{MISSING}' "
           "ELSE o.delivery_address END",
           f"CASE WHEN o.contact_number IS NULL OR o.contact_number = '' THEN '{MISSING}' ELSE o.contact_number END",
           "coalesce(l.lines, '')",
           "CAST(o.total_amount AS DECIMAL(18,2))"])} AS body,
       coalesce(l.n, 0) AS line_count
FROM shop_orders o JOIN r ON o.customer_id = r.cid LEFT JOIN l ON l.order_id = o.id
"""
