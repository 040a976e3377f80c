"""Declared schemas of the raw tables and of the JSON order request body.

Money is DECIMAL(18,2) so sums do not depend on partitioning; times are UTC
timestamps; delivery codes are text, never numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


_TYPES = {
    "BIGINT": T.LongType(),
    "STRING": T.StringType(),
    "MONEY": MONEY,
    "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(),
}

# Application tables.
PRODUCTS = _schema("id BIGINT, name STRING, description STRING, price MONEY, "
                   "original_price MONEY, category STRING, image_url STRING")
INVENTORY = _schema("id BIGINT, product_id BIGINT, rdc_location STRING, quantity BIGINT")
APP_USERS = _schema("id BIGINT, username STRING, credential_digest STRING, role STRING, "
                    "full_name STRING, email STRING")
SHOP_ORDERS = _schema("id BIGINT, customer_id BIGINT, status STRING, total_amount MONEY, "
                      "payment_method STRING, payment_status STRING, delivery_code STRING, "
                      "delivery_address STRING, contact_number STRING, created_at TIMESTAMP, "
                      "payment_reference STRING, reconciled_at STRING")
ORDER_ITEMS = _schema("id BIGINT, order_id BIGINT, product_id BIGINT, quantity BIGINT, price MONEY")
DELIVERIES = _schema("id BIGINT, order_id BIGINT, driver_id BIGINT, route_details STRING, "
                     "status STRING, delivery_date DATE, time_slot STRING")
TRANSFERS = _schema("id BIGINT, product_id BIGINT, quantity BIGINT, from_rdc STRING, to_rdc STRING, "
                    "status STRING, requested_date TIMESTAMP, approved_date TIMESTAMP")

# Request tables: seq orders the requests, ts is their arrival time.
ORDER_REQUESTS = _schema("seq BIGINT, ts TIMESTAMP, channel STRING, body STRING")
CART_EVENTS = _schema("seq BIGINT, ts TIMESTAMP, cart_id BIGINT, action STRING, product_id BIGINT, "
                      "quantity BIGINT")
ORDER_EVENTS = _schema("seq BIGINT, ts TIMESTAMP, kind STRING, order_id BIGINT, status STRING, "
                       "code STRING, payment_status STRING, payment_reference STRING, "
                       "reconciled_at STRING, driver_id BIGINT, delivery_date STRING, "
                       "time_slot STRING, route_details STRING")
STOCK_EVENTS = _schema("seq BIGINT, ts TIMESTAMP, kind STRING, inventory_id BIGINT, product_id BIGINT, "
                       "rdc_location STRING, quantity BIGINT, from_rdc STRING, to_rdc STRING, "
                       "transfer_id BIGINT, status STRING")
USER_REQUESTS = _schema("seq BIGINT, ts TIMESTAMP, kind STRING, user_id BIGINT, full_name STRING, "
                        "email STRING, credential_digest STRING, role STRING, identifier STRING")

TABLES: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "inventory": INVENTORY,
    "app_users": APP_USERS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "deliveries": DELIVERIES,
    "transfers": TRANSFERS,
    "order_requests": ORDER_REQUESTS,
    "cart_events": CART_EVENTS,
    "order_events": ORDER_EVENTS,
    "stock_events": STOCK_EVENTS,
    "user_requests": USER_REQUESTS,
}

# The order request body as sent by the shop and the counter. Every scalar is
# read as text first so that numbers sent as digit strings can be accepted and
# unreadable values detected; typed values are derived with try_cast.
ORDER_ITEM_TEXT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("price", T.StringType()),
])
ORDER_BODY_TEXT = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("items", T.ArrayType(ORDER_ITEM_TEXT)),
    T.StructField("total_amount", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("delivery_address", T.StringType()),
    T.StructField("contact_number", T.StringType()),
])

# The typed form of a parsed order request.
ORDER_ITEM = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", MONEY),
])

USER_ROLES = ("Customer", "Driver", "RDC", "Manager")
