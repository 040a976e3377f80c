"""Runnable jobs: each reads the raw tables under ``root`` with their declared
schemas and returns one result DataFrame (lazy; nothing is collected).

These are the entry points a scheduler or notebook calls. Parameters that the
screens pass (report threshold, route date, role filter) are keyword arguments
with the defaults the business uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators import allocation, delivery, merging, orders, payments, planning, quality, reports, stock, users
from depotflow.sources.tables import load_raw_tables as _load_raw_tables
from depotflow.sources.tables import read_table

ROUTE_DATE = "2026-12-31"


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# Reports ---------------------------------------------------------------------

def overview_stats(spark, root):
    o, u = _t(spark, root, "shop_orders", "app_users")
    return reports.overview_stats(o, u)


def daily_sales(spark, root, days: int = 30):
    (o,) = _t(spark, root, "shop_orders")
    return reports.daily_sales(o, days)


def sales_vs_peak(spark, root, days: int = 30, chart_days: int = 10):
    (o,) = _t(spark, root, "shop_orders")
    return reports.sales_vs_peak(reports.daily_sales(o, days), chart_days)


def sales_dashboard(spark, root):
    o, u = _t(spark, root, "shop_orders", "app_users")
    return reports.sales_dashboard(o, u)


def driver_kpi(spark, root):
    u, d, o = _t(spark, root, "app_users", "deliveries", "shop_orders")
    return reports.driver_kpi(u, d, o)


def recent_orders(spark, root, k: int = 5):
    (o,) = _t(spark, root, "shop_orders")
    return reports.recent_orders(o, k)


# Orders ------------------------------------------------------------------------

def list_orders(spark, root):
    o, u = _t(spark, root, "shop_orders", "app_users")
    return orders.list_orders(o, u)


def customer_orders(spark, root):
    o, u = _t(spark, root, "shop_orders", "app_users")
    return orders.customer_orders(o, u)


def invoice_lines(spark, root):
    i, p = _t(spark, root, "order_items", "products")
    return orders.invoice_lines(i, p)


def order_invoices(spark, root):
    o, i = _t(spark, root, "shop_orders", "order_items")
    return orders.order_invoices(o, i)


def product_discounts(spark, root):
    (p,) = _t(spark, root, "products")
    return orders.product_discounts(p)


def order_contact_defaults(spark, root, default: str = "Not provided"):
    (o,) = _t(spark, root, "shop_orders")
    return orders.order_contact_defaults(o, default)


def cart_lines(spark, root):
    (e,) = _t(spark, root, "cart_events")
    return orders.cart_lines(e)


def cart_totals(spark, root):
    e, p = _t(spark, root, "cart_events", "products")
    return orders.cart_totals(orders.cart_lines(e), p)


# Delivery ------------------------------------------------------------------------

def dispatch_queue(spark, root):
    o, u = _t(spark, root, "shop_orders", "app_users")
    return delivery.dispatch_queue(o, u)


def active_deliveries(spark, root):
    o, u = _t(spark, root, "shop_orders", "app_users")
    return delivery.active_deliveries(o, u)


def driver_deliveries(spark, root):
    o, u, d = _t(spark, root, "shop_orders", "app_users", "deliveries")
    return delivery.driver_deliveries(o, u, d)


def delivery_history(spark, root):
    o, u, d = _t(spark, root, "shop_orders", "app_users", "deliveries")
    return delivery.delivery_history(o, u, d)


def scheduled_deliveries(spark, root):
    d, o, u = _t(spark, root, "deliveries", "shop_orders", "app_users")
    return delivery.scheduled_deliveries(d, o, u)


def _stops(spark, root):
    o, u, d = _t(spark, root, "shop_orders", "app_users", "deliveries")
    return delivery.driver_deliveries(o, u, d)


def route_stops(spark, root):
    return delivery.route_stops(_stops(spark, root)).select(
        "driver_id", "stop", "delivery_id", "order_id", "contact", "address", "total_amount")


def route_summary(spark, root, as_of: str = ROUTE_DATE):
    return delivery.route_summary(_stops(spark, root), as_of)


def stop_map_links(spark, root, base: str = delivery.MAP_BASE):
    return delivery.stop_map_links(_stops(spark, root), base)


def driver_route_sheets(spark, root, as_of: str = ROUTE_DATE, base: str = delivery.MAP_BASE):
    return delivery.driver_route_sheets(_stops(spark, root), as_of, base)


def order_status_updates(spark, root):
    o, e = _t(spark, root, "shop_orders", "order_events")
    updated, _ = delivery.order_status_updates(o, e)
    return updated.select("id", "status", "changed")


def order_dispatch(spark, root):
    o, d, e = _t(spark, root, "shop_orders", "deliveries", "order_events")
    new, _ = delivery.order_dispatch(o, d, e)
    return new


# Payments ------------------------------------------------------------------------

def unpaid_delivered_orders(spark, root):
    o, u = _t(spark, root, "shop_orders", "app_users")
    return payments.unpaid_delivered_orders(o, u)


def reconciled_payments(spark, root):
    o, u = _t(spark, root, "shop_orders", "app_users")
    return payments.reconciled_payments(o, u)


def payment_reconciliation(spark, root):
    o, e = _t(spark, root, "shop_orders", "order_events")
    return payments.payment_reconciliation(o, e).select(
        "id", "payment_status", "payment_reference", "reconciled_at", "reconciled")


def payment_labels(spark, root):
    (o,) = _t(spark, root, "shop_orders")
    return payments.payment_labels(o)


def format_amounts(spark, root):
    (o,) = _t(spark, root, "shop_orders")
    return payments.format_amounts(o)


def normalize_timestamps(spark, root):
    from depotflow.functions.columns import day_code, day_label, parse_time_text
    (o,) = _t(spark, root, "shop_orders")
    return o.select("id", parse_time_text("reconciled_at").alias("reconciled_ts"),
                    F.to_date("created_at").alias("created_date"), day_code("created_at").alias("day_code"),
                    day_label("created_at").alias("label"))


# Stock ------------------------------------------------------------------------------

def list_inventory(spark, root, location: str | None = None):
    i, p = _t(spark, root, "inventory", "products")
    return stock.list_inventory(i, p, location)


def low_stock(spark, root, threshold: int = stock.LOW_STOCK_THRESHOLD):
    i, p = _t(spark, root, "inventory", "products")
    return stock.low_stock(i, p, threshold)


def list_transfers(spark, root):
    t, p = _t(spark, root, "transfers", "products")
    return stock.list_transfers(t, p)


def distinct_locations(spark, root):
    (i,) = _t(spark, root, "inventory")
    return stock.distinct_locations(i)


def check_transfer_stock(spark, root):
    t, i = _t(spark, root, "transfers", "inventory")
    return stock.check_transfer_stock(t, i)


def complete_stock_grid(spark, root):
    i, p = _t(spark, root, "inventory", "products")
    return stock.complete_stock_grid(i, p)


def set_stock(spark, root):
    i, e = _t(spark, root, "inventory", "stock_events")
    return stock.set_stock(i, e).select("id", "quantity", "changed")


def upsert_stock(spark, root):
    i, e = _t(spark, root, "inventory", "stock_events")
    return stock.upsert_stock(i, e)


def request_transfers(spark, root):
    t, e = _t(spark, root, "transfers", "stock_events")
    return stock.transfer_requests(t, e)


def _transfer_run(spark, root):
    t, i, e = _t(spark, root, "transfers", "inventory", "stock_events")
    return stock.transfer_decisions(t, i, e)


def transfer_decisions(spark, root):
    return _transfer_run(spark, root).outcomes


def stock_after_transfers(spark, root):
    return _transfer_run(spark, root).stock


def transfers_after_decisions(spark, root):
    return _transfer_run(spark, root).transfers


def post_approval_low_stock(spark, root, threshold: int = stock.LOW_STOCK_THRESHOLD):
    (p,) = _t(spark, root, "products")
    return stock.post_approval_low_stock(_transfer_run(spark, root).stock, p, threshold)


def inventory_snapshot(spark, root):
    (i,) = _t(spark, root, "inventory")
    return quality.dedup_inventory(i)


# Users ----------------------------------------------------------------------------------

def list_users(spark, root, role: str | None = "Driver"):
    (u,) = _t(spark, root, "app_users")
    return users.list_users(u, role)


def user_profiles(spark, root):
    (u,) = _t(spark, root, "app_users")
    return users.user_profiles(u)


def audit_logins(spark, root):
    u, r = _t(spark, root, "app_users", "user_requests")
    return users.audit_logins(u, r)


def register_users(spark, root):
    u, r = _t(spark, root, "app_users", "user_requests")
    outcomes, _ = users.register_users(u, r)
    return outcomes


def change_roles(spark, root):
    u, r = _t(spark, root, "app_users", "user_requests")
    updated, _ = users.change_roles(u, r)
    return updated.select("id", "role", "changed")


def delete_users(spark, root):
    u, r = _t(spark, root, "app_users", "user_requests")
    remaining, _ = users.delete_users(u, r)
    return remaining


# Quality --------------------------------------------------------------------------------

def normalize_name_keys(spark, root):
    (p,) = _t(spark, root, "products")
    return quality.normalize_name_keys(p)


def duplicate_keys(spark, root):
    (p,) = _t(spark, root, "products")
    return quality.duplicate_keys(p, ["name"])


def duplicate_quantities(spark, root):
    (i,) = _t(spark, root, "inventory")
    return quality.duplicate_quantities(i, quality.INVENTORY_KEY)


def duplicate_usernames(spark, root):
    (u,) = _t(spark, root, "app_users")
    return quality.duplicate_usernames(u)


def similar_product_names(spark, root):
    (p,) = _t(spark, root, "products")
    return quality.similar_product_names(p)


def dedup_products(spark, root):
    (p,) = _t(spark, root, "products")
    return quality.dedup_products(p)


def dedup_inventory(spark, root):
    (i,) = _t(spark, root, "inventory")
    return quality.dedup_inventory(i)


def consolidate_inventory(spark, root):
    (i,) = _t(spark, root, "inventory")
    return quality.consolidate_inventory(i)


def consolidate_order_items(spark, root):
    (i,) = _t(spark, root, "order_items")
    return quality.consolidate_order_items(i)


def enforce_order_constraints(spark, root):
    (o,) = _t(spark, root, "shop_orders")
    return quality.enforce_order_constraints(o).select("id", "delivery_code")


def enforce_item_constraints(spark, root):
    (i,) = _t(spark, root, "order_items")
    return quality.enforce_item_constraints(i)


def dedup_users(spark, root):
    (u,) = _t(spark, root, "app_users")
    return quality.dedup_users(u)


def removed_users(spark, root):
    (u,) = _t(spark, root, "app_users")
    return quality.removed_users(u)


def enforce_user_constraints(spark, root):
    (u,) = _t(spark, root, "app_users")
    return quality.enforce_user_constraints(u).select("id", "username", "role", "email")


def find_orphans(spark, root):
    return quality.find_orphans(*_t(spark, root, "products", "inventory", "app_users", "shop_orders",
                                    "order_items", "deliveries", "transfers"))


def data_quality_report(spark, root):
    return quality.data_quality_report(*_t(spark, root, "products", "inventory", "app_users", "shop_orders",
                                           "order_items", "deliveries", "transfers"))


# Sources --------------------------------------------------------------------------------

def load_raw_tables(spark, root):
    counts, _ = _load_raw_tables(spark, root)
    return counts


NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT id, {payments.TIME_TEXT_SQL.format(c="reconciled_at")} AS reconciled_ts,
       CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date,
       strftime(created_at AT TIME ZONE 'UTC', '%Y%m%d') AS day_code,
       CAST(day(created_at AT TIME ZONE 'UTC') AS VARCHAR) || '/' ||
       CAST(month(created_at AT TIME ZONE 'UTC') AS VARCHAR) AS label
FROM shop_orders
"""


# Planning -----------------------------------------------------------------------

def allocate_stock(spark, root):
    return allocation.allocate_stock(*_t(spark, root, "shop_orders", "order_items", "inventory"))


def transfer_proposals(spark, root):
    return allocation.transfer_proposals(*_t(spark, root, "inventory", "products"))


def product_sales(spark, root):
    return reports.product_sales(*_t(spark, root, "shop_orders", "order_items", "products"))


def delivery_punctuality(spark, root):
    return delivery.delivery_punctuality(*_t(spark, root, "shop_orders", "order_events", "deliveries"))


def merge_duplicates(spark, root):
    """The references that merging repeated accounts and products moves."""
    names = ("products", "inventory", "app_users", "shop_orders", "order_items", "deliveries", "transfers")
    return merging.merge_duplicates(dict(zip(names, _t(spark, root, *names))))[1]


def bought_together(spark, root, k: int = 5):
    return orders.bought_together(*_t(spark, root, "order_items", "products"), k)


def dispatch_plan(spark, root, start: str = "2027-01-01", stops: int = 8):
    return planning.dispatch_plan(*_t(spark, root, "shop_orders", "app_users", "deliveries"), start, stops)


def demand_forecast(spark, root):
    return planning.demand_forecast(*_t(spark, root, "shop_orders", "order_items", "products"))


def customer_retention(spark, root):
    return reports.customer_retention(*_t(spark, root, "shop_orders"))


def stock_ledger(spark, root):
    return stock.stock_ledger(*_t(spark, root, "inventory", "transfers", "stock_events"))
