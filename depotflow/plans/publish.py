"""Jobs that change several tables together and publish them as one snapshot.

Each reads the raw tables under ``root``, applies one kind of request in bulk
and writes every changed table, plus the per-request outcomes, into a new
snapshot folder under ``out_root`` whose marker is written last. Returns the
snapshot folder.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from depotflow.functions.requests import last_named_id
from depotflow.operators import delivery, merging, payments, quality, stock, users
from depotflow.sources.schemas import TABLES
from depotflow.sources.snapshots import evolve_schema, publish_snapshot, root_of_table
from depotflow.sources.tables import read_table, table_path


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def publish_transfer_decisions(spark, root: str, out_root: str) -> str:
    """Transfers with new statuses and approval times, and inventory with moved
    stock and created target rows, together."""
    t, i, e = _t(spark, root, "transfers", "inventory", "stock_events")
    run = stock.transfer_decisions(t, i, e)
    return publish_snapshot(spark, {"transfers": run.transfers, "inventory": run.inventory,
                                    "outcomes": run.outcomes}, out_root, base=root)


def publish_order_dispatch(spark, root: str, out_root: str) -> str:
    """Deliveries with the new Assigned rows, and orders put In Transit, together."""
    o, d, e = _t(spark, root, "shop_orders", "deliveries", "order_events")
    new, orders = delivery.order_dispatch(o, d, e)
    return publish_snapshot(spark, {"deliveries": d.unionByName(new.drop("seq")), "shop_orders": orders,
                                    "dispatched": new}, out_root, base=root)


def publish_order_status_updates(spark, root: str, out_root: str) -> str:
    o, e = _t(spark, root, "shop_orders", "order_events")
    updated, outcomes = delivery.order_status_updates(o, e)
    return publish_snapshot(spark, {"shop_orders": updated.drop("changed"), "outcomes": outcomes}, out_root, base=root)


def publish_payment_reconciliation(spark, root: str, out_root: str) -> str:
    o, e = _t(spark, root, "shop_orders", "order_events")
    return publish_snapshot(spark, {"shop_orders": payments.payment_reconciliation(o, e).drop("reconciled")},
                            out_root, base=root)


def publish_stock_changes(spark, root: str, out_root: str) -> str:
    """Inventory after set and upsert requests in seq order, with the refused upserts
    and their reasons."""
    i, e = _t(spark, root, "inventory", "stock_events")
    refused = stock.upsert_requests(e).filter(F.col("reason").isNotNull()).select("seq", "reason")
    return publish_snapshot(spark, {"inventory": stock.apply_stock_requests(i, e), "refused": refused},
                            out_root, base=root)


def publish_transfer_requests(spark, root: str, out_root: str) -> str:
    t, e = _t(spark, root, "transfers", "stock_events")
    checked = stock.transfer_requests(t, e)
    accepted = checked.filter("accepted").select(*[c for c in t.columns if c != "approved_date"]) \
        .withColumn("approved_date", F.lit(None).cast("timestamp"))
    return publish_snapshot(spark, {"transfers": t.unionByName(accepted), "outcomes": checked}, out_root, base=root)


def publish_constrained_items(spark, root: str, out_root: str) -> str:
    """Order lines under a unique (order, product) key: the first line of each stays."""
    items, = _t(spark, root, "order_items")
    return publish_snapshot(spark, {"order_items": quality.enforce_item_constraints(items)}, out_root, base=root)


def publish_evolved_tables(spark, root: str, out_root: str, names=("deliveries", "shop_orders")) -> str:
    """Tables that an older version wrote, with all rows and the columns added since as nulls."""
    stored = {n: spark.read.parquet(table_path(root_of_table(spark, root, n), n)) for n in names}
    return publish_snapshot(spark, {n: evolve_schema(df, TABLES[n]) for n, df in stored.items()}, out_root, base=root)


def publish_user_changes(spark, root: str, out_root: str) -> str:
    """Accounts after registrations, role changes and deletions, with each step's outcomes.

    A role change or deletion reaches a new account only if it was asked for after the
    registration; before that its id belonged to nobody.
    """
    u, r, o, d = _t(spark, root, "app_users", "user_requests", "shop_orders", "deliveries")
    # No new account may take over what belonged to a deleted one.
    last = last_named_id((u, "id"), (r, "user_id"), (o, "customer_id"), (d, "driver_id"))
    return publish_snapshot(spark, users.apply_user_requests(u, r, last), out_root, base=root)


def publish_merged_duplicates(spark, root: str, out_root: str) -> str:
    """All stored tables without repeated accounts and products, with every reference moved to
    its survivor, and the moved references."""
    names = ("products", "inventory", "app_users", "shop_orders", "order_items", "deliveries", "transfers")
    tables, moved = merging.merge_duplicates(dict(zip(names, _t(spark, root, *names))))
    return publish_snapshot(spark, {**tables, "moved_references": moved}, out_root, base=root)
