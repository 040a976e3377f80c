"""All waiting requests applied in one run, published as tables that the next run starts from.

Accounts come first, then orders, order events and stock events, each in seq order and seeing
what was applied before. The snapshot holds all seven stored tables, the requests applied so
far (``applied_requests``: table, seq) and those refused in this run (``refused``: table, seq,
reason). A later run skips what an earlier one applied or refused, so running it again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.requests import distinct_requests, last_named_id
from depotflow.operators import delivery, stock, users
from depotflow.plans.intake import place_orders
from depotflow.session import work_dir
from depotflow.sources.snapshots import latest_snapshot, path_exists, publish_snapshot, root_of_table
from depotflow.sources.tables import read_table, table_path
from depotflow.streaming.order_state import order_state_batch

STORED = ("products", "inventory", "app_users", "shop_orders", "order_items", "deliveries", "transfers")
REQUESTS = ("user_requests", "order_requests", "order_events", "stock_events")
LEDGER = "applied_requests"


def _applied(spark: SparkSession, root: str) -> DataFrame:
    """The requests that earlier runs have dealt with."""
    path = table_path(root_of_table(spark, root, LEDGER), LEDGER)
    schema = "table string, seq long"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _refused(table: str, outcomes: DataFrame, reason: str = "reason") -> DataFrame:
    return outcomes.select(F.lit(table).alias("table"), "seq", F.col(reason).alias("reason")).where("reason is not null")


def _refused_by(table: str, requests: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Requests that name no known id."""
    ids = known.select(F.col("id").alias(key))
    return _refused(table, requests.join(ids, key, "left_anti").withColumn("reason", F.lit("not_found")))


def apply_requests(spark: SparkSession, root: str, out_root: str) -> str:
    """Apply what waits below ``root`` (raw tables or a snapshot) and publish the result below ``out_root``.

    New rows get ids above all that any table or request names, so that no request or
    old reference reaches them. Returns the snapshot's folder.
    """
    before = {name: read_table(spark, root, name) for name in STORED}
    asked = {name: read_table(spark, root, name) for name in REQUESTS}
    done = _applied(spark, root)
    inventory, accounts, orders, items, deliveries, transfers = (before[name] for name in STORED[1:])
    folder = work_dir(spark, "apply-requests")

    def save(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    # Many steps read the requests, so what waits is worked out once.
    waiting = {name: save(name, distinct_requests(asked[name]).join(done.where(F.col("table") == name).select("seq"), "seq", "left_anti")
                          .select(*asked[name].columns)) for name in REQUESTS}
    in_bodies = asked["order_requests"].select(F.get_json_object("body", "$.customer_id").try_cast("bigint").alias("id"))
    last_user = last_named_id((accounts, "id"), (orders, "customer_id"), (deliveries, "driver_id"), (in_bodies, "id"),
                              (asked["user_requests"], "user_id"), (asked["order_events"], "driver_id"))
    last_order = last_named_id((orders, "id"), (items, "order_id"), (deliveries, "order_id"), (asked["order_events"], "order_id"))
    last_stock = last_named_id((inventory, "id"), (asked["stock_events"], "inventory_id"))
    last_transfer = last_named_id((transfers, "id"), (asked["stock_events"], "transfer_id"))

    # Accounts
    requests = waiting["user_requests"]
    settled = users.apply_user_requests(accounts, requests, last_user)
    accounts_now = save("accounts", settled["app_users"])
    left = users.departures(accounts, requests)
    late = distinct_requests(requests, "delete").join(left.select(F.col("id").alias("user_id"), "left_at"), "user_id", "left")
    refused = [_refused("user_requests", settled["registrations"]), _refused("user_requests", settled["role_changes"]),
               _refused("user_requests", late.withColumn("reason", F.when(F.col("left_at").isNull() | (F.col("seq") > F.col("left_at")), "not_found")))]

    # Orders, then what happened to the stored ones
    last_ids = {"users": max(last_user, last_named_id((accounts_now, "id"))), "orders": last_order}
    placed = place_orders(waiting["order_requests"], accounts_now, orders, items, last_ids)
    events = waiting["order_events"]
    state = order_state_batch(orders, events).drop("dispatches")
    orders_now = orders.drop("status", "payment_status", "payment_reference", "reconciled_at").join(state, "id").select(*orders.columns)
    sent, _ = delivery.order_dispatch(orders, deliveries, events)
    _, statuses = delivery.order_status_updates(orders, events)
    refused += [_refused("order_requests", placed.outcomes),
                _refused("order_events", statuses.where("outcome != 'ok'"), "outcome"),
                _refused_by("order_events", distinct_requests(events, "payment"), "order_id", orders)]

    # Stock
    events = waiting["stock_events"]
    moved = stock.apply_stock_events(transfers, inventory, events, last_stock)
    wanted = stock.transfer_requests(transfers, events, last_transfer)
    pending = wanted.where("accepted").withColumn("approved_date", F.lit(None).cast("timestamp")).select(*transfers.columns)
    refused += [_refused("stock_events", stock.upsert_requests(events)), _refused("stock_events", wanted),
                _refused_by("stock_events", distinct_requests(events, "set"), "inventory_id", inventory),
                _refused("stock_events", moved.outcomes.where(~F.col("outcome").isin("approved", "set")), "outcome")]

    ledger = reduce(DataFrame.unionByName, [waiting[name].select(F.lit(name).alias("table"), "seq") for name in REQUESTS], done)
    return publish_snapshot(spark, {
        "products": before["products"], "inventory": moved.inventory, "app_users": accounts_now.unionByName(placed.users),
        "shop_orders": orders_now.unionByName(placed.orders), "order_items": items.unionByName(placed.items),
        "deliveries": deliveries.unionByName(sent.select(*deliveries.columns)), "transfers": moved.transfers.unionByName(pending),
        LEDGER: ledger, "refused": reduce(DataFrame.unionByName, refused)}, out_root, base=root)


def compare_roots(spark: SparkSession, root: str, new_root: str) -> DataFrame:
    """For each stored table: rows_before, and how many rows were added, removed and changed from ``root`` to ``new_root``."""
    counts = []
    for name in STORED:
        sides = [read_table(spark, at, name) for at in (root, new_root)]
        # A hash alone would take (null, 'x') and ('x', null) for equal.
        rows = [df.select("id", F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in df.columns]).alias("row"), F.lit(i).alias("side"))
                for i, df in enumerate(sides)]
        old, new = (F.col("side") == i for i in (0, 1))
        # The halves of the hashes are summed apart: neither sum can overflow.
        halves = [F.shiftright("row", 32), F.col("row").bitwiseAND(F.lit(2**32 - 1))]
        by_id = rows[0].unionByName(rows[1]).groupBy("id").agg(
            F.count_if(old).alias("old"), F.count_if(new).alias("new"),
            F.array(*[F.sum(F.when(old, half).otherwise(-half)) for half in halves]).alias("difference"))
        counts.append(by_id.agg(
            F.lit(name).alias("table"), F.coalesce(F.sum("old"), F.lit(0)).alias("rows_before"),
            F.coalesce(F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))), F.lit(0)).alias("added"),
            F.coalesce(F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))), F.lit(0)).alias("removed"),
            F.coalesce(F.sum(F.when((F.col("old") > 0) & (F.col("new") > 0) & (F.col("difference") != F.array(F.lit(0), F.lit(0)).cast("array<long>")), F.least("old", "new"))), F.lit(0)).alias("changed")))
    return reduce(DataFrame.unionByName, counts)


def apply_all_requests(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """One run from the newest snapshot below ``out_root``, or from ``root`` if there is none yet: what it did to each table."""
    out_root = out_root or work_dir(spark, "snapshots")
    start = latest_snapshot(spark, out_root) or root
    return compare_roots(spark, start, apply_requests(spark, start, out_root))
