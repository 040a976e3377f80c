"""Each order's current status and payment as events arrive on a stream.

Events are joined to the stored orders (a stream-static join on the order id, so
unknown orders drop out and each event carries the stored delivery code and its
effect). A streaming aggregation keeps, per order, the list of its events in
the state store; each trigger commits the lists of the orders it touched,
tagged with the trigger id, atomically (``common.commit_batch``), and a replayed
trigger is skipped. State lives in the checkpoint and each trigger reads and
writes only the orders it touches.

The current state follows from an order's events with order-free rules: the
highest-seq accepted status change (a Delivered request needs the stored code; a
dispatch sets In Transit), the highest-seq payment and the number of distinct
dispatch seqs. So the result equals applying all events at once in seq order,
however they are split into triggers, and a copy is never counted twice. An
event is reported late when its seq is at or below the highest seq the order
had received in earlier triggers, or when it repeats a seq already received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.columns import blank_to_null, iso_utc_millis
from depotflow.session import work_dir
from depotflow.sources.tables import read_table
from depotflow.streaming.common import (StaticSides, batch_committed, commit_batch, committed_folders,
                                        read_stream, run_available)

EVENT_FIELDS = ["seq", "kind", "changes_status", "new_status", "payment_status", "payment_reference",
                "reconciled_at"]


def prepare_events(events: DataFrame, orders: DataFrame, keep=None) -> DataFrame:
    """Order events of the three kinds for known orders, with each one's effect.
    ``keep`` (e.g. ``StaticSides.keep``) holds the stored-orders side across triggers."""
    o = orders.select(F.col("id").alias("order_id"), F.col("delivery_code").alias("_stored_code"))
    if keep is not None:
        o = keep(o)
    ev = events.filter(F.col("kind").isin("status", "payment", "dispatch") & F.col("order_id").isNotNull())
    ev = ev.join(o, "order_id", "inner")
    accepted = (F.col("status") != "Delivered") | F.col("status").isNull() | \
        F.coalesce(F.col("code") == F.col("_stored_code"), F.lit(False))
    return ev.select(
        "order_id", "seq", "kind",
        F.when(F.col("kind") == "dispatch", F.lit(True))
         .when(F.col("kind") == "status", accepted).otherwise(F.lit(False)).alias("changes_status"),
        F.when(F.col("kind") == "dispatch", F.lit("In Transit")).otherwise(F.col("status")).alias("new_status"),
        "payment_status", blank_to_null("payment_reference").alias("payment_reference"),
        F.coalesce(blank_to_null("reconciled_at"), iso_utc_millis("ts")).alias("reconciled_at"))


def event_lists(prepared: DataFrame) -> DataFrame:
    """Per order, the list of its prepared events (the streaming state)."""
    return prepared.groupBy("order_id").agg(
        F.collect_list(F.struct(*[F.col(c) for c in EVENT_FIELDS])).alias("events"))


def state_of(lists: DataFrame) -> DataFrame:
    """Status, payment and dispatch count of each order from its event list."""
    ev = F.col("events")
    change = F.array_max(F.transform(F.filter(ev, lambda e: e["changes_status"]),
                                     lambda e: F.struct(e["seq"].alias("seq"), e["new_status"].alias("status"))))
    pay = F.array_max(F.transform(F.filter(ev, lambda e: e["kind"] == "payment"),
                                  lambda e: F.struct(e["seq"].alias("seq"), e["payment_status"].alias("ps"),
                                                     e["payment_reference"].alias("pr"),
                                                     e["reconciled_at"].alias("ra"))))
    dispatches = F.size(F.array_distinct(F.transform(F.filter(ev, lambda e: e["kind"] == "dispatch"),
                                                     lambda e: e["seq"])))
    return lists.select("order_id", change.alias("_change"), pay.alias("_pay"), dispatches.alias("_dispatches"))


def start_order_stream(events: DataFrame, orders: DataFrame, base: str, keep=None):
    spark = events.sparkSession

    def commit(changed: DataFrame, batch_id: int) -> None:
        if not batch_committed(spark, base, batch_id):
            commit_batch(spark, base, batch_id, {"orders": changed.withColumn("batch", F.lit(batch_id))})

    return (event_lists(prepare_events(events, orders, keep)).writeStream.outputMode("update").foreachBatch(commit)
            .option("checkpointLocation", f"{base}/checkpoint"))


def _committed(spark: SparkSession, base: str) -> DataFrame | None:
    folders = committed_folders(spark, base)
    if not folders:
        return None
    return spark.read.parquet(*[f"{f}/orders" for f in folders])


def late_events(spark: SparkSession, base: str) -> DataFrame:
    """(order_id, seq) of events that arrived at or below the order's highest seq
    received in earlier triggers, and of repeated seqs."""
    written = _committed(spark, base)
    if written is None:
        return spark.createDataFrame([], "order_id long, seq long")
    seqs = written.select("order_id", "batch", F.explode(F.transform("events", lambda e: e["seq"])).alias("seq"))
    firsts = seqs.groupBy("order_id", "seq").agg(F.min("batch").alias("batch"))
    earlier = Window.partitionBy("order_id").orderBy("batch").rangeBetween(Window.unboundedPreceding, -1)
    out_of_order = (firsts.withColumn("_before", F.max("seq").over(earlier))
                    .filter(F.col("seq") <= F.col("_before")).select("order_id", "seq"))
    latest = written.groupBy("order_id").agg(F.max_by("events", "batch").alias("events"))
    repeated = (latest.select("order_id", F.explode(F.transform("events", lambda e: e["seq"])).alias("seq"))
                .groupBy("order_id", "seq").count().filter(F.col("count") > 1).select("order_id", "seq"))
    return out_of_order.unionByName(repeated).distinct()


def current_orders(spark: SparkSession, base: str, orders: DataFrame) -> DataFrame:
    """Stored orders overlaid with the state of their committed events."""
    written = _committed(spark, base)
    if written is None:
        return orders.select("id", "status", "payment_status", "payment_reference", "reconciled_at",
                             F.lit(0).cast("bigint").alias("dispatches"))
    latest = written.groupBy("order_id").agg(F.max_by("events", "batch").alias("events"))
    state = state_of(latest)
    j = orders.join(state, orders["id"] == state["order_id"], "left")
    paid = F.col("_pay").isNotNull()
    return j.select(
        "id",
        F.when(F.col("_change").isNotNull(), F.col("_change.status")).otherwise(F.col("status")).alias("status"),
        F.when(paid, F.col("_pay.ps")).otherwise(F.col("payment_status")).alias("payment_status"),
        F.when(paid, F.col("_pay.pr")).otherwise(F.col("payment_reference")).alias("payment_reference"),
        F.when(paid, F.col("_pay.ra")).otherwise(F.col("reconciled_at")).alias("reconciled_at"),
        F.coalesce(F.col("_dispatches"), F.lit(0)).cast("bigint").alias("dispatches"))


def order_state_late_events(spark, root, max_files: int | None = None):
    """Events the order-state stream reported late over the order events."""
    base = work_dir(spark, "order-late")
    orders = read_table(spark, root, "shop_orders")
    sides = StaticSides()
    try:
        run_available(start_order_stream(read_stream(spark, root, "order_events", max_files), orders, base,
                                         sides.keep))
    finally:
        sides.release()
    return late_events(spark, base)


def order_state_stream(spark, root, max_files: int | None = None):
    base = work_dir(spark, "order-stream")
    orders = read_table(spark, root, "shop_orders")
    sides = StaticSides()
    try:
        run_available(start_order_stream(read_stream(spark, root, "order_events", max_files), orders, base,
                                         sides.keep))
    finally:
        sides.release()
    return current_orders(spark, base, orders)


def order_state_batch(orders: DataFrame, events: DataFrame) -> DataFrame:
    """The same final state computed in one batch over all events."""
    from depotflow.functions.requests import distinct_requests, last_by_seq

    ev = prepare_events(distinct_requests(events), orders)
    status = last_by_seq(ev.filter("changes_status"), ["order_id"], ["new_status"]).select(
        F.col("order_id").alias("_s_id"), F.col("new_status").alias("_status"))
    pay_cols = ["payment_status", "payment_reference", "reconciled_at"]
    pay = last_by_seq(ev.filter(F.col("kind") == "payment"), ["order_id"], pay_cols).select(
        F.col("order_id").alias("_p_id"), *[F.col(c).alias(f"_{c}") for c in pay_cols])
    disp = ev.filter(F.col("kind") == "dispatch").groupBy(F.col("order_id").alias("_d_id")).agg(
        F.count(F.lit(1)).alias("_n"))
    j = (orders.join(status, orders["id"] == status["_s_id"], "left")
         .join(pay, orders["id"] == pay["_p_id"], "left")
         .join(disp, orders["id"] == disp["_d_id"], "left"))
    return j.select(
        "id", F.when(F.col("_s_id").isNotNull(), F.col("_status")).otherwise(F.col("status")).alias("status"),
        *[F.when(F.col("_p_id").isNotNull(), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in pay_cols],
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("dispatches"))


ORDER_STATE_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM order_events
           WHERE kind IN ('status', 'payment', 'dispatch') AND order_id IS NOT NULL),
k AS (SELECT e.*, o.delivery_code AS stored_code FROM e JOIN shop_orders o ON o.id = e.order_id),
s AS (SELECT order_id, arg_max_null(CASE WHEN kind = 'dispatch' THEN 'In Transit' ELSE status END, seq) AS status
      FROM k WHERE kind = 'dispatch' OR (kind = 'status' AND (status IS DISTINCT FROM 'Delivered'
                                          OR (code IS NOT NULL AND code = stored_code)))
      GROUP BY order_id),
p AS (SELECT order_id, arg_max_null(payment_status, seq) AS ps,
             arg_max_null(nullif(payment_reference, ''), seq) AS pr,
             arg_max_null(coalesce(nullif(reconciled_at, ''),
                                   strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z'), seq) AS ra
      FROM k WHERE kind = 'payment' GROUP BY order_id),
d AS (SELECT order_id, count(*) AS n FROM k WHERE kind = 'dispatch' GROUP BY order_id)
SELECT o.id, CASE WHEN s.order_id IS NOT NULL THEN s.status ELSE o.status END AS status,
       CASE WHEN p.order_id IS NOT NULL THEN p.ps ELSE o.payment_status END AS payment_status,
       CASE WHEN p.order_id IS NOT NULL THEN p.pr ELSE o.payment_reference END AS payment_reference,
       CASE WHEN p.order_id IS NOT NULL THEN p.ra ELSE o.reconciled_at END AS reconciled_at,
       coalesce(d.n, 0) AS dispatches
FROM shop_orders o LEFT JOIN s ON s.order_id = o.id LEFT JOIN p ON p.order_id = o.id
LEFT JOIN d ON d.order_id = o.id
"""


# With every event arriving in one trigger, the late events are the repeated
# deliveries of a seq for a known order.
ORDER_STATE_LATE_EVENTS_SQL = """
SELECT e.order_id, e.seq FROM order_events e JOIN shop_orders o ON o.id = e.order_id
WHERE e.kind IN ('status', 'payment', 'dispatch')
GROUP BY e.order_id, e.seq HAVING count(*) > 1
"""
