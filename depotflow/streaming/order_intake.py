"""Order placement as a stream over order requests.

Each trigger runs the batch intake (``plans.intake.place_orders``) on its
requests and commits atomically (``common.commit_batch``): the trigger's
outcomes, orders, lines, new customers, quarantined bodies and the last ids it
issued are written into a fresh attempt folder, with the marker written last. A
trigger replayed after a failure finds its marker and does nothing; a
half-written attempt has no marker and is ignored by readers.

Across triggers:

- a seq already seen is dropped by the stream itself (``dropDuplicates`` on seq,
  kept in the state store), so it is never placed twice;
- ids continue after the last ids committed by the previous trigger (one row);
- a new email that an earlier trigger already gave a customer keeps it;
- delivery codes need no look-back: codes come from a bijection of (order id,
  attempt), so codes of different new orders never collide, and only the stored
  orders' codes are checked.

The final outcomes therefore equal one batch intake over all requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.requests import last_issued_id
from depotflow.plans.intake import place_orders
from depotflow.session import work_dir
from depotflow.sources.tables import read_table
from depotflow.streaming.common import (StaticSides, batch_committed, commit_batch, committed_folders,
                                        read_stream, run_available)

ID_KEYS = ("orders", "items", "users")


class IntakeStream:
    """State of one streaming intake: stored tables and the output folder."""

    def __init__(self, spark: SparkSession, root: str, base: str, keep=None):
        keep = keep or (lambda df: df)
        self.spark, self.base = spark, base
        # Only what the intake reads from the stored tables: identifiers of
        # accounts, held delivery codes and ids.
        self.users = keep(read_table(spark, root, "app_users").select("id", "username", "email", "role",
                                                                       "credential_digest"))
        self.orders = keep(read_table(spark, root, "shop_orders").select("id", "customer_id", "delivery_code"))
        self.items = read_table(spark, root, "order_items").select("id", "order_id")

    def _last_ids(self, folders: list[str]) -> dict:
        """Last ids issued: from the committed triggers, else the highest that stored tables hold or refer to."""
        if folders:
            ids = self.spark.read.parquet(*[f"{f}/ids" for f in folders])
            top = ids.agg(*[F.max(k).alias(k) for k in ID_KEYS]).first()
        else:
            top = {"orders": last_issued_id(self.orders, referring=(self.items, "order_id")),
                   "items": last_issued_id(self.items),
                   "users": last_issued_id(self.users, referring=(self.orders, "customer_id"))}
        return {k: int(top[k] or 0) for k in ID_KEYS}

    def process(self, requests: DataFrame, batch_id: int) -> None:
        spark = self.spark
        if batch_committed(spark, self.base, batch_id):
            return
        # Materialise the trigger's requests once: the frame comes out of the
        # stream's dedup state, which should not be re-read by every step.
        requests = requests.checkpoint()
        folders = committed_folders(spark, self.base)
        created = (spark.read.parquet(*[f"{f}/users" for f in folders]).select("email", "id")
                   if folders else None)
        last = self._last_ids(folders)
        result = place_orders(requests, self.users, self.orders, self.items, last_ids=last, created=created)
        issued = {"orders": result.orders, "items": result.items, "users": result.users}
        tops = [max(last[k], int(issued[k].agg(F.max("id")).first()[0] or 0)) for k in ID_KEYS]
        ids = spark.createDataFrame([tuple(tops)], ", ".join(f"{k} bigint" for k in ID_KEYS))
        commit_batch(spark, self.base, batch_id, {
            "outcomes": result.outcomes, "orders": result.orders, "items": result.items, "users": result.users,
            "quarantine": result.quarantine, "ids": ids})


def start_intake_stream(spark: SparkSession, root: str, base: str, max_files: int | None = None,
                        source: str | None = None, keep=None):
    job = IntakeStream(spark, root, base, keep)
    stream = read_stream(spark, root, "order_requests", max_files, path=source).dropDuplicates(["seq"])
    return (stream.writeStream.foreachBatch(lambda df, bid: job.process(df, bid))
            .option("checkpointLocation", f"{base}/checkpoint"))


def intake_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """What became of each request so far; no rows before the first trigger."""
    folders = committed_folders(spark, base)
    if not folders:
        return spark.createDataFrame([], "seq bigint, accepted boolean, reason string, order_id bigint, "
                                         "customer_id bigint, new_customer boolean")
    return spark.read.parquet(*[f"{f}/outcomes" for f in folders]).select(
        "seq", "accepted", "reason", "order_id", "customer_id", "new_customer")


def order_intake_stream(spark, root, max_files: int | None = None):
    base = work_dir(spark, "intake-stream")
    sides = StaticSides()
    try:
        run_available(start_intake_stream(spark, root, base, max_files, keep=sides.keep))
    finally:
        sides.release()
    return intake_outcomes(spark, base)
