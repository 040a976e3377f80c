"""Cart contents kept current from the cart event stream.

The stream keeps, per (cart, product) line, the seq of its last remove and the
adds it has seen, as a streaming aggregation whose state lives in the
checkpoint. Each trigger commits the lines it changed, tagged with the trigger
id, atomically (see ``common.commit_batch``); a replayed trigger is skipped.
The current quantity is the sum of distinct adds after the last remove, which
does not depend on how events are split into triggers, and a copy of an event
is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.orders import CART_LINES_SQL
from depotflow.session import work_dir
from depotflow.streaming.common import (batch_committed, commit_batch, committed_folders, read_stream,
                                        run_available)

LINE = ["cart_id", "product_id"]


def counted(events: DataFrame) -> DataFrame:
    """Events that take part (the same rule as the batch cart lines)."""
    return events.filter(F.col("cart_id").isNotNull() & F.col("product_id").isNotNull()
                         & ((F.col("action") == "remove")
                            | ((F.col("action") == "add") & (F.col("quantity") >= 1))))


def line_state(events: DataFrame) -> DataFrame:
    """Per line: the last remove seq and the adds seen (seq, quantity)."""
    return (counted(events).groupBy(*LINE)
            .agg(F.max(F.when(F.col("action") == "remove", F.col("seq"))).alias("removed_at"),
                 F.collect_list(F.when(F.col("action") == "add", F.struct("seq", "quantity"))).alias("adds")))


def line_quantity() -> F.Column:
    """Sum of the distinct adds after the last remove."""
    after = F.filter(F.array_distinct("adds"),
                     lambda a: F.col("removed_at").isNull() | (a["seq"] > F.col("removed_at")))
    return F.aggregate(after, F.lit(0).cast("bigint"), lambda acc, a: acc + a["quantity"])


def start_cart_stream(events: DataFrame, base: str):
    """The streaming writer: line state in the checkpoint, changed lines committed per trigger."""
    spark = events.sparkSession

    def commit(changed: DataFrame, batch_id: int) -> None:
        if not batch_committed(spark, base, batch_id):
            commit_batch(spark, base, batch_id, {"lines": changed.withColumn("batch", F.lit(batch_id))})

    return (line_state(events).writeStream.outputMode("update").foreachBatch(commit)
            .option("checkpointLocation", f"{base}/checkpoint"))


def current_carts(spark: SparkSession, base: str) -> DataFrame:
    """Latest committed state of every line, lines of at least 1 unit."""
    folders = committed_folders(spark, base)
    if not folders:
        return spark.createDataFrame([], "cart_id long, product_id long, quantity long")
    written = spark.read.parquet(*[f"{f}/lines" for f in folders])
    latest = written.groupBy(*LINE).agg(F.max_by(F.struct("removed_at", "adds"), "batch").alias("s")) \
        .select(*LINE, "s.removed_at", "s.adds")
    return latest.select(*LINE, line_quantity().alias("quantity")).filter(F.col("quantity") >= 1)


def cart_state_stream(spark, root, max_files: int | None = None):
    base = work_dir(spark, "cart-stream")
    run_available(start_cart_stream(read_stream(spark, root, "cart_events", max_files), base))
    return current_carts(spark, base)


# The stream's final contents equal the batch cart lines.
CART_STATE_SQL = CART_LINES_SQL
