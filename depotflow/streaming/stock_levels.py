"""Stock per product and centre kept current from the stock event stream.

Events are keyed by product: an upsert by its own product, a set by the
product of the inventory row it names (only the key's lowest-id row is
reported, so sets on other rows change nothing reported), a decision by the
product of its transfer (stream-static joins with the stored inventory and
transfers). Transfer requests create Pending transfers that no decision can
name, so they move no stock. Each product's events are applied in seq order
with the same ``StockBook`` rules as the batch approval fold; the book, the
transfer statuses (so a second approval is refused) and the last applied seq
live in the state store. An event at or below the last applied seq is reported
late and not applied again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from depotflow.operators.stock import KEY, STOCK_AFTER_EVENTS_SQL, STOCK_EVENT_OUTCOMES_SQL, StockBook, key_rows
from depotflow.session import ship_package, work_dir
from depotflow.sources.tables import read_table
from depotflow.streaming.common import StaticSides, read_stream, run_available

OUT_SCHEMA = ("rec string, product_id long, rdc_location string, quantity long, created boolean, version long, "
              "seq long, transfer_id long, outcome string")
STATE_SCHEMA = "book string, version long"


def _v(x):
    return None if x is None or (not isinstance(x, str) and pd.isna(x)) else x


def _i(x):
    x = _v(x)
    return None if x is None else int(x)


def _pairs(opening):
    """Opening stock of a product as (location, quantity) pairs."""
    if isinstance(opening, dict):
        return list(opening.items())
    if isinstance(opening, (list, tuple)) or hasattr(opening, "tolist"):
        return [tuple(p) for p in opening]
    return []


def _load(raw: str) -> StockBook:
    book = StockBook()
    data = json.loads(raw)
    book.bal = {k: v for k, v in data["bal"]}
    book.created = {k for k in data["created"]}
    book.status = {int(k): v for k, v in data["status"].items()}
    return book


def _dump(book: StockBook) -> str:
    return json.dumps({"bal": [[k, v] for k, v in book.bal.items()], "created": list(book.created),
                       "status": {str(k): v for k, v in book.status.items()}})


_OUT_COLS = [c.split()[0] for c in OUT_SCHEMA.split(", ")]
_IN_COLS = ["seq", "kind", "rdc_location", "quantity", "transfer_id", "status", "t_quantity", "from_rdc", "to_rdc",
            "t_status"]


def update_product(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    if state.exists:
        raw, version = state.get
        book = _load(raw)
        opened = True
    else:
        book, version, opened = StockBook(), -1, False
    events = []
    for pdf in batches:
        if not opened and len(pdf):
            for loc, qty in _pairs(pdf["opening"].iloc[0]):
                book.open(loc, _i(qty))
            opened = True
        events.extend(zip(*[pdf[c].tolist() for c in _IN_COLS]))
    events.sort(key=lambda e: e[0])
    rows = []
    for seq, kind, loc, qty, tid, status, t_qty, src, dst, t_status in events:
        seq = int(seq)
        if seq <= version:
            rows.append(("late", key[0], None, None, None, version, seq, None, None))
            continue
        version = seq
        if kind in ("set", "upsert"):
            book.put(_v(loc), _i(qty))
        elif kind == "decision":
            outcome, _ = book.decide(int(tid), _v(t_status), _v(status), _i(t_qty), _v(src), _v(dst))
            rows.append(("outcome", key[0], None, None, None, version, seq, int(tid), outcome))
        elif kind == "unknown":
            rows.append(("outcome", key[0], None, None, None, version, seq, _i(tid), "not_found"))
    for loc in book.touched:
        rows.append(("balance", key[0], loc, book.bal[loc], loc in book.created, version, None, None, None))
    book.touched = set()
    book.unkeyed = []
    state.update((_dump(book), version))
    yield pd.DataFrame.from_records(rows, columns=_OUT_COLS)


def prepare_events(events: DataFrame, inventory: DataFrame, transfers: DataFrame, keep=None) -> DataFrame:
    """Stream rows keyed by product, each carrying the product's opening stock.
    ``keep`` (e.g. ``StaticSides.keep``) holds the stored sides across triggers."""
    keep = keep or (lambda df: df)
    lowest = keep(key_rows(inventory))
    opening = keep(lowest.groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("rdc_location", "quantity"))).alias("opening")))
    rows_of = lowest.select(F.col("id").alias("inventory_id"), F.col("product_id").alias("_row_product"),
                            F.col("rdc_location").alias("_row_location"))
    sets = (events.filter(F.col("kind") == "set").drop("product_id", "rdc_location")
            .join(rows_of, "inventory_id", "inner")
            .withColumnRenamed("_row_product", "product_id").withColumnRenamed("_row_location", "rdc_location"))
    ups = events.filter((F.col("kind") == "upsert") & F.col("product_id").isNotNull() & (F.col("product_id") != 0)
                        & F.col("rdc_location").isNotNull() & (F.col("rdc_location") != "")
                        & F.col("quantity").isNotNull() & (F.col("quantity") >= 0))
    t = keep(transfers.select(F.col("id").alias("transfer_id"), F.col("product_id").alias("_t_product"),
                              F.col("quantity").alias("t_quantity"), F.col("from_rdc").alias("_from"),
                              F.col("to_rdc").alias("_to"), F.col("status").alias("t_status")))
    # Decisions naming no stored transfer are kept as 'unknown' (reported not_found).
    decisions = (events.filter(F.col("kind") == "decision").drop("product_id", "from_rdc", "to_rdc")
                 .join(t.withColumn("_known", F.lit(True)), "transfer_id", "left")
                 .withColumn("kind", F.when(F.col("_known"), F.lit("decision")).otherwise(F.lit("unknown")))
                 .withColumnRenamed("_t_product", "product_id").withColumnRenamed("_from", "from_rdc")
                 .withColumnRenamed("_to", "to_rdc"))
    cols = [("product_id", "bigint"), ("seq", "bigint"), ("kind", "string"), ("rdc_location", "string"),
            ("quantity", "bigint"), ("transfer_id", "bigint"), ("status", "string"), ("t_quantity", "bigint"),
            ("from_rdc", "string"), ("to_rdc", "string"), ("t_status", "string")]

    def shape(df):
        return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in cols])

    typed = shape(sets).unionByName(shape(ups)).unionByName(shape(decisions))
    return typed.join(opening, "product_id", "left")


def start_stock_stream(events: DataFrame, inventory: DataFrame, transfers: DataFrame, sink: str, checkpoint: str,
                       keep=None):
    ship_package(events.sparkSession)
    states = (prepare_events(events, inventory, transfers, keep).groupBy("product_id")
              .applyInPandasWithState(update_product, OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout))
    return (states.writeStream.format("parquet").outputMode("append")
            .option("path", sink).option("checkpointLocation", checkpoint))


def current_stock(spark: SparkSession, sink: str, inventory: DataFrame) -> DataFrame:
    """Every non-null stock key held or created, with its latest quantity."""
    written = spark.read.schema(OUT_SCHEMA).parquet(sink).filter(F.col("rec") == "balance")
    latest = (written.groupBy(*KEY).agg(F.max_by("quantity", "version").alias("_q"))
              .withColumn("_hit", F.lit(True)))
    held = key_rows(inventory).select(*KEY, "quantity")
    kept = (held.join(latest, KEY, "left")
            .select(*KEY, F.when(F.col("_hit"), F.col("_q")).otherwise(F.col("quantity")).alias("quantity")))
    new = (latest.join(held.select(*KEY), KEY, "left_anti").filter(F.col("rdc_location").isNotNull())
           .select(*KEY, F.col("_q").alias("quantity")))
    return kept.unionByName(new)


def decision_outcomes(spark: SparkSession, sink: str) -> DataFrame:
    """Outcome of every decision the stream applied (late ones are not applied)."""
    written = spark.read.schema(OUT_SCHEMA).parquet(sink).filter(F.col("rec") == "outcome")
    return written.select("seq", "transfer_id", "outcome").distinct()


def stock_decision_outcomes_stream(spark, root, max_files: int | None = None):
    """Per-decision outcomes of the stock stream over the stock events."""
    base = work_dir(spark, "stock-outcomes")
    inventory = read_table(spark, root, "inventory")
    transfers = read_table(spark, root, "transfers")
    sides = StaticSides()
    try:
        run_available(start_stock_stream(read_stream(spark, root, "stock_events", max_files), inventory, transfers,
                                         f"{base}/balances", f"{base}/checkpoint", sides.keep))
    finally:
        sides.release()
    return decision_outcomes(spark, f"{base}/balances")


def stock_levels_stream(spark, root, max_files: int | None = None):
    base = work_dir(spark, "stock-stream")
    inventory = read_table(spark, root, "inventory")
    transfers = read_table(spark, root, "transfers")
    sides = StaticSides()
    try:
        run_available(start_stock_stream(read_stream(spark, root, "stock_events", max_files), inventory, transfers,
                                         f"{base}/balances", f"{base}/checkpoint", sides.keep))
    finally:
        sides.release()
    return current_stock(spark, f"{base}/balances", inventory)


# The stream's final stock equals the batch fold over all events in seq order.
STOCK_LEVELS_SQL = STOCK_AFTER_EVENTS_SQL

# The stream's decision outcomes equal the batch fold's over all events in seq order.
STOCK_DECISION_OUTCOMES_SQL = STOCK_EVENT_OUTCOMES_SQL
