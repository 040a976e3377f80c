"""Stock listings, stock changes and transfer approvals.

A stock key is (product_id, rdc_location) compared as exact text. Where several
inventory rows share a key, the one with the lowest id is the key's row: it is
the row that approvals and upserts read and change.

Approvals depend on order: a refused transfer uses no stock and an incoming one
can fund a later outgoing one, so neither a running sum nor a per-transfer check
gives the answer. Products are independent, so ``transfer_decisions`` shuffles
the decisions by product, sorts each partition by (product, seq) and folds it in
one pass with ``mapInPandas``. The fold streams: it holds the balances of one
product's centres and the status of transfers that still have decisions to
come, never a whole product's history, so a product with a third of all
decisions costs time in one task but not memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.functions.columns import blank_to_null
from depotflow.functions.requests import assign_ids, distinct_requests, first_by, last_by_seq, last_issued_id
from depotflow.session import ship_package

KEY = ["product_id", "rdc_location"]
LOW_STOCK_THRESHOLD = 15
# Centres that the stock grid keeps in one row while it pairs them with products.
CENTRES_PER_LIST = 1_000


def key_rows(inventory: DataFrame) -> DataFrame:
    """The lowest-id inventory row of every non-null stock key."""
    keyed = inventory.filter(F.col("product_id").isNotNull() & F.col("rdc_location").isNotNull())
    return first_by(keyed, KEY, "id")


def list_inventory(inventory: DataFrame, products: DataFrame, location: str | None = None) -> DataFrame:
    """Inventory rows with their product name, optionally for one centre (exact text)."""
    if location is not None:
        inventory = inventory.filter(F.col("rdc_location") == F.lit(location))
    p = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"))
    return (inventory.join(p, inventory["product_id"] == p["_pid"], "inner")
            .select("id", "product_name", "quantity", "rdc_location"))


LIST_INVENTORY_SQL = """
SELECT i.id, p.name AS product_name, i.quantity, i.rdc_location
FROM inventory i JOIN products p ON i.product_id = p.id
"""


def low_stock(inventory: DataFrame, products: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Rows holding fewer than ``threshold`` units (nulls excluded), lowest first, ties by id."""
    low = inventory.filter(F.col("quantity") < F.lit(threshold))
    p = products.select(F.col("id").alias("_pid"), "name")
    return (low.join(p, low["product_id"] == p["_pid"], "inner")
            .select("id", "name", "quantity", "rdc_location")
            .orderBy("quantity", "id"))


LOW_STOCK_SQL = """
SELECT i.id, p.name, i.quantity, i.rdc_location
FROM inventory i JOIN products p ON i.product_id = p.id
WHERE i.quantity < 15 ORDER BY i.quantity, i.id
"""


def list_transfers(transfers: DataFrame, products: DataFrame) -> DataFrame:
    """Transfers with product names, latest request first (ties by id, descending)."""
    p = products.select(F.col("id").alias("_pid"), F.col("name").alias("product_name"))
    return (transfers.join(p, transfers["product_id"] == p["_pid"], "inner")
            .select(*transfers.columns, "product_name")
            .orderBy(F.desc("requested_date"), F.desc("id")))


LIST_TRANSFERS_SQL = """
SELECT t.*, p.name AS product_name FROM transfers t JOIN products p ON t.product_id = p.id
ORDER BY t.requested_date DESC, t.id DESC
"""


def distinct_locations(inventory: DataFrame) -> DataFrame:
    """Each distinct location text (null included) with its number of inventory rows."""
    return inventory.groupBy("rdc_location").agg(F.count(F.lit(1)).alias("rows"))


DISTINCT_LOCATIONS_SQL = """
SELECT rdc_location, count(*) AS rows FROM inventory GROUP BY rdc_location
"""


def check_transfer_stock(transfers: DataFrame, inventory: DataFrame) -> DataFrame:
    """Whether each Pending transfer, taken alone, is covered at its source: the
    source key's row quantity (0 when no row, null when its quantity is null)."""
    src = key_rows(inventory).select(F.col("product_id").alias("_p"), F.col("rdc_location").alias("_l"),
                                     F.col("quantity").alias("_q"), F.lit(True).alias("_found"))
    t = transfers.filter(F.col("status") == "Pending")
    j = t.join(src, (t["product_id"] == src["_p"]) & (t["from_rdc"] == src["_l"]), "left")
    stock = F.when(F.col("_found").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("_q"))
    return (j.withColumn("source_stock", stock)
            .select("id", "product_id", "from_rdc", "quantity", "source_stock",
                    F.coalesce(F.col("source_stock") >= F.col("quantity"), F.lit(False)).alias("covered")))


CHECK_TRANSFER_STOCK_SQL = """
WITH k AS (SELECT product_id, rdc_location, arg_min_null(quantity, id) AS quantity FROM inventory
           WHERE product_id IS NOT NULL AND rdc_location IS NOT NULL GROUP BY 1, 2),
j AS (SELECT t.id, t.product_id, t.from_rdc, t.quantity,
             CASE WHEN k.product_id IS NULL THEN 0 ELSE k.quantity END AS source_stock
      FROM transfers t LEFT JOIN k ON t.product_id = k.product_id AND t.from_rdc = k.rdc_location
      WHERE t.status = 'Pending')
SELECT *, coalesce(source_stock >= quantity, false) AS covered FROM j
"""


def complete_stock_grid(inventory: DataFrame, products: DataFrame, centres: DataFrame | None = None,
                        opening_quantity=0) -> DataFrame:
    """Missing (product, centre) rows with the opening quantity. ``centres``
    (column ``rdc_location``) defaults to every distinct non-null location held.

    The output is by definition every product at every listed centre, minus the
    keys inventory holds. Centres are gathered into lists of about
    ``CENTRES_PER_LIST``; each product meets each list by its number and is expanded
    with it, and the missing pairs come from an anti join with the held keys.
    """
    if centres is None:
        centres = inventory.filter(F.col("rdc_location").isNotNull()).select("rdc_location").distinct()
    n_lists = -(-centres.count() // CENTRES_PER_LIST) or 1
    # Copies of the lists keep products spread over tasks when there are few lists.
    copies = int(centres.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = (centres.groupBy(F.pmod(F.xxhash64("rdc_location"), F.lit(n_lists)).alias("_list"))
             .agg(F.collect_list("rdc_location").alias("_centres"))
             .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))
    grid = (products.select(F.col("id").alias("product_id"), F.pmod(F.xxhash64("id"), F.lit(copies)).cast("int").alias("_copy"),
                            F.explode(F.expr(f"sequence(0L, {n_lists - 1}L)")).alias("_list"))
            .join(lists, ["_list", "_copy"]).select("product_id", F.explode("_centres").alias("rdc_location")))
    held = inventory.select(*KEY).filter(F.col("product_id").isNotNull() & F.col("rdc_location").isNotNull())
    qty = opening_quantity if hasattr(opening_quantity, "alias") else F.lit(opening_quantity)
    return (grid.join(held, KEY, "left_anti")
            .select("product_id", "rdc_location", qty.cast("bigint").alias("quantity")))


COMPLETE_STOCK_GRID_SQL = """
WITH c AS (SELECT DISTINCT rdc_location FROM inventory WHERE rdc_location IS NOT NULL)
SELECT p.id AS product_id, c.rdc_location, CAST(0 AS BIGINT) AS quantity
FROM products p CROSS JOIN c
WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.product_id = p.id AND i.rdc_location = c.rdc_location)
"""


def append_rows(table: DataFrame, rows: DataFrame, order: list, last_id: int | None = None) -> DataFrame:
    """``table`` plus ``rows`` with new ids after ``last_id``, by default its highest id, in ``order``."""
    last = last_issued_id(table) if last_id is None else last_id
    added = assign_ids(rows, order, F.lit(last).cast("bigint"))
    return table.unionByName(added.select(*table.columns))


# Stock changes ----------------------------------------------------------------

def set_stock(inventory: DataFrame, events: DataFrame) -> DataFrame:
    """Replace quantities by inventory row id; the highest-seq set request wins,
    taken as given (null and negative included)."""
    reqs = distinct_requests(events, "set").filter(F.col("inventory_id").isNotNull())
    last = last_by_seq(reqs, ["inventory_id"], ["quantity"]).select(
        F.col("inventory_id").alias("_iid"), F.col("quantity").alias("_q"), F.lit(True).alias("_hit"))
    j = inventory.join(last, inventory["id"] == last["_iid"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return j.withColumn("quantity", F.when(hit, F.col("_q")).otherwise(F.col("quantity"))) \
            .withColumn("changed", hit).drop("_iid", "_q", "_hit")


SET_STOCK_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, inventory_id, quantity FROM stock_events WHERE kind = 'set'),
w AS (SELECT inventory_id, arg_max_null(quantity, seq) AS q FROM r WHERE inventory_id IS NOT NULL GROUP BY 1)
SELECT i.id, CASE WHEN w.inventory_id IS NOT NULL THEN w.q ELSE i.quantity END AS quantity,
       w.inventory_id IS NOT NULL AS changed
FROM inventory i LEFT JOIN w ON w.inventory_id = i.id
"""


def upsert_requests(events: DataFrame) -> DataFrame:
    """Upsert requests with the reason of the first failing check (null when valid)."""
    reqs = distinct_requests(events, "upsert")
    reason = (F.when(F.col("product_id").isNull() | (F.col("product_id") == 0), F.lit("missing_product"))
              .when(blank_to_null("rdc_location").isNull(), F.lit("missing_location"))
              .when(F.col("quantity").isNull() | (F.col("quantity") < 0), F.lit("bad_quantity")))
    return reqs.withColumn("reason", reason)


def upsert_stock(inventory: DataFrame, events: DataFrame) -> DataFrame:
    """The replacing quantity per key that has a valid upsert request (last valid
    request wins) and whether the key is new to inventory."""
    valid = upsert_requests(events).filter(F.col("reason").isNull())
    last = last_by_seq(valid, KEY, ["quantity"])
    held = inventory.select(*KEY).filter(F.col("product_id").isNotNull() & F.col("rdc_location").isNotNull()) \
                    .distinct().withColumn("_held", F.lit(True))
    return (last.join(held, KEY, "left")
            .select(*KEY, "quantity", F.col("_held").isNull().alias("created")))


UPSERT_STOCK_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM stock_events WHERE kind = 'upsert'),
v AS (SELECT * FROM r WHERE product_id IS NOT NULL AND product_id <> 0 AND rdc_location IS NOT NULL
        AND rdc_location <> '' AND quantity IS NOT NULL AND quantity >= 0),
w AS (SELECT product_id, rdc_location, arg_max_null(quantity, seq) AS quantity FROM v GROUP BY 1, 2)
SELECT w.product_id, w.rdc_location, w.quantity,
       NOT EXISTS (SELECT 1 FROM inventory i WHERE i.product_id = w.product_id
                   AND i.rdc_location = w.rdc_location) AS created
FROM w
"""


def apply_stock_requests(inventory: DataFrame, events: DataFrame) -> DataFrame:
    """Inventory after set and valid upsert requests, as if applied one by one in seq order.

    A set names its row; an upsert means the lowest-id row of its key. Each row takes the
    quantity of its latest request of either kind. Keys without a row are appended with new ids.
    """
    sets = distinct_requests(events, "set").filter(F.col("inventory_id").isNotNull()) \
        .select(F.col("inventory_id").alias("_iid"), "seq", "quantity")
    lowest = key_rows(inventory).select(F.col("id").alias("_iid"), *KEY)
    upserts = upsert_requests(events).filter(F.col("reason").isNull()).join(lowest, KEY) \
        .select("_iid", "seq", "quantity")
    last = last_by_seq(sets.unionByName(upserts), ["_iid"], ["quantity"]) \
        .select("_iid", F.col("quantity").alias("_q"), F.lit(True).alias("_hit"))
    j = inventory.join(last, inventory["id"] == last["_iid"], "left")
    updated = j.withColumn("quantity", F.when(F.col("_hit"), F.col("_q")).otherwise(F.col("quantity"))) \
               .drop("_iid", "_q", "_hit")
    new = upsert_stock(inventory, events).filter(F.col("created")).select(*KEY, "quantity")
    return append_rows(updated, new, [F.col("product_id").asc(), F.col("rdc_location").asc()])


def transfer_requests(transfers: DataFrame, events: DataFrame, last_id: int | None = None) -> DataFrame:
    """Validate transfer requests (first failing check gives the reason) and give
    accepted ones Pending status, the request time and new ids rising with seq after ``last_id``."""
    reqs = distinct_requests(events, "transfer")
    reason = (F.when(F.col("product_id").isNull() | blank_to_null("from_rdc").isNull()
                     | blank_to_null("to_rdc").isNull(), F.lit("missing_fields"))
              .when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit("bad_quantity"))
              .when(F.col("from_rdc") == F.col("to_rdc"), F.lit("same_location")))
    checked = reqs.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    last = last_issued_id(transfers) if last_id is None else last_id
    ids = assign_ids(checked.filter("accepted").select("seq"), [F.col("seq").asc()], F.lit(last).cast("bigint"))
    return (checked.join(ids, "seq", "left")
            .select("seq", "accepted", "reason", "id", "product_id", "quantity", "from_rdc", "to_rdc",
                    F.when(F.col("accepted"), F.lit("Pending")).alias("status"),
                    F.when(F.col("accepted"), F.col("ts")).alias("requested_date")))


REQUEST_TRANSFERS_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM stock_events WHERE kind = 'transfer'),
c AS (SELECT *, CASE WHEN product_id IS NULL OR from_rdc IS NULL OR from_rdc = '' OR to_rdc IS NULL OR to_rdc = ''
                       THEN 'missing_fields'
                     WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
                     WHEN from_rdc = to_rdc THEN 'same_location' END AS reason FROM r)
SELECT seq, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN (SELECT coalesce(max(id), 0) FROM transfers)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END AS id,
       product_id, quantity, from_rdc, to_rdc,
       CASE WHEN reason IS NULL THEN 'Pending' END AS status,
       CASE WHEN reason IS NULL THEN ts END AS requested_date
FROM c
"""


# Transfer approvals --------------------------------------------------------------

_FOLD_IN = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("step", T.IntegerType()),      # 0 opening stock, 1 request, in that order
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("kind", T.StringType()),       # decision | set | upsert
    T.StructField("transfer_id", T.LongType()),
    T.StructField("dec_status", T.StringType()),
    T.StructField("t_quantity", T.LongType()),
    T.StructField("from_rdc", T.StringType()),
    T.StructField("to_rdc", T.StringType()),
    T.StructField("t_status", T.StringType()),
    T.StructField("last_for_transfer", T.BooleanType()),
    T.StructField("rdc_location", T.StringType()),
    T.StructField("quantity", T.LongType()),
])

FOLD_OUT = T.StructType([
    T.StructField("rec", T.StringType()),        # outcome | balance
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("transfer_id", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("rdc_location", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("created", T.BooleanType()),
])


def _none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def _int(v):
    v = _none(v)
    return None if v is None else int(v)


class StockBook:
    """Balances of one product's stock keys and the status of its transfers.

    A decision 'Approved' is refused as 'already_processed' unless the transfer
    is exactly 'Pending', then as 'insufficient_stock' unless the source key
    exists and both quantities are known and sufficient; otherwise the source
    loses the quantity and the target gains it (a null target stays null) or is
    created. Any other decision, null included, sets the status ('set') and
    leaves stock alone. ``put`` replaces one key's quantity as given.
    """

    def __init__(self):
        self.bal: dict = {}
        self.touched: set = set()
        self.created: set = set()
        self.status: dict = {}
        # Approvals into a null location each create a row that no later lookup
        # can find (null never equals a location); their quantities are kept here.
        self.unkeyed: list = []

    def open(self, loc, qty):
        self.bal[loc] = qty

    def put(self, loc, qty):
        if loc not in self.bal:
            self.created.add(loc)
        self.bal[loc] = qty
        self.touched.add(loc)

    def decide(self, tid, initial_status, decision, qty, src, dst):
        """Apply one decision; returns (outcome, new status or None when refused)."""
        status = self.status.get(tid, initial_status)
        if decision == "Approved":
            bal = self.bal
            if status != "Pending":
                return "already_processed", None
            if src is None or src not in bal or bal[src] is None or qty is None or bal[src] < qty:
                return "insufficient_stock", None
            bal[src] = bal[src] - qty
            self.touched.add(src)
            if dst is None:
                self.unkeyed.append(qty)
            elif dst in bal:
                if bal[dst] is not None:
                    bal[dst] = bal[dst] + qty
            else:
                bal[dst] = qty
                self.created.add(dst)
            if dst is not None:
                self.touched.add(dst)
            self.status[tid] = "Approved"
            return "approved", "Approved"
        self.status[tid] = decision
        return "set", decision

    def forget(self, tid):
        """Drop a transfer's status once no later decision names it."""
        self.status.pop(tid, None)


def apply_request(book: StockBook, r) -> tuple | None:
    """Apply one request row to its product's book; a decision returns its outcome and new status."""
    if r.kind != "decision":
        book.put(_none(r.rdc_location), _int(r.quantity))
        return None
    tid = int(r.transfer_id)
    decided = book.decide(tid, _none(r.t_status), _none(r.dec_status), _int(r.t_quantity), _none(r.from_rdc), _none(r.to_rdc))
    if bool(r.last_for_transfer):
        book.forget(tid)
    return decided


def fold_stock(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply stock requests of each product in seq order with a ``StockBook``
    (rows arrive sorted by product, opening stock first, then requests by seq),
    emitting one outcome per decision and the final balance of every touched key."""
    cols = [f.name for f in FOLD_OUT.fields]
    current = {"product": object(), "book": StockBook()}
    out: list[tuple] = []

    def flush():
        book, p = current["book"], current["product"]
        for loc in book.touched:
            out.append(("balance", None, None, None, None, None, p, loc, book.bal[loc], loc in book.created))
        for qty in book.unkeyed:
            out.append(("balance", None, None, None, None, None, p, None, qty, True))

    def emit():
        frame = pd.DataFrame(out, columns=cols)
        out.clear()
        return frame

    for pdf in batches:
        for r in pdf.itertuples(index=False):
            product = _int(r.product_id)
            if product != current["product"]:
                flush()
                current.update(product=product, book=StockBook())
            book = current["book"]
            if r.step == 0:
                book.open(_none(r.rdc_location), _int(r.quantity))
                continue
            decided = apply_request(book, r)
            if decided:
                out.append(("outcome", int(r.seq), _none(r.ts), int(r.transfer_id), *decided, product, None, None, None))
        if len(out) >= 10_000:
            yield emit()
    flush()
    if out:
        yield emit()


def _shape(df: DataFrame) -> DataFrame:
    """A frame in the fold's row layout (missing columns as typed nulls)."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in _FOLD_IN.fields])


def run_fold(opening: DataFrame, requests: DataFrame) -> DataFrame:
    """Opening stock and requests folded by product. The result is checkpointed: it
    feeds outcomes, transfers and stock."""
    return _by_product(opening, requests, fold_stock, FOLD_OUT).checkpoint(eager=True)


def _by_product(opening: DataFrame, requests: DataFrame, fold, out) -> DataFrame:
    """Shuffle opening stock and requests by product, sort by (product, step, seq) and fold."""
    ship_package(opening.sparkSession)
    rows = _shape(opening.withColumn("step", F.lit(0))).unionByName(_shape(requests.withColumn("step", F.lit(1))))
    return rows.repartition("product_id").sortWithinPartitions("product_id", "step", "seq").mapInPandas(fold, out)


def _decisions(transfers: DataFrame, events: DataFrame) -> DataFrame:
    """Decisions with the transfer they name (unknown transfers have ``_known`` false)."""
    dec = distinct_requests(events, "decision").select("seq", "ts", "transfer_id",
                                                        F.col("status").alias("dec_status"))
    t = transfers.select(F.col("id").alias("_tid"), "product_id", F.col("quantity").alias("t_quantity"),
                         "from_rdc", "to_rdc", F.col("status").alias("t_status"))
    j = dec.join(t, dec["transfer_id"] == t["_tid"], "left").withColumn("_known", F.col("_tid").isNotNull())
    later = Window.partitionBy("transfer_id")
    # Whether a later decision names the same transfer; small groups (one transfer each).
    return (j.withColumn("last_for_transfer", F.col("seq") == F.max("seq").over(later))
            .withColumn("kind", F.lit("decision")).drop("_tid"))


class TransferRun:
    """Result of applying transfer decisions: per-decision outcomes, the updated
    transfers and inventory, and the stock per key afterwards."""

    def __init__(self, outcomes, transfers, inventory, stock):
        self.outcomes, self.transfers, self.inventory, self.stock = outcomes, transfers, inventory, stock


def transfer_decisions(transfers: DataFrame, inventory: DataFrame, events: DataFrame) -> TransferRun:
    """Apply approve/reject decisions one at a time in seq order (see ``fold_stock``)."""
    decisions = _decisions(transfers, events)
    known = decisions.filter("_known").drop("_known")
    products = known.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    keys = key_rows(inventory)
    opening = keys.join(products, "product_id", "left_semi").select("product_id", "rdc_location", "quantity")
    unknown = decisions.filter(~F.col("_known")).select("seq", "transfer_id", F.lit("not_found").alias("outcome"))
    return _settled(transfers, inventory, keys, run_fold(opening, known), unknown)


def apply_stock_events(transfers: DataFrame, inventory: DataFrame, events: DataFrame, last_id: int) -> TransferRun:
    """Sets, upserts and transfer decisions applied one at a time in seq order. New stock rows get ids after ``last_id``."""
    keys, folded, unknown = _events_fold(inventory, transfers, events)
    # Rows that are not their key's own follow only the sets that name them.
    others = set_stock(inventory.join(keys.select("id"), "id", "left_anti"), events).drop("changed")
    return _settled(transfers, inventory.join(keys.select("id"), "id", "left_semi").unionByName(others), keys, folded, unknown, last_id)


def _settled(transfers: DataFrame, inventory: DataFrame, keys: DataFrame, folded: DataFrame, unknown: DataFrame,
             last_id: int | None = None) -> TransferRun:
    """Transfers and inventory with what a fold has decided and moved."""
    fold_outcomes = folded.filter(F.col("rec") == "outcome")
    outcomes = fold_outcomes.select("seq", "transfer_id", "outcome").unionByName(unknown)

    effective = fold_outcomes.filter(F.col("outcome").isin("approved", "set")).select(
        "seq", "transfer_id", "new_status", F.when(F.col("outcome") == "approved", F.col("ts")).alias("approved_at"))
    last = last_by_seq(effective, ["transfer_id"], ["new_status", "approved_at"]).withColumn("_hit", F.lit(True))
    tj = transfers.join(last, transfers["id"] == last["transfer_id"], "left")
    new_transfers = (tj.withColumn("status", F.when(F.col("_hit"), F.col("new_status")).otherwise(F.col("status")))
                     .withColumn("approved_date", F.when(F.col("_hit"), F.col("approved_at"))
                                 .otherwise(F.col("approved_date")))
                     .select(*transfers.columns))

    balances = folded.filter(F.col("rec") == "balance").select(*KEY, F.col("quantity").alias("_q"), "created")
    changed = balances.filter(~F.col("created"))
    lowest = keys.select(F.col("id").alias("_iid"), *KEY)
    repl = changed.join(lowest, KEY).select("_iid", "_q")
    ij = inventory.join(repl, inventory["id"] == repl["_iid"], "left")
    updated = (ij.withColumn("quantity", F.when(F.col("_iid").isNotNull(), F.col("_q")).otherwise(F.col("quantity")))
               .drop("_iid", "_q"))
    created = balances.filter(F.col("created")).select(*KEY, F.col("_q").alias("quantity"))
    new_inventory = append_rows(updated, created, [F.col("product_id").asc(), F.col("rdc_location").asc_nulls_first()], last_id)

    stock = (keys.select(*KEY, "quantity").join(changed.select(*KEY, "_q", F.lit(True).alias("_hit")), KEY, "left")
             .select(*KEY, F.when(F.col("_hit").isNotNull(), F.col("_q")).otherwise(F.col("quantity")).alias("quantity"),
                     F.lit(False).alias("created"))
             .unionByName(created.filter(F.col("rdc_location").isNotNull()).withColumn("created", F.lit(True))))
    return TransferRun(outcomes, new_transfers, new_inventory, stock)


def post_approval_low_stock(stock: DataFrame, products: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Keys below ``threshold`` after approvals, with the product name; lowest first."""
    p = products.select(F.col("id").alias("product_id"), "name")
    return (stock.filter(F.col("quantity") < F.lit(threshold)).join(p, "product_id", "inner")
            .select("product_id", "name", "rdc_location", "quantity")
            .orderBy("quantity", "product_id", "rdc_location"))


def _events_fold(inventory: DataFrame, transfers: DataFrame, events: DataFrame):
    keys, opening, requests, unknown = _events_by_product(inventory, transfers, events)
    return keys, run_fold(opening, requests), unknown


def _events_by_product(inventory: DataFrame, transfers: DataFrame, events: DataFrame):
    """Key rows, opening stock and requests of the products that events name, and decisions on unknown transfers."""
    ev = distinct_requests(events)
    keys = key_rows(inventory)
    rows_of = keys.select(F.col("id").alias("inventory_id"), F.col("product_id").alias("_p"),
                          F.col("rdc_location").alias("_l"))
    sets = (ev.filter(F.col("kind") == "set").join(rows_of, "inventory_id", "inner")
            .select("seq", "ts", F.lit("set").alias("kind"), F.col("_p").alias("product_id"),
                    F.col("_l").alias("rdc_location"), "quantity"))
    ups = (upsert_requests(ev).filter(F.col("reason").isNull())
           .select("seq", "ts", F.lit("upsert").alias("kind"), "product_id", "rdc_location", "quantity"))
    dec = _decisions(transfers, ev)
    requests = _shape(sets).unionByName(_shape(ups)).unionByName(_shape(dec.filter("_known").drop("_known")))
    products = requests.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    opening = keys.join(products, "product_id", "left_semi").select("product_id", "rdc_location", "quantity")
    unknown = dec.filter(~F.col("_known")).select("seq", "transfer_id", F.lit("not_found").alias("outcome"))
    return keys, opening, requests.drop("step"), unknown


LEDGER = "seq long, ts timestamp, kind string, product_id long, rdc_location string, before long, after long"


def ledger_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stock of each key that a request changes, before and after it (rows sorted as for ``fold_stock``)."""
    product, book = object(), StockBook()
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            if _int(r.product_id) != product:
                product, book = _int(r.product_id), StockBook()
            if r.step == 0:
                book.open(_none(r.rdc_location), _int(r.quantity))
                continue
            places = {_none(r.from_rdc), _none(r.to_rdc)} if r.kind == "decision" else {_none(r.rdc_location)}
            before = {place: book.bal.get(place) for place in places - {None}}
            apply_request(book, r)
            out.extend((r.seq, r.ts, r.kind, product, place, held, book.bal.get(place))
                       for place, held in before.items() if held != book.bal.get(place))
        entries = pd.DataFrame(out, columns=[c.split()[0] for c in LEDGER.split(", ")])
        yield entries.astype({"before": "Int64", "after": "Int64"})


def stock_ledger(inventory: DataFrame, transfers: DataFrame, events: DataFrame) -> DataFrame:
    """Every change of a product's stock at a centre with the event that made it: seq, ts, kind, product_id,
    rdc_location, and the stock before and after (null: no row, or unknown).

    Events apply in seq order by the rules of ``stock_after_events``. An approved transfer has an entry for each centre
    whose stock it changes; refused events and those that change nothing have none.
    """
    _, opening, requests, _ = _events_by_product(inventory, transfers, events)
    return _by_product(opening, requests.where("product_id is not null"), ledger_entries, LEDGER)


def stock_after_events(inventory: DataFrame, transfers: DataFrame, events: DataFrame) -> DataFrame:
    """Stock per non-null key after every set, upsert and decision event in seq
    order (transfer requests move no stock). The batch form of the stock stream."""
    keys, folded, _ = _events_fold(inventory, transfers, events)
    balances = folded.filter(F.col("rec") == "balance").select(*KEY, F.col("quantity").alias("_q"),
                                                               F.lit(True).alias("_hit"))
    held = keys.select(*KEY, "quantity")
    kept = held.join(balances, KEY, "left").select(
        *KEY, F.when(F.col("_hit"), F.col("_q")).otherwise(F.col("quantity")).alias("quantity"))
    new = (balances.join(held.select(*KEY), KEY, "left_anti").filter(F.col("rdc_location").isNotNull())
           .select(*KEY, F.col("_q").alias("quantity")))
    return kept.unionByName(new)


def stock_event_outcomes(inventory: DataFrame, transfers: DataFrame, events: DataFrame) -> DataFrame:
    """Outcome of every decision when sets and upserts are applied in the same seq
    order (the batch form of the stock stream's decision outcomes)."""
    _, folded, unknown = _events_fold(inventory, transfers, events)
    return (folded.filter(F.col("rec") == "outcome").select("seq", "transfer_id", "outcome")
            .unionByName(unknown))


def snapshot_inventory(inventory: DataFrame, path: str) -> bool:
    """Save the deduplicated inventory (lowest id per key, nulls grouped) as a new
    table at ``path`` unless it exists; returns whether it wrote."""
    from depotflow.operators.quality import dedup_inventory
    from depotflow.sources.snapshots import write_if_absent
    return write_if_absent(dedup_inventory(inventory), path)


# Reference SQL for the approval fold: a recursive query that advances every
# product by one decision per step, carrying a map of key balances, a map of
# transfer statuses and the list of keys that approvals created.
_FOLD_SQL = """
WITH RECURSIVE
dec AS (SELECT DISTINCT ON (seq) seq, ts, transfer_id, status AS dec_status FROM stock_events WHERE kind = 'decision'),
steps AS (SELECT d.seq, d.ts, d.transfer_id, d.dec_status, t.product_id, t.quantity AS q, t.from_rdc, t.to_rdc,
                 t.status AS t0, row_number() OVER (PARTITION BY t.product_id ORDER BY d.seq) AS k
          FROM dec d JOIN transfers t ON t.id = d.transfer_id),
keys AS (SELECT product_id, rdc_location, arg_min_null(quantity, id) AS quantity FROM inventory
         WHERE product_id IS NOT NULL AND rdc_location IS NOT NULL GROUP BY 1, 2),
opening AS (SELECT p.product_id,
                   CAST(coalesce(map_from_entries(list({'k': k.rdc_location, 'v': k.quantity})
                                                  FILTER (WHERE k.rdc_location IS NOT NULL)), MAP {})
                        AS MAP(VARCHAR, BIGINT)) AS bal
            FROM (SELECT DISTINCT product_id FROM steps) p LEFT JOIN keys k ON k.product_id = p.product_id
            GROUP BY p.product_id),
r AS (
  SELECT product_id, CAST(0 AS BIGINT) AS k, bal, CAST(MAP {} AS MAP(BIGINT, VARCHAR)) AS st,
         CAST([] AS VARCHAR[]) AS made, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS BIGINT) AS transfer_id,
         CAST(NULL AS VARCHAR) AS outcome, CAST(NULL AS TIMESTAMPTZ) AS ts, CAST(NULL AS VARCHAR) AS dec_status
  FROM opening
  UNION ALL
  SELECT s.product_id, s.k,
         CASE WHEN x.outcome <> 'approved' OR s.from_rdc = s.to_rdc THEN r.bal
              ELSE map_concat(r.bal, MAP {s.from_rdc: r.bal[s.from_rdc] - s.q},
                              CASE WHEN s.to_rdc IS NULL THEN CAST(MAP {} AS MAP(VARCHAR, BIGINT))
                                   WHEN map_contains(r.bal, s.to_rdc) AND r.bal[s.to_rdc] IS NULL
                                     THEN CAST(MAP {} AS MAP(VARCHAR, BIGINT))
                                   WHEN map_contains(r.bal, s.to_rdc) THEN MAP {s.to_rdc: r.bal[s.to_rdc] + s.q}
                                   ELSE MAP {s.to_rdc: s.q} END) END,
         CASE WHEN x.outcome = 'approved' THEN map_concat(r.st, MAP {s.transfer_id: 'Approved'})
              WHEN x.outcome = 'set' THEN map_concat(r.st, MAP {s.transfer_id: s.dec_status})
              ELSE r.st END,
         CASE WHEN x.outcome = 'approved' AND s.to_rdc IS NOT NULL AND NOT map_contains(r.bal, s.to_rdc)
              THEN list_append(r.made, s.to_rdc) ELSE r.made END,
         s.seq, s.transfer_id, x.outcome, s.ts, s.dec_status
  FROM r JOIN steps s ON s.product_id IS NOT DISTINCT FROM r.product_id AND s.k = r.k + 1,
  LATERAL (SELECT CASE
      WHEN s.dec_status IS DISTINCT FROM 'Approved' THEN 'set'
      WHEN (CASE WHEN map_contains(r.st, s.transfer_id) THEN r.st[s.transfer_id] ELSE s.t0 END)
           IS DISTINCT FROM 'Pending' THEN 'already_processed'
      WHEN s.from_rdc IS NULL OR NOT map_contains(r.bal, s.from_rdc) OR r.bal[s.from_rdc] IS NULL
           OR s.q IS NULL OR r.bal[s.from_rdc] < s.q THEN 'insufficient_stock'
      ELSE 'approved' END AS outcome) x
),
fin AS (SELECT product_id, arg_max(bal, k) AS bal, arg_max(made, k) AS made FROM r GROUP BY product_id),
after AS (
  SELECT k.product_id, k.rdc_location, k.quantity, false AS created FROM keys k
  WHERE k.product_id NOT IN (SELECT product_id FROM fin WHERE product_id IS NOT NULL)
  UNION ALL
  SELECT f.product_id, e.key AS rdc_location, e.value AS quantity, list_contains(f.made, e.key) AS created
  FROM fin f, unnest(map_entries(f.bal)) AS u(e) WHERE f.product_id IS NOT NULL)
"""

TRANSFER_DECISIONS_SQL = _FOLD_SQL + """
SELECT seq, transfer_id, outcome FROM r WHERE seq IS NOT NULL
UNION ALL
SELECT d.seq, d.transfer_id, 'not_found' FROM dec d WHERE NOT EXISTS (SELECT 1 FROM transfers t WHERE t.id = d.transfer_id)
"""

STOCK_AFTER_TRANSFERS_SQL = _FOLD_SQL + """
SELECT product_id, rdc_location, quantity, created FROM after
"""

POST_APPROVAL_LOW_STOCK_SQL = _FOLD_SQL + """
SELECT a.product_id, p.name, a.rdc_location, a.quantity FROM after a JOIN products p ON p.id = a.product_id
WHERE a.quantity < 15 ORDER BY a.quantity, a.product_id, a.rdc_location
"""


# Reference SQL for stock after every set, upsert and decision event in seq
# order: the recursive fold above with 'put' steps that replace one key's
# quantity (sets on a key's lowest-id row, valid upserts).
_EVENTS_FOLD_SQL = """
WITH RECURSIVE
ev AS (SELECT DISTINCT ON (seq) * FROM stock_events),
keyrows AS (SELECT product_id, rdc_location, arg_min_null(quantity, id) AS quantity, min(id) AS id FROM inventory
            WHERE product_id IS NOT NULL AND rdc_location IS NOT NULL GROUP BY 1, 2),
puts AS (SELECT e.seq, 'put' AS kind, CAST(NULL AS BIGINT) AS transfer_id, CAST(NULL AS VARCHAR) AS dec_status,
                k.product_id, e.quantity AS q, k.rdc_location AS from_rdc, CAST(NULL AS VARCHAR) AS to_rdc,
                CAST(NULL AS VARCHAR) AS t0
         FROM ev e JOIN keyrows k ON k.id = e.inventory_id WHERE e.kind = 'set'
         UNION ALL
         SELECT seq, 'put', NULL, NULL, product_id, quantity, rdc_location, NULL, NULL FROM ev
         WHERE kind = 'upsert' AND product_id IS NOT NULL AND product_id <> 0 AND rdc_location IS NOT NULL
           AND rdc_location <> '' AND quantity IS NOT NULL AND quantity >= 0),
decs AS (SELECT e.seq, 'decision' AS kind, e.transfer_id, e.status AS dec_status, t.product_id, t.quantity AS q,
                t.from_rdc, t.to_rdc, t.status AS t0
         FROM ev e JOIN transfers t ON t.id = e.transfer_id WHERE e.kind = 'decision'),
steps AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS k
          FROM (SELECT * FROM puts UNION ALL SELECT * FROM decs)),
opening AS (SELECT p.product_id,
                   CAST(coalesce(map_from_entries(list({'k': k.rdc_location, 'v': k.quantity})
                                                  FILTER (WHERE k.rdc_location IS NOT NULL)), MAP {})
                        AS MAP(VARCHAR, BIGINT)) AS bal
            FROM (SELECT DISTINCT product_id FROM steps) p LEFT JOIN keyrows k ON k.product_id = p.product_id
            GROUP BY p.product_id),
r AS (
  SELECT product_id, CAST(0 AS BIGINT) AS k, bal, CAST(MAP {} AS MAP(BIGINT, VARCHAR)) AS st,
         CAST(NULL AS VARCHAR) AS outcome, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS BIGINT) AS transfer_id
  FROM opening
  UNION ALL
  SELECT s.product_id, s.k,
         CASE WHEN s.kind = 'put' THEN map_concat(r.bal, MAP {s.from_rdc: s.q})
              WHEN x.outcome <> 'approved' OR s.from_rdc = s.to_rdc THEN r.bal
              ELSE map_concat(r.bal, MAP {s.from_rdc: r.bal[s.from_rdc] - s.q},
                              CASE WHEN s.to_rdc IS NULL THEN CAST(MAP {} AS MAP(VARCHAR, BIGINT))
                                   WHEN map_contains(r.bal, s.to_rdc) AND r.bal[s.to_rdc] IS NULL
                                     THEN CAST(MAP {} AS MAP(VARCHAR, BIGINT))
                                   WHEN map_contains(r.bal, s.to_rdc) THEN MAP {s.to_rdc: r.bal[s.to_rdc] + s.q}
                                   ELSE MAP {s.to_rdc: s.q} END) END,
         CASE WHEN x.outcome = 'approved' THEN map_concat(r.st, MAP {s.transfer_id: 'Approved'})
              WHEN x.outcome = 'set' THEN map_concat(r.st, MAP {s.transfer_id: s.dec_status})
              ELSE r.st END,
         x.outcome, s.seq, s.transfer_id
  FROM r JOIN steps s ON s.product_id IS NOT DISTINCT FROM r.product_id AND s.k = r.k + 1,
  LATERAL (SELECT CASE
      WHEN s.kind = 'put' THEN 'put'
      WHEN s.dec_status IS DISTINCT FROM 'Approved' THEN 'set'
      WHEN (CASE WHEN map_contains(r.st, s.transfer_id) THEN r.st[s.transfer_id] ELSE s.t0 END)
           IS DISTINCT FROM 'Pending' THEN 'already_processed'
      WHEN s.from_rdc IS NULL OR NOT map_contains(r.bal, s.from_rdc) OR r.bal[s.from_rdc] IS NULL
           OR s.q IS NULL OR r.bal[s.from_rdc] < s.q THEN 'insufficient_stock'
      ELSE 'approved' END AS outcome) x
),
fin AS (SELECT product_id, arg_max(bal, k) AS bal FROM r GROUP BY product_id)
"""

STOCK_AFTER_EVENTS_SQL = _EVENTS_FOLD_SQL + """
SELECT k.product_id, k.rdc_location, k.quantity FROM keyrows k
WHERE k.product_id NOT IN (SELECT product_id FROM fin WHERE product_id IS NOT NULL)
UNION ALL
SELECT f.product_id, e.key AS rdc_location, e.value AS quantity
FROM fin f, unnest(map_entries(f.bal)) AS u(e) WHERE f.product_id IS NOT NULL
"""


def complete_inventory(inventory: DataFrame, products: DataFrame, centres: DataFrame | None = None,
                       opening_quantity=0) -> DataFrame:
    """Inventory with a new row (new id) for every product and centre that lacks one."""
    missing = complete_stock_grid(inventory, products, centres, opening_quantity)
    return append_rows(inventory, missing, [F.col("product_id").asc(), F.col("rdc_location").asc()])


def transfers_after_decisions(transfers: DataFrame, inventory: DataFrame, events: DataFrame) -> DataFrame:
    """Every transfer with its status and approval time after all decisions:
    the last decision that took effect sets them (an approval stamps its time,
    any other status clears it); transfers without one keep their stored values."""
    return transfer_decisions(transfers, inventory, events).transfers


TRANSFERS_AFTER_DECISIONS_SQL = _FOLD_SQL + """,
eff AS (SELECT transfer_id, arg_max_null(CASE WHEN outcome = 'approved' THEN 'Approved' ELSE dec_status END, seq) AS st,
               arg_max_null(CASE WHEN outcome = 'approved' THEN ts END, seq) AS at
        FROM r WHERE outcome IN ('approved', 'set') GROUP BY transfer_id)
SELECT t.id, t.product_id, t.quantity, t.from_rdc, t.to_rdc,
       CASE WHEN eff.transfer_id IS NOT NULL THEN eff.st ELSE t.status END AS status, t.requested_date,
       CASE WHEN eff.transfer_id IS NOT NULL THEN eff.at ELSE t.approved_date END AS approved_date
FROM transfers t LEFT JOIN eff ON eff.transfer_id = t.id
"""


STOCK_EVENT_OUTCOMES_SQL = _EVENTS_FOLD_SQL + """
SELECT seq, transfer_id, outcome FROM r WHERE outcome IS NOT NULL AND outcome <> 'put'
UNION ALL
SELECT e.seq, e.transfer_id, 'not_found' FROM ev e
WHERE e.kind = 'decision' AND NOT EXISTS (SELECT 1 FROM transfers t WHERE t.id = e.transfer_id)
"""
