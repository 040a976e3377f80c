"""Transfer approvals: hand-made cases, a plain-loop check over real tables, and
the conservation law."""

import datetime

from pyspark.sql import functions as F

from depotflow.operators import stock
from depotflow.sources.schemas import INVENTORY, STOCK_EVENTS, TRANSFERS
from depotflow.sources.tables import read_table

T0 = datetime.datetime(2025, 1, 1)


def _transfers(spark, rows):
    return spark.createDataFrame([(i, p, q, a, b, s, T0, None) for i, p, q, a, b, s in rows], TRANSFERS)


def _inventory(spark, rows):
    return spark.createDataFrame(rows, INVENTORY)


def _decisions(spark, rows):
    return spark.createDataFrame(
        [(seq, T0 + datetime.timedelta(minutes=seq), "decision", None, None, None, None, None, None, tid, st)
         for seq, tid, st in rows], STOCK_EVENTS)


def test_approvals_in_sequence(spark):
    # A holds 10; B and C have no row. Approve A->B 8, A->C 5, B->A 4, A->C 6.
    inv = _inventory(spark, [(1, 7, "A", 10)])
    tr = _transfers(spark, [(1, 7, 8, "A", "B", "Pending"), (2, 7, 5, "A", "C", "Pending"),
                            (3, 7, 4, "B", "A", "Pending"), (4, 7, 6, "A", "C", "Pending")])
    ev = _decisions(spark, [(1, 1, "Approved"), (2, 2, "Approved"), (3, 3, "Approved"), (4, 4, "Approved")])
    run = stock.transfer_decisions(tr, inv, ev)
    outcomes = {r.seq: r.outcome for r in run.outcomes.collect()}
    assert outcomes == {1: "approved", 2: "insufficient_stock", 3: "approved", 4: "approved"}
    levels = {r.rdc_location: r.quantity for r in run.stock.collect()}
    assert levels == {"A": 0, "B": 4, "C": 6}
    statuses = {r.id: r.status for r in run.transfers.collect()}
    assert statuses[2] == "Pending"
    created = {r.rdc_location for r in run.stock.filter("created").collect()}
    assert created == {"B", "C"}


def test_approve_twice_then_reject_moves_stock_once(spark):
    inv = _inventory(spark, [(1, 7, "A", 10), (2, 7, "B", 0)])
    tr = _transfers(spark, [(1, 7, 3, "A", "B", "Pending")])
    ev = _decisions(spark, [(1, 1, "Approved"), (2, 1, "Approved"), (3, 1, "Rejected")])
    run = stock.transfer_decisions(tr, inv, ev)
    assert [r.outcome for r in run.outcomes.orderBy("seq").collect()] == ["approved", "already_processed", "set"]
    assert {r.rdc_location: r.quantity for r in run.stock.collect()} == {"A": 7, "B": 3}
    t = run.transfers.collect()[0]
    assert t.status == "Rejected" and t.approved_date is None


def test_missing_source_and_unknown_transfer(spark):
    inv = _inventory(spark, [(1, 7, "B", 5)])
    tr = _transfers(spark, [(1, 7, 3, "A", "B", "Pending")])
    ev = _decisions(spark, [(1, 1, "Approved"), (2, 99, "Approved"), (3, 99, "Rejected")])
    run = stock.transfer_decisions(tr, inv, ev)
    assert {r.seq: r.outcome for r in run.outcomes.collect()} == {
        1: "insufficient_stock", 2: "not_found", 3: "not_found"}
    covered = stock.check_transfer_stock(tr, inv).collect()[0]
    assert covered.source_stock == 0 and covered.covered is False


def _plain_loop(inventory, transfers, events):
    """Apply decisions one at a time in seq order with plain Python."""
    lowest = {}
    for r in sorted(inventory, key=lambda r: r.id):
        if r.product_id is not None and r.rdc_location is not None:
            lowest.setdefault((r.product_id, r.rdc_location), r.quantity)
    bal = dict(lowest)
    tr = {r.id: [r.status, r] for r in transfers}
    seen, out = set(), {}
    for e in sorted(events, key=lambda e: e.seq):
        if e.kind != "decision" or e.seq in seen:
            continue
        seen.add(e.seq)
        if e.transfer_id not in tr:
            out[e.seq] = "not_found"
            continue
        cur, t = tr[e.transfer_id]
        if e.status != "Approved":
            tr[e.transfer_id][0] = e.status
            out[e.seq] = "set"
            continue
        src, dst = (t.product_id, t.from_rdc), (t.product_id, t.to_rdc)
        if cur != "Pending":
            out[e.seq] = "already_processed"
        elif src not in bal or bal[src] is None or t.quantity is None or bal[src] < t.quantity:
            out[e.seq] = "insufficient_stock"
        else:
            bal[src] -= t.quantity
            if t.to_rdc is None:
                pass
            elif dst in bal:
                if bal[dst] is not None:
                    bal[dst] += t.quantity
            else:
                bal[dst] = t.quantity
            tr[e.transfer_id][0] = "Approved"
            out[e.seq] = "approved"
    return out, {k: v for k, v in bal.items() if k[1] is not None}


def test_fold_matches_plain_loop_on_odd_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    inv, tr, ev = (read_table(spark, root, n) for n in ("inventory", "transfers", "stock_events"))
    run = stock.transfer_decisions(tr, inv, ev)
    want_out, want_bal = _plain_loop(inv.collect(), tr.collect(), ev.collect())
    assert {r.seq: r.outcome for r in run.outcomes.collect()} == want_out
    got = {(r.product_id, r.rdc_location): r.quantity for r in run.stock.collect()}
    assert got == want_bal


def test_transfers_conserve_stock(spark, sf001):
    inv, tr, ev = (read_table(spark, sf001, n) for n in ("inventory", "transfers", "stock_events"))
    before = stock.key_rows(inv).select("product_id", "rdc_location", "quantity")
    after = stock.transfer_decisions(tr, inv, ev).stock
    known = (before.groupBy("product_id").agg(F.sum("quantity").alias("b"),
                                              F.count(F.when(F.col("quantity").isNull(), 1)).alias("nb"))
             .join(after.groupBy("product_id").agg(F.sum("quantity").alias("a"),
                                                   F.count(F.when(F.col("quantity").isNull(), 1)).alias("na")),
                   "product_id"))
    rows = known.filter("nb = 0 AND na = 0").collect()
    assert rows and all(r.a == r.b for r in rows)


def test_low_stock_threshold_is_strict(spark):
    from depotflow.sources.schemas import PRODUCTS
    inv = _inventory(spark, [(1, 1, "A", 14), (2, 1, "B", 15), (3, 1, "C", 19), (4, 1, "D", None)])
    prod = spark.createDataFrame([(1, "Rice", None, None, None, None, None)], PRODUCTS)
    assert [r.quantity for r in stock.low_stock(inv, prod).collect()] == [14]


def test_upsert_last_wins(spark):
    inv = _inventory(spark, [(1, 5, "A", 7)])
    ev = spark.createDataFrame([(1, T0, "upsert", None, 5, "A", 5, None, None, None, None),
                                (2, T0, "upsert", None, 5, "A", 0, None, None, None, None),
                                (3, T0, "upsert", None, 5, "A", -1, None, None, None, None)], STOCK_EVENTS)
    row = stock.upsert_stock(inv, ev).collect()[0]
    assert row.quantity == 0 and row.created is False
    after = {r.id: r.quantity for r in stock.apply_stock_requests(inv, ev).collect()}
    assert after == {1: 0}


def test_sets_and_upserts_apply_in_seq_order(spark):
    inv = _inventory(spark, [(1, 5, "A", 7), (2, 6, "A", 7), (3, 7, "A", 7)])
    ev = spark.createDataFrame([(1, T0, "upsert", None, 5, "A", 3, None, None, None, None),
                                (2, T0, "set", 1, None, None, 99, None, None, None, None),
                                (3, T0, "set", 2, None, None, 98, None, None, None, None),
                                (4, T0, "upsert", None, 6, "A", 4, None, None, None, None),
                                (5, T0, "upsert", None, 8, "B", 1, None, None, None, None)], STOCK_EVENTS)
    after = {r.id: r.quantity for r in stock.apply_stock_requests(inv, ev).collect()}
    assert after == {1: 99, 2: 4, 3: 7, 4: 1}


def test_null_locations_never_match(spark):
    inv = _inventory(spark, [(1, 7, "A", 10)])
    tr = _transfers(spark, [(1, 7, 4, "A", None, "Pending"), (2, 7, 1, None, "A", "Pending")])
    ev = _decisions(spark, [(1, 1, "Approved"), (2, 2, "Approved")])
    run = stock.transfer_decisions(tr, inv, ev)
    assert {r.seq: r.outcome for r in run.outcomes.collect()} == {1: "approved", 2: "insufficient_stock"}
    assert {r.rdc_location: r.quantity for r in run.stock.collect()} == {"A": 6}
    rows = sorted((r.id, r.rdc_location, r.quantity) for r in run.inventory.collect())
    assert rows == [(1, "A", 6), (2, None, 4)]
