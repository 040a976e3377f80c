"""Streams equal their batch forms across several triggers and a restart.

Each test splits a request table into four files by seq range, feeds the first
two to a stream (one file per trigger), stops, adds the rest and resumes from
the same checkpoint.
"""

import os
import shutil

from pyspark.sql import functions as F
from depotflow.operators import stock
from depotflow.plans import intake
from depotflow.sources.tables import read_table
from depotflow.streaming import order_intake, order_state, stock_levels
from depotflow.streaming.common import read_stream, run_available


def _split(spark, root, name, scratch, parts=4):
    staged = f"{scratch}/staged-{name}"
    read_table(spark, root, name).repartitionByRange(parts, "seq").sortWithinPartitions("seq") \
        .write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    source = f"{scratch}/source-{name}"
    os.makedirs(source)
    return files, staged, source


def _feed(files, staged, source):
    """Copy files in seq order with increasing modification times, so the file
    source takes them in arrival order."""
    stamp = 1_700_000_000 + len(os.listdir(source)) * 10
    for n, f in enumerate(files):
        target = os.path.join(source, f)
        shutil.copy(os.path.join(staged, f), target)
        os.utime(target, (stamp + 10 * n, stamp + 10 * n))


def _run_in_two_steps(spark, root, name, scratch, start):
    files, staged, source = _split(spark, root, name, scratch)
    _feed(files[:2], staged, source)
    run_available(start(read_stream(spark, None, name, max_files=1, path=source)))
    _feed(files[2:], staged, source)
    run_available(start(read_stream(spark, None, name, max_files=1, path=source)))


def rows(df):
    return sorted(df.collect(), key=str)


def test_order_state_stream_equals_batch(spark, sf001, scratch):
    orders = read_table(spark, sf001, "shop_orders")
    base = f"{scratch}/orders"
    _run_in_two_steps(spark, sf001, "order_events", scratch,
                      lambda s: order_state.start_order_stream(s, orders, base))
    want = order_state.order_state_batch(orders, read_table(spark, sf001, "order_events"))
    assert rows(order_state.current_orders(spark, base, orders)) == rows(want)
    # Every request table delivers some rows twice; the copies are reported late.
    assert order_state.late_events(spark, base).count() > 0


def test_order_state_batch_agrees_with_single_rules(spark, sf001):
    from depotflow.operators import delivery, payments
    orders, events = read_table(spark, sf001, "shop_orders"), read_table(spark, sf001, "order_events")
    state = {r.id: r for r in order_state.order_state_batch(orders, events).collect()}
    paid = {r.id: r for r in payments.payment_reconciliation(orders, events).collect()}
    for i, r in paid.items():
        assert (state[i].payment_status, state[i].payment_reference, state[i].reconciled_at) == \
               (r.payment_status, r.payment_reference, r.reconciled_at)
    # Orders with neither a dispatch nor an accepted status request keep their status.
    updated, _ = delivery.order_status_updates(orders, events)
    untouched = {r.id for r in updated.filter(~F.col("changed")).collect()}
    for r in orders.collect():
        if r.id in untouched and state[r.id].dispatches == 0:
            assert state[r.id].status == r.status


def test_stock_stream_equals_batch(spark, sf001, scratch):
    inv, tr = read_table(spark, sf001, "inventory"), read_table(spark, sf001, "transfers")
    sink, ck = f"{scratch}/balances", f"{scratch}/ck"
    _run_in_two_steps(spark, sf001, "stock_events", scratch,
                      lambda s: stock_levels.start_stock_stream(s, inv, tr, sink, ck))
    ev = read_table(spark, sf001, "stock_events")
    want = stock.stock_after_events(inv, tr, ev)
    assert rows(stock_levels.current_stock(spark, sink, inv)) == rows(want)
    outcomes = stock.stock_event_outcomes(inv, tr, ev)
    assert rows(stock_levels.decision_outcomes(spark, sink)) == rows(outcomes)


def test_intake_stream_equals_batch(spark, sf001, scratch):
    base = f"{scratch}/intake"
    files, staged, source = _split(spark, sf001, "order_requests", scratch)
    _feed(files[:2], staged, source)
    run_available(order_intake.start_intake_stream(spark, sf001, base, max_files=1, source=source))
    _feed(files[2:], staged, source)
    run_available(order_intake.start_intake_stream(spark, sf001, base, max_files=1, source=source))
    got = order_intake.intake_outcomes(spark, base)
    r, u, o, i = (read_table(spark, sf001, n) for n in ("order_requests", "app_users", "shop_orders", "order_items"))
    want = intake.place_orders(r, u, o, i).outcomes
    assert rows(got) == rows(want)
