"""Properties: rebuilt constraints equal a one-row-at-a-time loop, and applying
requests in one batch equals applying them in two consecutive parts."""

from pyspark.sql import functions as F

from depotflow.operators import delivery, payments, quality, stock, users
from depotflow.sources.schemas import USER_ROLES
from depotflow.sources.tables import read_table


def test_user_constraints_equal_a_loop(spark, data_dir):
    table = read_table(spark, f"{data_dir}/odd", "app_users")
    kept, names, mails = [], set(), set()
    for r in sorted(table.collect(), key=lambda r: r.id):
        if r.role is not None and r.role not in USER_ROLES:
            continue
        if (r.username is not None and r.username in names) or (r.email is not None and r.email in mails):
            continue
        kept.append(r.id)
        if r.username is not None:
            names.add(r.username)
        if r.email is not None:
            mails.add(r.email)
    got = sorted(r.id for r in quality.enforce_user_constraints(table).collect())
    assert got == kept


def _halves(events):
    cut = events.agg(F.percentile_approx("seq", 0.5)).first()[0]
    return events.filter(F.col("seq") <= cut), events.filter(F.col("seq") > cut)


def _same(a, b, cols):
    return sorted(a.select(*cols).collect(), key=str) == sorted(b.select(*cols).collect(), key=str)


def test_set_stock_in_two_parts(spark, sf001):
    inv, ev = read_table(spark, sf001, "inventory"), read_table(spark, sf001, "stock_events")
    first, second = _halves(ev)
    once = stock.set_stock(inv, ev)
    twice = stock.set_stock(stock.set_stock(inv, first).drop("changed"), second)
    assert _same(once, twice, ["id", "product_id", "rdc_location", "quantity"])


def test_payments_in_two_parts(spark, sf001):
    orders, ev = read_table(spark, sf001, "shop_orders"), read_table(spark, sf001, "order_events")
    first, second = _halves(ev)
    once = payments.payment_reconciliation(orders, ev)
    twice = payments.payment_reconciliation(payments.payment_reconciliation(orders, first).drop("reconciled"),
                                            second)
    assert _same(once, twice, ["id", "payment_status", "payment_reference", "reconciled_at"])


def test_status_updates_in_two_parts(spark, sf001):
    orders, ev = read_table(spark, sf001, "shop_orders"), read_table(spark, sf001, "order_events")
    first, second = _halves(ev)
    once, _ = delivery.order_status_updates(orders, ev)
    part, _ = delivery.order_status_updates(orders, first)
    twice, _ = delivery.order_status_updates(part.drop("changed"), second)
    assert _same(once, twice, ["id", "status"])


def test_roles_in_two_parts(spark, sf001):
    table, req = read_table(spark, sf001, "app_users"), read_table(spark, sf001, "user_requests")
    first, second = _halves(req)
    once, _ = users.change_roles(table, req)
    part, _ = users.change_roles(table, first)
    twice, _ = users.change_roles(part.drop("changed"), second)
    assert _same(once, twice, ["id", "role"])


def test_approvals_in_two_parts(spark, sf001):
    inv, tr, ev = (read_table(spark, sf001, n) for n in ("inventory", "transfers", "stock_events"))
    decisions = ev.filter(F.col("kind") == "decision")
    first, second = _halves(decisions)
    once = stock.transfer_decisions(tr, inv, decisions)
    part = stock.transfer_decisions(tr, inv, first)
    twice = stock.transfer_decisions(part.transfers, part.inventory, second)
    assert _same(once.stock, twice.stock, ["product_id", "rdc_location", "quantity"])
    assert _same(once.transfers, twice.transfers, ["id", "status", "approved_date"])
