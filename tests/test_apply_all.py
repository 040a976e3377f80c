"""One run over all waiting requests: what it changes, and that a second run changes nothing."""

import pytest
from pyspark.sql import functions as F

from depotflow.plans.apply_all import STORED, apply_all_requests, compare_roots
from depotflow.sources.schemas import TABLES
from depotflow.sources.snapshots import latest_snapshot
from depotflow.sources.tables import read_table


def counts(report):
    return {r.table: (r.rows_before, r.added, r.removed, r.changed) for r in report.collect()}


def test_second_run_changes_nothing(spark, sf001, scratch):
    first = counts(apply_all_requests(spark, sf001, scratch))
    assert list(first) == list(STORED) and first["products"][1:] == (0, 0, 0)
    assert all(first[t][1] > 0 for t in ("app_users", "shop_orders", "order_items", "deliveries", "transfers"))
    assert first["app_users"][2] > 0 and first["shop_orders"][3] > 0 and first["inventory"][3] > 0
    snapshot = latest_snapshot(spark, scratch)
    for name in ("app_users", "shop_orders", "inventory", "transfers", "deliveries", "order_items"):
        table = read_table(spark, snapshot, name)
        assert table.count() == table.select("id").distinct().count() == first[name][0] + first[name][1] - first[name][2]
    second = counts(apply_all_requests(spark, sf001, scratch))
    assert all(row[1:] == (0, 0, 0) for row in second.values())
    assert latest_snapshot(spark, scratch) != snapshot


def test_new_rows_take_over_nothing(spark, sf001, scratch):
    apply_all_requests(spark, sf001, scratch)
    now = latest_snapshot(spark, scratch)
    old_orders, old_users = (read_table(spark, sf001, t) for t in ("shop_orders", "app_users"))
    new_users = read_table(spark, now, "app_users").join(old_users, "id", "left_anti").select("id")
    new_orders = read_table(spark, now, "shop_orders").join(old_orders, "id", "left_anti").select("id")
    referring = [old_orders.select("customer_id"), read_table(spark, sf001, "deliveries").select("driver_id"),
                 read_table(spark, sf001, "user_requests").select("user_id"), read_table(spark, sf001, "order_events").select("driver_id")]
    assert new_users.count() and new_orders.count()
    for table in referring:
        assert new_users.join(table, new_users["id"] == table[table.columns[0]]).isEmpty()
    for name in ("order_items", "deliveries", "order_events"):
        table = read_table(spark, sf001, name).select("order_id")
        assert new_orders.join(table, new_orders["id"] == table["order_id"]).isEmpty()


@pytest.fixture()
def made_up(spark, scratch):
    """A folder of small tables and requests made up for the test."""
    def write(**tables):
        for name, schema in TABLES.items():
            rows = [tuple(r.get(c) for c in schema.fieldNames()) for r in tables.get(name, [])]
            spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in/{name}.parquet")
        return f"{scratch}/in"
    return write


def test_requests_see_what_was_applied_before(spark, made_up, scratch):
    new = {"kind": "register", "full_name": "B", "credential_digest": "x", "email": "a@example.com"}
    root = made_up(
        app_users=[{"id": 1, "username": "desk"}, {"id": 5, "username": "a@example.com", "email": "a@example.com", "role": "Customer"}],
        shop_orders=[{"id": 7, "customer_id": 90, "status": "Pending", "delivery_code": "12"}],
        inventory=[{"id": 3, "product_id": 1, "rdc_location": "N", "quantity": 4}, {"id": 4, "product_id": 1, "rdc_location": "N", "quantity": 9}],
        transfers=[{"id": 2, "product_id": 1, "quantity": 6, "from_rdc": "N", "to_rdc": "S", "status": "Pending"}],
        user_requests=[{"seq": 1, **new}, {"seq": 2, "kind": "delete", "user_id": 5}, {"seq": 3, **new}, {"seq": 4, **new},
                       {"seq": 5, "kind": "delete", "user_id": 5}, {"seq": 5, "kind": "delete", "user_id": 5}, {"seq": 6, "kind": "login"}],
        order_requests=[{"seq": 1, "channel": "web", "body": '{"customer_email": "a@example.com", "items": [{"quantity": 1}, {"quantity": 2}]}'}],
        order_events=[{"seq": 1, "kind": "status", "order_id": 7, "status": "Delivered", "code": "13"},
                      {"seq": 2, "kind": "dispatch", "order_id": 7, "driver_id": 95}, {"seq": 3, "kind": "payment", "order_id": 8}],
        stock_events=[{"seq": 1, "kind": "decision", "transfer_id": 2, "status": "Approved"}, {"seq": 2, "kind": "set", "inventory_id": 3, "quantity": 8},
                      {"seq": 3, "kind": "decision", "transfer_id": 2, "status": "Approved"}, {"seq": 4, "kind": "set", "inventory_id": 4, "quantity": 1},
                      {"seq": 5, "kind": "set", "inventory_id": 50, "quantity": 1}])
    assert counts(apply_all_requests(spark, root, f"{scratch}/out")) == {
        "products": (0, 0, 0, 0), "inventory": (2, 1, 0, 2), "app_users": (2, 1, 1, 0), "shop_orders": (1, 1, 0, 1),
        "order_items": (0, 2, 0, 0), "deliveries": (0, 1, 0, 0), "transfers": (1, 0, 0, 1)}
    now = latest_snapshot(spark, f"{scratch}/out")
    assert {(r.id, r.username) for r in read_table(spark, now, "app_users").collect()} == {(1, "desk"), (96, "a@example.com")}
    assert {(r.id, r.customer_id, r.status) for r in read_table(spark, now, "shop_orders").collect()} == {(7, 90, "In Transit"), (9, 96, "Pending")}
    assert {(r.id, r.rdc_location, r.quantity) for r in read_table(spark, now, "inventory").collect()} == {(3, "N", 2), (4, "N", 1), (51, "S", 6)}
    refused = {(r.table, r.seq, r.reason) for r in spark.read.parquet(f"{now}/refused.parquet").collect()}
    assert refused == {("user_requests", 1, "taken"), ("user_requests", 4, "taken"), ("user_requests", 5, "not_found"),
                       ("order_events", 1, "invalid_code"), ("order_events", 3, "not_found"),
                       ("stock_events", 1, "insufficient_stock"), ("stock_events", 5, "not_found")}
    assert spark.read.parquet(f"{now}/applied_requests.parquet").where(F.col("table") == "user_requests").count() == 6
    assert counts(compare_roots(spark, now, now))["app_users"] == (2, 0, 0, 0)


def test_tables_are_compared_without_wide_numbers(spark, sf001):
    compared = compare_roots(spark, sf001, sf001)
    assert {(r.table, r.added, r.removed, r.changed) for r in compared.collect()} == {(t, 0, 0, 0) for t in STORED}
    # Numbers of 38 digits for each row are slow and take most of an aggregation's memory.
    assert "decimal(38" not in compared._jdf.queryExecution().optimizedPlan().toString()
