"""Order intake, confirmations and exports on small hand-made tables.

The names, emails and addresses below are made up for the tests.
"""

import datetime
import json
from decimal import Decimal

from pyspark.sql import functions as F

from depotflow.plans import exports, intake, messages
from depotflow.sources.schemas import APP_USERS, ORDER_ITEMS, ORDER_REQUESTS, SHOP_ORDERS
from depotflow.sources.snapshots import is_published, publish_snapshot

T0 = datetime.datetime(2025, 3, 1, 9, 0, 0)


def _users(spark):
    return spark.createDataFrame([
        (1, "customer1", None, "Customer", None, "customer1@example.test"),
        (2, "rdc1", None, "RDC", None, None),
        (3, "driver1", None, "Driver", None, None),
        (4, "manager1", None, "Manager", None, None)], APP_USERS)


def _requests(spark, bodies, channel="web"):
    return spark.createDataFrame([(i + 1, T0 + datetime.timedelta(minutes=i), channel, b)
                                  for i, b in enumerate(bodies)], ORDER_REQUESTS)


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_order_by_email_creates_one_customer(spark):
    body = {"customer_email": "new.person@example.test", "customer_name": "New Person",
            "items": [{"product_id": 1, "quantity": 2, "price": 100.00}], "total_amount": 200.00,
            "payment_method": "Cash", "payment_status": "Pending"}
    again = dict(body, customer_name="Other Name")
    anonymous = {"items": [{"product_id": "3", "quantity": "1", "price": 5}]}
    reqs = _requests(spark, [json.dumps(body), json.dumps(again), json.dumps(anonymous)])
    result = intake.place_orders(reqs, _users(spark), _empty(spark, SHOP_ORDERS), _empty(spark, ORDER_ITEMS))
    out = {r.seq: r for r in result.outcomes.collect()}
    assert out[1].accepted and out[1].order_id == 1 and out[1].customer_id == 5 and out[1].new_customer
    assert out[2].customer_id == 5 and out[3].customer_id == 1 and not out[3].new_customer
    users = result.users.collect()
    assert [(u.id, u.username, u.full_name, u.role) for u in users] == [
        (5, "new.person@example.test", "New Person", "Customer")]
    items = result.items.filter(F.col("order_id") == 1).collect()
    assert [(i.id, i.product_id, i.quantity, i.price) for i in items] == [(1, 1, 2, Decimal("100.00"))]


def test_rejections_quarantine_and_merged_lines(spark):
    dup = {"customer_id": 1, "items": [{"product_id": 7, "quantity": 2, "price": 10},
                                       {"product_id": 7, "quantity": 3, "price": 12}]}
    bodies = ['{"items": [', json.dumps({"items": []}), json.dumps({"customer_id": "abc", "items": [{}]}),
              json.dumps(dup), "[1, 2]"]
    reqs = _requests(spark, bodies).unionByName(_requests(spark, bodies))  # every request delivered twice
    existing = spark.createDataFrame([(41, 1, "Pending", None, None, None, "1000000042", None, None, T0, None, None)],
                                     SHOP_ORDERS)
    result = intake.place_orders(reqs, _users(spark), existing, _empty(spark, ORDER_ITEMS))
    out = {r.seq: r.reason for r in result.outcomes.collect()}
    assert out == {1: "malformed", 2: "no_items", 3: "malformed", 4: None, 5: "malformed"}
    assert sorted(r.seq for r in result.quarantine.collect()) == [1, 3, 5]
    order = result.orders.collect()[0]
    assert order.id == 42 and order.payment_method == "Cash" and order.delivery_address == ""
    assert len(order.delivery_code) == 10 and order.delivery_code != "1000000042"
    lines = result.items.collect()
    assert [(x.product_id, x.quantity, x.price) for x in lines] == [(7, 5, Decimal("10.00"))]


def test_structures_are_no_text(spark):
    item = {"product_id": 1, "quantity": 1, "price": 1}
    bodies = [{"customer_name": {"first": "A"}, "items": [item]}, {"contact_number": ["1"], "items": [item]},
              {"items": [item | {"name": {"en": "Rice"}}]},
              {"customer_name": "{A}", "contact_number": None, "items": [item | {"name": "[Rice]"}]}]
    parsed = intake.parse_order_requests(_requests(spark, [json.dumps(b) for b in bodies]))
    assert {r.seq: r.malformed for r in parsed.collect()} == {1: True, 2: True, 3: True, 4: False}


def test_first_request_names_the_account_and_messages_name_the_products(spark):
    item = {"product_id": 1, "quantity": 2, "price": 5}
    bodies = [{"customer_email": "late.name@example.test", "items": [item | {"name": "Red rice"}]},
              {"customer_email": "late.name@example.test", "customer_name": "Late Name", "items": [item]}]
    placed = intake.place_orders(_requests(spark, [json.dumps(b) for b in bodies]), _users(spark),
                                 _empty(spark, SHOP_ORDERS), _empty(spark, ORDER_ITEMS))
    assert [u.full_name for u in placed.users.collect()] == [intake.WALK_IN_NAME]
    sent = {r.order_id: r for r in messages.new_order_confirmations(placed, _users(spark)).collect()}
    assert sent[1].recipient == "late.name@example.test"
    assert "- Red rice (Qty: 2) - Rs. 5.00" in sent[1].body and "- Product (Qty: 2) - Rs. 5.00" in sent[2].body


def test_delivery_codes_are_unique_and_avoid_held_codes(spark):
    ids = spark.range(1, 5001).withColumnRenamed("id", "id")
    first = intake.delivery_codes(ids, _empty(spark, SHOP_ORDERS))
    codes = {r.id: r.delivery_code for r in first.collect()}
    assert len(set(codes.values())) == 5000 and all(len(c) == 10 for c in codes.values())
    held = spark.createDataFrame([(9, 1, None, None, None, None, codes[7], None, None, T0, None, None)], SHOP_ORDERS)
    again = {r.id: r.delivery_code for r in intake.delivery_codes(ids, held).collect()}
    assert again[7] != codes[7] and len(set(again.values())) == 5000


def test_channel_checks_and_defaults(spark):
    web = {"items": [{"product_id": 1, "quantity": 1, "price": 1}], "payment_method": "Card",
           "delivery_address": "1 Lake Rd", "contact_number": "070-0000000"}
    counter = {"items": [{"product_id": 1, "quantity": 1, "price": 1}], "customer_email": "c@example.test",
               "contact_number": "070-1111111", "delivery_address": ""}
    reqs = _requests(spark, [json.dumps(web)]).unionByName(
        _requests(spark, [json.dumps(counter)], "counter").withColumn("seq", F.lit(2).cast("bigint")))
    got = {r.seq: r for r in intake.validate_requests(intake.parse_order_requests(reqs)).collect()}
    assert (got[1].valid, got[1].payment_status) == (True, "Paid")
    assert (got[2].payment_method, got[2].payment_status, got[2].delivery_address) == ("Cash", "Pending",
                                                                                        "Counter Pickup")


def test_confirmation_lists_unit_prices(spark):
    orders = spark.createDataFrame([(7, 1, "Pending", Decimal("620.00"), "Cash", "Pending", "1234", "", None, T0,
                                     None, None)], SHOP_ORDERS)
    items = spark.createDataFrame([(2, 7, 10, 2, Decimal("235.00")), (3, 7, 11, 1, Decimal("150.00"))], ORDER_ITEMS)
    msg = messages.render_confirmations(orders, items, _users(spark)).collect()[0]
    assert msg.subject == "Order Confirmation - #7" and msg.line_count == 2
    assert "- Product (Qty: 2) - Rs. 235.00\n- Product (Qty: 1) - Rs. 150.00" in msg.body
    assert "Address: Not provided" in msg.body and "TOTAL AMOUNT: Rs. 620.00" in msg.body


def test_sales_csv_round_trip(spark, scratch):
    users = spark.createDataFrame([(1, 'Ann "The Boss", Jr.\nSecond line', None, "Customer", None, None)],
                                  APP_USERS)
    orders = spark.createDataFrame([
        (1, 1, "Pending", Decimal("10.50"), "Cash", None, None, None, None, T0, None, None),
        (2, 1, None, None, None, None, None, None, None, T0 + datetime.timedelta(hours=1), None, None)], SHOP_ORDERS)
    rows = exports.export_sales_csv(orders, users, f"{scratch}/sales")
    back = exports.read_sales_csv(spark, f"{scratch}/sales").collect()
    assert back == rows.collect()
    assert [r.OrderID for r in back] == [2, 1]
    empty = exports.export_sales_csv(orders.limit(0), users, f"{scratch}/empty")
    assert empty.count() == 0
    text = spark.read.text(f"{scratch}/empty").collect()
    assert [r.value for r in text] == ["OrderID,Customer,Amount,Status,PaymentMethod,Date"]


def test_snapshot_is_published_last(spark, scratch):
    df = spark.range(3)
    folder = publish_snapshot(spark, {"a": df, "b": df}, f"{scratch}/snaps")
    assert is_published(spark, folder)
    assert spark.read.parquet(f"{folder}/a.parquet").count() == 3


def test_channel_checks_refuse_and_fill_defaults(spark):
    web = {"items": [{"product_id": 1, "quantity": 1, "price": 1}], "payment_method": "Card"}
    counter = {"items": [{"product_id": 1, "quantity": 1, "price": 1}], "customer_email": "c@example.test",
               "contact_number": "070-1111111"}
    reqs = _requests(spark, [json.dumps(web)]).unionByName(
        _requests(spark, [json.dumps(counter)], "counter").withColumn("seq", F.lit(2).cast("bigint")))
    result = intake.place_orders(reqs, _users(spark), _empty(spark, SHOP_ORDERS), _empty(spark, ORDER_ITEMS),
                                 channel_checks=True)
    out = {r.seq: r.reason for r in result.outcomes.collect()}
    assert out == {1: "missing_contact", 2: None}
    order = result.orders.collect()[0]
    assert (order.payment_method, order.payment_status, order.delivery_address) == ("Cash", "Pending",
                                                                                    "Counter Pickup")


def test_requests_without_email_do_not_meet_in_one_task(spark):
    requests = spark.range(0, 400, 1, 4).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 4 == 0, F.lit(2)).cast("long").alias("customer_id"),
        F.when(F.col("id") % 4 == 1, F.concat(F.lit("someone"), F.col("id"), F.lit("@example.test")))
        .when(F.col("id") % 4 == 2, F.lit("")).alias("customer_email"))
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        found = intake.resolve_customers(requests, _users(spark)).withColumn("part", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r.seq for r in found) == list(range(400))
    assert {(r.seq % 4, r._branch) for r in found} == {(0, "given"), (1, "new"), (2, "counter"), (3, "counter")}
    counters = [r.part for r in found if r._branch == "counter"]
    assert max(map(counters.count, set(counters))) <= 100


def test_placed_orders_without_email_are_confirmed_to_the_counter_account(spark):
    bodies = [{"customer_email": e, "items": [{"product_id": 1, "quantity": 1, "price": 5}]} for e in (None, "", "new@example.test", None)]
    placed = intake.place_orders(_requests(spark, map(json.dumps, bodies)), _users(spark), _empty(spark, SHOP_ORDERS), _empty(spark, ORDER_ITEMS))
    got = {(r.seq, r.order_id, r.recipient) for r in messages.placed_confirmations(placed, _users(spark)).collect()}
    counter = "customer1@example.test"
    assert got == {(1, 1, counter), (2, 2, counter), (3, 3, "new@example.test"), (4, 4, counter)}
