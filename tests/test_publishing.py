"""Jobs that publish tables: the nightly cleanup snapshot, the intake snapshot
and the confirmation log."""

from pyspark.sql import functions as F

from depotflow.plans import cleanup, intake, messages, publish
from depotflow.sources.snapshots import is_published
from depotflow.sources.tables import read_table


def test_nightly_cleanup_publishes_one_snapshot(spark, sf001, scratch):
    folder, counts = cleanup.run_nightly_cleanup(spark, sf001, f"{scratch}/clean")
    assert is_published(spark, folder)
    got = {r.table: (r.rows_before, r.rows_after) for r in counts.collect()}
    assert set(got) == set(cleanup.CLEANED)
    assert all(after <= before for before, after in got.values())
    removed = spark.read.parquet(f"{folder}/removed_users.parquet")
    before, after = read_table(spark, sf001, "app_users"), read_table(spark, folder, "app_users")
    assert {r.id for r in removed.collect()} == {r.id for r in before.collect()} - {r.id for r in after.collect()}
    assert removed.filter("survivor_id is null and reason != 'constraint'").count() == 0
    assert removed.filter(F.col("id") <= F.col("survivor_id")).count() == 0


def test_intake_publishes_changed_tables(spark, sf001, scratch):
    names = ("order_requests", "app_users", "shop_orders", "order_items")
    r, u, o, i = (read_table(spark, sf001, n) for n in names)
    result = intake.place_orders(r, u, o, i)
    folder = intake.publish_intake(spark, result, {"shop_orders": o, "order_items": i, "app_users": u},
                                   f"{scratch}/intake")
    assert is_published(spark, folder)
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet")
    accepted = result.outcomes.filter("accepted").count()
    assert orders.count() == o.count() + accepted
    assert orders.select("id").distinct().count() == orders.count()
    new_codes = result.orders.select("delivery_code")
    assert new_codes.distinct().count() == accepted
    assert new_codes.join(o.select("delivery_code"), "delivery_code", "left_semi").count() == 0


def test_constrained_lines_and_evolved_tables_are_written(spark, sf001, scratch):
    items = read_table(spark, sf001, "order_items")
    folder = publish.publish_constrained_items(spark, sf001, f"{scratch}/lines")
    kept = read_table(spark, folder, "order_items").filter("order_id is not null and product_id is not null")
    assert kept.count() == items.filter("order_id is not null and product_id is not null").select("order_id", "product_id").distinct().count()

    deliveries, orders = read_table(spark, sf001, "deliveries"), read_table(spark, sf001, "shop_orders")
    old = f"{scratch}/old"
    deliveries.drop("time_slot").withColumn("note", F.lit("x")).write.parquet(f"{old}/deliveries.parquet")
    orders.drop("payment_reference", "reconciled_at").write.parquet(f"{old}/shop_orders.parquet")
    folder = publish.publish_evolved_tables(spark, old, f"{scratch}/evolved")
    evolved = spark.read.parquet(f"{folder}/deliveries.parquet")
    assert evolved.columns == [*deliveries.columns, "note"] and evolved.count() == deliveries.count()
    assert read_table(spark, folder, "shop_orders").filter("reconciled_at is null").count() == orders.count()


def test_confirmation_log_blocks(spark, sf001, scratch):
    o, i, u = (read_table(spark, sf001, n) for n in ("shop_orders", "order_items", "app_users"))
    msgs = messages.render_confirmations(o, i, u)
    messages.write_confirmation_log(msgs, f"{scratch}/log")
    messages.write_confirmation_log(msgs, f"{scratch}/log")
    text = "\n".join(r.value for r in spark.read.text(f"{scratch}/log").collect())
    assert text.count("\nOrder Confirmation - #") == 2 * msgs.count()
    assert text.count("TOTAL AMOUNT: Rs. ") == 2 * msgs.count()


def test_bulk_change_snapshots(spark, sf001, scratch):
    from depotflow.plans import publish
    from depotflow.sources.tables import read_table as rt
    folder = publish.publish_transfer_decisions(spark, sf001, f"{scratch}/transfers")
    assert is_published(spark, folder)
    inv = spark.read.parquet(f"{folder}/inventory.parquet")
    before = rt(spark, sf001, "inventory")
    assert inv.select("id").distinct().count() == inv.count() >= before.count()
    assert spark.read.parquet(f"{folder}/transfers.parquet").count() == rt(spark, sf001, "transfers").count()

    folder = publish.publish_order_dispatch(spark, sf001, f"{scratch}/dispatch")
    deliveries = spark.read.parquet(f"{folder}/deliveries.parquet")
    assert deliveries.select("id").distinct().count() == deliveries.count()
    dispatched = spark.read.parquet(f"{folder}/dispatched.parquet").select("order_id").distinct()
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet")
    assert orders.join(dispatched, orders["id"] == dispatched["order_id"]) \
        .filter(F.col("status") != "In Transit").count() == 0

    for job in (publish.publish_order_status_updates, publish.publish_payment_reconciliation,
                publish.publish_stock_changes, publish.publish_transfer_requests, publish.publish_user_changes):
        assert is_published(spark, job(spark, sf001, f"{scratch}/{job.__name__}"))


def test_requests_before_a_registration_leave_its_account_alone(spark):
    from depotflow.operators.users import apply_user_requests
    from depotflow.sources.schemas import TABLES

    def frame(name, rows):  # accounts and requests made up for this test
        names = TABLES[name].fieldNames()
        return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], TABLES[name])

    users = frame("app_users", [{"id": 1, "username": "a", "email": "a@example.com", "role": "Customer"}])
    new = {"kind": "register", "full_name": "B", "credential_digest": "x"}
    requests = frame("user_requests", [
        {"seq": 1, "kind": "delete", "user_id": 2}, {"seq": 2, "kind": "role", "user_id": 2, "role": "Manager"},
        {"seq": 3, "email": "b@example.com", **new}, {"seq": 4, "email": "c@example.com", **new},
        {"seq": 5, "kind": "delete", "user_id": 3}, {"seq": 6, "kind": "role", "user_id": 1, "role": "RDC"}])
    after = apply_user_requests(users, requests)
    assert {r.id: r.role for r in after["app_users"].collect()} == {1: "RDC", 2: "Customer"}
    assert {r.seq: r.reason for r in after["role_changes"].collect()} == {2: "not_found", 6: None}
    assert [r.id for r in after["deleted"].collect()] == [3]


def test_jobs_run_on_published_snapshots(spark, sf001, scratch):
    from depotflow.plans import publish
    from depotflow.plans.cleanup import run_nightly_cleanup
    from depotflow.sources.snapshots import latest_snapshot
    assert latest_snapshot(spark, scratch) is None
    first, counts = run_nightly_cleanup(spark, sf001, scratch)
    assert latest_snapshot(spark, scratch).endswith(first)
    second, again = run_nightly_cleanup(spark, first, scratch)
    assert {r.table: r.rows_after for r in counts.collect()} == {r.table: r.rows_before for r in again.collect()}
    third = publish.publish_stock_changes(spark, second, scratch)
    assert latest_snapshot(spark, scratch).endswith(third)
    for name in ("deliveries", "products", "inventory"):  # from the first tables, the second and third snapshot
        assert read_table(spark, third, name).count() > 0
