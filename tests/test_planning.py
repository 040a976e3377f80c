"""Laws of stock allocation, transfer proposals, merging and sales levels, on sample tables and made-up rows."""

import random
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from depotflow.functions.requests import sum_before
from depotflow.operators import allocation, planning, reports
from depotflow.operators.quality import find_orphans
from depotflow.operators.stock import key_rows, stock_after_events, stock_event_outcomes
from depotflow.plans import jobs, messages, migration, publish
from depotflow.plans.intake import place_orders
from depotflow.sources.tables import read_table


def test_allocation_equals_a_plain_loop_with_a_hot_product(spark):
    pick = random.Random(1)  # orders made up for the test; product 1 is on a third of all lines
    orders = [(i, pick.choice(["Pending", "Pending", "Delivered"]), pick.randint(1, 9)) for i in range(600)]
    items = [(k, pick.randrange(620), pick.choice([1, 1, 2, 3, 4, None]), pick.choice([None, 0, -1, 1, 2, 9])) for k in range(3_000)]
    stock = [(1, 1, "N", 400), (2, 1, "S", 300), (3, 1, "N", 9_999), (4, 2, "N", -5), (5, 2, "S", 90), (6, 3, None, 50), (7, 2, "W", None)]
    got = allocation.allocate_stock(
        spark.createDataFrame(orders, "id long, status string, created int").withColumn("created_at", F.timestamp_seconds("created")),
        spark.createDataFrame(items, "id long, order_id long, product_id long, quantity long").repartition(7),
        spark.createDataFrame(stock, "id long, product_id long, rdc_location string, quantity long"))
    left, want = defaultdict(int, {1: 700, 2: 90}), {}
    placed = {i: at for i, status, at in orders if status == "Pending"}
    for k, order, product, n in sorted((x for x in items if x[1] in placed), key=lambda x: (placed[x[1]], x[1], x[0])):
        if product and n and n > 0:
            want[k] = min(n, left[product])
            left[product] -= want[k]
    assert {r.id: r.allocated for r in got.collect()} == want


def test_sum_before_over_null_groups(spark):
    table = spark.createDataFrame([(None, 1, 5), (None, 2, 6), (1, 1, None), (1, 2, 7), (1, 3, 8)], "k int, at int, n long")
    got = sum_before(table, ["k"], [F.asc("at")], "n", "before").collect()
    assert {(r.k, r["at"]): r.before for r in got} == {(None, 1): 0, (None, 2): 5, (1, 1): 0, (1, 2): 0, (1, 3): 7}


def test_proposals_leave_nothing_to_propose(spark, sf001):
    inventory, products = (read_table(spark, sf001, t) for t in ("inventory", "products"))
    proposals = allocation.transfer_proposals(inventory, products).cache()
    assert proposals.count() > 0 and proposals.where("from_rdc = to_rdc or quantity < 1").isEmpty()
    moves = proposals.select("product_id", F.col("to_rdc").alias("rdc_location"), "quantity").unionByName(
        proposals.select("product_id", F.col("from_rdc").alias("rdc_location"), (-F.col("quantity")).alias("quantity")))
    moves = moves.groupBy("product_id", "rdc_location").agg(F.sum("quantity").alias("moved"))
    after = key_rows(inventory).join(moves, ["product_id", "rdc_location"], "left") \
        .withColumn("quantity", F.col("quantity") + F.coalesce("moved", F.lit(0)))
    assert after.where("moved < 0 and quantity < 15").isEmpty()
    assert allocation.transfer_proposals(after, products).isEmpty()


def test_merging_orphans_nothing_and_ends(spark, sf001, scratch):
    names = ("products", "inventory", "app_users", "shop_orders", "order_items", "deliveries", "transfers")
    folder = publish.publish_merged_duplicates(spark, sf001, scratch)
    before, after = ([read_table(spark, root, n) for n in names] for root in (sf001, folder))
    assert jobs.merge_duplicates(spark, sf001).count() == spark.read.parquet(f"{folder}/moved_references.parquet").count() > 0
    assert jobs.merge_duplicates(spark, folder).isEmpty()
    new = find_orphans(*after).select("table", "column", "id").exceptAll(find_orphans(*before).select("table", "column", "id"))
    assert new.isEmpty()
    total = [t[1].agg(F.sum("quantity")).first()[0] for t in (before, after)]
    assert total[0] == total[1]
    for table, keys in ((after[1], ["product_id", "rdc_location"]), (after[4], ["order_id", "product_id"])):
        assert table.dropna(subset=keys).groupBy(*keys).count().where("count > 1").isEmpty()


def test_sales_levels_add_up(spark, sf001):
    sums = jobs.product_sales(spark, sf001).groupBy("month", "level").agg(F.sum("units").alias("u"), F.sum("revenue").alias("r"))
    levels = sums.groupBy("month").agg(F.count("*").alias("n"), F.count_distinct("u").alias("u"), F.count_distinct("r").alias("r"))
    assert levels.where("n != 3 or u != 1 or r != 1").isEmpty() and levels.count() > 1


def test_migration_keeps_or_reports_every_row(spark, sf001, scratch):
    older = {n: read_table(spark, sf001, n) for n in migration.RULES}
    older["shop_orders"] = older["shop_orders"].drop("payment_reference", "delivery_address")
    folder = migration.publish_migrated_tables(spark, older, scratch, base=sf001)
    report = spark.read.parquet(f"{folder}/left_out.parquet")
    assert report.where("reason is null or (kept_id is null) != (reason = 'role')").isEmpty()
    now = {n: read_table(spark, folder, n) for n in older}  # fails unless all of today's columns are there
    for name in ("app_users", "shop_orders", "order_items"):
        gone = spark.read.parquet(f"{folder}/left_out_{name}.parquet").count()
        assert gone == report.where(F.col("table") == name).count() == older[name].count() - now[name].count() > 0
    assert now["deliveries"].count() == older["deliveries"].count()
    assert migration.migrate(now)[2].isEmpty()


def test_placed_orders_are_confirmed_with_their_items(spark, sf001):
    got = messages.placed_order_confirmations(spark, sf001).collect()
    requests, accounts, orders, items = (read_table(spark, sf001, n) for n in ("order_requests", "app_users", "shop_orders", "order_items"))
    placed = place_orders(requests, accounts, orders, items)
    emails = {r.id: r.email for r in accounts.unionByName(placed.users).collect()}
    want = {r.seq: (r.order_id, emails[r.customer_id]) for r in placed.outcomes.where("accepted").collect() if emails.get(r.customer_id)}
    assert {r.seq: (r.order_id, r.recipient) for r in got} == want
    given = {r.seq: r["items"] for r in placed.requested.collect()}
    for r in got:
        lines = [f"- {i.name or 'Product'} (Qty: {'' if i.quantity is None else i.quantity}) - Rs. {'' if i.price is None else i.price}" for i in given[r.seq]]
        assert r.items_text == "\n".join(lines) and r.items_text in r.body and "null" not in r.body.split("TOTAL")[1]


def test_ledger_leads_from_opening_to_final_stock(spark, sf001):
    inventory, transfers, events = (read_table(spark, sf001, t) for t in ("inventory", "transfers", "stock_events"))
    entries = jobs.stock_ledger(spark, sf001).orderBy("seq").collect()
    held = {(r.product_id, r.rdc_location): r.quantity for r in key_rows(inventory).collect()}
    moved, kinds = defaultdict(int), set()
    for r in entries:
        key = r.product_id, r.rdc_location
        assert held.get(key) == r.before != r.after
        held[key] = r.after
        kinds.add(r.kind)
        if r.kind == "decision":
            moved[r.seq] += (r.after or 0) - (r.before or 0)
    final = stock_after_events(inventory, transfers, events).collect()
    assert {(r.product_id, r.rdc_location): r.quantity for r in final} == held
    assert kinds == {"set", "upsert", "decision"}
    both = {s for s in moved if sum(r.seq == s for r in entries) == 2}
    assert both and not any(moved[s] for s in both)
    approved = stock_event_outcomes(inventory, transfers, events).where("outcome = 'approved'")
    assert set(moved) <= {r.seq for r in approved.collect()}


def test_places_under_way_are_left_out_of_the_plan(spark):
    time = F.timestamp_seconds(F.col("id"))  # orders made up for the test: 1-9 are under way, 10-60 wait
    orders = spark.range(1, 61).select("id", F.lit(1).alias("customer_id"), F.lit("-").alias("delivery_address"), time.alias("created_at"),
                                       F.when(F.col("id") < 10, "In Transit").otherwise("Pending").alias("status"))
    users = spark.createDataFrame([(1, "Customer", "c"), (7, "Driver", "d"), (8, "Driver", "e"), (9, "Driver ", "f")], "id long, role string, username string")
    given = [(i, 7, "Morning") for i in range(1, 10)] + [(1, 7, "Morning"), (2, 8, "Evening"), (30, 8, "Morning"), (3, 9, "Morning")]
    deliveries = spark.createDataFrame(given, "order_id long, driver_id long, time_slot string").withColumn("delivery_date", F.lit("2030-01-01").cast("date"))
    got = planning.dispatch_plan(orders, users, deliveries, "2030-01-01").orderBy("order_id").collect()
    free = [(day, slot, stop, driver) for day in (1, 2) for slot in ("Morning", "Afternoon", "Evening") for stop in range(1, 9) for driver in (7, 8)
            if not (day == 1 and (slot, driver) == ("Morning", 7)) and (day, slot, stop, driver) != (1, "Evening", 1, 8)]
    assert [(r.delivery_date.day, r.time_slot, r.stop, r.driver_id) for r in got] == free[:51]
    assert planning.dispatch_plan(orders, users.where("role = 'Customer'"), deliveries, "2030-01-01").isEmpty()
    assert planning.dispatch_plan(orders.where("id < 10"), users, deliveries, "2030-01-01").isEmpty()


def test_forecasts_are_about_as_good_as_the_mean_of_eight_weeks(spark, sf01):
    orders, items, products = (read_table(spark, sf01, t) for t in ("shop_orders", "order_items", "products"))
    got = jobs.demand_forecast(spark, sf01).collect()
    weeks = sorted({r.week for r in got})
    assert len(weeks) == 8 and all((b - a).days == 7 for a, b in zip(weeks, weeks[1:])) and len({(r.product_id, r.week) for r in got}) == len(got)
    assert all(r.forecast >= 0 and (r.actual is None) == (r.week >= weeks[4]) for r in got)
    sold = defaultdict(int)
    lines = items.where("quantity > 0").join(products.select(F.col("id").alias("product_id")), "product_id").join(
        orders.select(F.col("id").alias("order_id"), "created_at"), "order_id")
    for r in lines.select("product_id", "quantity", F.trunc("created_at", "week").alias("week")).collect():
        sold[r.product_id, r.week] += r.quantity
    assert {r.product_id for r in got if r.week == weeks[0]} == {p for p, week in sold if week < weeks[0]}
    assert {r.product_id for r in got if r.week == weeks[4]} == {p for p, week in sold if week < weeks[4]}
    ours = plain = 0
    for r in (r for r in got if r.actual is not None):
        assert r.actual == sold[r.product_id, r.week]
        mean = sum(sold[r.product_id, weeks[0] - timedelta(weeks=i)] for i in range(1, 9)) / 8
        ours, plain = ours + (r.forecast - r.actual) ** 2, plain + (mean - r.actual) ** 2
    assert ours <= 1.05 * plain


def test_sales_count_an_order_once_at_each_level_without_a_row_for_each(spark):
    orders = spark.sql("select id, timestamp'2026-02-03 04:05:06' as created_at from range(1, 4)")
    products = spark.createDataFrame([(1, " Rice"), (2, "rice"), (3, None)], "id long, category string")
    items = spark.createDataFrame([(1, 1, 2, 5), (1, 1, 1, 5), (1, 2, 1, 1), (1, 3, 4, None), (2, 2, None, 7), (2, 3, 1, 1), (9, 1, 1, 1), (3, 8, 1, 1)],
                                  "order_id long, product_id long, quantity long, price int").withColumn("price", F.col("price").cast("decimal(18,2)"))
    sales = reports.product_sales(orders, items, products)
    assert {(r.level, r.category, r.product_id, r.orders, r.units, int(r.revenue)) for r in sales.collect()} == {
        ("product", "rice", 1, 1, 3, 15), ("product", "rice", 2, 2, 1, 1), ("product", None, 3, 2, 5, 1),
        ("category", "rice", None, 2, 4, 16), ("category", None, None, 2, 5, 1), ("month", None, None, 2, 9, 17)}
    # Groups of single orders would fill a task's memory.
    groups = [line for line in sales._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate [" in line]
    assert groups and not any("order_id" in line for line in groups)
