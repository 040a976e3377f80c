"""Jobs that once stopped at a fixed size, and texts that once changed on the way."""

from pyspark.sql import functions as F

from depotflow.functions.columns import trim_spaces
from depotflow.operators.quality import keep_first_unique
from depotflow.operators.stock import complete_stock_grid
from depotflow.plans.intake import delivery_codes, parse_order_requests, place_orders
from depotflow.sources.snapshots import read_csv, write_csv
from depotflow.sources.tables import read_table


def test_codes_for_large_order_ids_and_many_clashes(spark):
    ids = [1, 1_124_999_999, 1_125_000_000, 2_000_000_000, 2**62]
    new = spark.createDataFrame([(i,) for i in ids], "id bigint")
    held = spark.createDataFrame([], "delivery_code string")
    for _ in range(3):  # each time all codes drawn so far are taken
        codes = {r.id: r.delivery_code for r in delivery_codes(new, held, draws=1).collect()}
        assert len(set(codes.values())) == len(ids) and all(len(c) >= 10 and c.isdigit() for c in codes.values())
        held = held.unionByName(spark.createDataFrame([(c,) for c in codes.values()], "delivery_code string"))
    assert held.distinct().count() == 3 * len(ids)


def test_stock_grid_of_many_centres(spark):
    centres = spark.range(10_001).select(F.concat(F.lit("RDC "), F.col("id").cast("string")).alias("rdc_location"))
    products = spark.range(1, 4).withColumnRenamed("id", "id")
    held = spark.createDataFrame([(1, 1, "RDC 7", 5)], "id bigint, product_id bigint, rdc_location string, quantity bigint")
    grid = complete_stock_grid(held, products, centres)
    assert grid.count() == grid.distinct().count() == 3 * 10_001 - 1


def test_unique_rebuild_ends_without_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (2, "a"), (3, "a"), (4, None)], "id bigint, name string")
    assert sorted(r.id for r in keep_first_unique(rows, ["name"]).collect()) == [2, 4]


def test_new_orders_have_only_their_own_lines(spark, sf001):
    requests, users, orders, items = (read_table(spark, sf001, t) for t in ("order_requests", "app_users", "shop_orders", "order_items"))
    placed = place_orders(requests, users, orders, items)
    assert placed.orders.join(items, placed.orders["id"] == items["order_id"], "left_semi").isEmpty()
    assert placed.users.join(orders, placed.users["id"] == orders["customer_id"], "left_semi").isEmpty()


def test_bodies_must_be_one_json_object(spark):
    # Made-up bodies; only the last is one object.
    good = '{"customer_id": 1, "items": [{"product_id": 1, "quantity": 1, "price": 2}]}'
    bodies = [good + " trailing", good + good, good.replace('"', "'"), "[1]", "", None, good]
    rows = spark.createDataFrame([(i, "web", b) for i, b in enumerate(bodies)], "seq bigint, channel string, body string")
    got = parse_order_requests(rows.withColumn("ts", F.lit("2026-01-01").cast("timestamp")))
    assert [r.malformed for r in got.orderBy("seq").collect()] == [True] * 6 + [False]


def test_csv_text_comes_back_as_written(spark, scratch):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([" a ", "\tb\t", "", None, 'c,"d"\ne ', "f"])], "id bigint, t string")
    write_csv(rows, f"{scratch}/csv")
    assert sorted(read_csv(spark, f"{scratch}/csv", rows.schema).collect()) == sorted(rows.collect())


def test_only_outer_spaces_are_trimmed(spark):
    rows = spark.createDataFrame([("  rice \n",), ("\ta  ",)], "t string")
    assert [r[0] for r in rows.select(trim_spaces("t")).collect()] == ["rice \n", "\ta"]
