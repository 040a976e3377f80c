"""Cleaning jobs: the small cases that define them and idempotence on real tables.

User names and product names below are made up for the tests.
"""

from depotflow.operators import quality
from depotflow.plans import cleanup
from depotflow.sources.schemas import APP_USERS, INVENTORY, PRODUCTS, SHOP_ORDERS
from depotflow.sources.tables import read_table


def _users(spark, rows):
    return spark.createDataFrame([(i, u, None, r, None, e) for i, u, r, e in rows], APP_USERS)


def test_user_constraints_only_kept_rows_block(spark):
    users = _users(spark, [(1, "a", "Customer", "x"), (2, "b", "Customer", "x"), (3, "b", "Customer", "y"),
                           (4, "c", "Admin", "z"), (5, None, None, None), (6, None, "Driver", None)])
    kept = sorted(r.id for r in quality.enforce_user_constraints(users).collect())
    assert kept == [1, 3, 5, 6]


def test_dedup_users_folds_ascii_only(spark):
    users = _users(spark, [(1, "Ann", "Customer", None), (2, "ann", "Customer", None),
                           (3, "Éva", "Customer", None), (4, "éva", "Customer", None),
                           (5, None, "Customer", None), (6, None, "Customer", None)])
    got = {r.id: (r.survivor_id, r.kept) for r in quality.dedup_users(users).collect()}
    assert got == {1: (1, True), 2: (1, False), 3: (3, True), 4: (4, True), 5: (5, True), 6: (6, True)}


def test_inventory_dedup_versus_consolidation(spark):
    inv = spark.createDataFrame([(1, 9, "A", 5), (2, 9, "A", 7), (3, None, "X", 1), (4, None, "X", 2)], INVENTORY)
    assert {r.id: r.quantity for r in quality.dedup_inventory(inv).collect()} == {1: 5, 3: 1}
    assert {r.id: r.quantity for r in quality.consolidate_inventory(inv).collect()} == {1: 12, 3: 1, 4: 2}


def test_null_names_and_null_codes(spark):
    prod = spark.createDataFrame([(1, None, None, None, None, None, None), (2, None, None, None, None, None, None),
                                  (3, "Tea", None, None, None, None, None)], PRODUCTS)
    assert sorted(r.id for r in quality.dedup_products(prod).collect()) == [1, 3]
    orders = spark.createDataFrame(
        [(i, 1, "Pending", None, None, None, code, None, None, None, None, None)
         for i, code in [(1, None), (2, None), (3, "1234"), (4, "1234"), (5, " 1234"), (6, "")]],
        SHOP_ORDERS)
    assert sorted(r.id for r in quality.enforce_order_constraints(orders).collect()) == [1, 2, 3, 5, 6]


def test_name_keys_trim_spaces_and_fold_ascii(spark):
    prod = spark.createDataFrame([(1, "  Éva Rice ", None, None, None, None, None),
                                  (2, "\tRICE", None, None, None, None, None),
                                  (3, "éva rice", None, None, None, None, None)], PRODUCTS)
    keys = {r.id: r.name_key for r in quality.normalize_name_keys(prod).collect()}
    assert keys == {1: "Éva rice", 2: "\trice", 3: "éva rice"}


def test_cleanup_is_idempotent(spark, sf001):
    before = cleanup.load(spark, sf001)
    once, _ = cleanup.clean_tables(before)
    once = {k: v.cache() for k, v in once.items()}
    twice, _ = cleanup.clean_tables(once)
    for name in cleanup.CLEANED:
        assert sorted(once[name].collect(), key=str) == sorted(twice[name].collect(), key=str), name


def test_consolidation_survives_repartitioning(spark, sf001):
    items = read_table(spark, sf001, "order_items")
    a = sorted(quality.consolidate_order_items(items).collect(), key=str)
    b = sorted(quality.consolidate_order_items(items.repartition(7, "product_id")).collect(), key=str)
    assert a == b


def test_catalogue_load_is_idempotent(spark):
    prod = spark.createDataFrame([(1, "Tea", None, None, None, None, None), (2, "Rice", None, None, None, None, None)],
                                 PRODUCTS)
    batch = spark.createDataFrame([(10, "Rice"), (11, "Salt"), (12, "Salt"), (13, "Oil")], "source_id long, name string")
    loaded = quality.load_catalogue(prod, batch)
    assert sorted((r.id, r.name) for r in loaded.collect()) == [(1, "Tea"), (2, "Rice"), (3, "Salt"), (4, "Oil")]
    again = quality.load_catalogue(loaded, batch)
    assert again.count() == 4


def test_completed_grid_has_every_pair(spark):
    from depotflow.operators import stock
    inv = spark.createDataFrame([(1, 1, "A", 5), (2, 2, "B", 1), (3, 2, "B", 2)], INVENTORY)
    prod = spark.createDataFrame([(i, f"P{i}", None, None, None, None, None) for i in (1, 2, 3)], PRODUCTS)
    full = stock.complete_inventory(inv, prod)
    pairs = {(r.product_id, r.rdc_location) for r in full.collect()}
    assert pairs == {(p, c) for p in (1, 2, 3) for c in ("A", "B")}
    assert full.count() == 7 and full.select("id").distinct().count() == 7
    assert stock.complete_stock_grid(full, prod).count() == 0


def test_load_with_two_unique_keys(spark):
    users = _users(spark, [(1, "ann", "Customer", "ann@example.test")])
    batch = spark.createDataFrame([(10, "bob", "x@example.test"), (11, "cat", "x@example.test"),
                                   (12, "cat", "y@example.test"), (13, "ann", "z@example.test"),
                                   (14, None, None)], "source_id long, username string, email string")
    added = sorted(r.source_id for r in quality.insert_missing(users, batch, ["username", "email"]).collect())
    assert added == [10, 12, 14]
