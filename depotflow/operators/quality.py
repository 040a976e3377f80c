"""Cleaning jobs: duplicate reports, deduplication, constraint rebuilds and orphans.

Keep-the-lowest-id rules are written as ``min_by`` aggregates over the whole
row rather than ``row_number`` windows: the aggregate combines on the map side,
so a key shared by a third of all rows costs one partial row per task instead
of one task sorting a third of the table. Null keys group together unless a
rule says they never clash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.columns import ascii_lower, name_key
from depotflow.functions.requests import first_by
from depotflow.session import ensure_checkpoint_dir
from depotflow.sources.schemas import USER_ROLES

INVENTORY_KEY = ["product_id", "rdc_location"]
ITEM_KEY = ["order_id", "product_id"]


def normalize_name_keys(products: DataFrame) -> DataFrame:
    """Matching key per product name: U+0020 spaces trimmed, A-Z lower-cased."""
    return products.select("id", name_key("name").alias("name_key"))


NORMALIZE_NAME_KEYS_SQL = """
SELECT id, translate(regexp_replace(regexp_replace(name, '^ +', ''), ' +$', ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key
FROM products
"""


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "rows") -> DataFrame:
    """Keys held by more than one row, with counts (null keys group together)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)


DUPLICATE_KEYS_SQL = """
SELECT name, count(*) AS rows FROM products GROUP BY name HAVING count(*) > 1
"""


def duplicate_quantities(df: DataFrame, keys: list[str]) -> DataFrame:
    """Duplicate keys with row count and summed quantity (null when all are null)."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("quantity").cast("bigint").alias("total_qty"))
            .filter(F.col("rows") > 1))


DUPLICATE_QUANTITIES_SQL = """
SELECT product_id, rdc_location, count(*) AS rows, CAST(sum(quantity) AS BIGINT) AS total_qty
FROM inventory GROUP BY product_id, rdc_location HAVING count(*) > 1
"""


def duplicate_usernames(users: DataFrame) -> DataFrame:
    """Usernames that collide once A-Z are lower-cased (no trimming)."""
    keyed = users.select(ascii_lower("username").alias("username_key"))
    return duplicate_keys(keyed, ["username_key"], "users")


DUPLICATE_USERNAMES_SQL = """
SELECT translate(username, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS username_key,
       count(*) AS users
FROM app_users GROUP BY 1 HAVING count(*) > 1
"""


def similar_product_names(products: DataFrame) -> DataFrame:
    """Name keys (trimmed, A-Z lower-cased) shared by several products, with their ids."""
    keyed = products.select("id", name_key("name").alias("name_key"))
    return (keyed.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("id")).alias("ids"))
            .filter(F.col("rows") > 1))


SIMILAR_PRODUCT_NAMES_SQL = """
WITH k AS (SELECT id, translate(regexp_replace(regexp_replace(name, '^ +', ''), ' +$', ''),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name_key
           FROM products)
SELECT name_key, count(*) AS rows, list(id ORDER BY id) AS ids FROM k GROUP BY name_key HAVING count(*) > 1
"""


def dedup_products(products: DataFrame) -> DataFrame:
    """Keep the lowest id per exact name (null names form one group)."""
    return first_by(products, ["name"], "id")


DEDUP_PRODUCTS_SQL = """
SELECT p.* FROM products p
WHERE p.id = (SELECT min(q.id) FROM products q WHERE q.name IS NOT DISTINCT FROM p.name)
"""


def dedup_inventory(inventory: DataFrame) -> DataFrame:
    """Keep the lowest id per (product, location), nulls grouped; other quantities are lost."""
    return first_by(inventory, INVENTORY_KEY, "id")


DEDUP_INVENTORY_SQL = """
SELECT * FROM inventory WHERE id IN (SELECT min(id) FROM inventory GROUP BY product_id, rdc_location)
"""


def _consolidate(df: DataFrame, keys: list[str], keep: list[str]) -> DataFrame:
    """Merge rows sharing a fully non-null key into the lowest-id row, summing quantity."""
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    loose = df.filter(~has_key)
    merged = (df.filter(has_key).groupBy(*keys)
              .agg(F.min("id").alias("id"), F.sum("quantity").cast("bigint").alias("quantity"),
                   *[F.min_by(c, "id").alias(c) for c in keep]))
    return merged.select(*df.columns).unionByName(loose)


def consolidate_inventory(inventory: DataFrame) -> DataFrame:
    """One row per (product, location) holding the summed quantity; null keys pass through."""
    return _consolidate(inventory, INVENTORY_KEY, [])


CONSOLIDATE_INVENTORY_SQL = """
SELECT min(id) AS id, product_id, rdc_location, CAST(sum(quantity) AS BIGINT) AS quantity
FROM inventory WHERE product_id IS NOT NULL AND rdc_location IS NOT NULL GROUP BY product_id, rdc_location
UNION ALL
SELECT * FROM inventory WHERE product_id IS NULL OR rdc_location IS NULL
"""


def consolidate_order_items(items: DataFrame) -> DataFrame:
    """One line per (order, product): summed quantity, the surviving line's price."""
    return _consolidate(items, ITEM_KEY, ["price"])


CONSOLIDATE_ORDER_ITEMS_SQL = """
SELECT min(id) AS id, order_id, product_id, CAST(sum(quantity) AS BIGINT) AS quantity, arg_min_null(price, id) AS price
FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id
UNION ALL
SELECT * FROM order_items WHERE order_id IS NULL OR product_id IS NULL
"""


def _first_per_nonnull_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Lowest id per fully non-null key; rows with a null key part are all kept."""
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    return first_by(df.filter(has_key), keys, "id").unionByName(df.filter(~has_key))


def enforce_order_constraints(orders: DataFrame) -> DataFrame:
    """Orders under a unique delivery code: the first (lowest id) per code; null codes all stay."""
    return _first_per_nonnull_key(orders, ["delivery_code"])


ENFORCE_ORDER_CONSTRAINTS_SQL = """
SELECT id, delivery_code FROM shop_orders
WHERE delivery_code IS NULL OR id IN (SELECT min(id) FROM shop_orders GROUP BY delivery_code)
"""


def enforce_item_constraints(items: DataFrame) -> DataFrame:
    """Lines under a unique (order, product): the first line per key, no summing."""
    return _first_per_nonnull_key(items, ITEM_KEY)


ENFORCE_ITEM_CONSTRAINTS_SQL = """
SELECT * FROM order_items
WHERE order_id IS NULL OR product_id IS NULL
   OR id IN (SELECT min(id) FROM order_items GROUP BY order_id, product_id)
"""


def dedup_users(users: DataFrame) -> DataFrame:
    """Survivor per account: the lowest id sharing its A-Z lower-cased username.
    Null usernames are each their own survivor. Columns id, survivor_id, kept."""
    keyed = users.select("id", ascii_lower("username").alias("_key"))
    survivors = (keyed.filter(F.col("_key").isNotNull()).groupBy("_key")
                 .agg(F.min("id").alias("survivor_id")))
    return (keyed.join(survivors, "_key", "left")
            .select("id", F.coalesce("survivor_id", "id").alias("survivor_id"))
            .withColumn("kept", F.col("id") == F.col("survivor_id")))


DEDUP_USERS_SQL = """
WITH k AS (SELECT id, translate(username, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
           FROM app_users),
s AS (SELECT key, min(id) AS survivor_id FROM k WHERE key IS NOT NULL GROUP BY key)
SELECT k.id, coalesce(s.survivor_id, k.id) AS survivor_id, coalesce(s.survivor_id, k.id) = k.id AS kept
FROM k LEFT JOIN s ON k.key = s.key
"""


def keep_first_unique(df: DataFrame, keys: list[str], order: str = "id") -> DataFrame:
    """Rows of ``df`` kept when taken in ``order``: a row is dropped when any of its
    ``keys`` equals that key of a row already kept; nulls never clash. Only kept
    rows block later ones, so for (a, x), (b, x), (b, y) the first and third stay.

    Each round accepts every remaining row that has the lowest ``order`` among
    remaining rows for each of its keys (nothing earlier can block it), then
    drops remaining rows that share a key with an accepted row. Rounds repeat
    until no row remains; each round's state is checkpointed to the shared folder
    so lineage stays short. The number of rounds is the length of the longest
    chain of clashing rows. Rows without an ``order`` value have no place and are dropped.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cand = df.filter(F.col(order).isNotNull()).select(order, *keys).checkpoint()
    kept = None
    while not cand.isEmpty():
        marked = cand
        lowest = F.lit(True)
        for i, k in enumerate(keys):
            first = cand.filter(F.col(k).isNotNull()).groupBy(k).agg(F.min(order).alias(f"_m{i}"))
            marked = marked.join(first, k, "left")
            lowest = lowest & (F.col(f"_m{i}").isNull() | (F.col(f"_m{i}") == F.col(order)))
        accepted = marked.filter(lowest).select(order, *keys).checkpoint()
        kept = accepted if kept is None else kept.unionByName(accepted)
        rest = cand.join(accepted.select(order), order, "left_anti")
        for k in keys:
            taken = accepted.filter(F.col(k).isNotNull()).select(k).distinct()
            rest = rest.join(taken, k, "left_anti")
        cand = rest.checkpoint()
    if kept is None:
        return df.limit(0)
    return df.join(kept.select(order), order, "left_semi")


def enforce_user_constraints(users: DataFrame) -> DataFrame:
    """Rebuild users under valid role, unique username and unique email, in id order;
    only kept rows block later ones (nulls never clash)."""
    valid = F.col("role").isNull() | F.col("role").isin(*USER_ROLES)
    return keep_first_unique(users.filter(valid), ["username", "email"], "id")


def find_orphans(products: DataFrame, inventory: DataFrame, users: DataFrame, orders: DataFrame,
                 items: DataFrame, deliveries: DataFrame, transfers: DataFrame) -> DataFrame:
    """Rows whose non-null reference names no row of the target table, over the
    seven declared references. References to the same target are unioned first,
    so each target's id set is joined once."""
    def refs(df, table, column):
        return df.filter(F.col(column).isNotNull()).select(
            F.lit(table).alias("table"), F.lit(column).alias("column"), "id", F.col(column).alias("parent_id"))

    groups = [
        (products, [refs(inventory, "inventory", "product_id"), refs(items, "order_items", "product_id"),
                    refs(transfers, "transfers", "product_id")]),
        (users, [refs(orders, "shop_orders", "customer_id"), refs(deliveries, "deliveries", "driver_id")]),
        (orders, [refs(items, "order_items", "order_id"), refs(deliveries, "deliveries", "order_id")]),
    ]
    out = None
    for target, parts in groups:
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        ids = target.select(F.col("id").alias("parent_id"))
        missing = union.join(ids, "parent_id", "left_anti").select("table", "column", "id", "parent_id")
        out = missing if out is None else out.unionByName(missing)
    return out


FIND_ORPHANS_SQL = """
SELECT 'inventory' AS "table", 'product_id' AS "column", id, product_id AS parent_id FROM inventory
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'order_items', 'product_id', id, product_id FROM order_items
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'transfers', 'product_id', id, product_id FROM transfers
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'shop_orders', 'customer_id', id, customer_id FROM shop_orders
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM app_users)
UNION ALL SELECT 'deliveries', 'driver_id', id, driver_id FROM deliveries
  WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT id FROM app_users)
UNION ALL SELECT 'order_items', 'order_id', id, order_id FROM order_items
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL SELECT 'deliveries', 'order_id', id, order_id FROM deliveries
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders)
"""

ORPHAN_CHECKS = ["inventory.product_id", "order_items.product_id", "transfers.product_id",
                 "shop_orders.customer_id", "deliveries.driver_id", "order_items.order_id", "deliveries.order_id"]


def data_quality_report(products: DataFrame, inventory: DataFrame, users: DataFrame, orders: DataFrame,
                        items: DataFrame, deliveries: DataFrame, transfers: DataFrame) -> DataFrame:
    """One row per check: duplicate groups and their rows, and orphan rows per
    reference (groups = rows). Checks that find nothing report 0."""
    spark = products.sparkSession

    def dup(name, df):
        return df.agg(F.lit(name).alias("check"), F.count(F.lit(1)).alias("groups"),
                      F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"))

    checks = [
        dup("product_name", duplicate_keys(products, ["name"], "_n")),
        dup("similar_product_name", duplicate_keys(products.select(name_key("name").alias("name_key")),
                                                   ["name_key"], "_n")),
        dup("inventory_key", duplicate_keys(inventory, INVENTORY_KEY, "_n")),
        dup("order_item_key", duplicate_keys(items, ITEM_KEY, "_n")),
        dup("username", duplicate_usernames(users).withColumnRenamed("users", "_n")),
    ]
    report = checks[0]
    for c in checks[1:]:
        report = report.unionByName(c)
    orphans = (find_orphans(products, inventory, users, orders, items, deliveries, transfers)
               .groupBy(F.concat(F.lit("orphan:"), "table", F.lit("."), "column").alias("check"))
               .agg(F.count(F.lit(1)).alias("n")))
    names = spark.createDataFrame([(f"orphan:{c}",) for c in ORPHAN_CHECKS], "check string")
    orphan_rows = names.join(orphans, "check", "left").select(
        "check", F.coalesce("n", F.lit(0)).cast("bigint").alias("groups"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"))
    return report.unionByName(orphan_rows)


def insert_missing(target: DataFrame, batch: DataFrame, key="name", source: str = "source_id") -> DataFrame:
    """Idempotent load: batch rows whose unique key (or keys) are new to ``target``
    and not taken by a batch row with a lower ``source`` id.

    One key is a left anti join and a first row per key. Several unique keys
    (e.g. username and email) are anti-joined one by one, and the batch is then
    rebuilt with ``keep_first_unique`` so that only rows actually loaded block
    later ones.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fresh = batch
    for k in keys:
        fresh = fresh.join(target.select(k).filter(F.col(k).isNotNull()).distinct(), k, "left_anti")
    if len(keys) == 1:
        return first_by(fresh, keys, source)
    return keep_first_unique(fresh, keys, source)


DATA_QUALITY_REPORT_SQL = f"""
WITH orphans AS ({FIND_ORPHANS_SQL}),
names(check_name) AS (VALUES {", ".join(f"('orphan:{c}')" for c in ORPHAN_CHECKS)}),
o AS (SELECT 'orphan:' || "table" || '.' || "column" AS check_name, count(*) AS n FROM orphans GROUP BY 1)
SELECT 'product_name' AS "check", count(*) AS groups, CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows
  FROM ({DUPLICATE_KEYS_SQL})
UNION ALL SELECT 'similar_product_name', count(*), CAST(coalesce(sum(rows), 0) AS BIGINT)
  FROM ({SIMILAR_PRODUCT_NAMES_SQL})
UNION ALL SELECT 'inventory_key', count(*), CAST(coalesce(sum(rows), 0) AS BIGINT)
  FROM ({DUPLICATE_QUANTITIES_SQL})
UNION ALL SELECT 'order_item_key', count(*), CAST(coalesce(sum(n), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM order_items GROUP BY order_id, product_id HAVING count(*) > 1)
UNION ALL SELECT 'username', count(*), CAST(coalesce(sum(users), 0) AS BIGINT)
  FROM ({DUPLICATE_USERNAMES_SQL})
UNION ALL SELECT names.check_name, coalesce(o.n, 0), coalesce(o.n, 0)
  FROM names LEFT JOIN o ON o.check_name = names.check_name
"""


# The constraint rebuild as a one-row-at-a-time pass in id order, carrying the
# usernames and emails of kept rows. {source} names the rows to rebuild.
_USER_CONSTRAINTS_SQL = """
WITH RECURSIVE u AS (SELECT *, row_number() OVER (ORDER BY id) AS k FROM ({source})),
r AS (
  SELECT CAST(0 AS BIGINT) AS k, CAST([] AS VARCHAR[]) AS names, CAST([] AS VARCHAR[]) AS mails, false AS kept
  UNION ALL
  SELECT u.k,
         CASE WHEN x.ok AND u.username IS NOT NULL THEN list_append(r.names, u.username) ELSE r.names END,
         CASE WHEN x.ok AND u.email IS NOT NULL THEN list_append(r.mails, u.email) ELSE r.mails END,
         x.ok
  FROM r JOIN u ON u.k = r.k + 1,
  LATERAL (SELECT (u.role IS NULL OR u.role IN ('Customer', 'Driver', 'RDC', 'Manager'))
                  AND (u.username IS NULL OR NOT list_contains(r.names, u.username))
                  AND (u.email IS NULL OR NOT list_contains(r.mails, u.email)) AS ok) x
)
SELECT u.id, u.username, u.role, u.email FROM u JOIN r ON r.k = u.k WHERE r.kept
"""

ENFORCE_USER_CONSTRAINTS_SQL = _USER_CONSTRAINTS_SQL.format(source="SELECT * FROM app_users")

NIGHTLY_CLEANUP_SQL = f"""
WITH kept_users AS ({DEDUP_USERS_SQL}),
clean_users AS ({_USER_CONSTRAINTS_SQL.format(
    source="SELECT * FROM app_users WHERE id IN (SELECT id FROM kept_users WHERE kept)")})
SELECT 'products' AS "table", (SELECT count(*) FROM products) AS rows_before,
       (SELECT count(*) FROM (SELECT name FROM products GROUP BY name)) AS rows_after
UNION ALL SELECT 'inventory', (SELECT count(*) FROM inventory), (SELECT count(*) FROM ({CONSOLIDATE_INVENTORY_SQL}))
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items),
                 (SELECT count(*) FROM ({CONSOLIDATE_ORDER_ITEMS_SQL}))
UNION ALL SELECT 'app_users', (SELECT count(*) FROM app_users), (SELECT count(*) FROM clean_users)
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders),
                 (SELECT count(*) FROM ({ENFORCE_ORDER_CONSTRAINTS_SQL}))
"""


def load_catalogue(products: DataFrame, batch: DataFrame, key: str = "name", source: str = "source_id") -> DataFrame:
    """The catalogue with the new batch rows appended under new ids (after the
    highest existing id, in ``source`` order); existing rows never change and
    columns the batch lacks are null. Loading the same batch again adds nothing."""
    from depotflow.operators.stock import append_rows
    added = insert_missing(products, batch, key, source)
    rows = added.select(*[F.col(c) if c in added.columns else F.lit(None).cast(t).alias(c)
                          for c, t in products.dtypes if c != "id"], F.col(source))
    return append_rows(products, rows, [F.col(source).asc()])


def removed_users(users: DataFrame) -> DataFrame:
    """Accounts removed by the username dedup, each with the account that survives it."""
    return dedup_users(users).filter(~F.col("kept")).select("id", "survivor_id")


REMOVED_USERS_SQL = f"""
SELECT id, survivor_id FROM ({DEDUP_USERS_SQL}) WHERE NOT kept
"""
