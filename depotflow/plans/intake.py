"""Bulk order placement from raw order requests.

Steps, all distributed:

1. One row per ``seq``; the JSON body is parsed against a declared schema. A
   body that is not a JSON object, or has a value unreadable as its type (digit
   strings count as numbers), is malformed and quarantined with its raw text.
2. Orders need items. The shop and counter screens add channel checks and
   defaults (``validate_order_requests``).
3. The customer: a given non-zero id wins unchecked; else an email matching an
   account's email or username (lowest id); else one new Customer per new email;
   with neither, the counter account (id 1). The OR lookup is an equi-join on an
   exploded (identifier, id) table.
4. New order, item and user ids continue after the highest issued ids, rising
   with seq; delivery codes come from a keyed permutation of the order id, so
   new codes never collide with each other, and are re-drawn only for the rare
   code already held by an existing order.
"""

from __future__ import annotations

from decimal import Decimal
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.functions.columns import blank_to_null
from depotflow.functions.requests import assign_ids, distinct_requests, last_issued_id
from depotflow.operators.users import identifiers
from depotflow.session import ensure_checkpoint_dir
from depotflow.sources.schemas import MONEY, ORDER_BODY_TEXT, ORDER_ITEM
from depotflow.sources.snapshots import publish_snapshot
from depotflow.sources.tables import read_table

COUNTER_ACCOUNT = 1
WALK_IN_NAME = "Walk-in Customer"
COUNTER_ADDRESS = "Counter Pickup"

_BODY_WITH_CORRUPT = T.StructType(ORDER_BODY_TEXT.fields + [T.StructField("_corrupt", T.StringType())])


def _unreadable(raw, typed) -> F.Column:
    return raw.isNotNull() & typed.isNull()


#: Body fields that hold text.
_TEXTS = ("customer_email", "customer_name", "payment_method", "payment_status", "delivery_address", "contact_number")


def _no_text(value, path: str) -> F.Column:
    """Whether a variant holds an object or an array at ``path``."""
    return (F.try_variant_get(value, path, "map<string,variant>").isNotNull()
            | F.try_variant_get(value, path, "array<variant>").isNotNull())


def parse_order_requests(requests: DataFrame) -> DataFrame:
    """Typed order requests: body fields as columns, items as an array of structs,
    and ``malformed`` telling whether the body could not be read."""
    reqs = distinct_requests(requests)
    j = F.from_json("body", _BODY_WITH_CORRUPT, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"})
    # from_json stops after the first value; as the only member of an array it must be all there is.
    more_than_one = F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))), F.lit(0)) != 1
    p = reqs.withColumn("_j", j).withColumn("_v", F.try_parse_json("body"))
    b = F.col("_j")
    # from_json gives an object as text where text is declared.
    no_text = F.exists(F.try_variant_get("_v", "$.items", "array<variant>"), lambda x: _no_text(x, "$.name"))
    for name in _TEXTS:
        no_text = no_text | _no_text("_v", f"$.{name}")
    items_typed = F.transform(b["items"], lambda x: F.struct(
        x["product_id"].try_cast("bigint").alias("product_id"), x["name"].alias("name"),
        x["quantity"].try_cast("bigint").alias("quantity"), x["price"].try_cast(MONEY).alias("price")))
    bad_item = F.exists(b["items"], lambda x: x.isNull()
                        | _unreadable(x["product_id"], x["product_id"].try_cast("bigint"))
                        | _unreadable(x["quantity"], x["quantity"].try_cast("bigint"))
                        | _unreadable(x["price"], x["price"].try_cast(MONEY)))
    malformed = (b.isNull() | b["_corrupt"].isNotNull() | more_than_one
                 | _unreadable(b["customer_id"], b["customer_id"].try_cast("bigint"))
                 | _unreadable(b["total_amount"], b["total_amount"].try_cast(MONEY))
                 | F.coalesce(bad_item, F.lit(False)) | F.coalesce(no_text, F.lit(False)))
    return p.select(
        "seq", "ts", "channel", "body", malformed.alias("malformed"),
        b["customer_id"].try_cast("bigint").alias("customer_id"),
        b["customer_email"].alias("customer_email"), b["customer_name"].alias("customer_name"),
        items_typed.cast(T.ArrayType(ORDER_ITEM)).alias("items"),
        b["total_amount"].try_cast(MONEY).alias("total_amount"),
        b["payment_method"].alias("payment_method"), b["payment_status"].alias("payment_status"),
        b["delivery_address"].alias("delivery_address"), b["contact_number"].alias("contact_number"))


def _base_reason() -> F.Column:
    return (F.when(F.col("malformed"), F.lit("malformed"))
            .when(F.col("items").isNull() | (F.size("items") == 0), F.lit("no_items")))


def validate_requests(parsed: DataFrame) -> DataFrame:
    """Channel checks and defaults. Web needs address and contact, and card orders
    start Paid; the counter needs email and contact, is Cash and Pending, and
    defaults the address to the counter; other channels only need items."""
    web, counter = F.col("channel") == "web", F.col("channel") == "counter"
    missing_contact = (F.when(web, blank_to_null("delivery_address").isNull() | blank_to_null("contact_number").isNull())
                       .when(counter, blank_to_null("customer_email").isNull() | blank_to_null("contact_number").isNull())
                       .otherwise(F.lit(False)))
    reason = F.coalesce(_base_reason(), F.when(missing_contact, F.lit("missing_contact")))
    ok = ~F.col("malformed")
    method = (F.when(web, F.col("payment_method")).when(counter, F.lit("Cash"))
              .otherwise(F.coalesce("payment_method", F.lit("Cash"))))
    status = (F.when(web, F.when(F.col("payment_method") == "Card", F.lit("Paid")).otherwise(F.lit("Pending")))
              .when(counter, F.lit("Pending"))
              .otherwise(F.coalesce("payment_status", F.lit("Pending"))))
    address = F.when(counter, F.coalesce(blank_to_null("delivery_address"), F.lit(COUNTER_ADDRESS))) \
               .otherwise(F.col("delivery_address"))
    return parsed.select("seq", reason.isNull().alias("valid"), reason.alias("reason"),
                         F.when(ok, method).alias("payment_method"), F.when(ok, status).alias("payment_status"),
                         F.when(ok, address).alias("delivery_address"))


def resolve_customers(accepted: DataFrame, users: DataFrame, created: DataFrame | None = None) -> DataFrame:
    """Attach ``_branch``, how each request finds its customer, with the account that its email matches (``_match``, the
    lowest id sharing the identifier) and, given ``created`` (``_email``, ``_new_uid``), the one made for a new email.

    Only requests whose customer depends on their email are joined by it. Many others have none and would all
    meet in one task.
    """
    given = F.when(F.col("customer_id").isNotNull() & (F.col("customer_id") != 0), F.col("customer_id"))
    staged = accepted.withColumn("_given", given).withColumn("_email", blank_to_null("customer_email"))
    lookup, ids = identifiers(users).select(F.col("identifier").alias("_email"), F.col("id").alias("_match")), ["_match"]
    if created is not None:
        lookup, ids = lookup.unionByName(created, allowMissingColumns=True), ["_match", "_new_uid"]
    lookup = lookup.groupBy("_email").agg(*[F.min(c).alias(c) for c in ids])
    by_email = F.col("_given").isNull() & F.col("_email").isNotNull()
    branch = (F.when(F.col("_given").isNotNull(), F.lit("given"))
              .when(F.col("_match").isNotNull(), F.lit("match"))
              .when(F.col("_email").isNotNull(), F.lit("new"))
              .otherwise(F.lit("counter")))
    return (staged.where(by_email).join(lookup, "_email", "left")
            .unionByName(staged.where(~by_email), allowMissingColumns=True).withColumn("_branch", branch))


def delivery_codes(new_orders: DataFrame, existing: DataFrame, digits: int = 10, draws: int = 8,
                   key_a: int = 2654435761, key_b: int = 40503) -> DataFrame:
    """A unique numeric code per new order id (column ``id``), of ``digits`` digits or more.

    code = 10^(w-1) + (a * (id * draws + k) + b) mod 9 * 10^(w-1) for a width of w digits, an
    affine permutation (a is coprime to the space), so distinct (id, k) give distinct
    codes. Draw k rises only for ids whose code an existing order already holds. The width
    grows with the id, and by one more digit after each ``draws`` clashes, so codes never
    run out. They are predictable: they identify, they are not secrets.
    """
    held = existing.filter(F.col("delivery_code").isNotNull()).select(F.col("delivery_code").alias("_code")).distinct()
    top = (new_orders.agg(F.max("id")).first()[0] or 0) + 1
    widest = digits
    while top * draws > 9 * 10 ** (widest - 1):
        widest += 1

    def code(k: int) -> F.Column:
        x = F.col("id").cast("decimal(20,0)") * F.lit(draws) + F.lit(k % draws)
        out = None
        for width in range(widest, digits - 1, -1):  # the smallest width that holds the id counts
            wide = width + k // draws
            space, low = (F.lit(Decimal(n)).cast("decimal(38,0)") for n in (9 * 10 ** (wide - 1), 10 ** (wide - 1)))
            drawn = (F.pmod((x * F.lit(key_a) + F.lit(key_b)).cast("decimal(38,0)"), space) + low).cast("decimal(38,0)").cast("string")
            fits = (F.col("id") + 1).cast("decimal(38,0)") * F.lit(draws) <= F.lit(Decimal(9 * 10 ** (width - 1))).cast("decimal(38,0)")
            out = drawn if out is None else F.when(fits, drawn).otherwise(out)
        return out

    done = None
    pending = new_orders.select("id")
    for k in count():
        drawn = pending.withColumn("delivery_code", code(k)).checkpoint()
        clash = drawn.join(held, drawn["delivery_code"] == held["_code"], "left_semi").select("id")
        ok = drawn.join(clash, "id", "left_anti")
        done = ok if done is None else done.unionByName(ok)
        if clash.isEmpty():
            return done
        pending = clash


def explode_order_items(placed: DataFrame) -> DataFrame:
    """One line per (order, product) from the nested items of placed orders
    (columns ``order_id`` and ``items``): quantities summed, the first line's
    price and name, and ``_pos`` the first line's position for numbering. Lines
    without a product stay apart."""
    lines = placed.select("order_id", F.posexplode("items").alias("pos", "item"))
    alone = F.when(F.col("item.product_id").isNull(), F.col("pos")).alias("_alone")
    return (lines.groupBy("order_id", F.col("item.product_id").alias("product_id"), alone)
            .agg(F.min("pos").alias("_pos"), F.sum("item.quantity").cast("bigint").alias("quantity"),
                 F.min_by("item.price", "pos").alias("price"), F.min_by("item.name", "pos").alias("name"))
            .drop("_alone"))


class Intake:
    """Everything one intake run produces. ``named_items`` are the new lines with the product
    names that the requests gave; the stored table has none. ``requested`` has the items of each
    placed request as they were given: seq, order_id, items."""

    def __init__(self, outcomes, orders, named_items, users, quarantine, requested):
        self.outcomes, self.orders, self.named_items, self.users, self.quarantine, self.requested = (
            outcomes, orders, named_items, users, quarantine, requested)
        self.items = named_items.drop("name")


def place_orders(requests: DataFrame, users: DataFrame, orders: DataFrame, items: DataFrame,
                 last_ids: dict | None = None, created: DataFrame | None = None,
                 channel_checks: bool = False) -> Intake:
    """Place every readable request that has items (see module notes).

    ``last_ids`` may pass the last issued order, item and user ids in (keys
    ``orders``, ``items``, ``users``); by default the highest ids are used that the tables hold or refer to.
    ``created`` (columns ``email``, ``id``) lists customers an earlier run already
    created for new emails; their requests reuse those ids. With
    ``channel_checks`` the shop and counter rules of ``validate_requests`` also
    refuse requests and fill their payment and address defaults.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    parsed = parse_order_requests(requests)
    if channel_checks:
        checked = validate_requests(parsed).select(
            "seq", "reason", F.col("payment_method").alias("_pm"), F.col("payment_status").alias("_ps"),
            F.col("delivery_address").alias("_addr"))
        parsed = (parsed.join(checked, "seq")
                  .withColumn("payment_method", F.col("_pm")).withColumn("payment_status", F.col("_ps"))
                  .withColumn("delivery_address", F.col("_addr")).drop("_pm", "_ps", "_addr"))
    else:
        parsed = parsed.withColumn("reason", _base_reason())
    parsed = parsed.checkpoint()
    quarantine = parsed.filter("malformed").select("seq", "ts", "body")
    # Placing an order takes the parsed fields; the raw text would double what each step moves.
    accepted = parsed.filter(F.col("reason").isNull()).drop("body", "channel", "malformed", "reason")

    def last(table, key, referring=None) -> F.Column:
        """The last issued id: given by the caller, else the highest that any table holds (one scalar)."""
        value = last_ids[key] if last_ids and key in last_ids else last_issued_id(table, referring=referring)
        return F.lit(value).cast("bigint")

    # New customers: one per new email, created in order of its first request.
    new_rows = resolve_customers(accepted, users).filter(F.col("_branch") == "new")
    if created is not None:
        known = created.select(F.col("email").alias("_email"), F.col("id").alias("_new_uid"))
        new_rows = new_rows.join(known, "_email", "left_anti")
    firsts = new_rows.groupBy("_email").agg(
        F.min("seq").alias("_first_seq"), F.min_by(blank_to_null("customer_name"), "seq").alias("_name"))
    new_users = assign_ids(firsts, [F.col("_first_seq").asc()], last(users, "users", (orders, "customer_id")), out="_new_uid")
    new_users = new_users.select("_email", "_new_uid", "_name").checkpoint()

    all_new = new_users.select("_email", "_new_uid")
    if created is not None:
        all_new = all_new.unionByName(known)
    resolved = resolve_customers(accepted, users, all_new)
    cust = (F.when(F.col("_branch") == "given", F.col("_given"))
            .when(F.col("_branch") == "match", F.col("_match"))
            .when(F.col("_branch") == "new", F.col("_new_uid"))
            .otherwise(F.lit(COUNTER_ACCOUNT).cast("bigint")))
    resolved = resolved.withColumn("_cust", cust).withColumn("_new", F.col("_branch") == "new")

    placed = assign_ids(resolved, [F.col("seq").asc()], last(orders, "orders", (items, "order_id")), out="_order_id").checkpoint()

    codes = delivery_codes(placed.select(F.col("_order_id").alias("id")), orders)
    new_orders = (placed.join(codes, placed["_order_id"] == codes["id"], "inner")
                  .select(F.col("_order_id").alias("id"), F.col("_cust").alias("customer_id"),
                          F.lit("Pending").alias("status"), "total_amount",
                          F.coalesce("payment_method", F.lit("Cash")).alias("payment_method"),
                          F.coalesce("payment_status", F.lit("Pending")).alias("payment_status"),
                          "delivery_code",
                          F.coalesce("delivery_address", F.lit("")).alias("delivery_address"),
                          F.coalesce("contact_number", F.lit("")).alias("contact_number"),
                          F.col("ts").alias("created_at"),
                          F.lit(None).cast("string").alias("payment_reference"),
                          F.lit(None).cast("string").alias("reconciled_at")))

    merged = explode_order_items(placed.select(F.col("_order_id").alias("order_id"), "items"))
    new_items = assign_ids(merged, [F.col("order_id").asc(), F.col("_pos").asc()], last(items, "items"))
    new_items = new_items.select("id", "order_id", "product_id", "quantity", "price", "name")

    users_out = new_users.select(F.col("_new_uid").alias("id"), F.col("_email").alias("username"),
                                 F.lit(None).cast("string").alias("credential_digest"),
                                 F.lit("Customer").alias("role"),
                                 F.coalesce("_name", F.lit(WALK_IN_NAME)).alias("full_name"),
                                 F.col("_email").alias("email"))

    done = placed.select("seq", F.col("_order_id").alias("order_id"), F.col("_cust").alias("customer_id"),
                         F.col("_new").alias("new_customer"))
    outcomes = (parsed.select("seq", "reason").join(done, "seq", "left")
                .select("seq", F.col("reason").isNull().alias("accepted"), "reason", "order_id", "customer_id",
                        F.coalesce("new_customer", F.lit(False)).alias("new_customer")))
    requested = placed.select("seq", F.col("_order_id").alias("order_id"), "items")
    return Intake(outcomes, new_orders, new_items, users_out, quarantine, requested)


def publish_intake(spark, result: Intake, tables: dict[str, DataFrame], out_root: str,
                   base: str | None = None) -> str:
    """Publish the changed tables (old rows plus appended ones) and the quarantine
    together as one snapshot; ``base`` is the root that the requests were applied to."""
    return publish_snapshot(spark, {
        "shop_orders": tables["shop_orders"].unionByName(result.orders),
        "order_items": tables["order_items"].unionByName(result.items),
        "app_users": tables["app_users"].unionByName(result.users),
        "quarantine": result.quarantine,
        "outcomes": result.outcomes,
    }, out_root, base=base)


def validate_order_requests(spark, root):
    return validate_requests(parse_order_requests(read_table(spark, root, "order_requests")))


def order_intake(spark, root):
    r, u, o, i = (read_table(spark, root, n) for n in ("order_requests", "app_users", "shop_orders", "order_items"))
    return place_orders(r, u, o, i).outcomes


def mispriced_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Waiting orders whose stated total is not what the catalogue charges for their items.

    Returns seq, stated_total, catalogue_total and their difference for each request with items whose difference is not 0
    or unknown: an item lacks a quantity or names no product with a price, or no total is stated. The prices that
    the caller sent are ignored.
    """
    placed = parse_order_requests(requests).where(_base_reason().isNull())
    entries = placed.select("seq", "total_amount", F.explode("items").alias("item")).select(
        "seq", "total_amount", F.col("item.product_id").alias("product_id"), F.col("item.quantity").cast("decimal(19,0)").alias("quantity"))
    prices = products.select(F.col("id").alias("product_id"), F.col("price").alias("_price"))
    charged = entries.join(prices, "product_id", "left").withColumn("_charge", F.col("quantity") * F.col("_price"))
    total = F.when(F.count("_charge") == F.count("*"), F.try_sum("_charge")).try_cast(MONEY)
    return (charged.groupBy("seq").agg(F.first("total_amount").alias("stated_total"), total.alias("catalogue_total"))
            .withColumn("difference", (F.col("stated_total") - F.col("catalogue_total")).try_cast(MONEY))
            .where("difference is null or difference != 0"))


def order_price_check(spark, root):
    return mispriced_requests(read_table(spark, root, "order_requests"), read_table(spark, root, "products"))


# Reference SQL for the channel checks. A body must be a JSON object whose
# numeric fields (given as numbers or digit strings) read as their types and
# whose items, when present, are an array of objects.
_NUM = "({v} IS NOT NULL AND TRY_CAST({v} AS {t}) IS NULL)"
VALIDATE_ORDER_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) * FROM order_requests),
j AS (SELECT seq, channel,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END AS b FROM r),
f AS (SELECT seq, channel, b,
             b ->> '$.payment_method' AS pm, b ->> '$.payment_status' AS ps,
             b ->> '$.delivery_address' AS addr, b ->> '$.contact_number' AS contact,
             b ->> '$.customer_email' AS email,
             CASE WHEN json_type(b, '$.items') = 'ARRAY' THEN json_array_length(b, '$.items') END AS n_items,
             b IS NULL
             OR {_NUM.format(v="b ->> '$.customer_id'", t="BIGINT")}
             OR {_NUM.format(v="b ->> '$.total_amount'", t="DECIMAL(18,2)")}
             OR coalesce(json_type(b, '$.items') NOT IN ('ARRAY', 'NULL'), false)
             OR coalesce(list_has_any(json_type(b, {[f"$.{name}" for name in _TEXTS]}), ['OBJECT', 'ARRAY']), false)
             OR coalesce(list_bool_or(list_transform(
                  CAST(json_extract(b, '$.items[*]') AS JSON[]),
                  lambda x: json_type(x) <> 'OBJECT' OR coalesce(json_type(x, '$.name') IN ('OBJECT', 'ARRAY'), false)
                       OR {_NUM.format(v="x ->> '$.product_id'", t="BIGINT")}
                       OR {_NUM.format(v="x ->> '$.quantity'", t="BIGINT")}
                       OR {_NUM.format(v="x ->> '$.price'", t="DECIMAL(18,2)")})), false) AS malformed
      FROM j),
c AS (SELECT *,
             CASE WHEN malformed THEN 'malformed'
                  WHEN n_items IS NULL OR n_items = 0 THEN 'no_items'
                  WHEN channel = 'web' AND (addr IS NULL OR addr = '' OR contact IS NULL OR contact = '')
                    THEN 'missing_contact'
                  WHEN channel = 'counter' AND (email IS NULL OR email = '' OR contact IS NULL OR contact = '')
                    THEN 'missing_contact' END AS reason
      FROM f)
SELECT seq, reason IS NULL AS valid, reason,
       CASE WHEN malformed THEN NULL WHEN channel = 'web' THEN pm WHEN channel = 'counter' THEN 'Cash'
            ELSE coalesce(pm, 'Cash') END AS payment_method,
       CASE WHEN malformed THEN NULL
            WHEN channel = 'web' THEN CASE WHEN pm = 'Card' THEN 'Paid' ELSE 'Pending' END
            WHEN channel = 'counter' THEN 'Pending' ELSE coalesce(ps, 'Pending') END AS payment_status,
       CASE WHEN malformed THEN NULL
            WHEN channel = 'counter' THEN CASE WHEN addr IS NULL OR addr = '' THEN '{COUNTER_ADDRESS}' ELSE addr END
            ELSE addr END AS delivery_address
FROM c
"""


ORDER_INTAKE_SQL = VALIDATE_ORDER_REQUESTS_SQL.split("\nSELECT seq, reason IS NULL AS valid")[0] + """,
ok AS (SELECT c.*, TRY_CAST(b ->> '$.customer_id' AS BIGINT) AS cid,
              nullif(b ->> '$.customer_email', '') AS em
       FROM c WHERE NOT malformed AND n_items > 0),
ids AS (SELECT identifier, min(id) AS uid FROM (
          SELECT id, username AS identifier FROM app_users UNION ALL SELECT id, email FROM app_users)
        WHERE identifier IS NOT NULL GROUP BY identifier),
br AS (SELECT ok.*, ids.uid,
              CASE WHEN cid IS NOT NULL AND cid <> 0 THEN 'given'
                   WHEN em IS NOT NULL AND ids.uid IS NOT NULL THEN 'match'
                   WHEN em IS NOT NULL THEN 'new' ELSE 'counter' END AS branch
       FROM ok LEFT JOIN ids ON ids.identifier = ok.em),
newc AS (SELECT em, (SELECT coalesce(max(id), 0) FROM (SELECT id FROM app_users UNION ALL
                                                       SELECT customer_id FROM shop_orders)) + row_number() OVER (ORDER BY min(seq)) AS nid
         FROM br WHERE branch = 'new' GROUP BY em),
placed AS (SELECT br.seq, (SELECT coalesce(max(id), 0) FROM (SELECT id FROM shop_orders UNION ALL
                                                            SELECT order_id FROM order_items)) + row_number() OVER (ORDER BY br.seq)
                    AS order_id,
                  CASE branch WHEN 'given' THEN cid WHEN 'match' THEN uid WHEN 'new' THEN newc.nid ELSE 1 END
                    AS customer_id,
                  branch = 'new' AS new_customer
           FROM br LEFT JOIN newc ON newc.em = br.em)
SELECT c.seq, NOT c.malformed AND coalesce(c.n_items, 0) > 0 AS accepted,
       CASE WHEN c.malformed THEN 'malformed' WHEN c.n_items IS NULL OR c.n_items = 0 THEN 'no_items' END AS reason,
       placed.order_id, placed.customer_id, coalesce(placed.new_customer, false) AS new_customer
FROM c LEFT JOIN placed ON placed.seq = c.seq
"""

ORDER_PRICE_CHECK_SQL = VALIDATE_ORDER_REQUESTS_SQL.split("\nSELECT seq, reason IS NULL AS valid")[0] + """,
i AS (SELECT seq, b, unnest(CAST(json_extract(b, '$.items[*]') AS JSON[])) AS x FROM c WHERE NOT malformed AND n_items > 0),
t AS (SELECT seq, CAST(any_value(b ->> '$.total_amount') AS DECIMAL(18,2)) AS stated_total,
             CASE WHEN bool_and(p.price IS NOT NULL AND x ->> '$.quantity' IS NOT NULL)
                  THEN CAST(sum(CAST(x ->> '$.quantity' AS BIGINT) * p.price) AS DECIMAL(18,2)) END AS catalogue_total
      FROM i LEFT JOIN products p ON p.id = CAST(x ->> '$.product_id' AS BIGINT) GROUP BY seq)
SELECT *, CAST(stated_total - catalogue_total AS DECIMAL(18,2)) AS difference FROM t
WHERE stated_total - catalogue_total IS DISTINCT FROM 0
"""
