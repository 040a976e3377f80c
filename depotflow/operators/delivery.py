"""Dispatch, driver routes and delivery status changes.

Driver screens join deliveries to their orders and the order's customer with
inner equi-joins. An order dispatched twice has two delivery rows and appears
twice, once per delivery. Route stop numbers use ``rank_within`` so that a
driver with a very large route is numbered across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.columns import (blank_to_null, fill_default, grouped_amount_text, map_link,
                                         parse_date_text, payment_label)
from depotflow.functions.requests import distinct_requests, last_by_seq, rank_within

ACTIVE = ("Pending", "In Transit")
FINISHED = ("Delivered", "Completed")
MAP_BASE = "https://maps.example/search/?api=1&query="


def _customers(users: DataFrame, *cols: str) -> DataFrame:
    return users.select(F.col("id").alias("_cid"), *[F.col(c) for c in cols])


def dispatch_queue(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Pending orders (exact text) with customer username and address ('-' when
    missing), newest first."""
    o = orders.filter(F.col("status") == "Pending")
    return (o.join(_customers(users, "username"), o["customer_id"] == F.col("_cid"), "inner")
            .select("id", F.col("username").alias("customer_name"),
                    fill_default("delivery_address", "-").alias("delivery_address"), "created_at")
            .orderBy(F.desc("created_at"), F.desc("id")))


DISPATCH_QUEUE_SQL = """
SELECT o.id, u.username AS customer_name,
       CASE WHEN o.delivery_address IS NULL OR o.delivery_address = '' THEN '-' ELSE o.delivery_address END
         AS delivery_address,
       o.created_at
FROM shop_orders o JOIN app_users u ON o.customer_id = u.id
WHERE o.status = 'Pending' ORDER BY o.created_at DESC, o.id DESC
"""


def active_deliveries(orders: DataFrame, users: DataFrame, statuses=ACTIVE) -> DataFrame:
    """Orders still to be delivered with all order columns and the customer's
    full name and username, newest first. Deliveries are not read."""
    o = orders.filter(F.col("status").isin(*statuses))
    return (o.join(_customers(users, "full_name", "username"), o["customer_id"] == F.col("_cid"), "inner")
            .select(*orders.columns, "full_name", "username")
            .orderBy(F.desc("created_at"), F.desc("id")))


ACTIVE_DELIVERIES_SQL = """
SELECT o.*, u.full_name, u.username
FROM shop_orders o JOIN app_users u ON o.customer_id = u.id
WHERE o.status IN ('Pending', 'In Transit') ORDER BY o.created_at DESC, o.id DESC
"""


def _driver_orders(orders: DataFrame, users: DataFrame, deliveries: DataFrame, statuses) -> DataFrame:
    o = orders.filter(F.col("status").isin(*statuses))
    o = o.join(_customers(users, "full_name", "username"), o["customer_id"] == F.col("_cid"), "inner")
    d = deliveries.filter(F.col("driver_id").isNotNull()).select(
        F.col("id").alias("delivery_id"), "driver_id", F.col("order_id").alias("_oid"))
    return d.join(o, d["_oid"] == o["id"], "inner")


def driver_deliveries(orders: DataFrame, users: DataFrame, deliveries: DataFrame,
                      driver_id: int | None = None) -> DataFrame:
    """Each driver's active assignments through their delivery rows (optionally one driver)."""
    if driver_id is not None:
        deliveries = deliveries.filter(F.col("driver_id") == F.lit(driver_id))
    return _driver_orders(orders, users, deliveries, ACTIVE).select(
        "delivery_id", "driver_id", "id", "status", "total_amount", "payment_method", "delivery_address",
        "contact_number", "created_at", "full_name", "username")


DRIVER_DELIVERIES_SQL = """
SELECT d.id AS delivery_id, d.driver_id, o.id, o.status, o.total_amount, o.payment_method,
       o.delivery_address, o.contact_number, o.created_at, u.full_name, u.username
FROM deliveries d JOIN shop_orders o ON d.order_id = o.id JOIN app_users u ON o.customer_id = u.id
WHERE d.driver_id IS NOT NULL AND o.status IN ('Pending', 'In Transit')
"""


def delivery_history(orders: DataFrame, users: DataFrame, deliveries: DataFrame,
                     driver_id: int | None = None) -> DataFrame:
    """Each driver's finished (Delivered or Completed) orders through their deliveries."""
    if driver_id is not None:
        deliveries = deliveries.filter(F.col("driver_id") == F.lit(driver_id))
    return _driver_orders(orders, users, deliveries, FINISHED).select(
        "delivery_id", "driver_id", "id", "status", "total_amount", "created_at", "delivery_address", "username")


DELIVERY_HISTORY_SQL = """
SELECT d.id AS delivery_id, d.driver_id, o.id, o.status, o.total_amount, o.created_at,
       o.delivery_address, u.username
FROM deliveries d JOIN shop_orders o ON d.order_id = o.id JOIN app_users u ON o.customer_id = u.id
WHERE d.driver_id IS NOT NULL AND o.status IN ('Delivered', 'Completed')
"""


def scheduled_deliveries(deliveries: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """The delivery schedule with driver full name, order address and customer
    username; by date, then time slot as text, then id (nulls first)."""
    drivers = users.select(F.col("id").alias("_did"), F.col("full_name").alias("driver_name"))
    custs = users.select(F.col("id").alias("_cid"), F.col("username").alias("customer_name"))
    o = orders.select(F.col("id").alias("_oid"), F.col("customer_id").alias("_ocust"), "delivery_address")
    return (deliveries.join(drivers, deliveries["driver_id"] == drivers["_did"], "inner")
            .join(o, deliveries["order_id"] == o["_oid"], "inner")
            .join(custs, F.col("_ocust") == custs["_cid"], "inner")
            .select("id", "order_id", "status", "delivery_date", "time_slot", "route_details",
                    "driver_name", "delivery_address", "customer_name")
            .orderBy(F.asc_nulls_first("delivery_date"), F.asc_nulls_first("time_slot"), "id"))


SCHEDULED_DELIVERIES_SQL = """
SELECT d.id, d.order_id, d.status, d.delivery_date, d.time_slot, d.route_details,
       dr.full_name AS driver_name, o.delivery_address, c.username AS customer_name
FROM deliveries d JOIN app_users dr ON d.driver_id = dr.id
JOIN shop_orders o ON d.order_id = o.id JOIN app_users c ON o.customer_id = c.id
ORDER BY d.delivery_date ASC NULLS FIRST, d.time_slot ASC NULLS FIRST, d.id
"""


# Route cards -------------------------------------------------------------------

def route_stops(stops: DataFrame) -> DataFrame:
    """Number each driver's stops 1, 2, ... by order id (ties by delivery id), with
    contact and address defaults for the route cards. ``stops`` is the result of
    ``driver_deliveries``."""
    numbered = rank_within(stops, ["driver_id"], [F.col("id").asc(), F.col("delivery_id").asc()], out="stop")
    return numbered.select(
        "driver_id", "stop", "delivery_id", F.col("id").alias("order_id"),
        fill_default("contact_number", "No Contact Provided").alias("contact"),
        fill_default("delivery_address", "No Address Provided").alias("address"),
        "total_amount", "payment_method", F.col("delivery_address").alias("raw_address"))


ROUTE_STOPS_SQL = f"""
WITH s AS ({DRIVER_DELIVERIES_SQL})
SELECT driver_id, row_number() OVER (PARTITION BY driver_id ORDER BY id, delivery_id) AS stop,
       delivery_id, id AS order_id,
       CASE WHEN contact_number IS NULL OR contact_number = '' THEN 'No Contact Provided' ELSE contact_number END
         AS contact,
       CASE WHEN delivery_address IS NULL OR delivery_address = '' THEN 'No Address Provided'
            ELSE delivery_address END AS address,
       total_amount
FROM s
"""


def route_summary(stops: DataFrame, as_of: str) -> DataFrame:
    """Route header per driver with stops: 25 minutes per stop plus 30, split into
    hours and minutes, and a route id 'RT-yyyyMMdd' for the ``as_of`` date."""
    minutes = F.col("stops") * 25 + 30
    return (stops.groupBy("driver_id").agg(F.count(F.lit(1)).alias("stops"))
            .withColumn("minutes", minutes.cast("bigint"))
            .withColumn("hours", F.floor(F.col("minutes") / 60).cast("bigint"))
            .withColumn("mins", F.pmod(F.col("minutes"), F.lit(60)).cast("bigint"))
            .withColumn("route_id", F.concat(F.lit("RT-"), F.date_format(F.to_date(F.lit(as_of)), "yyyyMMdd"))))


ROUTE_SUMMARY_SQL = f"""
WITH s AS ({DRIVER_DELIVERIES_SQL}),
c AS (SELECT driver_id, count(*) AS stops FROM s GROUP BY driver_id)
SELECT driver_id, stops, 25 * stops + 30 AS minutes, (25 * stops + 30) // 60 AS hours,
       (25 * stops + 30) % 60 AS mins, 'RT-20261231' AS route_id
FROM c
"""


def stop_map_links(stops: DataFrame, base: str = MAP_BASE) -> DataFrame:
    """A map search link per stop from the percent-encoded delivery address."""
    return stops.select("delivery_id", F.col("id").alias("order_id"),
                        map_link("delivery_address", base).alias("link"))


def driver_route_sheets(stops: DataFrame, as_of: str, base: str = MAP_BASE) -> DataFrame:
    """One printable row per stop: number, route header, amount text, payment
    label and map link. The header is a per-driver aggregate joined back."""
    numbered = route_stops(stops)
    header = route_summary(stops, as_of).select(
        "driver_id", "route_id", "stops",
        F.format_string("%dh %dm", F.col("hours"), F.col("mins")).alias("est_time"))
    return (numbered.join(header, "driver_id", "inner")
            .select("delivery_id", "driver_id", "stop", "order_id", "route_id", "stops", "est_time",
                    "contact", "address",
                    grouped_amount_text("total_amount").alias("amount_text"),
                    payment_label("payment_method").alias("payment_label"),
                    map_link("raw_address", base).alias("link")))


# Status changes and dispatch ----------------------------------------------------

def verify_delivery_codes(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Outcome per status request: 'not_found' for an unknown order, 'invalid_code'
    for a Delivered request whose code differs from the stored delivery code
    (exact text; null never matches), else 'ok'."""
    o = orders.select(F.col("id").alias("_oid"), F.col("delivery_code").alias("_code"))
    r = requests.join(o, requests["order_id"] == o["_oid"], "left")
    outcome = (F.when(F.col("_oid").isNull(), F.lit("not_found"))
               .when((F.col("status") == "Delivered") & ~F.coalesce(F.col("code") == F.col("_code"), F.lit(False)),
                     F.lit("invalid_code"))
               .otherwise(F.lit("ok")))
    return r.withColumn("outcome", outcome).drop("_oid", "_code")


def order_status_updates(orders: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply status requests; the highest-seq accepted request per order wins.

    Returns (orders with ``status`` and ``changed``, outcome per request).
    """
    reqs = distinct_requests(events, "status").select("seq", "ts", "order_id", "status", "code")
    outcomes = verify_delivery_codes(reqs, orders)
    winners = last_by_seq(outcomes.filter(F.col("outcome") == "ok"), ["order_id"], ["status"])
    w = winners.select(F.col("order_id").alias("_oid"), F.col("status").alias("_new"), F.lit(True).alias("_hit"))
    updated = orders.join(w, orders["id"] == w["_oid"], "left")
    changed = F.coalesce(F.col("_hit"), F.lit(False))
    result = updated.withColumn("status", F.when(changed, F.col("_new")).otherwise(F.col("status"))) \
                    .withColumn("changed", changed).drop("_oid", "_new", "_hit")
    return result, outcomes.select("seq", "order_id", "status", "outcome")


ORDER_STATUS_UPDATES_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, order_id, status, code FROM order_events WHERE kind = 'status'),
ok AS (SELECT r.* FROM r JOIN shop_orders o ON r.order_id = o.id
       WHERE r.status IS DISTINCT FROM 'Delivered' OR (r.code IS NOT NULL AND r.code = o.delivery_code)),
w AS (SELECT order_id, arg_max_null(status, seq) AS status FROM ok GROUP BY order_id)
SELECT o.id, CASE WHEN w.order_id IS NOT NULL THEN w.status ELSE o.status END AS status,
       w.order_id IS NOT NULL AS changed
FROM shop_orders o LEFT JOIN w ON w.order_id = o.id
"""


def order_dispatch(orders: DataFrame, deliveries: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append one Assigned delivery per dispatch request (new ids after the highest
    existing one, in seq order) and set every dispatched existing order In Transit.

    Returns (new delivery rows with ``seq``, orders after dispatch).
    """
    from depotflow.functions.requests import assign_ids, with_last_id

    reqs = distinct_requests(events, "dispatch")
    rows = reqs.select(
        "seq", "order_id", "driver_id", F.lit("Assigned").alias("status"),
        parse_date_text("delivery_date").alias("delivery_date"),
        blank_to_null("time_slot").alias("time_slot"),
        blank_to_null("route_details").alias("route_details"))
    rows = with_last_id(rows, deliveries)
    new = assign_ids(rows, [F.col("seq").asc()], F.col("_last_id")).drop("_last_id")
    new = new.select("seq", "id", "order_id", "driver_id", "status", "delivery_date", "time_slot", "route_details")
    dispatched = reqs.filter(F.col("order_id").isNotNull()).select(F.col("order_id").alias("_oid")).distinct() \
                     .withColumn("_hit", F.lit(True))
    after = (orders.join(dispatched, orders["id"] == dispatched["_oid"], "left")
             .withColumn("status", F.when(F.col("_hit"), F.lit("In Transit")).otherwise(F.col("status")))
             .drop("_oid", "_hit"))
    return new, after


ORDER_DISPATCH_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) * FROM order_events WHERE kind = 'dispatch')
SELECT seq, (SELECT coalesce(max(id), 0) FROM deliveries) + row_number() OVER (ORDER BY seq) AS id,
       order_id, driver_id, 'Assigned' AS status,
       CASE WHEN regexp_matches(delivery_date, '^\\d{4}-\\d{2}-\\d{2}$') THEN try_strptime(delivery_date, '%Y-%m-%d')::DATE END
         AS delivery_date,
       nullif(time_slot, '') AS time_slot, nullif(route_details, '') AS route_details
FROM r
"""


# Browser URI-component encoding in DuckDB: url_encode also encodes ! * ' ( ).
_LINK_SQL = ("CASE WHEN {c} IS NULL OR {c} = '' THEN NULL ELSE '" + MAP_BASE + "' || "
             "replace(replace(replace(replace(replace(url_encode({c}), '%21', '!'), '%2A', '*'), '%27', ''''), "
             "'%28', '('), '%29', ')') END")

STOP_MAP_LINKS_SQL = f"""
WITH s AS ({DRIVER_DELIVERIES_SQL})
SELECT delivery_id, id AS order_id, {_LINK_SQL.format(c="delivery_address")} AS link FROM s
"""

DRIVER_ROUTE_SHEETS_SQL = f"""
WITH s AS ({DRIVER_DELIVERIES_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY id, delivery_id) AS stop FROM s),
h AS (SELECT driver_id, count(*) AS stops FROM s GROUP BY driver_id)
SELECT n.delivery_id, n.driver_id, n.stop, n.id AS order_id, 'RT-20261231' AS route_id, h.stops,
       CAST((25 * h.stops + 30) // 60 AS VARCHAR) || 'h ' || CAST((25 * h.stops + 30) % 60 AS VARCHAR) || 'm'
         AS est_time,
       CASE WHEN n.contact_number IS NULL OR n.contact_number = '' THEN 'No Contact Provided'
            ELSE n.contact_number END AS contact,
       CASE WHEN n.delivery_address IS NULL OR n.delivery_address = '' THEN 'No Address Provided'
            ELSE n.delivery_address END AS address,
       CASE WHEN n.total_amount IS NOT NULL THEN 'Rs ' || format('{{:,.2f}}', n.total_amount) END AS amount_text,
       CASE WHEN n.payment_method = 'Cash' THEN '(Cash on Delivery)' ELSE '(Paid (Card))' END AS payment_label,
       {_LINK_SQL.format(c="n.delivery_address")} AS link
FROM n JOIN h ON h.driver_id = n.driver_id
"""


def delivery_punctuality(orders: DataFrame, events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """When each order confirmed as delivered arrived, who drove it, the planned date and the days it was late.

    The first accepted 'Delivered' request counts. Driver and date are those of the last dispatch request before it by
    seq, as they were given, or else of the order's newest stored delivery.
    """
    # Only events that can matter are kept, so an order's other requests are not joined.
    asked = distinct_requests(events.where((F.col("kind") == "status") & (F.col("status") == "Delivered")))
    arrived = (verify_delivery_codes(asked, orders).where("outcome = 'ok'")
               .groupBy("order_id").agg(F.min("seq").alias("_seq"), F.min_by("ts", "seq").alias("delivered_at")))
    sent = events.where(F.col("kind") == "dispatch").select(
        "order_id", "seq", F.struct("driver_id", parse_date_text("delivery_date").alias("planned_date")).alias("_plan"))
    last = (sent.join(arrived.select("order_id", "_seq"), "order_id").where("seq < _seq")
            .groupBy("order_id").agg(F.max_by("_plan", "seq").alias("_sent")))
    stored = (deliveries.where(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.max_by(F.struct("driver_id", F.col("delivery_date").alias("planned_date")), "id").alias("_stored")))
    plan = F.coalesce("_sent", "_stored")
    return (arrived.join(last, "order_id", "left").join(stored, "order_id", "left")
            .select("order_id", "delivered_at", plan["driver_id"].alias("driver_id"), plan["planned_date"].alias("planned_date"),
                    F.datediff(F.to_date("delivered_at"), plan["planned_date"]).cast("bigint").alias("days_late")))


DELIVERY_PUNCTUALITY_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM order_events),
a AS (SELECT e.order_id, min(e.seq) AS seq, arg_min_null(e.ts, e.seq) AS delivered_at
      FROM e JOIN shop_orders o ON o.id = e.order_id AND o.delivery_code = e.code
      WHERE e.kind = 'status' AND e.status = 'Delivered' GROUP BY 1),
d AS (SELECT a.order_id, arg_max_null({'driver': e.driver_id,
             'planned': CASE WHEN regexp_matches(e.delivery_date, '^\\d{4}-\\d{2}-\\d{2}$')
                             THEN try_strptime(e.delivery_date, '%Y-%m-%d')::DATE END}, e.seq) AS plan
      FROM a JOIN e ON e.order_id = a.order_id AND e.kind = 'dispatch' AND e.seq < a.seq GROUP BY 1),
s AS (SELECT order_id, arg_max_null({'driver': driver_id, 'planned': delivery_date}, id) AS plan FROM deliveries GROUP BY 1)
SELECT a.order_id, a.delivered_at, coalesce(d.plan, s.plan).driver AS driver_id, coalesce(d.plan, s.plan).planned AS planned_date,
       date_diff('day', coalesce(d.plan, s.plan).planned, CAST(a.delivered_at AT TIME ZONE 'UTC' AS DATE)) AS days_late
FROM a LEFT JOIN d ON d.order_id = a.order_id LEFT JOIN s ON s.order_id = a.order_id
"""
