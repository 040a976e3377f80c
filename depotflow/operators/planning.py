"""Looking ahead: which driver takes each waiting order, and how much customers will order."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.requests import rank_within
from depotflow.operators.delivery import dispatch_queue
from depotflow.session import ensure_checkpoint_dir

TIME_SLOTS = ("Morning", "Afternoon", "Evening")


def dispatch_plan(orders: DataFrame, users: DataFrame, deliveries: DataFrame, start: str, stops: int = 8) -> DataFrame:
    """A driver, day, time slot and stop for every order of the dispatch queue, oldest first.

    From ``start`` on, each driver has ``stops`` places in each slot of a day. Orders under way take the first ones; the rest
    are lined up by day, slot, stop and driver, and the n-th waiting order gets the n-th. Days are added until
    there are places for all, so their number grows with the orders. Without drivers the plan is empty.
    """
    spark = orders.sparkSession
    columns = "order_id", "driver_id", "delivery_date", "time_slot", "stop"
    drivers = users.where(F.col("role") == "Driver").select(F.col("id").alias("driver_id")).distinct()
    waiting = dispatch_queue(orders, users).select(F.col("id").alias("order_id"), "created_at")
    under_way = orders.where(F.col("status") == "In Transit").select(F.col("id").alias("order_id"))
    taken = (deliveries.where(F.col("delivery_date") >= F.lit(start).cast("date")).where(F.col("time_slot").isin(*TIME_SLOTS))
             .select("order_id", "driver_id", "delivery_date", "time_slot").distinct()
             .join(under_way, "order_id", "left_semi").join(drivers, "driver_id", "left_semi")
             .groupBy("driver_id", "delivery_date", "time_slot").agg(F.least(F.count("*"), F.lit(stops)).alias("taken")))
    n_drivers, n_places = drivers.count(), waiting.count() + (taken.agg(F.sum("taken")).first()[0] or 0)
    if not n_drivers or not n_places:
        return spark.createDataFrame([], "order_id long, driver_id long, delivery_date date, time_slot string, stop long")
    days = -(-n_places // (n_drivers * stops * len(TIME_SLOTS)))
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.lit(name).alias("time_slot")) for i, name in enumerate(TIME_SLOTS)])
    free = (drivers.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
            .select("driver_id", F.date_add(F.lit(start).cast("date"), F.col("day")).alias("delivery_date"), F.inline(slots))
            .join(taken, ["driver_id", "delivery_date", "time_slot"], "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0))).where(F.col("taken") < stops)
            .withColumn("stop", F.explode(F.sequence(F.col("taken") + 1, F.lit(stops).cast("bigint")))))
    places = rank_within(free.drop("taken"), [], [F.asc(c) for c in ("delivery_date", "slot", "stop", "driver_id")], "place")
    queue = rank_within(waiting, [], [F.asc("created_at"), F.asc("order_id")], "place")
    return queue.join(places, "place").select(*columns)


DISPATCH_PLAN_SQL = """
WITH d AS (SELECT id AS driver_id FROM app_users WHERE role = 'Driver'),
q AS (SELECT o.id AS order_id, row_number() OVER (ORDER BY o.created_at, o.id) AS place
      FROM shop_orders o JOIN app_users u ON u.id = o.customer_id WHERE o.status = 'Pending'),
t AS (SELECT driver_id, delivery_date, time_slot, count(DISTINCT order_id) AS taken
      FROM deliveries WHERE order_id IN (SELECT id FROM shop_orders WHERE status = 'In Transit') GROUP BY 1, 2, 3),
p AS (SELECT d.driver_id, DATE '2027-01-01' + CAST(day AS INTEGER) AS delivery_date, s.time_slot, stop,
             row_number() OVER (ORDER BY day, s.slot, stop, d.driver_id) AS place
      FROM d, range(CAST(((SELECT count(*) FROM q) + (SELECT coalesce(sum(taken), 0) FROM t WHERE delivery_date >= DATE '2027-01-01'))
                         // (24 * (SELECT count(*) FROM d)) AS BIGINT) + 1) AS r(day),
           (VALUES (0, 'Morning'), (1, 'Afternoon'), (2, 'Evening')) AS s(slot, time_slot), range(1, 9) AS n(stop)
      WHERE stop > coalesce((SELECT taken FROM t WHERE t.driver_id = d.driver_id AND t.time_slot = s.time_slot
                             AND t.delivery_date = DATE '2027-01-01' + CAST(day AS INTEGER)), 0))
SELECT order_id, driver_id, delivery_date, time_slot, stop FROM q JOIN p ON p.place = q.place
"""


def demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame, weeks: int = 4, spans=(4, 8, 13, 26, 52)) -> DataFrame:
    """Units of each product that customers will order in each of the next ``weeks`` weeks, and in as many past ones as a test.

    A forecast is the product's mean weekly demand over the latest finished weeks. How many of them, one of
    ``spans``, is what gave the smallest squared error over all products in the ``weeks`` weeks before. Tested weeks are forecast
    from earlier ones only, and have their ``actual`` demand. Products without any earlier demand have no rows.
    """
    spark = orders.sparkSession
    first, last = orders.agg(*[F.trunc(f("created_at"), "week") for f in (F.min, F.max)]).first()
    result = "product_id long, week date, forecast double, actual long"
    if last is None:
        return spark.createDataFrame([], result)
    week = F.trunc("created_at", "week").alias("week")
    sold = (items.where("quantity >= 1").select("order_id", "product_id", "quantity")
            .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
            .join(orders.select(F.col("id").alias("order_id"), week), "order_id")
            .groupBy("product_id", "week").agg(F.sum("quantity").alias("units")))

    def units(begin: date, end: date, value="units"):
        return F.coalesce(F.sum(F.when((F.col("week") >= F.lit(begin)) & (F.col("week") < F.lit(end)), F.col(value))), F.lit(0))

    step = timedelta(weeks=weeks)
    tested, columns = last - step, {}
    for name, origin in (("trial", tested - step), ("tested", tested), ("coming", last)):
        columns[f"{name}_known"] = units(first, origin)
        for span in spans:
            begin = max(first, origin - timedelta(weeks=span))
            columns[f"{name}_{span}"] = units(begin, origin) / max(1, (origin - begin).days // 7)
        columns[f"{name}_sum"] = units(origin, origin + step)
        columns[f"{name}_squares"] = units(origin, origin + step, "square")
    actual = [units(tested + timedelta(weeks=i), tested + timedelta(weeks=i + 1)) for i in range(weeks)]
    # Written once, a row for each product: the errors of all products are needed before any forecast.
    ensure_checkpoint_dir(spark)
    each = (sold.withColumn("square", F.col("units").cast("double") * F.col("units")).groupBy("product_id")
            .agg(*[c.alias(name) for name, c in columns.items()], F.array(*actual).alias("actual")).checkpoint())

    def error(name: str, span: int):
        mean = F.col(f"{name}_{span}")
        squared = weeks * mean * mean - 2 * mean * F.col(f"{name}_sum") + F.col(f"{name}_squares")
        return F.sum(F.when(F.col(f"{name}_known") > 0, squared))

    errors = each.agg(*[error(name, span).alias(f"{name}_{span}") for name in ("trial", "tested") for span in spans]).first()

    def forecasts(name: str, learned_on: str, origin: date, actual):
        span = min(spans, key=lambda s: errors[f"{learned_on}_{s}"] if errors[f"{learned_on}_{s}"] is not None else abs(s - 8))
        return (each.where(F.col(f"{name}_known") > 0)
                .select("product_id", F.col(f"{name}_{span}").alias("forecast"), F.posexplode(actual).alias("i", "actual"))
                .select("product_id", F.date_add(F.lit(origin), F.col("i") * 7).alias("week"), "forecast", F.col("actual").cast("long").alias("actual")))

    return forecasts("tested", "trial", tested, F.col("actual")).unionByName(
        forecasts("coming", "tested", last, F.array_repeat(F.lit(None).cast("long"), weeks)))
