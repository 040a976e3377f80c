"""Small hand-made cases for the rules that are easy to get wrong, and plan shape
checks. Names, codes and addresses are made up for the tests."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from depotflow.operators import delivery, payments, reports, users
from depotflow.plans import intake
from depotflow.sources.schemas import APP_USERS, DELIVERIES, ORDER_EVENTS, SHOP_ORDERS
from depotflow.sources.tables import read_table

T0 = datetime.datetime(2025, 5, 1, 10, 0, 0)


def _orders(spark, rows):
    """rows: (id, customer_id, status, total, created_at, code, payment_method)"""
    return spark.createDataFrame([(i, c, s, t, m, "Pending", code, "1 Lake Rd", "070", ts, None, None)
                                  for i, c, s, t, ts, code, m in rows], SHOP_ORDERS)


def _users(spark, rows):
    return spark.createDataFrame([(i, u, None, r, n, e) for i, u, r, n, e in rows], APP_USERS)


def test_daily_sales_skips_gaps_and_chart_uses_best_of_thirty(spark):
    days = [datetime.date(2025, 1, 1) + datetime.timedelta(days=2 * k) for k in range(31)]
    rows = [(k + 1, 1, "Pending", Decimal("10.00"), datetime.datetime.combine(d, datetime.time(12)), None, "Cash")
            for k, d in enumerate(days)]
    rows[-20] = (rows[-20][0], 1, "Pending", Decimal("500.00"), rows[-20][4], None, "Cash")  # the 20th latest day
    daily = reports.daily_sales(_orders(spark, rows))
    got = daily.collect()
    assert len(got) == 30 and got[0].date == days[-1] and got[-1].date == days[1]
    chart = reports.sales_vs_peak(daily).collect()
    assert len(chart) == 10 and all(r.pct < 100 for r in chart)
    assert chart[0].label == f"{days[-1].day}/{days[-1].month}"


def test_overview_of_no_orders(spark):
    stats = reports.overview_stats(_orders(spark, []), _users(spark, [(1, "a", "Customer", None, None)])).first()
    assert (stats.total_orders, stats.total_revenue, stats.total_customers) == (0, Decimal("0.00"), 1)


def test_time_slots_sort_as_text(spark):
    d = spark.createDataFrame([(i, 1, 9, None, "Assigned", datetime.date(2025, 5, 2), s)
                               for i, s in [(1, "Morning"), (2, "Afternoon"), (3, "Evening")]], DELIVERIES)
    o = _orders(spark, [(1, 5, "In Transit", Decimal("1.00"), T0, None, "Cash")])
    u = _users(spark, [(5, "c", "Customer", None, None), (9, "d", "Driver", "Dee", None)])
    slots = [r.time_slot for r in delivery.scheduled_deliveries(d, o, u).collect()]
    assert slots == ["Afternoon", "Evening", "Morning"]


def test_route_times(spark):
    stops = spark.createDataFrame([(1, 1)] + [(2, i) for i in range(12)], "driver_id long, id long")
    got = {r.driver_id: (r.hours, r.mins) for r in delivery.route_summary(stops, "2026-12-31").collect()}
    assert got == {1: (0, 55), 2: (5, 30)}


def test_delivered_needs_the_code(spark):
    o = _orders(spark, [(1, 5, "In Transit", None, T0, "1234567890", "Cash"),
                        (2, 5, "In Transit", None, T0, "2222222222", "Cash")])
    ev = spark.createDataFrame([
        (1, T0, "status", 1, "Delivered", "0000000000", None, None, None, None, None, None, None),
        (2, T0, "status", 2, "Completed", None, None, None, None, None, None, None, None),
        (3, T0, "status", 1, "Delivered", "1234567890", None, None, None, None, None, None, None),
        (4, T0, "status", 9, "Pending", None, None, None, None, None, None, None, None)], ORDER_EVENTS)
    updated, outcomes = delivery.order_status_updates(o, ev)
    assert {r.seq: r.outcome for r in outcomes.collect()} == {1: "invalid_code", 2: "ok", 3: "ok", 4: "not_found"}
    assert {r.id: r.status for r in updated.collect()} == {1: "Delivered", 2: "Completed"}


def test_null_reference_erases_the_stored_one(spark):
    o = spark.createDataFrame([(1, 5, "Delivered", None, "Cash", "Pending", None, None, None, T0, "REF-1", None)],
                              SHOP_ORDERS)
    ev = spark.createDataFrame([
        (1, T0, "payment", 1, None, None, "Paid", "REF-2", "2025-05-02", None, None, None, None),
        (2, T0 + datetime.timedelta(hours=1), "payment", 1, None, None, "Paid", "", "", None, None, None, None)],
        ORDER_EVENTS)
    row = payments.payment_reconciliation(o, ev).first()
    assert row.payment_reference is None and row.reconciled_at == "2025-05-01T11:00:00.000Z"


def test_dispatching_twice_gives_two_rows(spark):
    o = _orders(spark, [(1, 5, "Delivered", Decimal("3.00"), T0, None, "Cash")])
    d = spark.createDataFrame([], DELIVERIES)
    ev = spark.createDataFrame([(s, T0, "dispatch", 1, None, None, None, None, None, 9, "2025-05-03", "", "")
                                for s in (1, 2)], ORDER_EVENTS)
    new, after = delivery.order_dispatch(o, d, ev)
    assert sorted((r.id, r.route_details, r.delivery_date) for r in new.collect()) == [
        (1, None, datetime.date(2025, 5, 3)), (2, None, datetime.date(2025, 5, 3))]
    assert after.first().status == "In Transit"
    u = _users(spark, [(5, "c", "Customer", None, None)])
    assert delivery.driver_deliveries(after, u, new.drop("seq")).count() == 2


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_identifier_lookups_are_equi_joins(spark, sf001):
    u, r = read_table(spark, sf001, "app_users"), read_table(spark, sf001, "user_requests")
    for df in (users.audit_logins(u, r),
               intake.resolve_customers(intake.parse_order_requests(read_table(spark, sf001, "order_requests")), u)):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
