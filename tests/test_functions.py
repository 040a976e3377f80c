"""Column expressions and request helpers, checked against plain Python."""

import datetime
import urllib.parse
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from depotflow.functions import columns as C
from depotflow.functions.requests import assign_ids, rank_within


def test_uri_component_matches_browser_encoding(spark):
    # Addresses made up for the test.
    texts = ["12 Temple Road, Kandy", "No. 5/A \"Lake\" View\nColombo", "a+b&c=d?e#f", "Ñuñoa !'()~*-_.", "",
             "über straße 9", "tab\there"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.e for r in df.select(C.uri_component("t").alias("e")).collect()]
    want = [urllib.parse.quote(t, safe="-_.!~*'()") for t in texts]
    assert got == want


def test_map_link_is_null_for_missing_address(spark):
    df = spark.createDataFrame([("1 Main St",), ("",), (None,)], "a string")
    links = [r.l for r in df.select(C.map_link("a", "https://m/?q=").alias("l")).collect()]
    assert links == ["https://m/?q=1%20Main%20St", None, None]


def test_amount_texts(spark):
    df = spark.createDataFrame([(Decimal("1919.00"),), (Decimal("12345.6"),), (Decimal("-1234567.05"),), (None,)],
                               "a decimal(18,2)")
    got = [(r.p, r.g) for r in df.select(C.amount_text("a").alias("p"), C.grouped_amount_text("a").alias("g")).collect()]
    assert got == [("Rs. 1919.00", "Rs 1,919.00"), ("Rs. 12345.60", "Rs 12,345.60"),
                   ("Rs. -1234567.05", "Rs -1,234,567.05"), (None, None)]


def test_time_texts(spark):
    texts = ["2025-06-30", "2026-09-23T19:00:27.107Z", "2025-01-09 13:23:46", "2025-01-09T13:23:46",
             "yesterday", "", None, "2025-13-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(C.parse_time_text("t").alias("ts")).collect()]
    assert got == [datetime.datetime(2025, 6, 30), datetime.datetime(2026, 9, 23, 19, 0, 27, 107000),
                   datetime.datetime(2025, 1, 9, 13, 23, 46), None, None, None, None, None]


def test_defaults_and_labels(spark):
    df = spark.createDataFrame([("", "Cash"), ("  ", "card"), (None, None)], "a string, m string")
    got = df.select(C.fill_default("a", "Not provided").alias("a"), C.payment_label("m").alias("l")).collect()
    assert [(r.a, r.l) for r in got] == [("Not provided", C.CASH_LABEL), ("  ", C.CARD_LABEL),
                                         ("Not provided", C.CARD_LABEL)]


def test_rank_within_matches_row_number_with_a_hot_key(spark):
    # A third of the rows share one key, and one key is null.
    rows = [(1 if i % 3 == 0 else (None if i % 17 == 0 else i % 11), (i * 7919) % 1000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, t long, id long")
    got = rank_within(df, ["k"], [F.desc("t"), F.desc("id")], partitions=6)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(F.desc("t"), F.desc("id"))))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_assign_ids_continue_after_last(spark):
    df = spark.createDataFrame([(s,) for s in [40, 3, 17, 99, 5]], "seq long")
    got = assign_ids(df, [F.col("seq").asc()], F.lit(100))
    assert sorted((r.seq, r.id) for r in got.collect()) == [(3, 101), (5, 102), (17, 103), (40, 104), (99, 105)]


def test_assign_ids_leaves_rows_evenly_dealt(spark):
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "12"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        got = assign_ids(spark.range(1200).withColumnRenamed("id", "seq"), [F.col("seq").asc()], F.lit(0))
        found = got.withColumn("part", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert all(r.id == r.seq + 1 for r in found) and len(found) == 1200
    parts = [r.part for r in found]
    assert max(map(parts.count, set(parts))) <= 200


def test_cluster_settings_scale_with_input():
    from depotflow.session import cluster_settings
    small = cluster_settings(1 << 30, 8)
    big = cluster_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_normalize_timestamps_on_any_columns(spark):
    df = spark.createDataFrame([("2025-01-09 13:23:46", datetime.datetime(2025, 7, 3, 23, 0))], "t string, at timestamp")
    row = C.normalize_timestamps(df, ["t"], ["at"]).first()
    assert row.t_ts == datetime.datetime(2025, 1, 9, 13, 23, 46)
    assert (row.at_date, row.at_code, row.at_label) == (datetime.date(2025, 7, 3), "20250703", "3/7")
