"""Randomised checks: the approval fold against a one-at-a-time loop, and the
skew-tolerant ranking against row_number, on small generated tables with nulls,
repeated keys and repeated decisions."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from depotflow.functions.requests import rank_within
from depotflow.operators import stock
from depotflow.sources.schemas import INVENTORY, STOCK_EVENTS, TRANSFERS

from test_stock import _plain_loop

T0 = datetime.datetime(2025, 1, 1)
LOCATIONS = st.sampled_from(["A", "B", "C", None])
STATUSES = st.sampled_from(["Approved", "Approved", "Rejected", "Pending", None])

inventory_rows = st.lists(st.tuples(st.sampled_from([1, 2, None]), LOCATIONS,
                                    st.one_of(st.none(), st.integers(-2, 20))), max_size=8)
transfer_rows = st.lists(st.tuples(st.sampled_from([1, 2, None]), st.one_of(st.none(), st.integers(-1, 12)),
                                   LOCATIONS, LOCATIONS, st.sampled_from(["Pending", "Pending", "Approved", None])),
                         min_size=1, max_size=6)
decision_rows = st.lists(st.tuples(st.integers(1, 7), STATUSES), min_size=1, max_size=12)


@settings(max_examples=8, deadline=None)
@given(inventory_rows, transfer_rows, decision_rows)
def test_fold_matches_loop(spark, inv_rows, tr_rows, dec_rows):
    inv = spark.createDataFrame([(i + 1, p, loc, q) for i, (p, loc, q) in enumerate(inv_rows)], INVENTORY)
    tr = spark.createDataFrame([(i + 1, p, q, a, b, s, T0, None) for i, (p, q, a, b, s) in enumerate(tr_rows)],
                               TRANSFERS)
    # Every decision is delivered twice, as the request tables do.
    rows = [(n + 1, T0, "decision", None, None, None, None, None, None, tid, status)
            for n, (tid, status) in enumerate(dec_rows)]
    ev = spark.createDataFrame(rows + rows, STOCK_EVENTS)
    run = stock.transfer_decisions(tr, inv, ev)
    want_out, want_bal = _plain_loop(inv.collect(), tr.collect(), ev.collect())
    assert {r.seq: r.outcome for r in run.outcomes.collect()} == want_out
    assert {(r.product_id, r.rdc_location): r.quantity for r in run.stock.collect()} == want_bal


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 50)), min_size=1, max_size=60),
       st.integers(1, 5))
def test_rank_within_matches_row_number(spark, rows, parts):
    df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "k long, t long, id long")
    got = rank_within(df, ["k"], [F.col("t").asc(), F.col("id").desc()], partitions=parts)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(F.col("t").asc(),
                                                                                   F.col("id").desc())))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


cart_events = st.lists(st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["add", "remove", "ADD", None]),
                                 st.sampled_from([5, 6, None]), st.one_of(st.none(), st.integers(-1, 4))),
                       min_size=1, max_size=25)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["x", "y", "z", None])),
                min_size=1, max_size=15))
def test_first_kept_wins_matches_loop(spark, rows):
    from depotflow.operators.quality import keep_first_unique
    df = spark.createDataFrame([(i + 1, u, e) for i, (u, e) in enumerate(rows)], "id long, u string, e string")
    kept, us, es = [], set(), set()
    for i, (u, e) in enumerate(rows):
        if (u is not None and u in us) or (e is not None and e in es):
            continue
        kept.append(i + 1)
        if u is not None:
            us.add(u)
        if e is not None:
            es.add(e)
    assert sorted(r.id for r in keep_first_unique(df, ["u", "e"]).collect()) == kept
