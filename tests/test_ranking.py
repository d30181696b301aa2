"""The skew-safe helpers equal their one-pass definitions on generated data with a hot key."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parkflow.operators.ranking import clamped_counter, global_positions, next_at_or_after, rank_within

BASE = dt.datetime(2025, 3, 1)
# Keys drawn so that one of them ("hot") holds most rows; times span several hours and days.
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(min_value=0, max_value=4 * 24 * 60)),
    min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.booleans())
def test_rank_within_equals_sorted_position(spark, rows, descending):
    data = [(i, k, BASE + dt.timedelta(minutes=m)) for i, (k, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, k string, ts timestamp_ntz")
    got = {r["id"]: r["pos"] for r in rank_within(df, ["k"], ["ts", "id"], "pos", descending=descending).collect()}
    want = {}
    for key in {k for _, k, _ in data}:
        members = sorted(((ts, i) for i, k, ts in data if k == key), reverse=descending)
        want.update({i: n for n, (_, i) in enumerate(members, 1)})
    assert got == want


@settings(max_examples=10, deadline=None)
@given(rows_strategy)
def test_global_positions_equal_sorted_order(spark, rows):
    data = [(i, BASE + dt.timedelta(minutes=m)) for i, (_, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "id bigint, ts timestamp_ntz")
    got = {r["id"]: r["position"] for r in global_positions(df, [F.col("ts").desc(), F.col("id").desc()], partitions=4)
           .collect()}
    want = {i: n for n, (_, i) in enumerate(sorted(((ts, i) for i, ts in data), reverse=True), 1)}
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(min_value=0, max_value=3 * 24 * 60), st.booleans()),
                min_size=1, max_size=50),
       st.integers(min_value=0, max_value=3))
def test_clamped_counter_equals_replay(spark, events, start):
    data = [(i, k, BASE + dt.timedelta(minutes=m), 0 if up else 1, 1 if up else 0, start)
            for i, (k, m, up) in enumerate(events)]
    df = spark.createDataFrame(data, "id bigint, k string, ts timestamp_ntz, a int, b int, c0 int")
    got = {r["id"]: r["before"] for r in clamped_counter(df, ["k"], ["ts", "id"], "a", "b", "c0", "before").collect()}
    want = {}
    for key in {k for _, k, *_ in data}:
        c = start
        for _, i, a, b in sorted((ts, i, a, b) for i, k, ts, a, b, _ in data if k == key):
            want[i] = c
            c = max(c - a, b)
    assert got == want


@settings(max_examples=15, deadline=None)
@given(rows_strategy, rows_strategy)
def test_next_at_or_after_equals_scan(spark, probes, events):
    p = [(i, k, BASE + dt.timedelta(minutes=m)) for i, (k, m) in enumerate(probes) if k is not None]
    e = [(k, BASE + dt.timedelta(minutes=m)) for k, m in events if k is not None]
    pdf = spark.createDataFrame(p, "id bigint, k string, ts timestamp_ntz")
    edf = spark.createDataFrame(e, "k string, ets timestamp_ntz")
    got = {r["id"]: r["nxt"] for r in next_at_or_after(pdf, edf, ["k"], "ts", "ets", "nxt").collect()}
    want = {i: min((t for k2, t in e if k2 == k and t >= ts), default=None) for i, k, ts in p}
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=30), st.integers(min_value=1, max_value=6)), min_size=1,
                max_size=30), st.integers(min_value=1, max_value=8))
def test_top_k_distinct_with_copies(spark, rows, k):
    from parkflow.operators.ranking import top_k_distinct

    # Each id appears with a number of identical copies, as re-synchronisation leaves them.
    data = [(i, BASE + dt.timedelta(minutes=m)) for i, (m, copies) in enumerate(rows) for _ in range(copies)]
    df = spark.createDataFrame(data, "id bigint, ts timestamp_ntz")
    got = [(r["position"], r["id"]) for r in top_k_distinct(df, [F.col("ts").desc(), F.col("id").desc()], k, factor=2)
           .orderBy("position").collect()]
    ranked = sorted({(ts, i) for i, ts in data}, reverse=True)[:k]
    assert got == [(n, i) for n, (_, i) in enumerate(ranked, 1)]
