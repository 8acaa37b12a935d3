"""Ordered per-key scans against a brute-force replay in Python.

Small range widths cut every key into many ``seq`` ranges, so the carry of
totals across ranges is exercised, including keys that hold most rows and
redelivered copies.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators import as_of_join, latest_by_key, previous_by_key, running_by_key, seq_span

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", ""]),
        st.integers(min_value=-50, max_value=50),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
    ),
    min_size=1,
    max_size=40,
)


def _with_seq(rows, copies):
    out = [(i * 3 - 20, k, v, t) for i, (k, v, t) in enumerate(rows)]
    out += [out[i % len(out)] for i in copies]
    return out


def _brute_running(records):
    by_key, out = {}, {}
    for seq, key, v, t in sorted(set(records)):
        c, s, m = by_key.get(key, (0, 0, None))
        prev_max = m
        c, s = c + 1, s + v
        m = t if m is None else (m if t is None else max(m, t))
        by_key[key] = (c, s, m)
        out[seq] = (key, c, s, m, prev_max)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, copies=st.lists(st.integers(min_value=0, max_value=39), max_size=6), bits=st.integers(1, 4))
def test_running_by_key_matches_replay(spark, rows, copies, bits):
    data = _with_seq(rows, copies)
    df = spark.createDataFrame(data, "seq long, key string, v long, t long")
    run = running_by_key(
        df, "key", "seq",
        {"c": ("count", F.lit(1)), "s": ("sum", F.col("v")), "m": ("max", F.col("t"))},
        dedupe=True, span=2**bits,
    )
    excl = running_by_key(df, "key", "seq", {"pm": ("max", F.col("t"))}, inclusive=False, dedupe=True, span=2**bits)
    expect = _brute_running(data)
    got = {r.seq: (r.key, r.c, r.s, r.m) for r in run.collect()}
    assert got == {k: v[:4] for k, v in expect.items()}
    got_excl = {r.seq: r.pm for r in excl.collect()}
    assert got_excl == {k: v[4] for k, v in expect.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, copies=st.lists(st.integers(min_value=0, max_value=39), max_size=6), bits=st.integers(1, 4))
def test_previous_by_key_matches_replay(spark, rows, copies, bits):
    data = _with_seq(rows, copies)
    df = spark.createDataFrame(data, "seq long, key string, v long, t long")
    # Rows with a null t carry no value: an as-of lookup of the last non-null t.
    prev = previous_by_key(df, "key", "seq", F.col("t"), "p", dedupe=True, span=2**bits)
    lag = previous_by_key(df, "key", "seq", F.struct("seq", "t"), "q", dedupe=True, span=seq_span(df, rows_per_range=2**bits))
    last_t, last_row, expect_p, expect_q = {}, {}, {}, {}
    for seq, key, _, t in sorted(set(data)):
        expect_p[seq] = last_t.get(key)
        expect_q[seq] = last_row.get(key)
        if t is not None:
            last_t[key] = t
        last_row[key] = (seq, t)
    assert {r.seq: r.p for r in prev.collect()} == expect_p
    assert {r.seq: (tuple(r.q) if r.q is not None else None) for r in lag.collect()} == expect_q


def test_latest_by_key_removes_deletes_after_choosing(spark):
    df = spark.createDataFrame(
        [(1, "a", "x"), (2, "a", None), (3, "b", None), (4, "b", "y"), (5, "c", "z"), (5, "c", "z")],
        "seq long, key string, value string",
    )
    got = sorted(tuple(r) for r in latest_by_key(df, "key", "seq", drop_deletes="value").collect())
    assert got == [("b", 4, "y"), ("c", 5, "z")]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    left=st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 12)), max_size=12),
    right=st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 12), st.one_of(st.none(), st.integers(0, 3))), max_size=12),
    equal=st.booleans(),
)
def test_as_of_join_matches_search(spark, left, right, equal):
    rows = spark.createDataFrame([(i, k, at) for i, (k, at) in enumerate(left)], "id int, key string, at long")
    changes = spark.createDataFrame([(v, k, at) for k, at, v in right], "v int, key string, at long")
    got = {r.id: r.match and (r.match["at"], r.match["v"]) for r in as_of_join(rows, changes, "key", "at", include_equal=equal, span=4).collect()}
    before = lambda k, at: [(a, v is not None, v or 0, v) for key, a, v in right if key == k and (a < at or equal and a == at)]
    last = lambda found: (max(found)[0], max(found)[3]) if found else None
    assert got == {i: last(before(k, at)) for i, (k, at) in enumerate(left)}
