"""Laws that relate the jobs to each other, on generated logs with copies,
deletes, odd messages and a hot key."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.plans import bank, colors, users
from keyflow.sources import LOG_SCHEMA

T0 = datetime.datetime(2026, 3, 2)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def as_log(spark, values, copies):
    rows = [(i * 5, T0, k, v) for i, (k, v) in enumerate(values)]
    rows += [rows[i % len(rows)] for i in copies]
    return spark.createDataFrame(rows, LOG_SCHEMA)


votes = st.lists(
    st.tuples(
        st.none(),
        st.one_of(
            st.none(),
            st.builds(lambda u, c: f"{u},{c}", st.sampled_from(["ann", "ANN", "bo", "", "Ann"]),
                      st.sampled_from(["red", "Blue", "GREEN", "teal", " red", ""])),
            st.sampled_from(["gus,", ",", "no comma", "x,,red"]),
        ),
    ),
    min_size=1, max_size=30,
)
copies = st.lists(st.integers(0, 29), max_size=5)


@SETTINGS
@given(values=votes, dup=copies)
def test_colour_laws(spark, values, dup):
    log = as_log(spark, values, dup)
    chosen = colors.choices(log, distinct=False)
    tally = {r.color: r["count"] for r in colors.tally(chosen).collect()}
    latest = colors.latest_choices(chosen).collect()
    assert sum(tally.values()) == len(latest)
    deltas = colors.deltas(chosen)
    assert {r.user: r.s for r in deltas.groupBy("user").agg(F.sum("delta").alias("s")).collect()} == {
        r.user: 1 for r in latest}
    changelog = colors.tally_changelog(chosen)
    rows = sorted(changelog.collect(), key=lambda r: (r.seq, r.step))
    final = {}
    for r in rows:
        final[r.color] = r["count"]
    assert final == tally


amounts = st.one_of(st.integers(-5, 99), st.just('"7"'), st.just("null"), st.just("true"), st.just("2.5"))
txs = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "a", "b", None]),
        st.one_of(
            st.builds(lambda a, s: '{"amount":%s,"now":"2026-03-%02dT10:00:00.5Z"}' % (a, s), amounts,
                      st.integers(1, 28)),
            st.sampled_from(['{"amount":1}', "{bad", None]),
        ),
    ),
    min_size=1, max_size=30,
)


@SETTINGS
@given(values=txs, dup=copies)
def test_balance_laws(spark, values, dup):
    log = as_log(spark, values, dup)
    run = bank.running_balances(bank.valid_transactions(log, distinct=False)).collect()
    final = {r.key: (r["count"], r.balance, r.time) for r in bank.balances(bank.valid_transactions(log)).collect()}
    last = {}
    for r in sorted(run, key=lambda r: r.seq):
        assert r["count"] == last.get(r.key, (0,))[0] + 1
        last[r.key] = (r["count"], r.balance, r.time)
    assert last == final
    ledger = bank.ledger(log).first()
    assert ledger.skipped + ledger.rejected + ledger.applied == ledger.records
    assert ledger.applied == sum(c for c, _, _ in final.values())
    assert ledger.total_balance == sum(b for _, b, _ in final.values())


user_log = st.lists(
    st.tuples(
        st.sampled_from(["u1", "U1", "u2", "hot", "hot", None]),
        st.one_of(st.none(), st.sampled_from(["First=A", "First=B, Ranking=1", "First=A"])),
        st.booleans(),
    ),
    min_size=1, max_size=30,
)


@SETTINGS
@given(values=user_log, dup=copies)
def test_enrichment_laws(spark, values, dup):
    # One shared seq counter: each row goes to the profile or the purchase log.
    rows = [(i * 5, T0, k, v if is_profile else (v or "item")) for i, (k, v, is_profile) in enumerate(values)]
    profile_rows = [r for r, (_, _, p) in zip(rows, values) if p]
    purchase_rows = [r for r, (_, _, p) in zip(rows, values) if not p]
    profile_rows += profile_rows[: len(dup) % 3]
    profiles = spark.createDataFrame(profile_rows, LOG_SCHEMA)
    purchases = spark.createDataFrame(purchase_rows, LOG_SCHEMA)
    left = users.enrich_as_of(purchases, profiles).collect()
    assert len(left) == len({r[0] for r in purchase_rows if r[2] is not None and r[3] is not None})
    matched = sorted((r.seq, r.profile) for r in left if r.profile is not None)
    inner = sorted((r.seq, r.profile) for r in users.enrich_as_of(purchases, profiles).where("profile is not null").collect())
    assert matched == inner
    # Replaying the change feed's inserts, updates and deletes gives the snapshot.
    table = {}
    for r in sorted(users.change_feed(profiles).collect(), key=lambda r: r.seq):
        if r.op in ("insert", "update"):
            table[r.key] = r.new_value
        elif r.op == "delete":
            table.pop(r.key)
    assert table == {r.key: r.value for r in users.snapshot(profiles).collect()}
