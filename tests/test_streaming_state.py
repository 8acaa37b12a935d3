"""Folds with a caller's rule and opening state, and orders enriched from two logs without a common position."""

from __future__ import annotations

import datetime
import random
import time

import pandas as pd

from keyflow import streaming as S
from keyflow.plans import bank, orders
from keyflow.sources import PARTITIONED_LOG_SCHEMA, read_log_stream
from keyflow.streaming import state as st
from keyflow.streaming.state import BUCKETS

from .conftest import sorted_rows
from .test_jobs import T0, log
from .test_streaming import KeyState, replay, wait

TIME = "2026-03-02T09:30:15Z"


def payments(rows):
    """Made-up transactions."""
    return [(seq, key, f'{{"amount":{amount},"now":"{TIME}"}}') for seq, key, amount in rows]


def test_refused_withdrawals_leave_the_balance(spark, run):
    txs = log(spark, payments([(1, "ann", 10), (2, "ann", -20), (3, "ben", -1), (4, "ann", -10), (5, "ann", 3), (6, "ann", -4), (1, "ann", 10)]) + [(7, "ben", "{")])
    replay(spark, txs, f"{run}/src", [[1, 2], [3]], [[4, 5, 1], [6, 7]], lambda s: wait(S.start_decisions(s, f"{run}/out", f"{run}/ckpt")))
    got = sorted((r.seq, r.accepted, r.balance) for r in S.decisions_written(spark, f"{run}/out").collect())
    assert got == [(1, True, 10), (2, False, 10), (3, False, 0), (4, True, 0), (5, True, 3), (6, False, 3)]
    assert [r.reason for r in spark.read.parquet(f"{run}/out/rejected").collect()] == ["invalid json"]


def test_caller_supplies_rule_and_start(spark, run):
    txs = log(spark, payments([(1, "ann", 10), (2, "ann", 60), (3, "ann", -200)]))
    start = lambda s: wait(S.start_decisions(s, f"{run}/out", f"{run}/ckpt", rule=lambda balance, amount: abs(amount) > 50, start=100))
    replay(spark, txs, f"{run}/src", [[1, 2]], [[3]], start)
    assert sorted((r.seq, r.accepted, r.balance) for r in S.decisions_written(spark, f"{run}/out").collect()) == [(1, False, 100), (2, True, 160), (3, True, -40)]


def test_balances_continue_from_opening_state(spark, run):
    big = (1 << 60) + 1  # would lose its last digit as a floating-point number
    snaps = log(spark, [(1, "ann", f'{{"count":4,"balance":{big},"time":"2026-03-03T00:00:00Z"}}'), (2, "idle", '{"count":1,"balance":7,"time":"1969-01-01T00:00:00Z"}')])
    txs = log(spark, payments([(3, "ann", 1), (4, "ben", 5), (5, "ann", 2)]))
    S.write_opening_balances(snaps, f"{run}/opening")
    replay(spark, txs, f"{run}/src", [[3]], [[4], [5, 3]], lambda s: wait(S.start_resumed_balances(spark, s, f"{run}/opening", f"{run}/out", f"{run}/ckpt")))
    got = sorted(tuple(r) for r in S.resumed_balances_written(spark, f"{run}/out").collect())
    assert got == [(3, "ann", 5, big + 1, "2026-03-03T00:00:00Z"), (4, "ben", 1, 5, TIME), (5, "ann", 6, big + 3, "2026-03-03T00:00:00Z")]
    kept = {r.key: (r["count"], r.balance, r.time) for r in S.balances_from_state(spark, f"{run}/ckpt").collect()}
    want = {r.key: (r["count"], r.balance, r.time) for r in bank.resumed_balances(bank.opening_state(snaps), bank.valid_transactions(txs)).collect()}
    assert kept == want and kept["idle"][0] == 1


def test_orders_get_the_right_profile_whichever_log_is_read_first(spark, run):
    """Made-up orders and profiles. Both logs start at the same positions, and one is read far ahead of the other."""
    rng = random.Random(1)
    at = lambda: T0 + datetime.timedelta(microseconds=rng.randrange(40))
    buyer = lambda: rng.choice(['{"user":"ann"}', '{"user":"ben"}', '{"user":null}', "x"])
    sales = spark.createDataFrame([(i % 2, i // 2, at(), f"ord-{i}", buyer()) for i in range(40)], PARTITIONED_LOG_SCHEMA)
    people = spark.createDataFrame([(i % 3, i // 3, at(), rng.choice(["ann", "ben", None]), rng.choice([f"tier {i}", None])) for i in range(30)], PARTITIONED_LOG_SCHEMA)
    want = orders.order_sinks(orders.enrich_by_buyer(sales, people))
    for name, first, second in (("orders-first", sales, people), ("members-first", people, sales)):
        folder = {id(sales): f"{run}/{name}/orders", id(people): f"{run}/{name}/members"}
        late, early = second.where("position >= 3"), second.where("position < 3")
        for parts in ([(first, first.where("position < 9")), (second, early.limit(0))], [(first, first), (second, early)], [(second, late), (second, early)]):
            for log_, part in parts:
                part.coalesce(1).write.mode("append").parquet(folder[id(log_)])
                time.sleep(0.05)
            streams = [S.read_partitioned_stream(spark, folder[id(x)], 1) for x in (sales, people)]
            S.start_order_enrichment(*streams, f"{run}/{name}/out", f"{run}/{name}/ckpt").awaitTermination()
        for sink in ("left", "inner"):
            got = S.orders_written(spark, f"{run}/{name}/out", matched_only=sink == "inner")
            assert sorted_rows(got.collect()) == sorted_rows(want.where(f"sink = '{sink}'").drop("sink").collect()), (name, sink)


def test_accounts_share_groups_of_state(spark, run):
    """A batch calls Python once for a group of accounts, not once for each account."""
    many = BUCKETS + 1000
    txs = log(spark, payments([(seq, f"account {seq}", 5) for seq in range(many)]))
    txs.coalesce(1).write.parquet(f"{run}/src")
    decided, rejected = S.start_decisions(read_log_stream(spark, f"{run}/src"), f"{run}/out", f"{run}/ckpt")
    wait([decided, rejected])
    assert sum(o["numRowsTotal"] for o in decided.lastProgress["stateOperators"]) <= BUCKETS
    assert S.decisions_written(spark, f"{run}/out").where("accepted and balance = 5").select("key").distinct().count() == many


def test_balances_are_added_by_column(monkeypatch):
    """Made-up batches with copies in the same and in later batches. Python takes no step for each transaction, unless a balance
    comes near the limit of 64 bits."""
    rng = random.Random(2)
    batches = [[(seq, rng.choice("abcdef"[: 3 + number]), rng.randrange(-50, 50), rng.randrange(-9, 99)) for seq in range(number * 100, number * 100 + 100)] for number in range(3)]
    batches[1] += batches[0][50:60] + batches[1][:9]
    one_by_one = st.fold_group("key", (0, 0, 0, None), st.apply_once(st.add_transaction), ["count", "balance", "time_ms"])

    def run(fold, batches):
        kept, written = KeyState(), []
        for rows in batches:
            frames = [pd.DataFrame(part, columns=["seq", "key", "amount", "now_ms"]) for part in (rows[60:], rows[:60]) if part]
            written.append(sorted(row for out in fold((0,), iter(frames), kept) for row in out.itertuples(index=False, name=None)))
        return written, sorted(zip(*kept.get))

    huge = [[(1, "a", 1 << 62, 5), (2, "b", 1, 5)], [(3, "a", (1 << 62) - 1, 6)]]
    assert run(st.add_transactions, huge) == run(one_by_one, huge)
    want = run(one_by_one, batches)
    monkeypatch.delattr(st, "add_transaction")
    assert run(st.add_transactions, batches) == want


def by_column_and_by_record(fold, columns, key, start, step, out, batches):
    """What a fold on whole columns writes and keeps, and what one step for each record does. Made-up batches."""
    results = []
    for one in (fold, st.fold_group(key, start, step, out)):
        kept, written = KeyState(), []
        for rows in batches:
            frames = [pd.DataFrame(part, columns=columns) for part in (rows[9:], rows[:9])]
            found = [row for frame in one((0,), iter(frames), kept) for row in frame[["seq", key, *out]].itertuples(index=False, name=None)]
            written.append(sorted(tuple(None if pd.isna(v) else v for v in row) for row in found))
        results.append((written, sorted(zip(*kept.get), key=repr)))
    return results


def made_up_batches(record):
    """Records of three batches, with copies in the same and in the next batch; the last batch comes before its turn."""
    first, second, third = ([record(seq) for seq in range(at, at + 50)] for at in (0, 50, 100))
    return [first + first[:5], third + first[20:30], second + third[40:]]


def test_purchases_are_enriched_by_column():
    rng = random.Random(3)

    def step(kept, record):
        changed, profile, bought = kept
        last = changed if record.is_profile else bought
        if last is not None and record.seq <= last:
            return kept, []
        if record.is_profile:
            return (record.seq, record.value if isinstance(record.value, str) else None, bought), []
        text = f"Purchase={record.value}, User Info" + ("=null" if profile is None else f"[{profile}]")
        return (changed, profile, record.seq), [("left", text)] + [("inner", text)] * (profile is not None)

    batches = made_up_batches(lambda seq: (seq, rng.choice("abcde"), *rng.choice([("tier 1", True), ("tier 2", True), (None, True), ("tea", False), ("cup", False)])))
    got, want = by_column_and_by_record(
        st.enrich_purchases, ["seq", "key", "value", "is_profile"], "key", (None, None, None), step, ["sink", "value"], batches)
    assert got == want


def test_colour_changes_are_found_by_column():
    rng = random.Random(4)

    def step(kept, record):
        color, last_seq = kept
        if last_seq is not None and record.seq <= last_seq:
            return kept, []
        return (record.color, record.seq), [(0, color, -1)] * (color is not None) + [(1, record.color, 1)]

    batches = made_up_batches(lambda seq: (seq, rng.choice("abcde"), rng.choice(["red", "blue"])))
    got, want = by_column_and_by_record(st.choice_deltas, ["seq", "user", "color"], "user", (None, None), step, ["step", "color", "delta"], batches)
    assert got == want


def test_latest_profiles_are_found_by_column():
    """Made-up user records: a batch keeps and writes the last record of each user, unless a later one is known."""
    kept, written = KeyState(), []
    for rows in ([(3, "a", "x"), (1, "a", "y"), (2, "b", None)], [(2, "a", "z"), (2, "b", None)], [(4, "b", "v"), (5, "a", None), (5, "a", None)]):
        frames = iter([pd.DataFrame(rows, columns=["seq", "key", "value"])])
        written.append(sorted((r.seq, r.key, r.live) for out in st.latest_profiles((0,), frames, kept) for r in out.itertuples()))
    assert written == [[(2, "b", False), (3, "a", True)], [], [(4, "b", True), (5, "a", False)]]
    assert sorted(zip(*kept.get)) == [("a", 5, True), ("b", 4, True)]
