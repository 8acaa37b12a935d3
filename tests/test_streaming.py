"""Streaming jobs equal their batch forms, across batch boundaries, a stop
and restart from the checkpoint, and a batch retried after a failure."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from keyflow import streaming as S
from keyflow.plans import bank, colors, text, users
from keyflow.sources import BatchDirectorySink, read_log_stream

from .conftest import sorted_rows
from .test_jobs import PURCHASES, TRANSACTIONS, USERS, VOTES, log


def stage(df, path, batches):
    """Append each list of seqs as its own file, in order."""
    for seqs in batches:
        df.where(F.col("seq").isin(seqs)).coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.05)


def replay(spark, df, path, first, second, start):
    """Run on the first batches, stop, add the rest and restart."""
    stage(df, path, first)
    start(read_log_stream(spark, path, max_files_per_trigger=1))
    stage(df, path, second)
    start(read_log_stream(spark, path, max_files_per_trigger=1))


def wait(queries):
    for q in queries:
        q.awaitTermination()


@pytest.mark.parametrize(
    "first,second",
    [
        # Record 2 is delivered in the first and in the last batch.
        ([[1, 2], [3]], [[4], [5, 2]]),
        ([[1]], [[2, 3, 4, 5]]),
        ([[1, 2, 3, 4, 5]], [[2]]),
    ],
)
def test_word_count_stream_counts_copies_once(spark, run, first, second):
    lines = log(spark, [(1, None, "a b a"), (2, None, "B c"), (3, None, None), (4, None, ""),
                        (5, None, "a  "), (2, None, "B c")])
    replay(spark, lines, f"{run}/src", first, second,
           lambda s: wait(S.start_word_count(spark, s, f"{run}/out", f"{run}/ckpt")))
    assert sorted_rows(S.current_word_counts(spark, f"{run}/out").collect()) == sorted_rows(
        text.count_words(lines).collect())
    assert [r.seq for r in spark.read.parquet(f"{run}/out/rejected").collect()] == [3]


class FailOnce:
    """Raises after writing batch ``n`` the first time (a made-up failure)."""

    def __init__(self, inner, n):
        self.inner, self.n, self.failed = inner, n, False

    def __call__(self, df, batch_id):
        self.inner(df, batch_id)
        if batch_id == self.n and not self.failed:
            self.failed = True
            raise RuntimeError("made-up failure after the write")


def test_balance_stream_exactly_once_with_retry(spark, run):
    txs = log(spark, TRANSACTIONS)
    sink = FailOnce(BatchDirectorySink(f"{run}/out/running"), 1)

    def start(stream):
        try:
            wait(S.start_account_balances(spark, stream, f"{run}/out", f"{run}/ckpt", sink=sink))
        except Exception:
            wait(S.start_account_balances(spark, read_log_stream(spark, f"{run}/src", max_files_per_trigger=1),
                                          f"{run}/out", f"{run}/ckpt", sink=sink))

    replay(spark, txs, f"{run}/src", [[1, 2, 3], [4, 5, 6, 7]], [[8, 9, 10, 11, 12, 13], [14, 15, 1]], start)
    assert sink.failed
    expected = bank.running_balances(bank.valid_transactions(txs, distinct=False))
    assert sorted_rows(S.running_balances_written(spark, f"{run}/out").collect()) == sorted_rows(expected.collect())
    current = sorted_rows(S.current_balances(spark, f"{run}/out").collect())
    assert current == sorted_rows(bank.balances(bank.valid_transactions(txs)).collect())
    assert sorted_rows(S.balances_from_state(spark, f"{run}/ckpt").collect()) == current


def test_user_snapshot_stream_ignores_stale_records(spark, run):
    profiles = log(spark, USERS + [(13, "alice", "First=Al")])
    # Later records arrive first: 6 and 12 (deletes) before 5 and 9, and 8 before 3.
    first, second = [[6, 8], [12, 13]], [[5, 3], [9]]
    replay(spark, profiles, f"{run}/src", first, second,
           lambda s: S.start_user_snapshot(spark, s, f"{run}/out", f"{run}/ckpt").awaitTermination())
    assert sorted_rows(S.live_users(spark, f"{run}/out").collect()) == sorted_rows(
        users.snapshot(profiles).collect())


def test_colour_streams_equal_batch(spark, run):
    votes = log(spark, [(s, None, v) for s, v in VOTES])
    seqs = sorted({s for s, _ in VOTES})

    def start(stream):
        wait(S.start_staged_choices(spark, stream, f"{run}/staged", f"{run}/rej", f"{run}/ckpt/staged"))
        S.start_color_tally(spark, f"{run}/staged", f"{run}/tally", f"{run}/ckpt/tally").awaitTermination()
        S.start_color_deltas(spark, f"{run}/staged", f"{run}/deltas", f"{run}/ckpt/deltas").awaitTermination()
        S.start_color_changelog(spark, f"{run}/deltas", f"{run}/log", f"{run}/ckpt/log").awaitTermination()

    replay(spark, votes, f"{run}/src", [seqs[:3], seqs[3:6]], [seqs[6:10], seqs[10:]], start)
    chosen = colors.choices(votes, distinct=False)
    assert sorted_rows(S.current_tally(spark, f"{run}/tally").collect()) == sorted_rows(colors.tally(chosen).collect())
    changelog = spark.read.parquet(f"{run}/log").select("seq", "step", "color", "count")
    assert sorted_rows(changelog.collect()) == sorted_rows(colors.tally_changelog(chosen).collect())


def test_colour_changelog_counts_without_a_group_per_colour(spark, run):
    """No operator gathers a colour's deltas, counts carry over batches, and repeated deltas count once."""
    for rows in ([(1, 0, "a", "red", 1), (2, 0, "b", "red", 1)], [(2, 0, "b", "red", 1), (3, 0, "a", "red", -1), (3, 1, "a", "blue", 1)], [(4, 0, "c", "red", 1)]):
        spark.createDataFrame(rows, "seq long, step int, user string, color string, delta long").coalesce(1).write.mode("append").parquet(f"{run}/deltas")
        query = S.start_color_changelog(spark, f"{run}/deltas", f"{run}/log", f"{run}/ckpt")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
    written = spark.read.parquet(f"{run}/log").select("seq", "step", "color", "count")
    assert sorted_rows(written.collect()) == [(1, 0, "red", 1), (2, 0, "red", 2), (3, 0, "red", 1), (3, 1, "blue", 1), (4, 0, "red", 2)]


def test_enrichment_stream_equals_batch(spark, run):
    profiles, buys = log(spark, USERS), log(spark, PURCHASES)
    # Purchase 4 is delivered again after the restart.
    ranges = [[1, 2, 3], [4, 5, 6], [7, 8, 9], [4, *range(10, 18)]]
    for half in (ranges[:2], ranges[2:]):
        stage(buys, f"{run}/buys", half)
        stage(profiles, f"{run}/users", half)
        S.start_enrichment(
            spark,
            read_log_stream(spark, f"{run}/buys", max_files_per_trigger=1),
            read_log_stream(spark, f"{run}/users", max_files_per_trigger=1),
            f"{run}/out", f"{run}/ckpt",
        ).awaitTermination()
    expected = users.enrichment_sinks(users.enrich_as_of(buys, profiles))
    assert sorted_rows(S.enrichment_written(spark, f"{run}/out").collect()) == sorted_rows(expected.collect())


def test_stream_runner_colour_changelog(spark, run):
    from keyflow.stream import start

    votes = log(spark, [(s, None, v) for s, v in VOTES])
    stage(votes, f"{run}/src", [[s for s, _ in VOTES]])
    for q in start(spark, "color_changelog", f"{run}/src", f"{run}/out", f"{run}/ckpt"):
        q.awaitTermination()
    chosen = colors.choices(votes, distinct=False)
    written = spark.read.parquet(f"{run}/out/changelog").select("seq", "step", "color", "count")
    assert sorted_rows(written.collect()) == sorted_rows(colors.tally_changelog(chosen).collect())


class KeyState:
    """Stands in for one key's state between batches."""

    exists, value = False, None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.exists, self.value = True, value


def test_purchase_delivered_in_two_batches_is_written_once():
    import pandas as pd

    from keyflow.streaming.state import enrich_in_order

    batch = lambda *rows: iter([pd.DataFrame(rows, columns=["seq", "value", "is_profile"])])
    state = KeyState()
    written = [list(enrich_in_order(("mara",), b, state)) for b in (
        batch((1, "First=Mara", True), (2, "Lantern (2)", False)), batch((2, "Lantern (2)", False)), batch((2, "Lantern (2)", False), (3, "Tea Kettle (1)", False)))]
    seqs = [sorted(x for out in frames for x in out[out.sink == "left"].seq) for frames in written]
    assert seqs == [[2], [], [3]]
