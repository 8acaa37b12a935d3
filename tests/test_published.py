"""Published tables show whole batches only, each of them once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyflow import streaming as S
from keyflow.plans import bank
from keyflow.sources import read_log_stream, read_published, register_published_table

from .conftest import sorted_rows
from .test_jobs import TRANSACTIONS, log
from .test_streaming import replay, stage

ROWS = "id long, word string, at timestamp"


def some_rows(spark, n, parts=4):
    return spark.range(0, n, 1, parts).select("id", F.concat(F.lit("w"), "id").alias("word"), F.timestamp_seconds("id").alias("at"))


def fail_if(flag):
    """Passes ids on, but fails at id 7 while the file ``flag`` exists. The failure is made up for the test."""

    @F.udf("long")
    def check(i):
        if i == 7 and os.path.exists(flag):
            raise RuntimeError("made-up failure in one task")
        return i

    return check


def test_batch_with_a_name_is_published_once(spark, run):
    register_published_table(spark)
    for name in ("monday", "monday", "tuesday"):
        some_rows(spark, 10).write.format("published").mode("append").option("path", f"{run}/t").option("batch", name).save()
    assert sorted_rows(read_published(spark, f"{run}/t", ROWS).collect()) == sorted_rows(some_rows(spark, 10).collect() * 2)
    # The repeated batch took its own files away again.
    assert spark.read.schema(ROWS).parquet(f"{run}/t/files").count() == 20


def test_empty_batches_and_overwriting(spark, run):
    register_published_table(spark)
    some_rows(spark, 0).write.format("published").mode("append").option("path", f"{run}/t").save()
    assert read_published(spark, f"{run}/t", ROWS).collect() == []
    with pytest.raises(Exception, match="only grows"):
        some_rows(spark, 1).write.format("published").mode("overwrite").option("path", f"{run}/t").save()


def test_stream_batch_that_fails_halfway_shows_nothing_and_is_retried_once(spark, run):
    register_published_table(spark)
    flag = f"{run}/broken"
    some_rows(spark, 5, 2).write.parquet(f"{run}/src")

    def start():
        rows = spark.readStream.schema(ROWS).parquet(f"{run}/src")
        checked = rows.withColumn("id", fail_if(flag)("id"))
        writer = checked.writeStream.format("published").option("path", f"{run}/t").option("checkpointLocation", f"{run}/ckpt")
        writer.trigger(availableNow=True).start().awaitTermination()

    start()
    some_rows(spark, 10).where("id >= 5").write.mode("append").parquet(f"{run}/src")
    open(flag, "w").close()
    with pytest.raises(Exception, match="made-up failure"):
        start()
    assert sorted(r.id for r in read_published(spark, f"{run}/t", ROWS).collect()) == list(range(5))
    os.remove(flag)
    start()
    assert sorted_rows(read_published(spark, f"{run}/t", ROWS).collect()) == sorted_rows(some_rows(spark, 10).collect())


def test_published_balance_updates_equal_the_batch_job(spark, run):
    transactions = log(spark, TRANSACTIONS)
    seqs = [s for s, *_ in TRANSACTIONS]
    replay(spark, transactions, f"{run}/src", [seqs[:5]], [seqs[5:9], seqs[9:]],
           lambda s: S.start_published_balance_updates(spark, s, f"{run}/t", f"{run}/ckpt").awaitTermination())
    written = read_published(spark, f"{run}/t", "seq long, key string, value string")
    S.start_balance_updates_to_log(spark, read_log_stream(spark, f"{run}/src", 1), f"{run}/log", f"{run}/other").awaitTermination()
    assert written.count() > 5
    assert sorted_rows(written.collect()) == sorted_rows(S.updates_from_log(spark, f"{run}/log").collect())


def money(seq, who, amount):
    return seq, who, f'{{"name":"{who}","amount":{amount},"now":"2026-03-02T00:00:{seq:02d}Z"}}'


def test_changes_read_from_state_are_those_after_the_batch(spark, run):
    transactions = log(spark, [money(1, "ann", 5), money(2, "ben", 7), money(3, "ann", 1), money(4, "cy", 2), money(5, "ann", 4)])

    def start(stream):
        for query in S.start_account_balances(spark, stream, f"{run}/out", f"{run}/ckpt"):
            query.awaitTermination()

    # Batches 0 to 3; ann changes in 1, 2 and 3, ben never again after 0.
    replay(spark, transactions, f"{run}/src", [[1, 2], [3]], [[4], [5]], start)
    changed = lambda *batches: {(r.key, r["count"], r.balance, r.batch) for r in S.balance_changes_in_state(spark, f"{run}/ckpt", *batches).collect()}
    assert changed(0) == {("ann", 3, 10, 3), ("cy", 1, 2, 2)}
    assert changed(0, 1) == {("ann", 2, 6, 1)}
    everything = S.balance_changes_in_state(spark, f"{run}/ckpt", -1).drop("batch")
    assert sorted_rows(everything.collect()) == sorted_rows(bank.balances(bank.valid_transactions(transactions)).collect())


def test_late_transactions_are_told_from_copies(spark, run):
    transactions = log(spark, [money(1, "ann", 5), money(2, "ann", 7), money(3, "ann", 1), money(4, "ben", 2)])
    # 2 arrives after 3 and is passed over; 1 is delivered again.
    stage(transactions, f"{run}/src", [[1, 3], [2, 1, 4]])
    for query in S.start_account_balances(spark, read_log_stream(spark, f"{run}/src", 1), f"{run}/out", f"{run}/ckpt"):
        query.awaitTermination()
    assert S.passed_over_transactions(spark, transactions, f"{run}/out").collect() == [(2, "ann", 7)]
