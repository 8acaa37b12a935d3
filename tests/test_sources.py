"""Log reading and writing: schemas, copies, Kafka record mapping, sinks."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from keyflow.session import fresh_dir
from keyflow.sources import BatchDirectorySink, distinct_records, read_batch_directory, to_kafka_records
from keyflow.sources.logs import LOG_SCHEMA
from keyflow.streaming import kafka_to_log

T0 = datetime.datetime(2026, 3, 2)


def test_kafka_records_round_trip_to_log(spark):
    # Made up for the test: rows shaped like the Kafka source's output.
    raw = spark.createDataFrame(
        [(b"ann", "{\"amount\":1}".encode(), "tx", 0, 7, T0), (None, None, "tx", 1024, 7, T0),
         ("né".encode(), b"x", "tx", 0, 8, T0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    log = kafka_to_log(raw)
    assert log.schema.simpleString() == "struct<seq:bigint,ts:timestamp,key:string,value:string>"
    got = sorted(tuple(r) for r in log.select("seq", "key", "value").collect())
    assert got == [(7 << 20, "ann", '{"amount":1}'), ((7 << 20) + 1024, None, None), (8 << 20, "né", "x")]
    back = to_kafka_records(log).collect()
    assert {bytes(r.headers[0].value) for r in back} == {str(n).encode() for n in (7 << 20, (7 << 20) + 1024, 8 << 20)}
    assert sorted((bytes(r.key) if r.key else None) for r in back if r.key) == [b"ann", "né".encode()]


def test_distinct_records_keeps_one_copy(spark):
    rows = [(1, T0, "a", "x"), (1, T0, "a", "x"), (2, T0, "a", "x"), (3, T0, None, None), (3, T0, None, None)]
    df = spark.createDataFrame(rows, LOG_SCHEMA)
    assert sorted(r.seq for r in distinct_records(df).collect()) == [1, 2, 3]


def test_batch_directory_sink_overwrites_a_retried_batch(spark):
    path = fresh_dir(spark, "test-sink")
    sink = BatchDirectorySink(path)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count long")
    retry = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count long")
    sink(first, 0)
    sink(retry, 0)
    sink(spark.createDataFrame([("a", 3)], "word string, count long"), 1)
    rows = read_batch_directory(spark, path, first.schema).orderBy("batch", "word").collect()
    assert [(r.batch, r.word, r["count"]) for r in rows] == [(0, "a", 1), (0, "b", 2), (1, "a", 3)]
