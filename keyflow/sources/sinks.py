"""Sinks: tables, keyed output logs and exactly-once streaming batch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a job result as a Parquet table."""
    df.write.mode(mode).parquet(path)


def to_kafka_records(df: DataFrame) -> DataFrame:
    """``key``/``value`` text as UTF-8 bytes (null stays null), with ``seq`` in
    a record header so readers can drop repeats."""
    return df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.array(
            F.struct(F.lit("seq").alias("key"), F.col("seq").cast("string").cast("binary").alias("value"))
        ).alias("headers"),
    )


def write_keyed_log(df: DataFrame, target: str, topic: str | None = None, **options: str) -> None:
    """Write ``key``/``value`` records to an output log.

    With ``topic`` the records go to Kafka (``kafka.bootstrap.servers`` in
    ``options``); otherwise ``target`` is a folder and the records are
    appended as Parquet. Extra columns such as ``seq`` travel along (in Kafka
    as a header) so readers can drop repeats of an at-least-once write.
    """
    if topic is not None:
        to_kafka_records(df).write.format("kafka").option("topic", topic).options(**options).save()
    else:
        df.write.mode("append").parquet(target)


def read_log_once(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an at-least-once output log, keeping one record per ``seq``."""
    return spark.read.schema(schema).parquet(path).dropDuplicates(["seq"])


class BatchDirectorySink:
    """``foreachBatch`` writer that makes each micro-batch's output idempotent.

    Batch ``n`` always lands in ``<path>/batch=<n>`` and overwrites whatever an
    earlier attempt of the same batch left there, so a batch that fails after
    writing and is retried replaces its own files instead of adding to them.
    Together with a replayable source and a checkpoint this gives exactly-once
    files.
    """

    def __init__(self, path: str, transform=None, partition_by: list[str] | None = None):
        self.path = path.rstrip("/")
        self.transform = transform
        self.partition_by = partition_by

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch) if self.transform else batch
        writer = out.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.path}/batch={batch_id}")


def read_batch_directory(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read everything a :class:`BatchDirectorySink` wrote; ``batch`` is a column."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType(), True)])
    return spark.read.schema(full).option("basePath", path).parquet(f"{path.rstrip('/')}/batch=*")
