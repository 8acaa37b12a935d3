"""Orders enriched with their buyers' profiles from two live partitioned logs.

The logs share no position and one may be read far ahead of the other, so an
order's right profile may arrive after the order. Every record is kept in a table
beside the checkpoint. A batch writes its new orders with the profiles known by
then, and writes earlier orders again whose profile turns out to be one that this
batch brought. The latest row of an order is therefore right as soon as both logs
have been read past it, however they are cut into batches.

A batch looks up only buyers that occur in it, by the same ordered scan as the
batch job, so a buyer with very many orders is spread over tasks. No watermark
drops late records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators import as_of_join, latest_by_key
from keyflow.plans.orders import order_records
from keyflow.plans.users import enrichment_text
from keyflow.sources import PARTITIONED_LOG_SCHEMA, BatchDirectorySink, read_batch_directory
from keyflow.streaming.jobs import AVAILABLE_NOW, _schema, _start

RECEIVED = "is_order boolean, partition long, position long, key string, value string, buyer string, at long"
WRITTEN = "partition long, position long, key string, buyer string, value string, matched boolean"


def read_partitioned_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of files of a log exported with its partitions as a stream."""
    reader = spark.readStream.schema(PARTITIONED_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def corrections(received: DataFrame, batch_id: int) -> DataFrame:
    """The rows that batch ``batch_id`` has to write, given all records received so far with the ``batch`` that brought them.

    A record delivered again belongs to the batch that brought it first."""
    columns = [c for c in received.columns if c != "batch"]
    buyers = received.where(F.col("batch") == batch_id).select("buyer").distinct()
    touched = received.join(buyers, "buyer", "left_semi").unionByName(received.where(F.col("buyer").isNull() & (F.col("batch") == batch_id)))
    records = touched.groupBy(*columns).agg(F.min("batch").alias("batch"))
    orders = records.where("is_order").drop("is_order")
    # Members' columns after ``at`` are in the order that settles equal times.
    members = records.where("not is_order").select("buyer", "at", "partition", "position", "value", "batch")
    matched = as_of_join(orders, members, "buyer", "at", include_equal=True)
    new = (F.col("batch") == batch_id) | F.coalesce(F.col("match.batch") == batch_id, F.lit(False))
    profile = F.col("match.value")
    return matched.where(new).select(
        "partition", "position", "key", "buyer", enrichment_text(F.col("value"), profile).alias("value"), profile.isNotNull().alias("matched")
    )


def start_order_enrichment(orders: DataFrame, members: DataFrame, out_dir: str, checkpoint_dir: str, *, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Enrich orders continuously; read the result with :func:`orders_written`."""
    received_dir = f"{checkpoint_dir}/received"
    changes = members.where(F.col("key").isNotNull()).select(
        F.lit(False).alias("is_order"), "partition", "position", F.lit(None).cast("string").alias("key"), "value", F.col("key").alias("buyer"), F.unix_micros("ts").alias("at")
    )

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        BatchDirectorySink(received_dir)(batch, batch_id)
        received = read_batch_directory(batch.sparkSession, received_dir, _schema(RECEIVED)).where(F.col("batch") <= batch_id)
        BatchDirectorySink(out_dir)(corrections(received, batch_id), batch_id)

    placed = order_records(orders, distinct=False).select(F.lit(True).alias("is_order"), "partition", "position", "key", "value", "buyer", "at")
    return _start(placed.unionByName(changes), None, checkpoint_dir, trigger, sink=enrich_batch)


def orders_written(spark: SparkSession, out_dir: str, *, matched_only: bool = False) -> DataFrame:
    """The latest row of every order, ``partition, position, key, buyer, value``; of matched orders only for the inner output."""
    latest = latest_by_key(read_batch_directory(spark, out_dir, _schema(WRITTEN)), ["partition", "position"], "batch")
    rows = latest.where("matched") if matched_only else latest
    return rows.select("partition", "position", "key", "buyer", "value")
