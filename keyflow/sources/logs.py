"""Raw keyed logs as exported from a log store.

Every log has the same four columns. ``seq`` is the record's position in its
log; an at-least-once export can deliver a record more than once, and the
copies share their ``seq`` and every other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

#: Logs exported with their partitions: ``partition`` and ``position`` identify a record.
PARTITIONED_LOG_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.LongType(), False),
        T.StructField("position", T.LongType(), False),
        *LOG_SCHEMA.fields[1:],
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a log table in batch with the fixed log schema (no inference)."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(tables_dir, name))


def read_partitioned_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a log table that was exported with its partitions."""
    return spark.read.schema(PARTITIONED_LOG_SCHEMA).parquet(table_path(tables_dir, name))


def read_log_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of log Parquet files as a stream, oldest files first.

    Files are taken in modification order, so a producer that appends files
    in ``seq`` order delivers micro-batches in ``seq`` order.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per record: redelivered copies are one record.

    Copies agree in every column, and so in anything computed from them, so
    removing duplicate rows removes exactly the copies. This plans as a hash
    aggregate with partial deduplication before the shuffle, which is spread
    evenly by the row's hash. Callers narrow ``df`` to the columns they need
    first, so the shuffle moves as few bytes as possible.
    """
    return df.distinct()
