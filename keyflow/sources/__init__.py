"""Reading raw keyed logs and writing job output."""

from keyflow.sources.logs import (
    LOG_SCHEMA,
    PARTITIONED_LOG_SCHEMA,
    distinct_records,
    read_log,
    read_log_stream,
    read_partitioned_log,
    table_path,
)
from keyflow.sources.published import read_published, register_published_table
from keyflow.sources.sinks import (
    BatchDirectorySink,
    read_batch_directory,
    read_log_once,
    to_kafka_records,
    write_keyed_log,
    write_table,
)

__all__ = [
    "LOG_SCHEMA",
    "PARTITIONED_LOG_SCHEMA",
    "BatchDirectorySink",
    "distinct_records",
    "read_batch_directory",
    "read_log",
    "read_log_once",
    "read_log_stream",
    "read_partitioned_log",
    "read_published",
    "register_published_table",
    "table_path",
    "to_kafka_records",
    "write_keyed_log",
    "write_table",
]
