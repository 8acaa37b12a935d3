"""A table whose batches appear whole or not at all.

Tasks write Parquet files below ``<path>/files``. Once all of them have finished,
one small list of those files is put into ``<path>/batches``, and only listed files
belong to the table. A batch that fails halfway therefore leaves nothing to see,
readers never meet half a batch, and the retry of a batch that was already
published adds nothing. Unlike a folder that is overwritten for each batch,
published files are never replaced, so running readers keep their files.

    register_published_table(spark)
    stream.writeStream.format("published").option("path", path).option("checkpointLocation", ckpt).start()
    read_published(spark, path)

``path`` is a folder that all executors share: an absolute path or any address
that Arrow's file systems open.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, WriterCommitMessage

# Ship the writer with each query instead of requiring the package on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTED = "file string, rows long"


@dataclass
class WrittenFile(WriterCommitMessage):
    """What a task reports of its file; ``name`` is None if it had no rows."""

    name: str | None
    rows: int


class _Files:
    """Writes, publishes and withdraws the files of one table."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _open(self) -> tuple[pa.fs.FileSystem, str]:
        return pa.fs.FileSystem.from_uri(self.path)

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFile:
        """One file for a task, written batch by batch."""
        system, root = self._open()
        name, rows, writer = f"{uuid.uuid4().hex}.parquet", 0, None
        system.create_dir(f"{root}/files", recursive=True)
        try:
            for batch in batches:
                if batch.num_rows:
                    writer = writer or pa.parquet.ParquetWriter(f"{root}/files/{name}", batch.schema, filesystem=system)
                    writer.write_batch(batch)
                    rows += batch.num_rows
        finally:
            if writer:
                writer.close()
        return WrittenFile(name if writer else None, rows)

    def publish(self, written: list[WrittenFile | None], batch: str) -> None:
        """List the files under the batch's name, in one step. If an earlier attempt got that far, its files stay and these go."""
        system, root = self._open()
        target = f"{root}/batches/{batch}.json"
        if system.get_file_info(target).type != pa.fs.FileType.NotFound:
            return self.withdraw(written)
        system.create_dir(f"{root}/batches", recursive=True)
        # Readers skip names that begin with an underscore.
        draft = f"{root}/batches/_{uuid.uuid4().hex}"
        with system.open_output_stream(draft) as out:
            for file in written:
                if file and file.name:
                    out.write(json.dumps({"file": file.name, "rows": file.rows}).encode() + b"\n")
        system.move(draft, target)

    def withdraw(self, written: list[WrittenFile | None]) -> None:
        """Remove the files that these tasks wrote; those of tasks that died stay unlisted."""
        system, root = self._open()
        for file in written:
            if file and file.name:
                system.delete_file(f"{root}/files/{file.name}")


class _BatchWriter(DataSourceArrowWriter):
    def __init__(self, path: str, batch: str):
        self.files, self.batch = _Files(path), batch

    def write(self, iterator):
        return self.files.write(iterator)

    def commit(self, messages):
        self.files.publish(messages, self.batch)

    def abort(self, messages):
        self.files.withdraw(messages)


class _StreamWriter(DataSourceStreamArrowWriter):
    def __init__(self, path: str):
        self.files = _Files(path)

    def write(self, iterator):
        return self.files.write(iterator)

    def commit(self, messages, batchId):
        self.files.publish(messages, f"stream-{batchId}")

    def abort(self, messages, batchId):
        self.files.withdraw(messages)


class PublishedTable(DataSource):
    """The ``published`` format. Options: ``path``, and for batch writes ``batch``, a name under which rows are published at most once."""

    @classmethod
    def name(cls) -> str:
        return "published"

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("a published table only grows; write with mode append")
        return _BatchWriter(self.options["path"], self.options.get("batch") or uuid.uuid4().hex)

    def streamWriter(self, schema: T.StructType, overwrite: bool) -> DataSourceStreamArrowWriter:
        return _StreamWriter(self.options["path"])


def register_published_table(spark: SparkSession) -> None:
    """Make the ``published`` format known to the session."""
    spark.dataSource.register(PublishedTable)


def read_published(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All rows of the published batches."""
    root = path.rstrip("/")
    listed = spark.read.schema(LISTED).json(f"{root}/batches").select(F.col("file").alias("_file"))
    rows = spark.read.schema(schema).parquet(f"{root}/files")
    return rows.withColumn("_file", F.col("_metadata.file_name")).join(listed, "_file", "left_semi").drop("_file")
