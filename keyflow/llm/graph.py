"""Connected components of very large link tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that all executors share.

    It is ``spark.checkpoint.dir``; a session without one gets a folder below
    its warehouse."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        own = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", own))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared folder. It keeps its partitioning, which saves later joins a shuffle."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as Parquet, which takes far less room than a checkpoint."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for each node of the links ``(a, b)``.

    Each round takes the smallest label among a node's neighbours, then the
    label of that label, so long chains shrink quickly. Rounds are written to
    the checkpoint folder and end when no label changes."""
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = saved(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component")).withColumnRenamed("a", "node"))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.least("component", "near").alias("lower"), "component")
        of_label = labels.select(F.col("node").alias("lower"), F.col("component").alias("next"))
        after = saved(lower.join(of_label, "lower").select("node", F.least("lower", "next").alias("component"), F.col("component").alias("before")))
        labels = after.select("node", "component")
        if after.filter("component <> before").isEmpty():
            return labels
