"""Prepares a document corpus for training, from raw documents to packed tokens.

``run`` applies the stages in order to the ``documents`` table of a folder. Each
stage takes the documents that the one before it kept and is written to the
shared checkpoint folder, so a lost executor costs one stage's partitions, not
the whole run. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import byte_bpe, decontamination, exact_dedup, simhash, toxicity
from keyflow.llm.graph import saved, written
from keyflow.llm.text import read_table
from keyflow.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents whose toxicity, learnt from the folder's ``labels``, is below 0.5. Null texts score as empty ones."""
    model = toxicity.learn(docs, read_table(spark, tables, "labels"))
    return docs.filter(toxicity.toxicity("text", model) < 0.5)


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """The documents with two more columns, and their names, which ``docs`` does not use.

    The first is a key, different in each row. By the second the survivor of a group
    is chosen: the smallest ``doc_id``, null last, then the smallest key. The rows are
    written, so that keys stay when a task is repeated."""
    key, place = (name + "_" * max(map(len, docs.columns)) for name in ("key", "place"))
    keyed = written(docs.withColumn(key, F.monotonically_increasing_id()))
    return keyed.withColumn(place, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key"))), key, place


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one row of each group of equal texts. Null texts count as empty, repeated rows as copies."""
    rows, key, place = with_row_keys(docs)
    dropped = exact_dedup.exact_duplicates(rows, id_col=place).filter("not kept").select(F.col(place)["key"].alias(key))
    return rows.join(dropped, key, "left_anti").drop(key, place)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the row with the smallest id of each component of near duplicates. Texts without words are near duplicates of
    one another."""
    rows, key, place = with_row_keys(docs)
    groups = simhash.near_duplicates(rows, shingle=3, distance=3, id_col=key).select(key, "component_id")
    # Most components are one row, named by its own key. Only the others need their documents' ids.
    joined = groups.filter(F.col(key) != F.col("component_id"))
    members = joined.union(joined.select(F.col("component_id").alias(key), "component_id").distinct())
    members = saved(rows.select(key, F.col(place).alias("place")).join(members, key))
    survivors = members.groupBy("component_id").agg(F.min("place")["key"].alias(key))
    return rows.join(members.join(survivors, key, "left_anti").select(key), key, "left_anti").drop(key, place)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents without any ten-word window of the folder's ``benchmark`` items. Null texts have none and stay."""
    found = decontamination.find_leaks(docs, read_table(spark, tables, "benchmark"), window=10)
    return found.filter(F.size("hits") == 0).select("doc.*")


def tokenise(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with their packed token ids, checked by decoding them again. Null texts have no ids."""
    encoded = byte_bpe.encode_documents(docs)
    exact = byte_bpe.ByteBpe(spark).decode("ids").eqNullSafe(F.coalesce("text", F.lit("")))
    return encoded.withColumn("round_trip", exact).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents of the folder and returns the tokenised corpus."""
    docs, folder = read_table(spark, tables, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
