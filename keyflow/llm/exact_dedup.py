"""Exact duplicates: texts that are equal once white space is removed.

Rows meet by the 128-bit hash of their bare text. Inside a hash group the bare
texts themselves are grouped, so their bytes are compared and two texts that
share a hash stay apart. That grouping combines before the shuffle: a text
copied a billion times leaves each task as one row. Rows then find their group
again by narrow digests only, in a join whose hot groups adaptive execution
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.text import read_table, whole_text, without_space


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical without ASCII white space. Of equal texts
    the longest original stays, then the smallest id. A null text counts as
    empty, and all empty texts are equal. A null id is larger than any other.
    Rows that repeat an id with the same text are copies of one document: they
    count in ``group_size`` and share one decision. Other columns are ignored;
    an empty table gives an empty result."""
    text = whole_text(text_col)
    # Never null, so the join adds no null filter that would compute the digest a second time.
    digest = F.coalesce(F.sha2("bare", 256), F.lit(""))
    rows = (
        docs.select(F.col(id_col).alias("id"), F.char_length(text).alias("length"), without_space(text).alias("bare"))
        .withColumn("hash", F.md5("bare"))
        .withColumn("sha", digest)
    )
    best = F.struct(-F.col("length"), F.col("id").isNull(), F.col("id").alias("id"))
    groups = (
        rows.groupBy("hash", "bare")
        .agg(F.min(best)["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", digest.alias("sha"), "keep_id", "group_size")
    )
    return (
        rows.select("id", "hash", "sha")
        .join(groups, ["hash", "sha"])
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("sha").alias("text_sha256"),
        )
    )


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents of the folder are exact copies, and which copy stays."""
    return exact_duplicates(read_table(spark, tables, "documents"))
