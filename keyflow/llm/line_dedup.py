"""Removes lines that repeat, three in a row, what stands elsewhere already.

Every three consecutive lines are one window, known by its hash. The first
occurrence of a window in the order of document id and position stays; all
lines that later occurrences cover are removed. Single repeated lines, such as
headings, are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.text import let, read_table, up_to, whole_text

WINDOW = 3


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``text`` without repeated lines, ``n_lines`` and ``n_removed``.

    Lines end at line feeds and compare exactly. Windows of blank lines only do
    not count, so spacing stays. When one line fills a window and more, its first
    line stays. Texts of fewer than three lines stay as they are; null counts as
    empty. Null ids come last in the order. Rows that repeat an id with the same
    text are one document and get the same result. An empty table gives an empty
    one."""
    text = whole_text(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), F.split(text, "\n").alias("lines"))

    def window(lines, i):
        three = [F.get(lines, i + n) for n in range(WINDOW)]
        blank = F.length(F.trim(F.concat(*three))) == 0
        return F.when(~blank, F.struct(i.alias("at"), F.xxhash64(*three).alias("high"), F.xxhash64(*three[::-1], F.lit(1)).alias("low")))

    windows = let(F.col("lines"), lambda lines: up_to(F.size(lines) - WINDOW, lambda at: F.transform(at, lambda i: window(lines, i))))
    seen = rows.select("id", "version", F.explode(F.array_compact(windows)).alias("w")).select("id", "version", "w.*")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "version", "at")
    first = seen.groupBy("high", "low").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).filter("times > 1")
    later = (
        seen.join(first, ["high", "low"])
        .filter(place > F.col("first"))
        .groupBy(F.col("id").alias("of_id"), F.col("version").alias("of_version"))
        .agg(F.collect_set("at").alias("repeats"))
    )
    covered = F.flatten(F.transform("repeats", lambda i: F.sequence(i, i + WINDOW - 1)))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), covered)
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    kept = F.when(F.col("repeats").isNull(), F.col("lines")).otherwise(
        let(F.col("lines"), lambda lines: F.transform(left, lambda i: F.get(lines, i)))
    )
    return (
        rows.join(later, same, "left")
        .select(F.col("id").alias(id_col), "lines", kept.alias("kept"))
        .select(
            id_col,
            F.array_join("kept", "\n").alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
        )
    )


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of the folder without repeated runs of lines."""
    return remove_repeated_lines(read_table(spark, tables, "documents"))
