"""Finds benchmark passages in documents by winnowing.

Both sides are cut into words and hashed in grams of five. Of every six
consecutive grams the smallest hash is kept, so any ten words that a document
shares with a benchmark item leave at least one common fingerprint. Common
fingerprints fix where the item would lie in the document; there the words
themselves are compared and the hit extended over every window that agrees.

Items shorter than a window are one window. Grams and windows of their length
give them the same guarantee.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.text import let, read_table, up_to, whole_text, word_grams, words

WINDOW = 10
GRAM = 5


def fingerprints(hashes: Column, span: int) -> Column:
    """An array of ``(span, hash, at)`` such that any ``span`` equal words of two texts leave a common hash."""
    gram = min(span, GRAM)
    window = span - gram + 1

    def keep(grams: Column) -> Column:
        every = lambda at: F.transform(at, lambda i: F.struct(F.lit(span).alias("span"), F.get(grams, i).alias("hash"), i.alias("at")))
        if window == 1:
            return up_to(F.size(grams) - 1, every)
        # A gram is kept if it is the smallest of any window that holds it.
        least = up_to(F.size(grams) - window, lambda at: F.transform(at, lambda i: F.least(*(F.get(grams, i + n) for n in range(window)))))
        kept = lambda least: up_to(
            F.size(grams) - 1,
            lambda at: every(F.filter(at, lambda i: F.get(grams, i) == F.greatest(*(F.get(least, i - n) for n in range(window))))),
        )
        return let(least, kept)

    return let(word_grams(hashes, gram), keep)


def all_fingerprints(words_col: Column, spans: list[int]) -> Column:
    empty = F.array().cast("array<struct<span: int, hash: bigint, at: int>>")
    hashes = F.transform(words_col, lambda w: F.xxhash64(w))
    return let(hashes, lambda h: F.concat(*(F.coalesce(fingerprints(h, s), empty) for s in spans)))


def matches(words_col: Column, places: Column, window: int) -> Column:
    """For each place of an item, the item and the word positions covered by its windows that occur there."""

    def extend(place: Column) -> Column:
        item, shift = place["words"], place["shift"]
        length = F.least(F.size(item), F.lit(window))
        starts = F.filter(
            F.sequence(F.lit(0), F.size(item) - length),
            lambda s: (s + shift >= 0) & (F.slice(words_col, F.greatest(s + shift, F.lit(0)) + 1, length) == F.slice(item, s + 1, length)),
        )
        covered = F.flatten(F.transform(starts, lambda s: F.sequence(s + shift, s + shift + length - 1)))
        return F.struct(place["item"].alias("item"), F.array_distinct(covered).alias("covered"))

    return F.filter(F.transform(places, extend), lambda m: F.size(m["covered"]) > 0)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc``, the row itself, with ``n_words``, ``hits`` (the positions of words inside
    benchmark windows) and ``items`` (the ids of items with such windows, as sorted strings).

    Null texts have no words. Items without words match nothing and items with a
    null id count as hits without being listed. Documents may repeat ids or have
    none: each row is judged by its own text. With an empty benchmark nothing is
    hit; an empty ``docs`` gives an empty result."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(whole_text(item_text_col)).alias("words")).filter(F.size("words") > 0)
    # At most ``window`` different values, whatever the size of the benchmark.
    spans = sorted(r.span for r in items.select(F.least(F.size("words"), F.lit(window)).alias("span")).distinct().collect())
    text = whole_text(text_col)
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))

    seeds = rows.select("id", "version", F.inline(all_fingerprints(words(F.col("text")), spans or [window])))
    item_span = F.least(F.size("words"), F.lit(window))
    item_seeds = items.select("item", "words", item_span.alias("own"), F.inline(all_fingerprints(F.col("words"), spans or [window]))).filter("span = own")
    places = (
        seeds.join(item_seeds.withColumnRenamed("at", "item_at"), ["span", "hash"])
        .groupBy("id", "version")
        .agg(F.collect_set(F.struct("item", "words", (F.col("at") - F.col("item_at")).alias("shift"))).alias("places"))
        .withColumnsRenamed({"id": "hit_id", "version": "hit_version"})
    )
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version"))
    found = F.when(F.col("places").isNotNull(), let(F.col("words"), lambda w: matches(w, F.col("places"), window)))
    return (
        rows.join(places, same, "left")
        .select("doc", "places", words(F.col("text")).alias("words"))
        .select("doc", F.size("words").cast("long").alias("n_words"), found.alias("found"))
        .select(
            "doc",
            "n_words",
            F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.col("found.covered")))), F.array().cast("array<int>")).alias("hits"),
            F.coalesce(F.array_sort(F.array_distinct(F.array_compact("found.item"))), F.array().cast("array<string>")).alias("items"),
        )
    )


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document of the folder is text of its ``benchmark`` table, and from which items."""
    found = find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), window=10)
    return found.select(
        "doc.doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
