"""Removes passages that an earlier document already has.

A repeat is a run of at least ``window`` words that also stands in a document
with a smaller id. Seeds find it: in every window the ten-word gram with the
smallest hash is the window's anchor, so equal windows have equal anchors at
the same place. Neighbouring windows share an anchor; the stretch of text they
span is its surroundings.

1. Equal anchors with equal surroundings: all their windows are repeats, except
   in the first document. Copies end here, with one row per anchor.
2. Equal anchors with different surroundings: the match is extended both ways as
   far as it goes, by comparing the windows around the anchor one by one. Only
   the first document of each kind of surroundings takes part.
3. Repeated windows are merged into maximal repeats and cut out of the text.

All grouping is by hashes and combines before the shuffle, so a passage that a
third of all documents share is one row per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.graph import written
from keyflow.llm.text import read_table, whole_text

WINDOW = 50
GRAM = 10
#: Any odd number works; its inverse undoes the position of a word in a sum.
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads sums over all bits, so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any run of a text's words, each from two prefix sums."""

    def __init__(self, text: bytes):
        self.words = text.split()
        n = len(self.words)
        word = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, n)
        power = lambda base: np.multiply.accumulate(np.append(np.uint64(1), np.full(n, base, np.uint64)))
        self.sums = np.append(np.uint64(0), np.add.accumulate(word * power(BASE)[:n]))
        self.back = power(pow(BASE, -1, 1 << 64))

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def anchors(hashes: Hashes, window: int) -> tuple[np.ndarray, ...]:
    """For each anchor: its hash, the hash of its surroundings, its first window and its number of windows."""
    windows = len(hashes.words) - window + 1
    if windows < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    at = np.arange(len(hashes.words) - GRAM + 1)
    grams = hashes.runs(at, at + GRAM)
    place = np.arange(windows) + np.lib.stride_tricks.sliding_window_view(grams, window - GRAM + 1).argmin(axis=1)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    count = np.diff(np.append(first, windows))
    return grams[place[first]], hashes.runs(first, first + count + window - 1), first, count


def positions(ranges: pa.Scalar) -> np.ndarray:
    """All window starts in a list of ``(start, count)``."""
    start, count = (ranges.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
    return np.repeat(start - np.append(0, count.cumsum()[:-1]), count) + np.arange(count.sum())


def nested(columns: dict[str, list[np.ndarray]], sizes: list[int], kinds: list[pa.DataType]) -> pa.Array:
    """An array of lists of structs from the columns of each list."""
    parts = [pa.array(np.concatenate(v).astype(k.to_pandas_dtype()) if v else [], k) for v, k in zip(columns.values(), kinds)]
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.StructArray.from_arrays(parts, list(columns)))


def find_anchors(window: int):
    @F.arrow_udf("array<struct<anchor: long, around: long, start: int, count: int>>")
    def found(texts: pa.Array) -> pa.Array:
        each = [anchors(Hashes(x.as_py()), window) for x in texts]
        columns = dict(zip(("anchor", "around", "start", "count"), map(list, zip(*each)) if each else [[]] * 4))
        columns |= {k: [a.view(np.int64) for a in columns[k]] for k in ("anchor", "around")}
        return nested(columns, [len(e[0]) for e in each], [pa.int64(), pa.int64(), pa.int32(), pa.int32()])

    return found


def hash_windows(window: int):
    @F.arrow_udf("array<struct<start: int, high: long, low: int>>")
    def hashed(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        columns: dict[str, list] = {"start": [], "high": [], "low": []}
        for text, wanted in zip(texts, ranges):
            hashes, start = Hashes(text.as_py()), positions(wanted)
            high = hashes.runs(start, start + window)
            halves = hashes.runs(start, start + window // 2)
            for name, value in zip(columns, (start, high.view(np.int64), (halves & np.uint64(0x7FFFFFFF)))):
                columns[name].append(value)
        return nested(columns, [len(s) for s in columns["start"]], [pa.int32(), pa.int64(), pa.int32()])

    return hashed


def cut_out(window: int):
    @F.arrow_udf("struct<n_words: long, n_removed: long, text: string>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for text, repeats in zip(texts, ranges):
            words = text.as_py().split()
            counts.append(len(words))
            if repeats.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                start = positions(repeats)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + window, -1)
                words = [w for w, n in zip(words, edges.cumsum().tolist()) if not n]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "text"])

    return cut


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_removed`` and ``text``, the words left, joined by spaces.

    Words end at ASCII white space. Every word covered by a window of ``window``
    words that also starts in a document with a smaller id is removed; windows
    are judged on the texts as given. A null text has no words. Rows with a null
    id keep all their words and cause no removals. Rows with the same id never
    cause removals in each other, and rows that repeat an id and its text get
    the same result. An empty table gives an empty one."""
    if window < GRAM:
        raise ValueError(f"window must be at least {GRAM} words")
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).cast("binary").alias("text"))
    texts = texts.withColumn("version", F.hash("text"))
    seeds = written(texts.filter("id is not null").select("id", "version", F.inline(find_anchors(window)("text"))))
    kinds = seeds.groupBy("anchor", "around").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    several = kinds.groupBy("anchor").agg(F.min("first").alias("least"), F.max("last").alias("most"), F.count(F.lit(1)).alias("kinds"))
    shared = written(kinds.join(several.filter("least < most"), "anchor").select("anchor", "around", "first", (F.col("kinds") > 1).alias("extend")))
    matched = written(seeds.join(shared, ["anchor", "around"]).select("id", "version", "start", "count", "first", "extend"))

    place = F.struct("start", "count")
    to_extend = matched.filter("extend and id = first").groupBy("id", "version").agg(F.collect_set(place).alias("ranges"))
    windows = written(texts.join(to_extend, ["id", "version"]).select("id", "version", F.inline(hash_windows(window)("text", "ranges"))))
    firsts = windows.groupBy("high", "low").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    extended = windows.join(firsts, ["high", "low"]).filter("id > first").select("id", "version", "start", F.lit(1).alias("count"))

    repeats = matched.filter("id > first").select("id", "version", "start", "count").union(extended)
    ranges = repeats.groupBy("id", "version").agg(F.collect_set(place).alias("ranges"))
    result = texts.join(ranges, ["id", "version"], "left").select("id", cut_out(window)("text", "ranges").alias("r"))
    return result.select(F.col("id").alias(id_col), "r.n_words", "r.n_removed", "r.text")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts of every document of the folder and a digest of what is left after removing 50-word repeats."""
    left = remove_repeats(read_table(spark, tables, "documents"), window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
