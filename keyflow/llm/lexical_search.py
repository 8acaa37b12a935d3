"""Ranks all documents for each text of a query set by the words they share.

No index of the documents is built. The query terms become one Aho-Corasick
automaton, which every task runs over its whole texts: each term is guarded by a
space on both sides, and so is each word of a text, so only whole words match.
Its outputs give the frequency of each term in a document. Totals over all
documents then give the weights, and each task keeps the best documents of its
rows for every query.

The weight of a term is ``floor(1000 ln((2N+2) / (2df+1)))``, and a document's
score for a query sums, over the query's distinct terms, the weight times a
saturating function of the frequency that allows for the document's length. All
of it is whole-number arithmetic, so scores do not depend on how rows are dealt.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.graph import written
from keyflow.llm.text import read_table, whole_text

#: Query texts are handled in blocks of about so many terms, which bounds the automaton that the executors hold.
BLOCK_TERMS = 100_000
#: Queries and documents whose scores are computed together.
QUERIES = 256
DOCUMENTS = 256
#: Bytes of a text as the automaton reads them: A-Z in lower case, and a space for ASCII characters that are no letter or digit.
READ = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def readable(text: str) -> bytes:
    return text.encode().translate(READ)


def automaton(terms: list[bytes]):
    """Finds the terms, given by their numbers, in texts that are read byte by byte."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        found.add_word(f" {term.decode('latin-1')} ", number)
    found.make_automaton()
    return found


def count_terms(texts: pa.Array, find) -> pa.StructArray:
    """For each text its number of words, and the numbers and frequencies of the query terms in it."""
    sizes, terms, times, ends = [], [], [], [0]
    for text in texts:
        data = readable(text.as_py())
        sizes.append(len(data.split()))
        counts = Counter(map(itemgetter(1), find(f" {data.decode('latin-1')} ")))
        terms.extend(counts)
        times.extend(counts.values())
        ends.append(len(terms))
    lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)]
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["n", "terms", "times"])


def term_counts(text: Column | str, terms: list[bytes]) -> Column:
    """``n, terms, times`` of a text (see :func:`count_terms`)."""
    shared = SparkSession.active().sparkContext.broadcast(terms)

    @F.arrow_udf("struct<n: long, terms: array<int>, times: array<int>>")
    def counts(texts: pa.Array) -> pa.Array:
        return count_terms(texts, automaton(shared.value).iter)

    return counts(whole_text(text))


class Best:
    """The ``k`` best documents of each query so far. Equal scores go by document id."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.ones(queries)
        self.rows = np.zeros((3, 0), np.int64)  # query, score, document

    def add(self, first: int, scores: np.ndarray, documents: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each query from ``first`` on."""
        at, query = np.nonzero(scores >= self.least[first : first + scores.shape[1]])
        if not len(at):
            return
        new = np.array([query + first, scores[at, query].astype(np.int64), documents[at]])
        rows = np.concatenate([self.rows, new], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        starts = np.searchsorted(rows[0], rows[0])
        rank = np.arange(rows.shape[1]) - starts
        last = rank == self.k - 1
        self.least[rows[0, last]] = rows[1, last]
        self.rows = rows[:, rank < self.k]


def search_block(counted: DataFrame, queries: list[tuple[object, list[int]]], n_terms: int, k: int, query_type: str) -> DataFrame:
    """The best ``k`` documents for each query, given by its id and its term numbers."""
    spark = counted.sparkSession
    total = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    holders = np.zeros(n_terms, np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each query term at most
        holders[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    # Sums of at most 2^53 are exact in doubles. That is room for 300,000 terms of the largest weight in one query.
    blocks = []
    for first in range(0, len(queries), QUERIES):
        part = queries[first : first + QUERIES]
        own = np.unique(np.concatenate([np.array(terms, np.int64) for _, terms in part]))
        holds = np.zeros((len(own), len(part)))
        for column, (_, terms) in enumerate(part):
            holds[np.searchsorted(own, terms), column] = 1
        blocks.append((first, own, holds))
    shared, documents, words, n_queries = spark.sparkContext.broadcast((blocks, weights)), total.documents, total.words, len(queries)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, weights = shared.value
        found = Best(n_queries, k)
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS):
                docs = batch.slice(start, DOCUMENTS)
                length = [10 + 90 * n * documents // words for n in docs["n"].to_pylist()]
                sizes = np.diff(docs["terms"].offsets.to_numpy())
                row = np.repeat(np.arange(len(docs)), sizes)
                terms, times = (docs[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                values = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * np.array(length, np.int64)[row]))
                ids = docs["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
                for first, own, holds in blocks:
                    place = np.searchsorted(own, terms)
                    mine = own[np.minimum(place, len(own) - 1)] == terms
                    parts = np.zeros((len(docs), len(own)))
                    parts[row[mine], place[mine]] = values[mine]
                    found.add(first, parts @ holds, ids)
        yield pa.record_batch(dict(zip(("query", "score", "id"), found.rows)))

    rows = counted.filter("size(terms) > 0").select("id", "n", "terms", "times").mapInArrow(best, "query long, score long, id long")
    order = [F.desc("score"), "id"]
    # Every task sends k rows a query. Two steps keep a query's rows of very many tasks out of one.
    some = rows.withColumn("rank", F.row_number().over(Window.partitionBy("query", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy(*order))).filter(F.col("rank") <= k)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= k)
    names = spark.createDataFrame([(n, name) for n, (name, _) in enumerate(queries)], f"query long, item {query_type}")
    return ranked.join(F.broadcast(names), "query").select("item", "rank", F.when(F.col("id") < np.iinfo(np.int64).max, F.col("id")).alias("id"), "score")


def search(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each row of ``items``: the item's id, ``rank`` from 1, the
    document's id (a whole number) and ``score``. Equal scores are ranked by document id, null last.

    Words are runs of letters and digits and of anything beyond ASCII, with A-Z in
    lower case. Null texts have none, and such items find nothing. Repeated rows
    are documents, or items, of their own. Empty tables give an empty result."""
    item_type = dict(items.dtypes)[item_col]
    texts = items.select(F.col(item_col).alias("item"), whole_text(item_text_col).alias("text"))
    characters = texts.agg(F.coalesce(F.sum(F.char_length("text")), F.lit(0))).first()[0]
    n_blocks = characters // (4 * BLOCK_TERMS) + 1
    results = []
    for block in range(n_blocks):
        queries, numbers = [], {}
        for r in texts.filter(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).toLocalIterator():
            terms = dict.fromkeys(readable(r.text).split())
            if terms:
                queries.append((r.item, sorted(numbers.setdefault(t, len(numbers)) for t in terms)))
        if queries:
            counted = written(docs.select(F.col(id_col).cast("long").alias("id"), term_counts(text_col, list(numbers)).alias("c")).select("id", "c.*"))
            results.append(search_block(counted, queries, len(numbers), k, item_type))
    if not results:
        results = [docs.sparkSession.createDataFrame([], f"item {item_type}, rank int, id long, score long")]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.withColumnsRenamed({"item": item_col, "id": id_col})


def item_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents of the folder that share most with each ``benchmark`` item."""
    return search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), k=10)
