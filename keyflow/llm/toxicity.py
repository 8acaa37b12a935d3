"""Toxic documents, and the sentences that make them so.

Labels exist for whole documents only. A document is a bag of sentences and is
toxic if any sentence is (multiple-instance learning): each sentence gets a
probability from its words, and the document's is their noisy-or,
``1 - prod(1 - p)``. Training on document labels then teaches which sentences
offend. Fitting uses a bounded sample of labelled documents; scoring runs on
the executors over every sentence of every text.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.text import read_table, whole_text

#: Labelled documents used for fitting, at most. Those with the smallest hashed ids are taken.
MAX_LABELLED = 8_000
#: A feature must occur in this many sampled toxic documents, and be over-represented there by this many standard
#: deviations, before it is given a weight.
MIN_DOCUMENTS = 3
MIN_EXCESS = 2.0
#: Bytes at the start of a word that stand for its inflected and compound forms.
STEMS = (4, 5, 6)
#: Word weights kept by a worker, at most.
MAX_KEPT = 500_000

#: Lower-cases A-Z, ends sentences with a line feed and turns other ASCII punctuation into spaces.
TO_SENTENCES = bytes(
    10 if c in b".!?\n" else c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() or c == 39 else 32 for c in range(256)
)


def sentences(text: bytes) -> list[list[bytes]]:
    """The words of each sentence that has any."""
    return [words for s in text.translate(TO_SENTENCES).split(b"\n") if (words := s.split())]


def features(word: bytes) -> list[bytes]:
    """A word as written, and its stems."""
    return [word, *(word[:n] + b"*" for n in STEMS if len(word) >= n)]


class Weights(dict):
    """The summed feature weights of words, worked out when first asked for; emptied when full."""

    def __init__(self, of_feature: dict[bytes, float]):
        super().__init__()
        self.of_feature = of_feature

    def __missing__(self, word: bytes) -> float:
        if len(self) >= MAX_KEPT:
            self.clear()
        weight = self[word] = sum(self.of_feature.get(f, 0.0) for f in features(word))
        return weight


class Model:
    """A weight for each known feature, and the log-odds of a sentence without any."""

    def __init__(self, weights: dict[bytes, float], bias: float, empty: float):
        self.weights = Weights(weights)
        self.bias = bias
        self.empty = empty

    def clean(self, words: list[bytes]) -> float:
        """The log-probability that a sentence is not toxic. A word counts once."""
        odds = self.bias + sum(map(self.weights.__getitem__, set(words)))
        return -odds - math.log1p(math.exp(-odds)) if odds > 0 else -math.log1p(math.exp(odds))

    def score(self, text: bytes) -> float:
        """The probability that the text is toxic; ``empty`` if it has no words."""
        found = sentences(text)
        return -math.expm1(sum(map(self.clean, found))) if found else self.empty


def fit(texts: list[bytes], labels: list[int], rounds: int = 120, rate: float = 0.1, evidence: float = 0.5) -> Model:
    """Fits word weights by gradient descent on the noisy-or likelihood of the document labels.

    A soft threshold after each step keeps a feature's weight at zero unless it
    explains at least ``evidence`` documents that the others do not. Without any label the model gives every text 0; if all labels are
    equal it gives that label's value up to smoothing."""
    share = (sum(labels) + 0.5) / (len(labels) + 1) if labels else 0.0
    bags = [sentences(t) for t in texts]
    held: tuple[Counter, Counter] = Counter(), Counter()
    for label, bag in zip(labels, bags):
        held[label].update({f for w in set().union(*bag) for f in features(w)})
    known = []
    for f, n in held[1].items():
        expected = share * (n + held[0][f])
        if n >= MIN_DOCUMENTS and n - expected >= MIN_EXCESS * math.sqrt(expected * (1 - share)):
            known.append(f)
    if not 0 < sum(labels) < len(labels):
        return Model({}, math.log(share / (1 - share)) if labels else -math.inf, share)
    at = {f: i for i, f in enumerate(known)}
    kept = [(y, [[at[f] for w in set(s) for f in features(w) if f in at] for s in bag]) for y, bag in zip(labels, bags) if bag]
    y = np.array([label for label, _ in kept], float)
    doc = np.repeat(np.arange(len(kept)), [len(bag) for _, bag in kept])
    sizes = [len(s) for _, bag in kept for s in bag]
    sentence = np.repeat(np.arange(len(sizes)), sizes)
    feature = np.fromiter((f for _, bag in kept for s in bag for f in s), np.int32, len(sentence))

    theta = np.zeros(len(known) + 1)
    theta[-1] = math.log(share / len(sizes) * len(kept))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        odds = theta[-1] + np.bincount(sentence, theta[feature], len(sizes))
        p = 1 / (1 + np.exp(-odds))
        clean = np.bincount(doc, -np.logaddexp(0, odds), len(kept))
        toxic = np.maximum(-np.expm1(clean), 1e-9)
        slope = np.where(y == 1, -np.exp(clean) / toxic, 1.0)[doc] * p / len(kept)
        gradient = np.append(np.bincount(feature, slope[sentence], len(known)), slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        scale = rate / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        theta -= scale * first / (1 - 0.9**step)
        theta[:-1] = np.sign(theta[:-1]) * np.maximum(np.abs(theta[:-1]) - scale[:-1] * evidence / len(kept), 0)
    return Model({w: float(v) for w, v in zip(known, theta) if abs(v) > 1e-3}, float(theta[-1]), share)


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fits a model on labelled documents whose ``crc32(id) mod 5`` is not 0; the others stay for testing.

    At most ``MAX_LABELLED`` rows are used, so the sample may be broadcast to
    the documents and gathered. Rows with a null id or label teach nothing."""
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .filter((F.crc32(F.col("id").cast("string")) % 5 != 0) & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(MAX_LABELLED)
    )
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("text", "label").toArrow()
    return fit([bytes(t) for t in rows["text"].to_pylist()], rows["label"].to_pylist())


def toxicity(text: Column | str, model: Model) -> Column:
    """The model's probability that a whole text is toxic. Null counts as empty."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array((model.score(x.as_py()) for x in texts), pa.float64())

    return scores(whole_text(text).cast("binary"))


def offending_sentences(text: Column | str, model: Model, threshold: float = 0.5) -> Column:
    """An array of ``(start, length, score)``: the sentences, in characters of the text, that reach ``threshold``."""

    @F.arrow_udf("array<struct<start: int, length: int, score: double>>")
    def found(texts: pa.Array) -> pa.Array:
        out = []
        for x in texts:
            hits = []
            for part in re.finditer(r"[^.!?\n]+", x.as_py()):
                words = sentences(part[0].encode())
                score = -math.expm1(model.clean(words[0])) if words else 0.0
                if score >= threshold:
                    hits.append({"start": part.start(), "length": len(part[0]), "score": score})
            out.append(hits)
        kind = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())])
        return pa.array(out, pa.list_(kind))

    return found(whole_text(text))


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5).

    Each row is scored by itself from its text alone, so repeated rows, null ids
    (never held out) and an empty table need no special care."""
    model = learn(docs, labels, id_col, text_col)
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))
    scored = docs.select(F.col(id_col), held_out.alias("held_out"), toxicity(text_col, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document of the folder, learnt from its ``labels``."""
    return score_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
