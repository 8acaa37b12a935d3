"""Ranked search against the same scores in plain Python."""

import math
import random
import re
from collections import Counter

from keyflow.llm import lexical_search as ls


def words(text):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items, k):
    counts = [(i, Counter(words(t))) for i, t, _ in docs]
    n_docs = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    found = []
    for item, text, _ in items:
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // total if total else 0
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
            score = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(words(text)) if c[w])
            if score > 0:
                scores.append((-score, i is None, i, score))
        scores.sort(key=lambda s: s[:2] + (s[2] or 0,))
        found += [(item, rank, i, score) for rank, (_, _, i, score) in enumerate(scores[:k], 1)]
    return sorted(found, key=repr)


def search(spark, docs, items, k=3):
    tables = (spark.createDataFrame(rows, f"{name} long, text string, rank int") for rows, name in ((docs, "doc_id"), (items, "item_id")))
    return sorted(map(tuple, ls.search(*tables, k=k).collect()), key=repr)


def test_ranks_and_scores(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = ["the", "The", "fox", "foxes", "naïve", "É", "x1", "a", "b", "漢字", "zebra"]
    text = lambda n: rng.choice([" ", "-", "\n", ", "]).join(rng.choices(vocabulary, k=n))
    docs = [(i, text(rng.randint(1, 40)), 1) for i in range(300)]
    docs += [(300, None, 1), (301, "", 1), (302, "...", 1), (None, "zebra fox", 1), (303, "zebra fox", 1), (303, "zebra fox", 1), (304, "fox " * 40_000, 1)]
    items = [(1, "The fox, the zebra", 1), (2, None, 1), (3, "nothing", 1), (4, "naïve É 漢字 x1", 1), (5, "a b a", 1), (6, "FOXES É", 1)]
    want = expected(docs, items, 3)
    assert search(spark, docs, items) == want
    # Many small blocks of queries give the same.
    monkeypatch.setattr(ls, "BLOCK_TERMS", 5)
    monkeypatch.setattr(ls, "QUERIES", 2)
    monkeypatch.setattr(ls, "DOCUMENTS", 7)
    assert search(spark, docs, items) == want


def test_empty_tables(spark):
    assert search(spark, [], [(1, "fox", 1)]) == search(spark, [(1, "fox", 1)], []) == search(spark, [(1, None, 1)], [(1, "fox", 1)]) == []
