"""Benchmark passages in documents against a comparison of all windows."""

import random
import re
import string

from keyflow.llm.decontamination import find_leaks

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute(text, items):
    words, hits, found = split(text), set(), set()
    for item, item_text in items:
        own = split(item_text)
        size = min(len(own), 10)
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else ()
        for s in range(len(words) - size + 1) if own else ():
            if tuple(words[s : s + size]) in windows:
                hits.update(range(s, s + size))
                found.add(item)
    return len(words), sorted(hits), sorted(str(i) for i in found if i is not None)


def test_all_windows(spark):
    rng = random.Random(5)
    pool = "alpha Beta gamma délta ÉPSILON x1 42 omega σίγμα".split()
    phrase = lambda n: [rng.choice(pool) for _ in range(n)]
    items = [(i, " ".join(phrase(rng.choice([1, 2, 4, 5, 6, 9, 10, 11, 12, 30])) + [f"z{i}"] * rng.randint(0, 1))) for i in range(30)]
    items += [(3, items[7][1]), (50, None), (51, " . "), (None, "unnamed item words"), (52, "rep " * 14)]
    rows = [(100, None), (101, ""), (102, "rep! " * 40), (None, "an UNNAMED item, words"), (102, "same id, other text"), (102, "same id, other text")]
    for i in range(60):
        text = phrase(rng.randint(0, 20))
        for _ in range(rng.randint(0, 3)):
            item = rng.choice(items[:30])[1].split()
            a = rng.randint(0, len(item))
            text += item[a : a + rng.randint(8, 30)] + [f"filler{rng.random()}"] * rng.randint(0, 4)
        rows.append((i, rng.choice([" ", ", ", "\n"]).join(text).upper() if i % 3 else " ".join(text)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, words string")
    got = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, list(r.hits), list(r["items"])) == brute(r.doc.text, items), r.doc.text


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words " * 20)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.hits) for r in find_leaks(docs, none).collect()] == [(40, [])]
    assert find_leaks(docs.limit(0), none).count() == 0
