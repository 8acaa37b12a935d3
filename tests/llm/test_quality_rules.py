"""Quality measures against plain Python, exact binomial tests, and rejections among good documents."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from keyflow.llm import quality_rules as qr

SPACE = r"[\x20\x09-\x0D]+"


def expected(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(grams)
    repeated = {i + n for i, g in enumerate(grams) if times[g] > 1 for n in range(8)}
    lines = [x for x in text.split("\n") if re.sub(SPACE, "", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_measures(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "word", "a b c d 漢 😀", "one line\n\none line\n one line\none line\n", "x " * 30, "a b c d e f g h " * 2 + "z", "#*$ %&|<> #", "long " * 40_000]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "|", "\n"], k=rng.randint(1, 200))) for _ in range(200)]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, stratum int")
    got = {r.doc_id: r for r in qr.judge(docs, labels).collect()}
    for i, text in enumerate(texts):
        n, chars, symbols, lines, repeated = want = expected(text)
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want, (i, text)
        assert got[i].base_failed == (n < 20 or 100 * repeated > 30 * n) and got[i].kept == (not got[i].base_failed)


def test_binomial_probability(spark):
    cases = [(0, 10), (3, 40), (17, 900), (0, 1), (60, 9000)]
    exact = [sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) for k, n in cases]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", qr.at_most(F.col("k"), F.col("n"), 0.01).alias("p")).collect()
    found = {(r.k, r.n): r.p for r in rows}
    assert all(math.isclose(found[case], p, rel_tol=1e-9) for case, p in zip(cases, exact))


def test_cutoffs_spare_good_documents(spark):
    """Made-up junk full of symbols is rejected; good documents, some with a few symbols, stay. A language with few labels keeps all."""
    rng = random.Random(4)
    good = lambda: " ".join(rng.choice(["plain", "words", "of", "prose", "stand"]) + str(rng.random()) + "#" * (rng.random() < 0.01) for _ in range(40))
    junk = lambda: " ".join(f"bad{rng.random()}###" for _ in range(40))
    docs = [(i, good() if i % 5 else junk(), "en", i % 5 > 0) for i in range(6000)] + [(i, junk(), "xx", False) for i in range(6000, 6040)]
    docs += [(None, good(), "en", True), (7000, None, None, False), (1, docs[1][1], "en", True)]
    table = spark.createDataFrame([d[:3] for d in docs], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(d[0], int(d[3]), 1) for d in docs[:5500]] + [(6001, 1, 1), (None, 1, 1)], "doc_id long, quality int, text int")
    rows = qr.judge(table, labels).collect()
    assert len(rows) == len(docs)
    for r in rows:
        if r.doc_id is not None and r.doc_id < 6000:
            assert r.kept == (r.doc_id % 5 > 0), r
        else:
            assert r.kept == (r.doc_id != 7000)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert qr.judge(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int")).count() == 0


def test_every_labelled_document_chooses_the_cutoffs(spark, monkeypatch):
    counted, choose = [], qr.choose_cutoffs
    monkeypatch.setattr(qr, "choose_cutoffs", lambda good: counted.append(good.count()) or choose(good))
    docs = spark.range(250_000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"), F.lit("en").alias("lang"))
    qr.judge(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert counted == [250_000]
