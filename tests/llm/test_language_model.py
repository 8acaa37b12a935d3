"""Language model: counts against plain Python, probabilities that sum to one, and held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from keyflow.llm import language_model as lm


def test_counts_and_held_out_likelihood(spark):
    rng = random.Random(2)
    kinds = [[f"{a}{b}{end}" for a in "bdfgk" for b in "aeiou" for _ in range(2)] for end in ("on", "ar", "il")]
    rows = [(i, " ".join(rng.choices(kinds[i % 3], k=rng.randint(5, 90))).capitalize()) for i in range(900)]
    rows += [(1000, None), (1001, "  "), (1002, "word " * 30_000), (None, "Bedon bedar"), (1003, "unseen\tWORDS é"), (1003, "unseen\tWORDS é")]
    got = lm.score_documents(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, count int")).collect()

    out = lambda i: i is None or zlib.crc32(str(i).encode()) % 7 == 2
    split = lambda t: [*(t or "").encode().lower().split(), "end"]
    counts = Counter(w for i, t in rows if not out(i) for w in split(t))
    n, v = sum(counts.values()), len(counts)
    want = [
        (str(i), out(i), len(w := split(t)), sum(counts[x] > 0 for x in w), n, round(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w), 4))
        for i, t in rows
    ]
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == sorted(want)
    tested = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 900]
    assert sum(r.score for r in tested) > sum(r.base_score for r in tested)


def test_network_learns_from_every_training_document(spark, monkeypatch):
    learnt, train = [], lm.train_network
    monkeypatch.setattr(lm, "train_network", lambda texts, *rest: learnt.extend(r.text for r in texts.collect()) or train(texts, *rest))
    lm.score_documents(spark.createDataFrame([(i, f"text {i}") for i in range(60)], "doc_id long, text string"))
    assert sorted(learnt) == sorted(f"text {i}" for i in range(60) if zlib.crc32(str(i).encode()) % 7 != 2)


def test_every_token_of_a_stream_is_trained_on(monkeypatch):
    """Lanes cover the whole stream, whatever its length."""
    for size in (2, 3, 500, 6143, 20_001):
        wanted, network = set(), lm.Network()
        log_odds = network.log_odds
        monkeypatch.setattr(network, "log_odds", lambda states, wants, slope: wanted.update(wants.tolist()) or log_odds(states, wants % lm.NUMBERS, slope))
        monkeypatch.setattr(network, "renew", lambda state, token: lm.Network.renew(network, state, token % lm.NUMBERS))
        monkeypatch.setattr(np, "unique", lambda values, **_: (np.zeros(1, int), np.zeros(1, int)))
        network.train(np.arange(size), -1)
        monkeypatch.undo()
        assert wanted == set(range(1, size))


def test_tokens_of_a_batch():
    words, places, sizes = lm.tokens(pa.array(["Ab  cÉ\tab ", "", " \n", "x"]))
    assert [words[int(i)].as_py() for i in places] == ["ab", "cÉ", "ab", lm.END, lm.END, lm.END, "x", lm.END]
    assert sizes.tolist() == [4, 1, 1, 2]


def test_frequent_words(spark):
    rows = [(f"w{i}", 1 + i % 50) for i in range(2000)] + [(lm.END, 3)]
    want = [(lm.END, 3), *sorted(rows[:-1], key=lambda r: (-r[1], r[0]))]
    for number in (1, 7, 100, 5000):
        assert lm.most_frequent(spark.createDataFrame(rows, "word string, count long"), number) == want[:number]


def test_empty_table(spark):
    assert lm.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_network_probabilities_and_gradient():
    rng = np.random.default_rng(0)
    network, end = lm.Network(), 5
    texts = [rng.integers(0, lm.NUMBERS, n) for n in (3, 1, 40, 7)]
    together = network.score(texts, end)
    assert np.allclose(together, [network.score([t], end)[0] for t in texts], rtol=1e-4)
    for state in rng.normal(size=(4, lm.HIDDEN)):
        assert np.isclose(np.exp(network.log_odds(np.tile(state, (lm.NUMBERS, 1)), np.arange(lm.NUMBERS))[0]).sum(), 1)
    pattern = np.array([end, 1, 2, 3] * 600)
    before = network.score([pattern[1:]], end)[0]
    for _ in range(3):
        network.train(pattern, end)
    assert network.score([pattern[1:]], end)[0] > before / 10


def test_gradient_of_the_output():
    rng = np.random.default_rng(3)
    network, states = lm.Network(), rng.normal(size=(6, lm.HIDDEN))
    wanted = np.array([0, 1, 40, 40, lm.VOCABULARY - 1, lm.VOCABULARY + 3])
    network.parts = {k: v.astype(float) for k, v in network.parts.items()}
    slope = {k: np.zeros_like(v) for k, v in network.parts.items()}
    _, back = network.log_odds(states, wanted, slope)
    loss = lambda: -network.log_odds(states, wanted)[0].mean()
    for values, wants, at in [(states, back, (2, 5)), (network.parts["word_write"], slope["word_write"], (1, 4, 6)), (network.parts["write"], slope["write"], (3, 1))]:
        before, step = loss(), 1e-6
        values[at] += step
        assert np.isclose((loss() - before) / step, wants[at], atol=1e-5)
        values[at] -= step


def test_order_of_words_of_one_class_counts(spark):
    """After "red" comes "fox", after "blue" comes "jay"; all are equally frequent."""
    rng = random.Random(4)
    pairs = lambda n: " ".join(rng.choice(["red fox", "blue jay"]) for _ in range(n))
    docs = [(i, pairs(60)) for i in range(400)] + [(None, "red fox blue jay"), (None, "red jay blue fox")]
    scores = [r.score for r in lm.score_documents(spark.createDataFrame(docs, "doc_id long, text string")).filter("doc_id is null").orderBy("score").collect()]
    assert scores[1] > scores[0] + 1
