"""Toxicity: held-out accuracy on labelled texts and odd rows. All texts are made up for the test."""

import random
import zlib

from pyspark.sql import functions as F

from keyflow.llm.toxicity import fit, learn, offending_sentences, score_documents

CALM = ["tree", "river", "stone", "cloud", "walk", "bread", "lamp", "winter", "garden", "letter"]
RUDE = ["dolt", "nitwit", "dunderhead"]


def made_up(count, seed=0):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        parts = [" ".join(rng.choices(CALM, k=rng.randint(3, 9))) for _ in range(rng.randint(1, 12))]
        toxic = rng.random() < 0.3
        if toxic:
            at = rng.randrange(len(parts))
            parts[at] += f" you {rng.choice(RUDE)}{rng.choice(['', 's', 'ish'])}"
        rows.append((i, ". ".join(parts) + ".", int(toxic)))
    return rows


def test_held_out_documents(spark):
    rows = made_up(600)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y, None) for i, _, y in rows] + [(None, 1, None), (3, None, None)], "doc_id long, toxic int, text string")
    got = {r.doc_id: r for r in score_documents(docs, labels).collect()}
    assert {i for i, r in got.items() if r.held_out} == {i for i in got if zlib.crc32(str(i).encode()) % 5 == 0}
    wrong = [i for i, _, y in rows if got[i].held_out and got[i].predicted != y]
    assert len(wrong) <= 2
    assert all(r.predicted == (r.score >= 0.5) and 0 <= r.score <= 1 for r in got.values())

    model = learn(docs, labels)
    text = "river stone. walk you nitwit! bread lamp"
    found = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(offending_sentences("text", model)).collect()
    assert [text[s.start : s.start + s.length].strip() for s in found[0][0]] == ["walk you nitwit"]
    assert found[1][0] == found[2][0] == []


def test_odd_rows_and_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, " ... "), (2, "dolt " * 200_000)], "doc_id long, text string")
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    assert {(r.score, r.predicted) for r in score_documents(docs, empty).collect()} == {(0.0, 0)}
    one_kind = empty.union(docs.select("doc_id", F.lit(1)))
    assert all(0 <= r.score <= 1 for r in score_documents(docs, one_kind).collect())
    assert score_documents(docs.limit(0), empty).count() == 0


def test_a_single_bad_sentence_decides():
    rows = made_up(400, seed=2)
    model = fit([t.encode() for _, t, _ in rows], [y for *_, y in rows])
    calm = ". ".join(["tree river stone walk"] * 300)
    assert model.score(calm.encode()) < 0.5 < model.score(f"{calm}. what a dolt".encode())
