"""Removal of repeated passages against a comparison of all windows."""

import random

import pytest

from keyflow.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, start string"


def brute(rows, window):
    split = lambda text: (text or "").encode().split()
    first = {}
    for i, text, *_ in rows:
        words = split(text)
        for s in range(len(words) - window + 1) if i is not None else ():
            key = tuple(words[s : s + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text, *_ in rows:
        words, gone = split(text), set()
        for s in range(len(words) - window + 1) if i is not None else ():
            if first[tuple(words[s : s + window])] < i:
                gone.update(range(s, s + window))
        out.append((i, len(words), len(gone), b" ".join(w for n, w in enumerate(words) if n not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [12, 50])
def test_all_repeats_and_only_those(spark, window):
    rng = random.Random(window)
    fresh = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passages = [fresh(rng.randint(window - 3, 3 * window)) for _ in range(12)]
    rows = []
    for i in rng.sample(range(1000), 120):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = list(rng.choice(passages))
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = "edited"
            a, b = sorted(rng.choices(range(len(part) + 1), k=2)) if rng.random() < 0.5 else (0, len(part))
            words += fresh(rng.randint(0, window)) + part[a:b]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words), "x"))
    same = "so " * 300
    rows += [(2000, same, "x"), (2001, same + "é", "x"), (2001, "so it goes " * 90, "x"), (2001, "so it goes " * 90, "x"), (2002, "so it goes " * 95, None),
             (2003, None, "x"), (2004, "", "x"), (None, same, "x"), (2005, " ".join(passages[0] * 200), "x")]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA), window).collect()
    assert sorted(map(tuple, got), key=str) == brute(rows, window)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
