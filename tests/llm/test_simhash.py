"""SimHash near duplicates against all pairs."""

import random

import pytest
import xxhash

from keyflow.llm.graph import components
from keyflow.llm.simhash import links, near_duplicates, simhash


def reference_components(nodes, near):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            low = min(label[b] for b in nodes if near(a, b))
            changed |= low < label[a]
            label[a] = min(label[a], low)
    return label


def test_fingerprint_by_definition():
    text = "The cat  sat on\tthe Mat THE cat sat É"
    words = "the cat sat on the mat the cat sat É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text.encode(), 3) % (1 << 64) == want
    assert simhash(b"One two", 3) % (1 << 64) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash(b" \n", 3) == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_links_are_all_close_pairs(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(3):
            for bit in rng.sample(range(64), rng.randint(0, distance + 2)):
                p ^= 1 << bit
            prints.add(p)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(sorted(prints))]
    got = links(spark.createDataFrame(rows, "node long, print long"), distance)
    want = {(i, j) for i, a in rows for j, b in rows if i < j and ((a ^ b) % (1 << 64)).bit_count() <= distance}
    assert {tuple(r) for r in got.collect()} == want


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, j) for j in range(8, 60)] + [(5, 59), (200, 201)]
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys([5, *range(7, 60)], 5), 200: 200, 201: 200}


def test_documents(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choices(["red", "blue", "sky", "sea", "sun", "fog", "ice", "oak"], k=400)) for _ in range(5)]
    texts = [*base, base[0] + " fog", base[0], "", None, " \n", base[1].replace("sky", "sea", 1), "a " * 100_000]
    rows = [(i, t, "x") for i, t in enumerate(texts, 10)] + [(None, base[2], "x"), (11, base[1], "x"), (None, "no id at all", "x")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()
    assert len(got) == len(rows)
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got if r.doc_id}
    want = reference_components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in got if r.doc_id} == want
    assert want[16] == 10 and want[18] == want[19] == 17
    assert {r.component_id for r in got if r.doc_id is None} == {12, None}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
