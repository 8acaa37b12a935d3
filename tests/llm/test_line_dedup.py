"""Removal of repeated lines against a plain Python pass."""

import random

from keyflow.llm.line_dedup import remove_repeated_lines


def brute(rows):
    first = {}
    for i, text in sorted(set(rows), key=lambda r: r[0]):
        lines = (text or "").split("\n")
        for at in range(len(lines) - 2):
            first.setdefault(tuple(lines[at : at + 3]), (i, at))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        gone = {
            n for at in range(len(lines) - 2) if "".join(w := lines[at : at + 3]).strip(" ") and first[tuple(w)] != (i, at) for n in range(at, at + 3)
        }
        out.append((i, "\n".join(x for n, x in enumerate(lines) if n not in gone), len(lines), len(gone)))
    return sorted(out)


def test_repeated_lines(spark):
    rng = random.Random(4)
    rows = [(i, "\n".join(rng.choices(["a", "b", "c", "Menu", "", " "], k=rng.randint(0, 12)))) for i in range(80)]
    rows += [(90, None), (91, "x\n" * 3000), (92, "one\ntwo"), (5, rows[5][1]), (93, "\n\n\n\n\n")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, at int")
    assert sorted(map(tuple, remove_repeated_lines(docs).collect())) == brute(rows)


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a\nb\nc\nd"), (7, "a\nb\nc")], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in remove_repeated_lines(docs).collect()} == {(None, "d"), (7, "a\nb\nc")}
    assert remove_repeated_lines(docs.limit(0)).count() == 0
