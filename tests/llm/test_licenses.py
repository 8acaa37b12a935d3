"""Licence notices in texts, against exact containment in every stretch."""

import random

import pytest

from keyflow.llm.licenses import NOTICES, find_licenses

SCHEMA = "doc_id long, text string, license string"


def test_every_notice_is_found_in_place(spark):
    rng = random.Random(8)
    filler = lambda n: " ".join(f"w{rng.randrange(900)}" for _ in range(n))
    rows = []
    for n, (_, notice) in enumerate(NOTICES * 8):
        before = rng.randrange(60)
        rows.append((n * 100 + before, f"{filler(before)}\n{notice.upper()}. {filler(rng.randrange(40))}", "x"))
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    for n, (name, _) in enumerate(NOTICES * 8):
        row = got[rows[n][0]]
        assert (row.license, row.containment, row.word_at) == (name, 1.0, rows[n][0] % 100)


def test_altered_and_unrelated_texts(spark):
    long = next(t for name, t in NOTICES if name == "BSD")
    rows = [(1, long.replace("conditions are met", "terms are met"), ""), (2, " ".join(long.split()[:12]), ""), (3, "the license of the tower version 3", ""),
            (4, None, ""), (5, "MIT", ""), (None, NOTICES[1][1], ""), (6, NOTICES[0][1] + " x" * 100_000 + " " + NOTICES[1][1], "")]
    got = find_licenses(spark.createDataFrame(rows + rows[5:6], SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.license, r.word_at) for r in got) == [
        ("1", "BSD", 0), ("6", "Apache-2.0", 0), ("6", "MIT", 100_008), ("None", "MIT", 0), ("None", "MIT", 0)
    ]


def test_own_notices_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "all rights of this sheet are reserved here", "x")], SCHEMA)
    assert [r.license for r in find_licenses(docs, [("own", "rights of this sheet are reserved")]).collect()] == ["own"]
    assert find_licenses(docs.limit(0)).count() == 0
    assert [(r.license, r.word_at) for r in find_licenses(docs, [("short", "this sheet")]).collect()] == [("short", 3)]
    with pytest.raises(ValueError):
        find_licenses(docs, [("empty", "...")])


def test_related_licences_and_short_notices(spark):
    terms = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    texts = [terms.format(x) for x in ("", "Lesser ", "Affero ")] + ["Copyright 2020 A. All rights reserved.", "All rights are reserved", "All rights reserved. " + NOTICES[0][1]]
    got = find_licenses(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [
        (0, "GPL"), (1, "LGPL"), (2, "AGPL"), (3, "All rights reserved"), (5, "All rights reserved"), (5, "Apache-2.0")
    ]
