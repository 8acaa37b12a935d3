"""Exact duplicates against a plain Python grouping."""

import hashlib
import re

from keyflow.llm.exact_dedup import exact_duplicates

SCHEMA = "doc_id long, text string, hash int, keep_id string"


def brute(rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return sorted(
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(bare.encode()).hexdigest()) for bare, g in groups.items() for _, i in g
    )


def test_groups_of_copies(spark):
    rows = [
        (5, "one two", 1, "x"), (3, "one  two\n", 1, None), (9, "onetwo ", None, "y"), (1, "One two", 1, "x"),
        (4, None, 1, "x"), (2, "", 1, "x"), (8, " \t\r", 1, "x"), (7, "é ", 1, "x"), (6, "é", 1, "x"), (10, "a" * 300_000, 1, "x"),
    ]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == brute(rows)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def test_ties_repeated_rows_and_null_ids(spark):
    rows = [(2, "same", 0, ""), (2, "same", 0, ""), (None, "same", 0, ""), (3, "same", 0, "")]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.keep_id, r.group_size) for r in got} == {(2, 4)}
    assert sorted(str(r.doc_id) for r in got if r.kept) == ["2", "2"]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
