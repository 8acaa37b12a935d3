"""The corpus pipeline on a few documents that the test makes up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

CALM = [f"{a}{b}" for a in ("river", "stone", "lamp", "bread", "cloud") for b in ("", "s", "side", "way", "man", "like")]


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda n: ". ".join(" ".join(rng.choices(CALM, k=12)) for _ in range(n)) + "."
    docs = {i: prose(30) for i in range(300)}
    labels = {i: int(i % 3 == 0) for i in range(250)}
    for i in range(300):
        if i % 3 == 0:
            docs[i] += " what a nitwit you are."
    docs[301] = docs[1] + "\n"
    docs[302] = prose(1000)
    docs[304] = docs[302].replace("river", "lake", 1)
    leak = prose(2)
    docs[303] = prose(10) + leak + prose(10)
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    write([(i, t, "en", "made up", len(t)) for i, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars long", "documents")
    write([(i, 1, t) for i, t in labels.items()], "doc_id long, quality int, toxic int", "labels")
    write([(1, leak)], "item_id long, text string", "benchmark")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Of the equal texts of 1 and 301 the longer original stays.
    gone = {i for i in range(300) if i % 3 == 0} | {1, 303, 304}
    assert set(docs) - set(got) == gone
    assert all(r.round_trip and r.n_tokens > 0 for r in got.values())


def test_stages_keep_columns_and_take_odd_tables(spark, tmp_path):
    """Columns of the user's own, null and very long texts, and an empty table."""
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, " ".join(CALM[:12]))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    schema = "doc_id long, text string, place int, row_key int, key int, words int, component_id int"
    rows = [(1, "calm " * 30_000, 1, 2, 3, 4, 5), (2, None, 1, 2, 3, 4, 5)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for given in (rows, []):
            docs = spark.createDataFrame(given, schema)
            got = stage(spark, docs, str(tmp_path))
            assert got.columns == docs.columns, name
            assert sorted(map(tuple, got.collect())) == given, name


def test_duplicate_stages_keep_one_row_of_each_group(spark):
    """Ids that repeat with another text, rows that repeat whole, and rows without an id."""
    rng = random.Random(9)
    a, b, c, d = (" ".join(rng.choices(CALM, k=80)) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        got = stage(spark, docs.orderBy(F.desc("doc_id")), "")
        assert got.columns == docs.columns
        assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (None, d)], key=str)
