"""The command-line runner writes the result and its quarantine table."""

from __future__ import annotations

import os

from keyflow.plans import text, users
from keyflow.run import run
from keyflow.session import fresh_dir

from .conftest import sorted_rows


def test_run_writes_result_and_quarantine(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    out = fresh_dir(spark, "test-run")
    run(spark, "word_count", tables, out)
    assert sorted_rows(spark.read.parquet(f"{out}/word_count").collect()) == sorted_rows(
        text.word_count(spark, tables).collect())
    assert spark.read.parquet(f"{out}/lines_rejected").count() == text.lines_rejected(spark, tables).count()
    run(spark, "enrich_purchases", tables, out)
    written = spark.read.parquet(f"{out}/enrich_purchases").select("sink", "seq", "key", "value")
    assert sorted_rows(written.collect()) == sorted_rows(users.enrich_purchases(spark, tables).collect())


def test_run_writes_each_compacted_log_as_its_own_table(spark, data_root):
    from keyflow.plans import logs

    tables = os.path.join(data_root, "sf0.001")
    out = fresh_dir(spark, "test-run-compaction")
    run(spark, "log_compaction", tables, out)
    profiles = spark.read.parquet(f"{out}/log_compaction/log=user_profiles").select("key", "value", "seq")
    assert sorted_rows(profiles.collect()) == sorted_rows(users.user_snapshot(spark, tables).collect())
    both = spark.read.parquet(f"{out}/log_compaction").select("log", "seq", "ts", "key", "value")
    assert both.count() == logs.log_compaction(spark, tables).count()
