"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from keyflow.plans import bank, colors, text, users
from keyflow.sources import read_log


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_reads_two_columns_and_aggregates_partially(spark, sf001):
    plan = _plan(text.word_count(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan
    assert "partial_count" in plan
    assert "PushedFilters: [IsNotNull(value)]" in plan


def test_ordered_scan_reuses_the_copy_removal_shuffle(spark, sf001):
    plan = _final_plan(bank.account_balances_running(spark, sf001))
    assert "ReusedExchange" in plan
    assert "ReadSchema: struct<seq:bigint,key:string,value:string>" in plan


def test_ordered_scan_shuffles_full_rows_once(spark, sf001):
    """Also when nothing is small enough to broadcast. Summaries do not hold the time of a transaction."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        df = bank.running_balances(bank.valid_transactions(read_log(spark, sf001, "bank_transactions"), distinct=False))
        plan = df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = {section for section in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", section.strip())}
    full = {re.sub(r"#\d+L?|\(\d+\)|plan_id=\d+", "", section) for section in exchanges if " now_ms#" in section.split("Arguments")[0]}
    assert len(full) == 1 and len(exchanges) > 1, plan


def test_latest_per_key_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(users.user_snapshot(spark, sf001))
    assert "partial_max" in plan
    assert "PushedFilters: [IsNotNull(key)]" in plan


def test_audit_position_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(bank.account_balances_as_of(spark, sf001, position=1000))
    assert "LessThanOrEqual(seq,1000)" in plan


def test_tally_reads_the_votes_once(spark, sf001):
    final = _final_plan(colors.color_tally(spark, sf001)).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "Join" not in final
