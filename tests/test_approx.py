"""Approximate jobs keep their stated error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from keyflow.operators import approx_distinct, frequent_items
from keyflow.plans import bank, colors, text


def test_distinct_words_within_two_percent(spark, sf001):
    exact = text.word_count(spark, sf001).count()
    est = text.distinct_words_approx(spark, sf001).first().distinct_words
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_voters_within_two_percent(spark, sf001):
    exact = colors.color_choices_latest(spark, sf001).count()
    est = colors.distinct_voters_approx(spark, sf001).first().voters
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_words_guarantees(spark, sf001):
    phi, eps = 0.001, 0.0002
    counts = {r.word: r["count"] for r in text.word_count(spark, sf001).collect()}
    n = sum(counts.values())
    found = {r.word: r.estimate for r in text.heavy_words_approx(spark, sf001, phi, eps).collect()}
    for word, c in counts.items():
        if c >= phi * n:
            assert word in found
        if c < (phi - eps) * n:
            assert word not in found
    for word, est in found.items():
        assert abs(est - counts[word]) <= eps * n


def test_frequent_items_with_small_capacity_on_skewed_input(spark):
    # One item holds a third of all rows; the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"w{i % 2500}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "item string").repartition(7)
    phi, eps = 0.05, 0.01
    found = {r.item: r.estimate for r in frequent_items(df, "item", phi, eps).collect()}
    assert set(found) == {"hot"}
    assert 3000 <= found["hot"] <= 3000 + eps * 9000


def test_frequent_items_keep_null_and_empty_text_and_accept_no_rows(spark):
    rows = [(None,)] * 4 + [("",)] * 3 + [("a",)] * 2 + [("b",)]
    df = spark.createDataFrame(rows, "item string").repartition(3)
    assert sorted(map(tuple, frequent_items(df, "item", 0.2, 0.05).collect()), key=repr) == [("", 3), ("a", 2), (None, 4)]
    assert frequent_items(df.where("false"), "item", 0.2, 0.2).collect() == []


def test_balance_quantiles_rank_window(spark, sf001):
    values = sorted(r.balance for r in bank.account_balances(spark, sf001).collect())
    n = len(values)
    for row in bank.balance_quantiles_approx(spark, sf001).collect():
        target = math.ceil(row.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.balance]
        assert ranks, "the estimate must be a value of the population"
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_distinct_counts_the_empty_string_and_skips_null(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), ("a",), (None,)], "item string")
    assert round(approx_distinct(df, "item").first().estimate) == 3
