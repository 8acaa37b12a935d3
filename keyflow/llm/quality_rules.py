"""Quality rules whose thresholds carry a guarantee against rejecting good documents.

Each rule compares one measure of a text with a cutoff. Cutoffs are chosen by
stratum (the language) on labelled documents: for every rule and every candidate
cutoff, an exact binomial test asks how likely it is to see so few rejected among
the good documents if the rule rejected more than its share of them. The strictest
cutoff that passes is used. Every labelled document counts. The tests share one error probability (Bonferroni), so
with probability 1 - ``ERROR`` no rule in any stratum rejects more good documents
than its share. A stratum with too few labelled documents to prove anything gets
no cutoff, and its documents are kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.graph import written
from keyflow.llm.text import let, read_table, up_to, whole_text, without_space, word_grams

#: Words in a window that counts as repeated.
WINDOW = 8
#: The share of good documents that all rules together may reject, and the probability that any rule exceeds its part.
FALSE_REJECTION = 0.05
ERROR = 0.05
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Measures of a text, high for bad ones, and the candidate cutoffs of each.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0]),
    "capitals": ("try_divide(n_capitals, word_chars)", [0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8]),
    "repeated lines": ("try_divide(n_dup_lines, n_lines)", [0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7]),
    "repeated words": ("try_divide(n_repeat_words, n_words)", [0.02, 0.05, 0.08, 0.1, 0.15, 0.2, 0.25, 0.3]),
    "long words": ("try_divide(word_chars, n_words)", [6.0, 7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0]),
}


def count_of(text: Column, characters: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside windows of ``window`` words that occur twice or more in the text, the first occurrence included."""

    def covered(grams: Column) -> Column:
        hashes = F.sort_array(F.transform(grams, lambda gram, i: F.struct(gram.alias("gram"), i.alias("at"))))

        def twice(found: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(found, i)["gram"] == x["gram"], F.lit(False))
            return F.sort_array(F.transform(F.filter(found, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

        def length(starts: Column) -> Column:
            own = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(window)), F.lit(window)))
            return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)

        # Most texts repeat nothing, which is quick to see.
        return F.when(F.size(F.array_distinct(grams)) < F.size(grams), let(let(hashes, twice), length)).otherwise(0)

    grams = let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: word_grams(hashes, window))
    return F.coalesce(let(grams, covered), F.lit(0)).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """Counts that the rules need, each a long. Words are what white space separates."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(without_space(text)).cast("long"),
        "n_symbols": count_of(text, SYMBOLS),
        "n_capitals": count_of(text, CAPITALS),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": let(words, lambda x: repeated_words(x)),
    }


def at_most(k: Column, n: Column, share: float) -> Column:
    """The probability of ``k`` or fewer successes in ``n`` trials that succeed with probability ``share``."""
    step = lambda sums, i: F.when(i == 0, n * math.log1p(-share)).otherwise(sums["log"] + F.log((n - i + 1) / i) + math.log(share / (1 - share)))
    add = lambda sums, log: F.struct(log.alias("log"), (sums["total"] + F.exp(log)).alias("total"))
    start = F.struct(F.lit(0.0).alias("log"), F.lit(0.0).alias("total"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), k), start, lambda sums, i: add(sums, step(sums, i)), lambda sums: sums["total"])


def choose_cutoffs(good: DataFrame, false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """``stratum`` and ``cutoffs``, a map from rules to cutoffs, for each stratum with any.

    ``good`` holds the measures of documents labelled as good, with their ``stratum``."""
    share = false_rejection / len(RULES)
    tried = F.array(
        *(F.struct(F.lit(rule).alias("rule"), F.lit(level).alias("cutoff"), (F.expr(value) > level).alias("rejected")) for rule, (value, levels) in RULES.items() for level in levels)
    )
    counts = (
        good.select("stratum", F.inline(tried))
        .groupBy("stratum", "rule", "cutoff")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("rejected").alias("k"))
    )
    tests = good.agg(F.count_distinct("stratum")).scalar() * sum(len(levels) for _, levels in RULES.values())
    # Where as many are rejected as the share allows or more, nothing is proved.
    proved = F.when(F.col("k") < F.col("n") * share, at_most(F.col("k"), F.col("n"), share) <= error / tests)
    chosen = counts.filter(proved).groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))
    return chosen.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang", label_col: str = "quality"
) -> DataFrame:
    """One row per row of ``docs``: its id, the counts of :func:`measures`, ``base_failed``, ``failed`` (the rules that
    reject it) and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words and those with more than
    30% of their words in repeated windows; they are never kept. Null texts have
    no words. A null stratum is one of its own. Repeated rows are judged alike,
    and labelled ones count as often as they occur. Without labels only the base
    rule rejects; an empty ``docs`` gives an empty result."""
    text = whole_text(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"), text.alias("text"))
    measured = written(rows.select("id", "stratum", *(value.alias(name) for name, value in measures(F.col("text")).items())))

    wanted = labels.filter(F.col(label_col) == 1).select(F.col(id_col).alias("id")).distinct()
    good = measured.filter("n_words > 0").join(wanted, "id", "left_semi")
    # Only strata with several hundred of the labelled documents can have cutoffs, so these are a few hundred rows at most.
    cutoffs = F.broadcast(choose_cutoffs(good))
    failed = F.array_compact(F.array(*(F.when((F.col("n_words") > 0) & (F.expr(value) > F.col("cutoffs")[rule]), F.lit(rule)) for rule, (value, _) in RULES.items())))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        measured.join(cutoffs, "stratum", "left")
        .withColumns({"base_failed": base, "failed": failed})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
        .drop("stratum", "cutoffs")
        .withColumnRenamed("id", id_col)
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Judges every document of the folder by rules tuned on its ``labels``."""
    judged = judge(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
