"""Word counting over a log of text lines.

A line is lower-cased with Unicode full case mapping and split at every single
space; see :func:`keyflow.functions.split_words` for the exact rules. Lines
with a null value cannot be processed and are quarantined with a reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions import fold_case, long_to_bytes_be, split_words
from keyflow.operators import approx_distinct, frequent_items
from keyflow.sources import distinct_records, read_log

TEXT_LOG = "text_lines"


# --- DataFrame -> DataFrame -------------------------------------------------


def valid_lines(lines: DataFrame) -> DataFrame:
    """One row per record with a value: ``seq, value``."""
    return distinct_records(lines.where(F.col("value").isNotNull()).select("seq", "value"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Records the word count cannot process: ``seq, ts, key, reason``."""
    bad = lines.where(F.col("value").isNull()).select("seq", "ts", "key")
    return distinct_records(bad).withColumn("reason", F.lit("null value"))


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``seq, position, word`` (position is 0-based)."""
    return valid_lines(lines).select(
        "seq", F.posexplode(split_words(fold_case(F.col("value")))).alias("position", "word")
    ).select("seq", F.col("position").cast("int").alias("position"), "word")


def words(lines: DataFrame) -> DataFrame:
    """Just the words of all valid records, one row per occurrence."""
    return valid_lines(lines).select(F.explode(split_words(fold_case(F.col("value")))).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    """``word, count`` over all valid records.

    The count is partially aggregated on every partition before the shuffle
    by word, so even the most frequent words move one row per partition.
    """
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, count``.

    Ties go to the smaller word in code point order (Spark compares strings
    by their UTF-8 bytes, which orders code points the same way). The limit
    is applied per partition before the final merge.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def encode_counts(counts: DataFrame, key: str = "word") -> DataFrame:
    """Counts in the log's binary value format: ``key`` text, 8-byte value."""
    return counts.select(F.col(key).alias("key"), long_to_bytes_be(F.col("count")).alias("value"))


def vocabulary(lines: DataFrame) -> DataFrame:
    """One row: valid ``lines``, total ``words`` and ``distinct_words``.

    One pass: every record emits its words plus one null marker, so a single
    count per word also counts the lines (the null group).
    """
    marked = valid_lines(lines).select(
        F.explode(F.concat(split_words(fold_case(F.col("value"))), F.array(F.lit(None).cast("string")))).alias("word")
    )
    counts = marked.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    is_line = F.col("word").isNull()
    return counts.agg(
        F.coalesce(F.sum(F.when(is_line, F.col("count"))), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(~is_line, F.col("count"))), F.lit(0)).cast("bigint").alias("words"),
        F.count(F.when(~is_line, 1)).cast("bigint").alias("distinct_words"),
    )


def letter_runs(text: Column) -> Column:
    """The longest runs of letters and combining marks in a text."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), F.lit(0))


def collocations(log: DataFrame, tokeniser: Callable[[Column], Column], min_count: int = 5) -> DataFrame:
    """Pairs of neighbouring words with a lift above 1: ``first, second, count, lift``.

    ``tokeniser`` maps a lower-cased text to its array of words: any expression,
    or a pandas UDF. Lift is how many times as often a pair occurs as it would if
    second words were drawn without regard to the first. Only counts of distinct
    pairs and words are joined, so frequent words gather no records."""
    lines = distinct_records(log.where(F.col("value").isNotNull()).select("seq", "value"))
    words = lines.select(tokeniser(fold_case(F.col("value"))).alias("words")).where(F.size("words") > 1)
    both = F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("first"), F.slice("words", 2, F.size("words") - 1).alias("second"))
    pairs = words.select(F.inline(both)).toDF("first", "second").groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))
    firsts = pairs.groupBy("first").agg(F.sum("count").alias("_first"))
    seconds = pairs.groupBy("second").agg(F.sum("count").alias("_second"))
    total = firsts.agg(F.sum("_first")).scalar()
    lift = F.col("count").cast("double") * total / (F.col("_first").cast("double") * F.col("_second"))
    often = pairs.where(F.col("count") >= min_count).join(firsts, "first").join(seconds, "second")
    return often.select("first", "second", "count", lift.alias("lift")).where("lift > 1")


# --- Jobs over a folder of tables -------------------------------------------


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every word of the text log."""
    return count_words(read_log(spark, tables_dir, TEXT_LOG))


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokenised text log: one row per token with its line and index."""
    return tokens(read_log(spark, tables_dir, TEXT_LOG))


def lines_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text records quarantined with the reason they cannot be counted."""
    return rejected_lines(read_log(spark, tables_dir, TEXT_LOG))


def word_count_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts and ranks."""
    return top_words(word_count(spark, tables_dir), k)


def word_counts_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts as keyed records with 8-byte big-endian values."""
    return encode_counts(word_count(spark, tables_dir))


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines, total words and distinct words of the text log."""
    return vocabulary(read_log(spark, tables_dir, TEXT_LOG))


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate of the number of distinct words (HyperLogLog sketch)."""
    est = approx_distinct(words(read_log(spark, tables_dir, TEXT_LOG)), "word")
    return est.select(F.col("estimate").alias("distinct_words"))


def heavy_words_approx(
    spark: SparkSession, tables_dir: str, phi: float = 0.001, eps: float = 0.0002
) -> DataFrame:
    """Words holding at least ``phi`` of all tokens, found in bounded memory."""
    found = frequent_items(words(read_log(spark, tables_dir, TEXT_LOG)), "word", phi, eps)
    return found.select(F.col("item").alias("word"), "estimate")


def word_collocations(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Neighbouring words of the text log that occur together more often than chance explains."""
    return collocations(read_log(spark, tables_dir, TEXT_LOG), letter_runs, min_count)


# --- Reference SQL (DuckDB) --------------------------------------------------

# Full lower-casing in DuckDB terms: DuckDB maps characters one to one, so a
# capital dotted I is expanded and a final capital sigma is mapped to the
# final form before lower().
_LOWER_FULL_SQL = (
    "lower(regexp_replace(replace({v}, 'İ', 'i' || chr(775)), "
    "'([\\p{{Ll}}\\p{{Lu}}\\p{{Lt}}])Σ([^\\p{{Ll}}\\p{{Lu}}\\p{{Lt}}]|$)', '\\1ς\\2', 'g'))"
)

_TOKENS_SQL = f"""
WITH recs AS (SELECT DISTINCT seq, value FROM text_lines WHERE value IS NOT NULL),
low AS (SELECT seq, {_LOWER_FULL_SQL.format(v='value')} AS v FROM recs),
toks AS (
  SELECT seq, unnest(CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(v, ' '), ' ') END) AS word
  FROM low)
"""

WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*)::BIGINT AS count FROM toks GROUP BY word"

LINE_TOKENS_SQL = f"""
WITH recs AS (SELECT DISTINCT seq, value FROM text_lines WHERE value IS NOT NULL),
low AS (SELECT seq, {_LOWER_FULL_SQL.format(v='value')} AS v FROM recs),
arr AS (SELECT seq, CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(v, ' '), ' ') END AS a FROM low)
SELECT seq, (g.i - 1)::INTEGER AS position, a[g.i] AS word
FROM arr, LATERAL (SELECT unnest(generate_series(1, len(a))) AS i) g
"""

LINES_REJECTED_SQL = """
SELECT DISTINCT seq, ts, key, 'null value' AS reason FROM text_lines WHERE value IS NULL
"""

WORD_COUNT_TOP_K_SQL = (
    "WITH wc AS (" + WORD_COUNT_SQL + ") "
    "SELECT (row_number() OVER (ORDER BY count DESC, word ASC))::INTEGER AS rank, word, count "
    "FROM wc ORDER BY count DESC, word ASC LIMIT 100"
)

WORD_COUNTS_ENCODED_SQL = (
    "WITH wc AS (" + WORD_COUNT_SQL + ") "
    "SELECT word AS key, unhex(lpad(hex(count), 16, '0')) AS value FROM wc"
)

VOCABULARY_SIZE_SQL = (
    "WITH wc AS (" + WORD_COUNT_SQL + ") "
    "SELECT (SELECT count(DISTINCT seq) FROM text_lines WHERE value IS NOT NULL)::BIGINT AS lines, "
    "coalesce(sum(count), 0)::BIGINT AS words, count(*)::BIGINT AS distinct_words FROM wc"
)

WORD_COLLOCATIONS_SQL = f"""
WITH recs AS (SELECT DISTINCT seq, value FROM text_lines WHERE value IS NOT NULL),
w AS (SELECT regexp_extract_all({_LOWER_FULL_SQL.format(v='value')}, '[\\p{{L}}\\p{{M}}]+') AS a FROM recs),
p AS (SELECT a[i] AS first, a[i + 1] AS second FROM (SELECT a, unnest(range(1, len(a))) AS i FROM w)),
c AS (SELECT first, second, count(*) AS n FROM p GROUP BY 1, 2),
l AS (SELECT first, second, n, n::DOUBLE * sum(n) OVER () / ((sum(n) OVER (PARTITION BY first))::DOUBLE * sum(n) OVER (PARTITION BY second)) AS lift FROM c)
SELECT first, second, n::BIGINT AS count, lift FROM l WHERE n >= 5 AND lift > 1
"""
