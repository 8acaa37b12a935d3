"""Health checks and maintenance over the raw logs themselves.

These jobs look at the logs before any application reads them: how many
records an export delivered more than once, how many keys or values are
missing, which keys are hot, and what a compacted copy of a keyed log holds.
All six logs are read together as one union with a ``log`` column, so each
job is a single plan however many logs it covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import latest_by_key
from keyflow.sources import read_log

# The raw logs the applications read, by table name.
ALL_LOGS = ["text_lines", "color_votes", "bank_transactions", "balance_snapshots", "user_profiles", "user_purchases"]
KEYED_LOGS = ["bank_transactions", "balance_snapshots", "user_profiles", "user_purchases"]
COMPACTED_LOGS = ["balance_snapshots", "user_profiles"]


def read_logs(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> DataFrame:
    """The named logs as one DataFrame: ``log, seq, ts, key, value``."""
    parts = [read_log(spark, tables_dir, n).select(F.lit(n).alias("log"), "*") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def health(logs: DataFrame) -> DataFrame:
    """One row per log: rows, records, copies, null keys and values, and the
    ranges of ``seq`` and ``ts``. Copies are folded per ``(log, seq)`` first,
    so every record counts once."""
    per_record = logs.groupBy("log", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("key").isNull().cast("int")).alias("null_key"),
        F.max(F.col("value").isNull().cast("int")).alias("null_value"),
        F.min("ts").alias("ts"),
    )
    return per_record.groupBy("log").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
        F.sum("null_key").cast("bigint").alias("null_keys"),
        F.sum("null_value").cast("bigint").alias("null_values"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def redeliveries(logs: DataFrame) -> DataFrame:
    """Every ``(log, seq)`` delivered more than once, with its number of copies."""
    copies = logs.groupBy("log", "seq").agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1)


def key_counts(logs: DataFrame) -> DataFrame:
    """Records per ``(log, key)`` and their share of the log's keyed records.

    Copies fold on ``(log, key, seq)``; the count per key is then partially
    aggregated, so a hot key moves one row per partition. The per-log totals
    are one row per log, a bounded table that is broadcast to every task.
    """
    recs = logs.where(F.col("key").isNotNull()).select("log", "key", "seq").distinct()
    per_key = recs.groupBy("log", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy("log").agg(F.sum("records").alias("_total"))
    return per_key.join(F.broadcast(totals), "log").select(
        "log", "key", "records", (F.col("records") / F.col("_total")).alias("share")
    )


def compact(logs: DataFrame) -> DataFrame:
    """The latest record per ``(log, key)``, keys whose latest value is null dropped."""
    keyed = logs.where(F.col("key").isNotNull())
    latest = latest_by_key(keyed, ["log", "key"], "seq", drop_deletes="value")
    return latest.select("log", "seq", "ts", "key", "value")


def log_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health summary of each raw log."""
    return health(read_logs(spark, tables_dir, ALL_LOGS))


def log_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record the export delivered more than once."""
    return redeliveries(read_logs(spark, tables_dir, ALL_LOGS).select("log", "seq"))


def records_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per key in each keyed log, to spot hot keys."""
    return key_counts(read_logs(spark, tables_dir, KEYED_LOGS))


def log_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compacted copies of the snapshot and user logs."""
    return compact(read_logs(spark, tables_dir, COMPACTED_LOGS))


def write_compacted(compacted: DataFrame, out_dir: str) -> None:
    """Write each compacted log as its own table (``<out_dir>/log=<name>``)."""
    compacted.write.mode("overwrite").partitionBy("log").parquet(out_dir)


# --- Reference SQL (DuckDB) --------------------------------------------------


def _union_sql(names: Sequence[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{n}' AS log, * FROM {n}" for n in names)


LOG_HEALTH_SQL = f"""
WITH u AS ({_union_sql(ALL_LOGS)}),
r AS (SELECT log, seq, count(*) AS copies, max((key IS NULL)::INT) AS nk, max((value IS NULL)::INT) AS nv, min(ts) AS ts
      FROM u GROUP BY log, seq)
SELECT log, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS records, (sum(copies) - count(*))::BIGINT AS redelivered,
       sum(nk)::BIGINT AS null_keys, sum(nv)::BIGINT AS null_values, min(seq) AS min_seq, max(seq) AS max_seq,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM r GROUP BY log
"""

LOG_REDELIVERIES_SQL = f"""
WITH u AS ({_union_sql(ALL_LOGS)})
SELECT log, seq, count(*)::BIGINT AS copies FROM u GROUP BY log, seq HAVING count(*) > 1
"""

RECORDS_PER_KEY_SQL = f"""
WITH u AS ({_union_sql(KEYED_LOGS)}),
r AS (SELECT DISTINCT log, key, seq FROM u WHERE key IS NOT NULL),
k AS (SELECT log, key, count(*) AS records FROM r GROUP BY log, key)
SELECT log, key, records::BIGINT AS records, records / sum(records) OVER (PARTITION BY log) AS share FROM k
"""

LOG_COMPACTION_SQL = f"""
WITH u AS ({_union_sql(COMPACTED_LOGS)}),
l AS (SELECT *, row_number() OVER (PARTITION BY log, key ORDER BY seq DESC) AS rn FROM u WHERE key IS NOT NULL)
SELECT log, seq, ts, key, value FROM l WHERE rn = 1 AND value IS NOT NULL
"""
