"""The user table and purchase enrichment.

``user_profiles`` is a log of upserts and deletes keyed by user: the record
with the largest ``seq`` per user decides, and a null value deletes the user.
``user_purchases`` is a log of purchases keyed by the same users. The two logs
share one ``seq`` counter, so comparing ``seq`` tells which was written first.

Enrichment comes in two forms:

* **as of arrival**: each purchase sees the profile in force when it was
  written (the latest profile record with a smaller ``seq``); later changes
  never revise it. This is an as-of join.
* **final table**: each purchase is matched against the user table after the
  whole log, regardless of timing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import as_of_join, latest_by_key, previous_by_key
from keyflow.sources import distinct_records, read_log

PROFILE_LOG = "user_profiles"
PURCHASE_LOG = "user_purchases"


# --- User table -----------------------------------------------------------------


def profile_records(profiles: DataFrame) -> DataFrame:
    """Profile changes with a key: ``seq, key, value`` (value null = delete)."""
    return profiles.where(F.col("key").isNotNull()).select("seq", "key", "value")


def snapshot(profiles: DataFrame) -> DataFrame:
    """The live user table: ``key, value, seq`` of each user's deciding record.

    Deletes are dropped only after the latest record per user is chosen, so a
    deleted user stays deleted and a user created again is live again.
    """
    latest = latest_by_key(profile_records(profiles), "key", "seq", drop_deletes="value")
    return latest.select("key", "value", "seq")


def change_feed(profiles: DataFrame) -> DataFrame:
    """Each profile record with its operation and the value it replaces:
    ``seq, key, op, old_value, new_value``."""
    recs = profile_records(profiles)
    prev = previous_by_key(recs, "key", "seq", F.struct("value"), "_prev", dedupe=True)
    old, new = F.col("_prev.value"), F.col("value")
    op = (
        F.when(old.isNull() & new.isNotNull(), "insert")
        .when(old.isNotNull() & new.isNotNull(), "update")
        .when(old.isNotNull() & new.isNull(), "delete")
        .otherwise("noop")
    )
    return prev.select("seq", "key", op.alias("op"), old.alias("old_value"), new.alias("new_value"))


def history(profiles: DataFrame) -> DataFrame:
    """Each profile with the period in which it was in force:
    ``key, value, from_seq, from_ts, to_seq, to_ts``.

    A profile sent again starts no new period, and a delete only ends one. The
    last period of a live user has no end."""
    recs = profiles.where(F.col("key").isNotNull()).select("seq", "ts", "key", "value")
    before = previous_by_key(recs, "key", "seq", F.struct("value"), "_before", dedupe=True)
    changes = before.where(F.col("_before").isNull() | ~F.col("_before.value").eqNullSafe(F.col("value")))
    # Read backwards, the next change is the previous one.
    changes = changes.select("seq", "ts", "key", "value", (-F.col("seq")).alias("_back"))
    periods = previous_by_key(changes, "key", "_back", F.struct("seq", "ts"), "_next")
    return periods.where(F.col("value").isNotNull()).select(
        "key",
        "value",
        F.col("seq").alias("from_seq"),
        F.col("ts").alias("from_ts"),
        F.col("_next.seq").alias("to_seq"),
        F.col("_next.ts").alias("to_ts"),
    )


# --- Enrichment -----------------------------------------------------------------


def purchase_records(purchases: DataFrame) -> DataFrame:
    """Purchases that can be enriched: ``seq, key, purchase``."""
    return purchases.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "seq", "key", F.col("value").alias("purchase")
    )


def enrich_as_of(purchases: DataFrame, profiles: DataFrame, *, distinct: bool = True) -> DataFrame:
    """Every purchase with the profile in force when it arrived:
    ``seq, key, purchase, user_seq, profile, found``.

    Each purchase takes the latest profile record of its user before it.
    ``found`` tells whether there was any (so a null profile means either never
    created or deleted). Redelivered copies are dropped, unless ``distinct`` is
    false because equal purchases are separate ones. Where records share a
    ``seq``, a profile beats a delete, and the last one in text order the others.
    """
    buys, users = purchase_records(purchases), profile_records(profiles).select("value", "seq", "key")
    if distinct:
        buys, users = distinct_records(buys), distinct_records(users)
    joined = as_of_join(buys, users, "key", "seq")
    return joined.select(
        "seq",
        "key",
        "purchase",
        F.when(F.col("match.value").isNotNull(), F.col("match.seq")).alias("user_seq"),
        F.col("match.value").alias("profile"),
        F.col("match").isNotNull().alias("found"),
    )


def enrich_final(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every purchase with its user's final profile: ``seq, key, purchase,
    user_seq, profile``.

    A left join on the user key. The planner and adaptive execution pick the
    strategy from measured sizes: a broadcast when the live table turns out
    small, otherwise a sort-merge join whose hot user is split by the skew
    handling.
    """
    buys = distinct_records(purchase_records(purchases))
    table = snapshot(profiles).select("key", F.col("seq").alias("user_seq"), F.col("value").alias("profile"))
    return buys.join(table, "key", "left").select("seq", "key", "purchase", "user_seq", "profile")


def enrichment_text(purchase: Column, profile: Column) -> Column:
    """``Purchase=<p>, User Info[<u>]`` for a match, ``Purchase=<p>, User
    Info=null`` for a miss; both texts inserted as stored."""
    return F.when(
        profile.isNotNull(), F.concat(F.lit("Purchase="), purchase, F.lit(", User Info["), profile, F.lit("]"))
    ).otherwise(F.concat(F.lit("Purchase="), purchase, F.lit(", User Info=null")))


def enrichment_sinks(enriched: DataFrame) -> DataFrame:
    """Rows for both output logs from one pass over the as-of result:
    ``sink, seq, key, value``. Every purchase goes to ``left``; matched ones
    also go to ``inner``."""
    text = enrichment_text(F.col("purchase"), F.col("profile"))
    targets = F.array(
        F.struct(F.lit("left").alias("sink"), text.alias("value")),
        F.struct(F.when(F.col("profile").isNotNull(), F.lit("inner")).alias("sink"), text.alias("value")),
    )
    rows = enriched.select("seq", "key", F.inline(F.filter(targets, lambda t: t["sink"].isNotNull())))
    return rows.select("sink", "seq", "key", "value")


def write_enrichment_sinks(sinks: DataFrame, out_dir: str) -> None:
    """Write both output logs in one job, one folder per sink."""
    sinks.write.mode("overwrite").partitionBy("sink").parquet(out_dir)


def publish_user_changes(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Shape user changes and purchases into keyed records of two logs:
    ``log, seq, key, value``.

    ``users`` holds ``seq, key, profile`` with a null profile for a delete
    (published as a null value, a tombstone); ``purchases`` holds ``seq, key,
    purchase``.
    """
    u = users.select(F.lit("users").alias("log"), "seq", "key", F.col("profile").alias("value"))
    p = purchases.select(F.lit("purchases").alias("log"), "seq", "key", F.col("purchase").alias("value"))
    return u.unionByName(p)


def erase_deleted(profiles: DataFrame, log: DataFrame) -> DataFrame:
    """The records of ``log`` without those of users who stand deleted at the end of ``profiles``.

    Records without a key belong to nobody and stay."""
    last = latest_by_key(profiles.where(F.col("key").isNotNull()).select("key", "seq", "value"), "key", "seq")
    return distinct_records(log).join(last.where(F.col("value").isNull()).select("key"), "key", "left_anti").select(*log.columns)


def write_erased(profiles: DataFrame, purchases: DataFrame, out_dir: str) -> DataFrame:
    """Write both logs without deleted users, each as a table of its own below ``out_dir``, and return how many records
    of each went: ``log, records, erased``."""
    spark, report = profiles.sparkSession, None
    for name, log in ((PROFILE_LOG, profiles), (PURCHASE_LOG, purchases)):
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        erase_deleted(profiles, log).write.parquet(path)
        kept = spark.read.schema(log.schema).parquet(path).agg(F.count(F.lit(1))).scalar()
        counts = log.agg(F.count_distinct("seq").alias("records")).select(F.lit(name).alias("log"), "records", (F.col("records") - kept).alias("erased"))
        report = counts if report is None else report.unionByName(counts)
    return report


def load_changes(kept: DataFrame, log: DataFrame) -> DataFrame:
    """The user table after loading one log file: ``key, seq, value``, and ``before``, the value until then.

    ``kept`` is the table after the last load. It keeps deleted users with a null
    value, so that an older record in a later file does not bring them back."""
    new = latest_by_key(profile_records(log).select("key", "seq", "value"), "key", "seq")
    new = new.select("key", F.struct("seq", "value").alias("_new"))
    both = kept.select("key", F.struct("seq", "value").alias("_old")).join(new, "key", "full_outer")
    newer = F.col("_old").isNull() | (F.col("_new.seq") > F.col("_old.seq"))
    row = F.when(newer, F.col("_new")).otherwise(F.col("_old"))
    return both.select("key", row["seq"].alias("seq"), row["value"].alias("value"), F.col("_old.value").alias("before"))


def load_user_file(log: DataFrame, table_dir: str, number: int) -> DataFrame:
    """Load log file ``number`` (from 0) into the user table below ``table_dir`` and report what changed:
    ``records, created, changed, deleted, live``.

    Reads only the file and the table of the load before. Each load writes a
    version of its own, so a load that is repeated replaces its own version and
    readers of the last one see nothing of it until it is complete."""
    spark = log.sparkSession
    version = f"{table_dir.rstrip('/')}/load={number}"
    kept = user_table(spark, table_dir, number - 1) if number else spark.createDataFrame([], "key string, seq long, value string")
    load_changes(kept, log).write.mode("overwrite").parquet(version)
    after = spark.read.schema("key string, seq long, value string, before string").parquet(version)
    was, live = F.col("before").isNotNull(), F.col("value").isNotNull()
    records = log.where(F.col("key").isNotNull()).agg(F.count_distinct("seq")).scalar()
    return after.agg(
        records.alias("records"), F.count_if(live & ~was).alias("created"), F.count_if(live & was & (F.col("value") != F.col("before"))).alias("changed"),
        F.count_if(was & ~live).alias("deleted"), F.count_if(live).alias("live"),
    )


def user_table(spark: SparkSession, table_dir: str, number: int) -> DataFrame:
    """The user table after load ``number``, deleted users with a null value: ``key, seq, value``."""
    return spark.read.schema("key string, seq long, value string").parquet(f"{table_dir.rstrip('/')}/load={number}")


def write_published_logs(records: DataFrame, out_dir: str) -> None:
    """Write published records as one output log per ``log`` value."""
    records.write.mode("overwrite").partitionBy("log").parquet(out_dir)


# --- Jobs over a folder of tables -------------------------------------------


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, tables_dir, PROFILE_LOG)


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, tables_dir, PURCHASE_LOG)


def _as_of_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_as_of(_purchases(spark, tables_dir), _profiles(spark, tables_dir))


def midpoint_seq(log: DataFrame) -> Column:
    """Default audit position: halfway between the log's first and last seq."""
    return log.agg(F.floor((F.min("seq") + F.max("seq")) / 2).cast("bigint")).scalar()


def user_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current user table, deleted users removed."""
    return snapshot(_profiles(spark, tables_dir))


def user_snapshot_as_of(spark: SparkSession, tables_dir: str, position: int | None = None) -> DataFrame:
    """The user table as it stood at ``position`` (default: mid-log)."""
    log = _profiles(spark, tables_dir)
    limit = F.lit(position) if position is not None else midpoint_seq(log)
    return snapshot(log.where(F.col("seq") <= limit))


def user_profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user log as a change feed with operations and replaced values."""
    return change_feed(_profiles(spark, tables_dir))


def user_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile a user ever had, with the period in which it was in force."""
    return history(_profiles(spark, tables_dir))


def enrich_as_of_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the profile in force when it arrived."""
    return _as_of_left(spark, tables_dir).drop("found")


def enrich_as_of_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases that had a live user when they arrived, with that profile."""
    return _as_of_left(spark, tables_dir).where(F.col("profile").isNotNull()).drop("found")


def enrich_snapshot_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the buyer's final profile."""
    return enrich_final(_purchases(spark, tables_dir), _profiles(spark, tables_dir))


def enrich_snapshot_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose buyer is live at the end of the log."""
    return enrich_snapshot_left(spark, tables_dir).where(F.col("profile").isNotNull())


def enrich_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment job's two output logs, from one read of the purchases."""
    return enrichment_sinks(_as_of_left(spark, tables_dir))


def deleted_users_erased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user and purchase logs without any record of users who stand deleted."""
    profiles = _profiles(spark, tables_dir)
    logs = {PROFILE_LOG: profiles, PURCHASE_LOG: _purchases(spark, tables_dir)}
    users, purchases = (erase_deleted(profiles, log).select(F.lit(name).alias("log"), "*") for name, log in logs.items())
    return users.unionByName(purchases)


def purchases_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases that found no live user on arrival, and why."""
    left = _as_of_left(spark, tables_dir).where(F.col("profile").isNull())
    reason = F.when(F.col("found"), "deleted").otherwise("no user")
    return left.select("seq", "key", "purchase", reason.alias("reason"))


def enrich_timing_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose arrival-time profile differs from the final one."""
    profiles = _profiles(spark, tables_dir)
    as_of = enrich_as_of(_purchases(spark, tables_dir), profiles)
    final = snapshot(profiles).select("key", F.col("value").alias("final_profile"))
    both = as_of.join(final, "key", "left")
    differ = ~F.col("profile").eqNullSafe(F.col("final_profile"))
    return both.where(differ).select("seq", "key", F.col("profile").alias("as_of_profile"), "final_profile")


def purchases_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per buyer, how many matched on arrival, and whether the buyer
    is live at the end."""
    profiles = _profiles(spark, tables_dir)
    per_user = (
        enrich_as_of(_purchases(spark, tables_dir), profiles)
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("purchases"), F.count("profile").alias("matched"))
    )
    live = snapshot(profiles).select("key", F.lit(True).alias("live"))
    return per_user.join(live, "key", "left").select(
        "key", "purchases", "matched", F.coalesce(F.col("live"), F.lit(False)).alias("live")
    )


# --- Reference SQL (DuckDB) --------------------------------------------------

_SNAPSHOT_SQL = """
WITH prec AS (SELECT DISTINCT seq, key, value FROM user_profiles WHERE key IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM prec),
snap AS (SELECT key, value, seq FROM l WHERE rn = 1 AND value IS NOT NULL)
"""

USER_SNAPSHOT_SQL = _SNAPSHOT_SQL + "SELECT key, value, seq FROM snap"

USER_SNAPSHOT_AS_OF_SQL = _SNAPSHOT_SQL.replace(
    "WHERE key IS NOT NULL", "WHERE key IS NOT NULL AND seq <= (SELECT floor((min(seq) + max(seq)) / 2) FROM user_profiles)"
) + "SELECT key, value, seq FROM snap"

USER_PROFILE_CHANGES_SQL = """
WITH prec AS (SELECT DISTINCT seq, key, value FROM user_profiles WHERE key IS NOT NULL),
l AS (SELECT seq, key, value, lag(value) OVER (PARTITION BY key ORDER BY seq) AS old FROM prec)
SELECT seq, key,
       CASE WHEN old IS NULL AND value IS NOT NULL THEN 'insert'
            WHEN old IS NOT NULL AND value IS NOT NULL THEN 'update'
            WHEN old IS NOT NULL AND value IS NULL THEN 'delete' ELSE 'noop' END AS op,
       old AS old_value, value AS new_value
FROM l
"""

USER_PROFILE_HISTORY_SQL = """
WITH prec AS (SELECT DISTINCT seq, ts, key, value FROM user_profiles WHERE key IS NOT NULL),
l AS (SELECT *, lag(value) OVER w AS old, lag(seq) OVER w AS old_seq FROM prec WINDOW w AS (PARTITION BY key ORDER BY seq)),
c AS (SELECT * FROM l WHERE old_seq IS NULL OR old IS DISTINCT FROM value),
n AS (SELECT *, lead(seq) OVER w AS to_seq, lead(ts) OVER w AS to_ts FROM c WINDOW w AS (PARTITION BY key ORDER BY seq))
SELECT key, value, seq AS from_seq, ts AS from_ts, to_seq, to_ts FROM n WHERE value IS NOT NULL
"""

_AS_OF_SQL = _SNAPSHOT_SQL + """
, buys AS (SELECT DISTINCT seq, key, value AS purchase FROM user_purchases WHERE key IS NOT NULL AND value IS NOT NULL),
a AS (SELECT b.seq, b.key, b.purchase, p.seq AS rec_seq, p.value AS rec_value
      FROM buys b ASOF LEFT JOIN prec p ON b.key = p.key AND b.seq > p.seq),
arrival AS (SELECT seq, key, purchase, CASE WHEN rec_value IS NOT NULL THEN rec_seq END AS user_seq,
                rec_value AS profile, rec_seq IS NOT NULL AS found FROM a)
"""

ENRICH_AS_OF_LEFT_SQL = _AS_OF_SQL + "SELECT seq, key, purchase, user_seq, profile FROM arrival"

ENRICH_AS_OF_INNER_SQL = _AS_OF_SQL + "SELECT seq, key, purchase, user_seq, profile FROM arrival WHERE profile IS NOT NULL"

ENRICH_SNAPSHOT_LEFT_SQL = _AS_OF_SQL + (
    "SELECT b.seq, b.key, b.purchase, s.seq AS user_seq, s.value AS profile FROM buys b LEFT JOIN snap s ON b.key = s.key"
)

ENRICH_SNAPSHOT_INNER_SQL = _AS_OF_SQL + (
    "SELECT b.seq, b.key, b.purchase, s.seq AS user_seq, s.value AS profile FROM buys b JOIN snap s ON b.key = s.key"
)

ENRICH_PURCHASES_SQL = _AS_OF_SQL + """
SELECT 'left' AS sink, seq, key,
       CASE WHEN profile IS NOT NULL THEN 'Purchase=' || purchase || ', User Info[' || profile || ']'
            ELSE 'Purchase=' || purchase || ', User Info=null' END AS value FROM arrival
UNION ALL
SELECT 'inner' AS sink, seq, key, 'Purchase=' || purchase || ', User Info[' || profile || ']' AS value
FROM arrival WHERE profile IS NOT NULL
"""

PURCHASES_UNMATCHED_SQL = _AS_OF_SQL + (
    "SELECT seq, key, purchase, CASE WHEN found THEN 'deleted' ELSE 'no user' END AS reason FROM arrival WHERE profile IS NULL"
)

ENRICH_TIMING_DIFF_SQL = _AS_OF_SQL + """
SELECT a.seq, a.key, a.profile AS as_of_profile, s.value AS final_profile
FROM arrival a LEFT JOIN snap s ON a.key = s.key WHERE a.profile IS DISTINCT FROM s.value
"""

PURCHASES_BY_USER_SQL = _AS_OF_SQL + """
SELECT a.key, count(*)::BIGINT AS purchases, count(a.profile)::BIGINT AS matched,
       bool_or(s.key IS NOT NULL) AS live
FROM arrival a LEFT JOIN snap s ON a.key = s.key GROUP BY a.key
"""

DELETED_USERS_ERASED_SQL = """
WITH erased AS (SELECT key FROM (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS n
                                 FROM user_profiles WHERE key IS NOT NULL) WHERE n = 1 AND value IS NULL),
logs AS (SELECT DISTINCT 'user_profiles' AS log, seq, ts, key, value FROM user_profiles
         UNION ALL SELECT DISTINCT 'user_purchases', seq, ts, key, value FROM user_purchases)
SELECT * FROM logs WHERE key IS NULL OR key NOT IN (SELECT key FROM erased)
"""
