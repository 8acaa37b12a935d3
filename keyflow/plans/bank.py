"""Account balances over a log of JSON transactions.

A transaction record is keyed by account and carries ``{"name", "amount",
"now"}``. The account is the record key; ``name`` is never read. Amounts are
read leniently (see :func:`keyflow.functions.lenient_long`), ``now`` strictly
as an ISO instant. Records with a null key or value are skipped; malformed
records are quarantined with the first reason that applies.

A balance is ``count`` (records applied), ``balance`` (sum of amounts, 64-bit,
never wrapping) and ``time`` (latest ``now``, never before the epoch). Late
records still add to count and balance and leave ``time`` where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions import (
    field,
    format_instant_micros,
    format_instant_millis,
    json_object,
    lenient_long,
    parse_instant_millis,
)
from keyflow.operators import approx_quantiles, latest_by_key, previous_by_key, running_by_key
from keyflow.operators.ordered import DEFAULT_SPAN
from keyflow.sources import distinct_records, read_log

TRANSACTION_LOG = "bank_transactions"
SNAPSHOT_LOG = "balance_snapshots"


# --- Decoding -----------------------------------------------------------------


def _reason(*checks: tuple[Column, str]) -> Column:
    out = None
    for failed, reason in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def fence(df: DataFrame) -> DataFrame:
    """Stop later filters from being pushed below ``df``'s projection.

    The optimizer pushes a filter on a computed column below the projection
    by repeating the expression, so a filter on a decoded field would parse
    every record twice. Passing the already computed columns through a
    one-row generator keeps them computed once; the generator only copies
    column references.
    """
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*cols))))


def decode_transactions(log: DataFrame, *, keep_skipped: bool = False) -> DataFrame:
    """Decode every keyed record once: ``seq, key, amount, now_ms, reason, value``.

    ``reason`` is null for a valid record; ``value`` is kept only for rejected
    records. Records with a null key or value are skipped, or kept with
    reason ``skipped`` when ``keep_skipped``. Copies are not removed here, so
    the caller can narrow the rows before the shuffle that removes them. Each
    step is its own column, so the JSON text is parsed once per record and
    every field read once.
    """
    skipped = F.col("key").isNull() | F.col("value").isNull()
    rows = log if keep_skipped else log.where(~skipped)
    rows = rows.select("seq", "key", "value", skipped.alias("_skipped"), json_object(F.col("value")).alias("_obj"))
    rows = rows.select(
        "seq",
        "key",
        "value",
        "_skipped",
        F.col("_obj").isNull().alias("_bad_json"),
        field(F.col("_obj"), "amount").alias("_amount"),
        field(F.col("_obj"), "now").isNull().alias("_no_now"),
        # Only a JSON string can match the instant pattern, so the text form
        # of any other value is rejected by the shape check alone.
        F.try_variant_get(F.col("_obj"), "$.now", "string").alias("_now_text"),
    )
    kind = F.schema_of_variant(F.col("_amount"))
    rows = rows.select(
        "seq",
        "key",
        "value",
        "_skipped",
        "_bad_json",
        "_amount",
        "_no_now",
        parse_instant_millis(F.col("_now_text")).alias("_now_ms"),
        kind.alias("_kind"),
        # Numbers are read as numbers; only other values are needed as text.
        F.when(kind.isin("STRING", "BOOLEAN"), F.try_variant_get(F.col("_amount"), "$", "string")).alias("_amount_text"),
    )
    reason = _reason(
        (F.col("_skipped"), "skipped"),
        (F.col("_bad_json"), "invalid json"),
        (F.col("_amount").isNull(), "missing amount"),
        (F.col("_no_now"), "missing now"),
        (F.col("_now_ms").isNull(), "bad now"),
    )
    rows = rows.select("seq", "key", "value", "_amount", "_kind", "_amount_text", "_now_ms", reason.alias("reason"))
    valid = F.col("reason").isNull()
    decoded = rows.select(
        "seq",
        "key",
        F.when(valid, lenient_long(F.col("_amount"), F.col("_kind"), F.col("_amount_text"))).alias("amount"),
        F.when(valid, F.col("_now_ms")).alias("now_ms"),
        "reason",
        F.when(~valid, F.col("value")).alias("value"),
    )
    return fence(decoded)


def valid_transactions(log: DataFrame, *, distinct: bool = True) -> DataFrame:
    """Valid transactions: ``seq, key, amount, now_ms``, one row per record."""
    ok = decode_transactions(log).where(F.col("reason").isNull()).select("seq", "key", "amount", "now_ms")
    return distinct_records(ok) if distinct else ok


def rejected_transactions(log: DataFrame) -> DataFrame:
    """Malformed transactions: ``seq, key, value, reason``."""
    bad = decode_transactions(log).where(F.col("reason").isNotNull()).select("seq", "key", "value", "reason")
    return distinct_records(bad)


# --- Balances -----------------------------------------------------------------


def _time(ms: Column) -> Column:
    """Latest time printed, never before the epoch."""
    return format_instant_millis(F.greatest(ms, F.lit(0).cast("bigint")))


def balances(transactions: DataFrame) -> DataFrame:
    """Final ``key, count, balance, time`` per account from distinct valid rows.

    A plain aggregate: partial sums on every partition, so a hot account sends
    one row per partition through the shuffle. Order does not matter.
    """
    agg = transactions.groupBy("key").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").cast("bigint").alias("balance"),
        F.max("now_ms").alias("_ms"),
    )
    return agg.select("key", "count", "balance", _time(F.col("_ms")).alias("time"))


def running_balances(transactions: DataFrame, span: Column | int = DEFAULT_SPAN) -> DataFrame:
    """The balance after every record: ``seq, key, count, balance, time``.

    ``transactions`` may still hold redelivered copies; they are dropped inside
    the ordered scan, which spreads hot accounts over ``seq`` ranges
    ``span`` positions wide.
    """
    run = running_by_key(
        transactions,
        "key",
        "seq",
        {
            "count": ("count", F.lit(1)),
            "balance": ("sum", F.col("amount")),
            "_ms": ("max", F.col("now_ms")),
        },
        dedupe=True,
        span=span,
    )
    return run.select(
        "seq", "key", F.col("count").cast("bigint"), F.col("balance").cast("bigint"), _time(F.col("_ms")).alias("time")
    )


def balance_json(count: Column, balance: Column, time: Column) -> Column:
    """Compact JSON ``{"count":..,"balance":..,"time":".."}`` in that order."""
    return F.to_json(F.struct(count.alias("count"), balance.alias("balance"), time.alias("time")))


def balance_range(transactions: DataFrame, span: Column | int = DEFAULT_SPAN) -> DataFrame:
    """Lowest and highest running balance per account, where the lowest was
    first reached, and the final balance."""
    run = running_balances(transactions, span)
    return run.groupBy("key").agg(
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
        F.min_by("seq", F.struct("balance", "seq")).alias("min_seq"),
        F.max_by("balance", "seq").alias("final_balance"),
    )


def late_records(transactions: DataFrame, span: Column | int = DEFAULT_SPAN) -> DataFrame:
    """Records dated before a record the account sent earlier in the log."""
    run = running_by_key(
        transactions, "key", "seq", {"time_ms": ("max", F.col("now_ms"))}, inclusive=False, dedupe=True, span=span
    )
    late = run.where(F.col("now_ms") < F.col("time_ms"))
    return late.select(
        "seq", "key", "amount", "now_ms", "time_ms", (F.col("time_ms") - F.col("now_ms")).alias("lag_ms")
    )


def repeated_records(log: DataFrame) -> DataFrame:
    """Records whose value repeats the account's previous record byte for byte."""
    rows = log.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select("seq", "key", "value")
    prev = previous_by_key(rows, "key", "seq", F.struct("seq", "value"), "_prev", dedupe=True)
    return prev.where(F.col("_prev.value") == F.col("value")).select(
        "seq", F.col("_prev.seq").alias("prev_seq"), "key", "value"
    )


def ranked_balances(bals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest balances: ``rank, key, balance, count``."""
    order = [F.col("balance").desc(), F.col("key").asc()]
    top = bals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "key", "balance", "count")


def ledger(log: DataFrame) -> DataFrame:
    """Reconcile the log in one row: records, copies, skipped, rejected,
    applied, accounts and total money moved. One pass classifies every
    record; the raw row count comes from the file metadata."""
    decoded = decode_transactions(log, keep_skipped=True)
    status = (
        F.when(F.col("reason").isNull(), "applied")
        .when(F.col("reason") == "skipped", "skipped")
        .otherwise("rejected")
    )
    recs = distinct_records(decoded.select("seq", status.alias("status"), "key", "amount"))
    n_rows = log.agg(F.count(F.lit(1))).scalar()
    applied = F.col("status") == "applied"
    return recs.agg(
        F.count(F.lit(1)).alias("records"),
        (n_rows - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
        F.count(F.when(F.col("status") == "skipped", 1)).alias("skipped"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
        F.count(F.when(applied, 1)).alias("applied"),
        F.count_distinct(F.when(applied, F.col("key"))).alias("accounts"),
        F.coalesce(F.sum(F.when(applied, F.col("amount"))), F.lit(0)).cast("bigint").alias("total_balance"),
    )


# --- Snapshots of earlier output --------------------------------------------


def decode_snapshots(log: DataFrame) -> DataFrame:
    """Decode balance snapshots: ``seq, key, count, balance, time_ms, cleared,
    reason``. A null value clears the account and is not malformed."""
    rows = log.where(F.col("key").isNotNull()).select("seq", "key", "value", json_object(F.col("value")).alias("_obj"))
    rows = rows.select(
        "seq",
        "key",
        "value",
        F.col("_obj").isNull().alias("_bad_json"),
        field(F.col("_obj"), "count").alias("_count"),
        field(F.col("_obj"), "balance").alias("_balance"),
        field(F.col("_obj"), "time").isNull().alias("_no_time"),
        F.try_variant_get(F.col("_obj"), "$.time", "string").alias("_time_text"),
    )
    rows = rows.select(
        "seq", "key", "value", "_bad_json", "_count", "_balance", "_no_time",
        parse_instant_millis(F.col("_time_text")).alias("time_ms"),
    )
    cleared = F.col("value").isNull()
    reason = _reason(
        (~cleared & F.col("_bad_json"), "invalid json"),
        (~cleared & F.col("_count").isNull(), "missing count"),
        (~cleared & F.col("_balance").isNull(), "missing balance"),
        (~cleared & F.col("_no_time"), "missing time"),
        (~cleared & F.col("time_ms").isNull(), "bad time"),
    )
    decoded = rows.select(
        "seq",
        "key",
        lenient_long(F.col("_count")).alias("count"),
        lenient_long(F.col("_balance")).alias("balance"),
        "time_ms",
        cleared.alias("cleared"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
    )
    return fence(decoded)


def rejected_snapshots(log: DataFrame) -> DataFrame:
    """Malformed snapshot records: ``seq, key, value, reason``."""
    bad = decode_snapshots(log).where(F.col("reason").isNotNull()).select("seq", "key", "value", "reason")
    return distinct_records(bad)


def opening_state(log: DataFrame) -> DataFrame:
    """Each account's latest valid snapshot, cleared accounts removed:
    ``key, count, balance, time_ms``."""
    ok = decode_snapshots(log).where(F.col("reason").isNull()).select(
        "seq", "key", "count", "balance", "time_ms", "cleared"
    )
    latest = latest_by_key(ok, "key", "seq")
    return latest.where(~F.col("cleared")).select("key", "count", "balance", "time_ms")


def resumed_balances(opening: DataFrame, transactions: DataFrame) -> DataFrame:
    """Apply every new transaction to its account's opening state."""
    new = transactions.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"), F.max("now_ms").alias("m")
    )
    both = opening.join(new, "key", "full_outer")
    # Only an account without opening state starts at the epoch.
    time_ms = F.greatest(F.coalesce(F.col("time_ms"), F.lit(0).cast("bigint")), F.col("m"))
    return both.select(
        "key",
        (F.coalesce(F.col("count"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("count"),
        (F.coalesce(F.col("balance"), F.lit(0)) + F.coalesce(F.col("s"), F.lit(0))).cast("bigint").alias("balance"),
        format_instant_millis(time_ms).alias("time"),
    )


def next_snapshots(balances_now: DataFrame, earlier: DataFrame) -> DataFrame:
    """Balances in the format of the snapshot log, to resume a later run from:
    ``seq, ts, key, value``. They come after every record of ``earlier``, so
    they decide when appended to it."""
    last = earlier.agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    return balances_now.select(
        (last + 1 + F.monotonically_increasing_id()).alias("seq"),
        F.current_timestamp().alias("ts"),
        "key",
        balance_json(F.col("count"), F.col("balance"), F.col("time")).alias("value"),
    )


def count_gaps(log: DataFrame) -> DataFrame:
    """Snapshot records whose count does not follow the account's previous one:
    ``seq, key, prev_seq, prev_count, count, missing``. A record after a clear
    has nothing to follow."""
    ok = decode_snapshots(log).where(F.col("reason").isNull()).select("seq", "key", "count", "cleared")
    prev = previous_by_key(ok, "key", "seq", F.struct("seq", "count", "cleared"), "_prev", dedupe=True)
    missing = F.col("count") - F.col("_prev.count") - 1
    return prev.where(~F.col("cleared") & ~F.col("_prev.cleared") & (missing != 0)).select(
        "seq", "key", F.col("_prev.seq").alias("prev_seq"), F.col("_prev.count").alias("prev_count"), "count", missing.alias("missing")
    )


def daily_statements(transactions: DataFrame) -> DataFrame:
    """One row per account and UTC day with transactions, by the time they
    carry: ``key, day, transactions, amount, opening_balance, closing_balance``.

    The window runs over days, not transactions, so a busy account adds no
    more rows than there are days."""
    day_ms = 86_400_000
    day = F.date_from_unix_date(((F.col("now_ms") - F.pmod("now_ms", F.lit(day_ms))) / day_ms).cast("int"))
    days = transactions.groupBy("key", day.alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("bigint").alias("amount")
    )
    closing = F.sum("amount").over(Window.partitionBy("key").orderBy("day"))
    return days.withColumn("closing_balance", closing).select(
        "key", "day", "transactions", "amount", (F.col("closing_balance") - F.col("amount")).alias("opening_balance"), "closing_balance"
    )


DAY_MS = 86_400_000


def sessions(transactions: DataFrame, gap_ms: int = 30 * 60_000) -> DataFrame:
    """Bursts of activity by the time transactions carry: ``key, start_ms, end_ms, transactions, amount``.

    A record ``gap_ms`` or more after the one before it starts a new session. Busy
    accounts are scanned day by day in parallel, late records in their place."""
    order = ["now_ms", "seq"]
    rows = running_by_key(transactions, "key", order, {"_before": ("max", "now_ms")}, inclusive=False, dedupe=True, span=DAY_MS)
    opens = F.col("_before").isNull() | (F.col("now_ms") - F.col("_before") >= gap_ms)
    rows = rows.withColumn("_opens", F.when(opens, F.col("now_ms")))
    rows = running_by_key(rows, "key", order, {"start_ms": ("max", "_opens")}, span=DAY_MS)
    return rows.groupBy("key", "start_ms").agg(
        F.max("now_ms").alias("end_ms"), F.count(F.lit(1)).alias("transactions"), F.sum("amount").cast("bigint").alias("amount")
    )


def changed_balances(transactions: DataFrame, position: Column) -> DataFrame:
    """Accounts with transactions after log position ``position``, with their balance then and now:
    ``key, old_count, old_balance, old_time, count, balance, time``. The old columns are null for new accounts.

    One aggregate gives both states, so the log is read once."""
    old = F.col("seq") <= position
    both = transactions.groupBy("key").agg(
        F.count_if(old).alias("_n"), F.sum(F.when(old, F.col("amount"))).cast("bigint").alias("old_balance"), F.max(F.when(old, F.col("now_ms"))).alias("_old_ms"),
        F.count(F.lit(1)).alias("count"), F.sum("amount").cast("bigint").alias("balance"), F.max("now_ms").alias("_ms"),
    )
    old_time = F.when(F.col("_n") > 0, _time(F.col("_old_ms")))
    return both.where(F.col("count") > F.col("_n")).select(
        "key", F.when(F.col("_n") > 0, F.col("_n")).alias("old_count"), "old_balance", old_time.alias("old_time"), "count", "balance", _time(F.col("_ms")).alias("time")
    )


def updated_copy(copy: DataFrame, changes: DataFrame) -> DataFrame:
    """A downstream copy of the balances (``key, count, balance, time``) with the changed accounts replaced or added."""
    return copy.join(changes, "key", "left_anti").unionByName(changes.select(*copy.columns))


# --- Publishing ---------------------------------------------------------------


def publish_transactions(rows: DataFrame) -> DataFrame:
    """Shape ``seq, name, amount, now`` rows (``now`` a timestamp, or epoch
    microseconds) into keyed JSON transaction records: ``seq, key, value``.
    Rows without a ``now`` column are stamped with the time of publishing.

    The key is the account name and the value the compact JSON object the
    balance job reads, with ``now`` printed as an ISO instant in UTC. A missing
    input is published as JSON ``null`` rather than left out, so the record
    still shows every field.
    """
    types = dict(rows.dtypes)
    if "now" not in types:
        now_us = F.unix_micros(F.current_timestamp())
    elif types["now"] in ("bigint", "int"):
        now_us = F.col("now")
    else:
        now_us = F.unix_micros(F.col("now"))
    value = F.to_json(
        F.struct(
            F.col("name").alias("name"),
            F.col("amount").cast("bigint").alias("amount"),
            format_instant_micros(now_us).alias("now"),
        ),
        {"ignoreNullFields": "false"},
    )
    return rows.select("seq", F.col("name").alias("key"), value.alias("value"))


# --- Jobs over a folder of tables -------------------------------------------


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, tables_dir, TRANSACTION_LOG)


def midpoint_seq(log: DataFrame) -> Column:
    """Default audit position: halfway between the log's first and last seq."""
    return log.agg(F.floor((F.min("seq") + F.max("seq")) / 2).cast("bigint")).scalar()


def transactions_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions: ``seq, key, amount, now_ms``."""
    return valid_transactions(_log(spark, tables_dir))


def transactions_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined transactions with the reason they were rejected."""
    return rejected_transactions(_log(spark, tables_dir))


def account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, balance and latest time per account over the whole log."""
    return balances(transactions_decoded(spark, tables_dir))


def account_balances_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balance job's changelog: the balance after every transaction."""
    log = _log(spark, tables_dir)
    return running_balances(valid_transactions(log, distinct=False))


def account_balances_as_of(spark: SparkSession, tables_dir: str, position: int | None = None) -> DataFrame:
    """Balances as they stood at log position ``position`` (default: the
    midpoint of the log's seq range)."""
    log = _log(spark, tables_dir)
    limit = F.lit(position) if position is not None else midpoint_seq(log)
    return balances(valid_transactions(log.where(F.col("seq") <= limit)))


def opening_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's opening state from the earlier balance output."""
    state = opening_state(read_log(spark, tables_dir, SNAPSHOT_LOG))
    return state.select("key", "count", "balance", format_instant_millis(F.col("time_ms")).alias("time"))


def snapshots_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot records quarantined with the reason they cannot open a balance."""
    return rejected_snapshots(read_log(spark, tables_dir, SNAPSHOT_LOG))


def account_balances_resumed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances continued from the opening state rather than from zero."""
    opening = opening_state(read_log(spark, tables_dir, SNAPSHOT_LOG))
    return resumed_balances(opening, transactions_decoded(spark, tables_dir))


def account_balances_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state after a resumed run, as snapshots that the next run can resume from."""
    return next_snapshots(account_balances_resumed(spark, tables_dir), read_log(spark, tables_dir, SNAPSHOT_LOG))


def balance_log_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost, repeated and reset updates in the earlier balance output."""
    return count_gaps(read_log(spark, tables_dir, SNAPSHOT_LOG))


def account_statements_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statements of every account, by the day the money moved."""
    return daily_statements(transactions_decoded(spark, tables_dir))


def balances_encoded_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final balances as keyed compact JSON records."""
    b = account_balances(spark, tables_dir)
    return b.select("key", balance_json(F.col("count"), F.col("balance"), F.col("time")).alias("value"))


def balance_updates_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog as keyed compact JSON records: ``seq, key, value``."""
    run = account_balances_running(spark, tables_dir)
    return run.select("seq", "key", balance_json(F.col("count"), F.col("balance"), F.col("time")).alias("value"))


def late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions dated before one their account sent earlier, and by how much."""
    log = _log(spark, tables_dir)
    return late_records(valid_transactions(log, distinct=False))


def account_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = 30 * 60_000) -> DataFrame:
    """Each account's bursts of activity, by the time the money moved."""
    return sessions(valid_transactions(_log(spark, tables_dir), distinct=False), gap_ms)


def balance_changes_since(spark: SparkSession, tables_dir: str, position: int | None = None) -> DataFrame:
    """Accounts whose balance changed since log position ``position`` (default: a 28th of the log before its end)."""
    log = _log(spark, tables_dir)
    recent = log.agg(F.expr("max(seq) - (max(seq) - min(seq)) div 28")).scalar()
    return changed_balances(transactions_decoded(spark, tables_dir), F.lit(position) if position is not None else recent)


def top_balances(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest balances."""
    return ranked_balances(account_balances(spark, tables_dir), k)


def account_balance_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest running balance of each account."""
    log = _log(spark, tables_dir)
    return balance_range(valid_transactions(log, distinct=False))


def ledger_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reconciliation row for the transaction log."""
    return ledger(_log(spark, tables_dir))


def balance_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the final balances across accounts."""
    q = approx_quantiles(account_balances(spark, tables_dir), "balance", [0.01, 0.25, 0.5, 0.75, 0.99])
    return q.select("p", F.col("balance").cast("bigint"))


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that repeat their account's previous record exactly."""
    return repeated_records(_log(spark, tables_dir))


# --- Reference SQL (DuckDB) --------------------------------------------------

_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z"


def _lenient_sql(j: str, name: str) -> str:
    t = f"json_type({j}, '$.{name}')"
    s = f"({j} ->> '$.{name}')"
    return (
        f"CASE WHEN {t} IS NULL THEN NULL "
        f"WHEN {t} IN ('BIGINT', 'UBIGINT') THEN coalesce(TRY_CAST({s} AS BIGINT), 0) "
        f"WHEN {t} = 'DOUBLE' THEN coalesce(TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS BIGINT), 0) "
        f"WHEN {t} = 'VARCHAR' THEN CASE WHEN regexp_full_match({s}, '-?[0-9]+') "
        f"THEN coalesce(TRY_CAST({s} AS BIGINT), 0) ELSE 0 END "
        f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1 ELSE 0 END ELSE 0 END"
    )


def _instant_ms_sql(j: str, name: str) -> str:
    s = f"({j} ->> '$.{name}')"
    us = f"epoch_us(TRY_CAST(rtrim({s}, 'Z') AS TIMESTAMP))"
    return (
        f"CASE WHEN json_type({j}, '$.{name}') = 'VARCHAR' AND regexp_full_match({s}, '{_ISO}') "
        f"THEN CAST(floor({us} / 1000) AS BIGINT) END"
    )


def _format_ms_sql(ms: str) -> str:
    return (
        f"strftime(make_timestamp(({ms}) * 1000), '%Y-%m-%dT%H:%M:%S') || "
        f"CASE WHEN (({ms}) % 1000 + 1000) % 1000 = 0 THEN 'Z' "
        f"ELSE '.' || lpad(CAST((({ms}) % 1000 + 1000) % 1000 AS VARCHAR), 3, '0') || 'Z' END"
    )


DECODED_TRANSACTIONS_SQL = f"""
WITH recs AS (SELECT DISTINCT seq, key, value FROM bank_transactions WHERE key IS NOT NULL AND value IS NOT NULL),
p AS (SELECT seq, key, value,
        CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j FROM recs),
d AS (SELECT seq, key, value, j, {_lenient_sql('j', 'amount')} AS amount, {_instant_ms_sql('j', 'now')} AS now_ms FROM p),
c AS (SELECT *, CASE WHEN j IS NULL THEN 'invalid json'
                     WHEN json_type(j, '$.amount') IS NULL THEN 'missing amount'
                     WHEN json_type(j, '$.now') IS NULL THEN 'missing now'
                     WHEN now_ms IS NULL THEN 'bad now' END AS reason FROM d)
"""

TRANSACTIONS_DECODED_SQL = DECODED_TRANSACTIONS_SQL + "SELECT seq, key, amount, now_ms FROM c WHERE reason IS NULL"

TRANSACTIONS_REJECTED_SQL = DECODED_TRANSACTIONS_SQL + "SELECT seq, key, value, reason FROM c WHERE reason IS NOT NULL"

_VALID = DECODED_TRANSACTIONS_SQL + ", v AS (SELECT seq, key, amount, now_ms FROM c WHERE reason IS NULL)\n"

ACCOUNT_BALANCES_SQL = _VALID + (
    "SELECT key, count(*)::BIGINT AS count, sum(amount)::BIGINT AS balance, "
    f"{_format_ms_sql('greatest(max(now_ms), 0)')} AS time FROM v GROUP BY key"
)

ACCOUNT_BALANCES_RUNNING_SQL = _VALID + (
    "SELECT seq, key, (count(*) OVER w)::BIGINT AS count, (sum(amount) OVER w)::BIGINT AS balance, "
    f"{_format_ms_sql('greatest(max(now_ms) OVER w, 0)')} AS time FROM v "
    "WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)

ACCOUNT_BALANCES_AS_OF_SQL = (
    DECODED_TRANSACTIONS_SQL
    + ", s AS (SELECT (floor((min(seq) + max(seq)) / 2))::BIGINT AS s FROM bank_transactions)"
    + ", v AS (SELECT seq, key, amount, now_ms FROM c WHERE reason IS NULL AND seq <= (SELECT s FROM s))\n"
    + "SELECT key, count(*)::BIGINT AS count, sum(amount)::BIGINT AS balance, "
    f"{_format_ms_sql('greatest(max(now_ms), 0)')} AS time FROM v GROUP BY key"
)

BALANCES_ENCODED_JSON_SQL = (
    "WITH b AS (" + ACCOUNT_BALANCES_SQL + ") "
    "SELECT key, '{\"count\":' || count || ',\"balance\":' || balance || ',\"time\":\"' || time || '\"}' AS value FROM b"
)

BALANCE_UPDATES_PUBLISHED_SQL = (
    "WITH b AS (" + ACCOUNT_BALANCES_RUNNING_SQL + ") "
    "SELECT seq, key, '{\"count\":' || count || ',\"balance\":' || balance || ',\"time\":\"' || time || '\"}' AS value FROM b"
)

LATE_TRANSACTIONS_SQL = _VALID + (
    ", m AS (SELECT *, max(now_ms) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS time_ms FROM v) "
    "SELECT seq, key, amount, now_ms, time_ms, time_ms - now_ms AS lag_ms FROM m WHERE now_ms < time_ms"
)

TOP_BALANCES_SQL = (
    "WITH b AS (" + ACCOUNT_BALANCES_SQL + ") "
    "SELECT (row_number() OVER (ORDER BY balance DESC, key ASC))::INTEGER AS rank, key, balance, count "
    "FROM b ORDER BY balance DESC, key ASC LIMIT 10"
)

ACCOUNT_BALANCE_RANGE_SQL = _VALID + (
    ", r AS (SELECT seq, key, sum(amount) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal FROM v) "
    "SELECT key, min(bal)::BIGINT AS min_balance, max(bal)::BIGINT AS max_balance, "
    "arg_min(seq, (bal, seq)) AS min_seq, arg_max(bal, seq)::BIGINT AS final_balance FROM r GROUP BY key"
)

LEDGER_TOTALS_SQL = DECODED_TRANSACTIONS_SQL + """
, allrecs AS (SELECT DISTINCT seq, key IS NULL OR value IS NULL AS skip FROM bank_transactions)
SELECT (SELECT count(*) FROM allrecs)::BIGINT AS records,
       ((SELECT count(*) FROM bank_transactions) - (SELECT count(*) FROM allrecs))::BIGINT AS redelivered,
       (SELECT count(*) FROM allrecs WHERE skip)::BIGINT AS skipped,
       (SELECT count(*) FROM c WHERE reason IS NOT NULL)::BIGINT AS rejected,
       (SELECT count(*) FROM c WHERE reason IS NULL)::BIGINT AS applied,
       (SELECT count(DISTINCT key) FROM c WHERE reason IS NULL)::BIGINT AS accounts,
       (SELECT coalesce(sum(amount), 0) FROM c WHERE reason IS NULL)::BIGINT AS total_balance
"""

REPEATED_PAYLOADS_SQL = """
WITH recs AS (SELECT DISTINCT seq, key, value FROM bank_transactions WHERE key IS NOT NULL AND value IS NOT NULL),
l AS (SELECT seq, key, value, lag(seq) OVER w AS prev_seq, lag(value) OVER w AS prev_value FROM recs
      WINDOW w AS (PARTITION BY key ORDER BY seq))
SELECT seq, prev_seq, key, value FROM l WHERE value = prev_value
"""

_DECODED_SNAPSHOTS_SQL = f"""
WITH srecs AS (SELECT DISTINCT seq, key, value FROM balance_snapshots WHERE key IS NOT NULL),
sp AS (SELECT seq, key, value,
        CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j FROM srecs),
sd AS (SELECT seq, key, value, j, {_lenient_sql('j', 'count')} AS count, {_lenient_sql('j', 'balance')} AS balance,
             {_instant_ms_sql('j', 'time')} AS time_ms FROM sp),
sc AS (SELECT *, CASE WHEN value IS NULL THEN NULL
                     WHEN j IS NULL THEN 'invalid json'
                     WHEN json_type(j, '$.count') IS NULL THEN 'missing count'
                     WHEN json_type(j, '$.balance') IS NULL THEN 'missing balance'
                     WHEN json_type(j, '$.time') IS NULL THEN 'missing time'
                     WHEN time_ms IS NULL THEN 'bad time' END AS reason FROM sd),
sl AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM sc WHERE reason IS NULL),
o AS (SELECT key, count, balance, time_ms FROM sl WHERE rn = 1 AND value IS NOT NULL)
"""

SNAPSHOTS_REJECTED_SQL = _DECODED_SNAPSHOTS_SQL + "SELECT seq, key, value, reason FROM sc WHERE reason IS NOT NULL"

OPENING_BALANCES_SQL = _DECODED_SNAPSHOTS_SQL + (
    f"SELECT key, count::BIGINT AS count, balance::BIGINT AS balance, {_format_ms_sql('time_ms')} AS time FROM o"
)

ACCOUNT_BALANCES_RESUMED_SQL = (
    _DECODED_SNAPSHOTS_SQL
    + ", "
    + DECODED_TRANSACTIONS_SQL.replace("WITH ", "", 1)
    + """, t AS (SELECT key, count(*) AS n, sum(amount) AS s, max(now_ms) AS m FROM c WHERE reason IS NULL GROUP BY key)
SELECT coalesce(o.key, t.key) AS key, (coalesce(o.count, 0) + coalesce(t.n, 0))::BIGINT AS count,
       (coalesce(o.balance, 0) + coalesce(t.s, 0))::BIGINT AS balance,
       """
    + _format_ms_sql("greatest(coalesce(o.time_ms, 0), t.m)")
    + " AS time FROM o FULL OUTER JOIN t ON o.key = t.key"
)

BALANCE_LOG_GAPS_SQL = _DECODED_SNAPSHOTS_SQL + """
, p AS (SELECT seq, key, value, count, lag(seq) OVER w AS prev_seq, lag(count) OVER w AS prev_count, lag(value) OVER w AS prev_value
        FROM sc WHERE reason IS NULL WINDOW w AS (PARTITION BY key ORDER BY seq))
SELECT seq, key, prev_seq, prev_count::BIGINT AS prev_count, count::BIGINT AS count, (count - prev_count - 1)::BIGINT AS missing
FROM p WHERE value IS NOT NULL AND prev_value IS NOT NULL AND count <> prev_count + 1
"""

ACCOUNT_STATEMENTS_DAILY_SQL = DECODED_TRANSACTIONS_SQL + """
, days AS (SELECT key, DATE '1970-01-01' + floor(now_ms / 86400000.0)::INTEGER AS day, count(*) AS transactions, sum(amount) AS amount
        FROM c WHERE reason IS NULL GROUP BY 1, 2),
sums AS (SELECT *, sum(amount) OVER (PARTITION BY key ORDER BY day) AS closing FROM days)
SELECT key, day, transactions::BIGINT AS transactions, amount::BIGINT AS amount,
       (closing - amount)::BIGINT AS opening_balance, closing::BIGINT AS closing_balance FROM sums
"""

ACCOUNT_SESSIONS_SQL = _VALID + """
, b AS (SELECT *, lag(now_ms) OVER (PARTITION BY key ORDER BY now_ms, seq) AS before FROM v),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR now_ms - before >= 1800000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY key ORDER BY now_ms, seq ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT key, min(now_ms) AS start_ms, max(now_ms) AS end_ms, count(*)::BIGINT AS transactions, sum(amount)::BIGINT AS amount
FROM n GROUP BY key, session
"""

BALANCE_CHANGES_SINCE_SQL = (
    DECODED_TRANSACTIONS_SQL
    + """, s AS (SELECT max(seq) - (max(seq) - min(seq)) // 28 AS s FROM bank_transactions),
v AS (SELECT c.*, seq <= s.s AS old FROM c, s WHERE reason IS NULL)
SELECT key, nullif(count(*) FILTER (old), 0)::BIGINT AS old_count, (sum(amount) FILTER (old))::BIGINT AS old_balance, """
    + f"CASE WHEN count(*) FILTER (old) > 0 THEN {_format_ms_sql('greatest(max(now_ms) FILTER (old), 0)')} END AS old_time, "
    + f"count(*)::BIGINT AS count, sum(amount)::BIGINT AS balance, {_format_ms_sql('greatest(max(now_ms), 0)')} AS time "
    + "FROM v GROUP BY key HAVING count(*) FILTER (NOT old) > 0"
)
