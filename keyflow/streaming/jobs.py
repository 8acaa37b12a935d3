"""The jobs as Structured Streaming queries.

Every starter reads a folder of log files (or a Kafka topic through
:func:`read_kafka_log`) from its earliest record, keeps its state under a
stable checkpoint folder, and returns the started queries. Starting again
with the same checkpoint resumes where the last run stopped. The default
trigger, ``availableNow``, processes what is there and stops; pass
``trigger={"processingTime": "10 seconds"}`` to keep running.

Sinks:

* aggregates in ``update`` mode go through :class:`BatchDirectorySink`, which
  overwrites the folder of its own batch id, so a retried batch replaces its
  output (exactly-once files);
* per-record changelogs are appended by the file sink, which commits each
  batch's files atomically with the checkpoint;
* :class:`AppendLogSink` models an external log with at-least-once delivery:
  a retried batch appends again, and readers drop repeats by ``seq``.

A stage that reads a staged log takes whole committed batches of it (no file
limit per trigger): a batch of the upstream query writes one file per
partition, and splitting those files across triggers would hand a key later
records before earlier ones.

Stateful steps are folds over each key's records (:mod:`keyflow.streaming.state`). The colour changelog stages the deltas of such
a step in a durable log, and the next query counts them batch by batch.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions import fold_case, format_instant_millis, split_words
from keyflow.operators import latest_by_key, running_by_key
from keyflow.plans.bank import balance_json, decode_transactions
from keyflow.plans.colors import parse_votes
from keyflow.sources import BatchDirectorySink, read_batch_directory, register_published_table
from keyflow.streaming import state as st

AVAILABLE_NOW = {"availableNow": True}

# Ship the state functions with each query instead of requiring the package
# to be installed on every executor.
cloudpickle.register_pickle_by_value(st)


class AppendLogSink:
    """``foreachBatch`` writer that appends every batch to an output log.

    A batch that is retried after a failure is appended again, as an
    at-least-once log store would deliver it. Every record carries ``seq``,
    so a reader keeps one record per ``seq``. With ``topic`` set the records
    go to Kafka instead of a folder.
    """

    def __init__(self, path: str, topic: str | None = None, **kafka_options: str):
        self.path = path.rstrip("/")
        self.topic = topic
        self.kafka_options = kafka_options

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from keyflow.sources import write_keyed_log

        write_keyed_log(batch, self.path, self.topic, **self.kafka_options)


def kafka_to_log(records: DataFrame) -> DataFrame:
    """Map Kafka records (``key``/``value`` bytes, ``partition``, ``offset``,
    ``timestamp``) to the log schema, decoding UTF-8 text; null stays null.

    ``seq`` packs the offset and the partition (``offset * 2^20 + partition``):
    unique across up to 2^20 partitions, far more than a topic can have, for
    offsets below 2^43, and increasing within a partition. That serves jobs whose
    key stays in one partition of one topic. It gives no common order to two
    topics, nor to messages of one user in several partitions.
    """
    return records.select(
        (F.col("offset") * (1 << 20) + F.col("partition")).alias("seq"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_log(spark: SparkSession, topic: str, bootstrap_servers: str, **options: str) -> DataFrame:
    """Read a Kafka topic from its earliest record as a log stream with the
    log schema (see :func:`kafka_to_log`)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .options(**options)
        .load()
    )
    return kafka_to_log(raw)


def _start(df: DataFrame, name: str | None, checkpoint: str, trigger: dict, *, mode: str = "append",
           sink=None, path: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**trigger)
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").option("path", path).start()


def _dedupe(records: DataFrame, delay: str | None) -> DataFrame:
    """Drop redelivered copies across batches.

    Without ``delay`` every ``seq`` seen stays in the state store (exact). With
    a delay such as ``"2 days"``, state expires once the event-time watermark
    passes a record's ``ts`` by that much, which bounds the state for copies
    that arrive close together.
    """
    if delay is None:
        return records.dropDuplicates(["seq"])
    return records.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["seq"])


# --- Word count ---------------------------------------------------------------


def start_word_count(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    trigger: dict = AVAILABLE_NOW,
    dedupe_delay: str | None = None,
) -> list[StreamingQuery]:
    """Count words continuously; each batch writes the new count of every
    word that changed (``<out_dir>/counts``). Null lines are quarantined in
    ``<out_dir>/rejected``."""
    recs = _dedupe(lines.select("seq", "ts", "key", "value"), dedupe_delay)
    words = recs.where(F.col("value").isNotNull()).select(
        F.explode(split_words(fold_case(F.col("value")))).alias("word")
    )
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    rejected = recs.where(F.col("value").isNull()).select("seq", "ts", "key", F.lit("null value").alias("reason"))
    return [
        _start(counts, None, f"{checkpoint_dir}/counts", trigger, mode="update",
               sink=BatchDirectorySink(f"{out_dir}/counts")),
        _start(rejected, None, f"{checkpoint_dir}/rejected", trigger, path=f"{out_dir}/rejected"),
    ]


def word_count_changelog(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every flush of the running word count: ``batch, word, count``."""
    rows = read_batch_directory(spark, f"{out_dir}/counts", _schema("word string, count long"))
    return rows.select("batch", "word", "count")


def current_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every word the running job has emitted."""
    return latest_by_key(word_count_changelog(spark, out_dir), "word", "batch").select("word", "count")


# --- Balances -------------------------------------------------------------------


def _balances_stream(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    decoded = decode_transactions(transactions)
    valid = decoded.where(F.col("reason").isNull()).select("seq", "key", "amount", "now_ms")
    folded = st.fold_groups(valid, "key", st.add_transactions, f"{st.BALANCE}, last_seq long", st.BALANCE)
    running = folded.select(
        "seq", "key", "count", "balance", format_instant_millis(F.col("time_ms")).alias("time")
    )
    rejected = decoded.where(F.col("reason").isNotNull()).select("seq", "key", "value", "reason")
    return running, rejected.dropDuplicates(["seq"])


def start_account_balances(
    spark: SparkSession,
    transactions: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    trigger: dict = AVAILABLE_NOW,
    sink=None,
    name: str | None = None,
) -> list[StreamingQuery]:
    """Maintain balances per account, writing the balance after every
    transaction exactly once (``<out_dir>/running``) and quarantining malformed
    records (``<out_dir>/rejected``). ``sink`` replaces the default
    :class:`BatchDirectorySink` for the running balances; ``name`` names the
    balance query so it can be found among the session's active streams."""
    running, rejected = _balances_stream(transactions)
    return [
        _start(running, name, f"{checkpoint_dir}/running", trigger,
               sink=sink or BatchDirectorySink(f"{out_dir}/running")),
        _start(rejected, None, f"{checkpoint_dir}/rejected", trigger, path=f"{out_dir}/rejected"),
    ]


def running_balances_written(spark: SparkSession, out_dir: str) -> DataFrame:
    """The balance changelog the running job wrote: ``seq, key, count, balance, time``."""
    schema = _schema("seq long, key string, count long, balance long, time string")
    return read_batch_directory(spark, f"{out_dir}/running", schema).drop("batch")


def current_balances(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current balance per account, for lookups while the job runs."""
    latest = latest_by_key(running_balances_written(spark, out_dir), "key", "seq")
    return latest.select("key", "count", "balance", "time")


def balances_from_state(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Current balances read straight from the balance job's state store
    (``key, count, balance, time``): the materialised result, without
    scanning the changelog. Reads the last committed batch."""
    kept = st.kept_values(spark.read.format("statestore").load(f"{checkpoint_dir}/running"))
    return kept.select("key", "count", "balance", format_instant_millis(F.col("time_ms")).alias("time"))


def balance_changes_in_state(
    spark: SparkSession, checkpoint_dir: str, after_batch: int, up_to_batch: int | None = None
) -> DataFrame:
    """Accounts whose balance changed after ``after_batch``, with their latest
    balance up to ``up_to_batch`` (default: the last committed batch): ``key,
    count, balance, time, batch``.

    The changes come from the state store's own change files, so the changelog
    isn't read, nor are groups of accounts at rest. Spark keeps those files for the last
    ``spark.sql.streaming.minBatchesToRetain`` batches; asking for older ones
    is an error."""
    reader = spark.read.format("statestore").option("readChangeFeed", "true").option("changeStartBatchId", after_batch + 1)
    if up_to_batch is not None:
        reader = reader.option("changeEndBatchId", up_to_batch)
    groups = reader.load(f"{checkpoint_dir}/running").where(F.col("change_type") == "update")
    changes = st.kept_values(groups.withColumnRenamed("batch_id", "batch"), "batch").where("changed")
    time = format_instant_millis(F.col("time_ms")).alias("time")
    return latest_by_key(changes.select("key", "count", "balance", time, "batch"), "key", "batch")


def passed_over_transactions(spark: SparkSession, transactions: DataFrame, out_dir: str) -> DataFrame:
    """Valid transactions that the balance job has read but not applied, because a
    later record of their account came first: ``seq, key, amount``.

    A balance written after each record can't take in an earlier one, and inside
    the stream such a record looks like a redelivered copy. This check compares
    the log with what was written, so copies don't appear in it. Accounts that the
    job hasn't reached, and records after an account's last written one, are not yet due."""
    written = running_balances_written(spark, out_dir).select("seq", "key")
    reached = written.groupBy("key").agg(F.max("seq").alias("_reached"))
    decoded = decode_transactions(transactions)
    valid = decoded.where(F.col("reason").isNull()).select("seq", "key", "amount").distinct()
    due = valid.join(reached, "key").where(F.col("seq") < F.col("_reached")).drop("_reached")
    return due.join(written.select("seq"), "seq", "left_anti").select("seq", "key", "amount")


def start_balance_updates_to_log(
    spark: SparkSession,
    transactions: DataFrame,
    log_path: str,
    checkpoint_dir: str,
    *,
    trigger: dict = AVAILABLE_NOW,
    sink=None,
) -> StreamingQuery:
    """Write the balance changelog as keyed JSON records to an at-least-once
    log; every record carries its ``seq``."""
    running, _ = _balances_stream(transactions)
    out = running.select("seq", "key", balance_json(F.col("count"), F.col("balance"), F.col("time")).alias("value"))
    return _start(out, None, checkpoint_dir, trigger, sink=sink or AppendLogSink(log_path))


def start_published_balance_updates(
    spark: SparkSession, transactions: DataFrame, path: str, checkpoint_dir: str, *, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Write the balance changelog as keyed JSON records to a published table
    (:mod:`keyflow.sources.published`), where each batch appears whole and once."""
    register_published_table(spark)
    running, _ = _balances_stream(transactions)
    out = running.select("seq", "key", balance_json(F.col("count"), F.col("balance"), F.col("time")).alias("value"))
    writer = out.writeStream.format("published").option("path", path).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**trigger).start()


def updates_from_log(spark: SparkSession, log_path: str) -> DataFrame:
    """One record per ``seq`` from an at-least-once output log."""
    rows = spark.read.schema(_schema("seq long, key string, value string")).parquet(log_path)
    return rows.dropDuplicates(["seq"])


# --- User table -----------------------------------------------------------------


def start_user_snapshot(
    spark: SparkSession, profiles: DataFrame, out_dir: str, checkpoint_dir: str, *, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the live user table. Each winning change (deletes included)
    is appended to ``out_dir``; a record older than one already applied for
    its user never wins."""
    recs = profiles.where(F.col("key").isNotNull()).select("seq", "key", "value")
    changes = st.fold_groups(recs, "key", st.latest_profiles, "last_seq long", "value string, live boolean")
    return _start(changes, None, checkpoint_dir, trigger, path=out_dir)


def live_users(spark: SparkSession, out_dir: str) -> DataFrame:
    """The live user table from the snapshot job's output: ``key, value, seq``."""
    changes = spark.read.schema(_schema(st.PROFILE_OUT)).parquet(out_dir)
    latest = latest_by_key(changes, "key", "seq")
    return latest.where(F.col("live")).select("key", "value", "seq")


# --- Colour tally -----------------------------------------------------------------


def start_staged_choices(
    spark: SparkSession, votes: DataFrame, staged_dir: str, rejected_dir: str, checkpoint_dir: str,
    *, trigger: dict = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Parse votes and append valid choices keyed by user to a durable staged
    log; quarantine malformed messages."""
    parsed = parse_votes(votes)
    chosen = parsed.where(F.col("status") == "valid").select("seq", "user", "color")
    rejected = parsed.where(F.col("status") == "rejected").select("seq", "value", "reason").dropDuplicates(["seq"])
    return [
        _start(chosen, None, f"{checkpoint_dir}/staged", trigger, path=staged_dir),
        _start(rejected, None, f"{checkpoint_dir}/rejected", trigger, path=rejected_dir),
    ]


def _deltas_stream(spark: SparkSession, staged_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(_schema("seq long, user string, color string"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    deltas = st.fold_groups(
        reader.parquet(staged_dir), "user", st.choice_deltas, "color string, last_seq long", "step int, color string, delta long"
    )
    return deltas.select("seq", "step", "user", "color", "delta")


def start_color_tally(
    spark: SparkSession, staged_dir: str, out_dir: str, checkpoint_dir: str,
    *, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each user's colour as state, emit a retraction and an addition per
    change, and write the updated counts per colour each batch (zeros
    included) to ``out_dir``. The sum per colour is partially aggregated, so
    the few colour keys do not bottleneck the batch."""
    deltas = _deltas_stream(spark, staged_dir, max_files_per_trigger)
    counts = deltas.groupBy("color").agg(F.sum("delta").alias("count"))
    return _start(counts, None, checkpoint_dir, trigger, mode="update", sink=BatchDirectorySink(out_dir))


def current_tally(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every colour the tally job emitted."""
    rows = read_batch_directory(spark, out_dir, _schema("color string, count long"))
    return latest_by_key(rows, "color", "batch").select("color", "count")


def start_color_deltas(
    spark: SparkSession, staged_dir: str, deltas_dir: str, checkpoint_dir: str,
    *, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every retraction and addition to a durable staged delta log."""
    deltas = _deltas_stream(spark, staged_dir, max_files_per_trigger)
    return _start(deltas, None, checkpoint_dir, trigger, path=deltas_dir)


def start_color_changelog(
    spark: SparkSession, deltas_dir: str, out_dir: str, checkpoint_dir: str,
    *, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Apply staged deltas per colour in ``(seq, step)`` order and write the
    count after every one, zeros included.

    There are few colours, so each batch is counted in ranges of ``seq``
    rather than one group per colour. The totals after each batch are kept
    beside the checkpoint, and the next batch starts from them; a retried
    batch reads the same totals again. Deltas at or before the last one
    counted are copies and are ignored."""
    totals_dir = f"{checkpoint_dir}/totals"
    place = F.struct("seq", "step")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        before = batch.sparkSession.createDataFrame([], st.COUNT_TOTALS)
        if batch_id:
            before = batch.sparkSession.read.schema(_schema(st.COUNT_TOTALS)).parquet(f"{totals_dir}/batch={batch_id - 1}")
        carried = F.broadcast(before.select("color", "total", F.struct("seq", "step").alias("last")))
        new = (
            batch.select("seq", "step", "color", "delta")
            .dropDuplicates(["seq", "step", "color"])
            .join(carried, "color", "left")
            .where(F.col("last").isNull() | (place > F.col("last")))
            .drop("last")
        )
        counted = running_by_key(new, "color", ["seq", "step"], {"added": ("sum", "delta")})
        count = (F.coalesce("total", F.lit(0)) + F.col("added")).alias("count")
        BatchDirectorySink(out_dir)(counted.select("seq", "step", "color", count), batch_id)
        every = before.unionByName(new.select("color", F.col("delta").alias("total"), "seq", "step"))
        after = every.groupBy("color").agg(F.sum("total").alias("total"), F.max(place).alias("last"))
        BatchDirectorySink(totals_dir)(after.select("color", "total", "last.*"), batch_id)

    reader = spark.readStream.schema(_schema(st.DELTA_OUT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _start(reader.parquet(deltas_dir), None, checkpoint_dir, trigger, sink=count_batch)


# --- Enrichment -----------------------------------------------------------------


def start_enrichment(
    spark: SparkSession, purchases: DataFrame, profiles: DataFrame, out_dir: str, checkpoint_dir: str,
    *, trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join each purchase to the profile in force when it arrived, keeping the
    latest profile per user as state, and write both output logs (``left``
    and ``inner``) from the one read of purchases."""
    buys = purchases.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "seq", "key", "value", F.lit(False).alias("is_profile")
    )
    users = profiles.where(F.col("key").isNotNull()).select("seq", "key", "value", F.lit(True).alias("is_profile"))
    enriched = st.fold_groups(
        buys.unionByName(users), "key", st.enrich_purchases, "changed_seq long, profile string, bought_seq long", "sink string, value string"
    )
    return _start(enriched, None, checkpoint_dir, trigger, sink=BatchDirectorySink(out_dir, partition_by=["sink"]))


def enrichment_written(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both output logs of the enrichment job: ``sink, seq, key, value``."""
    rows = read_batch_directory(spark, out_dir, _schema("seq long, key string, value string, sink string"))
    return rows.select("sink", "seq", "key", "value")


def start_live_enrichment(
    spark: SparkSession, purchases: DataFrame, users_dir: str, out_dir: str, checkpoint_dir: str,
    *, trigger: dict = AVAILABLE_NOW,
) -> StreamingQuery:
    """Enrich purchases against whatever user table a separate job has
    written so far (``users_dir``, the output of :func:`start_user_snapshot`).
    Each batch reads the table once and joins it; results depend on how far
    the user job has got, as with a lookup table loaded by another reader."""

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        from keyflow.plans.users import enrichment_sinks

        table = live_users(batch.sparkSession, users_dir).select(
            "key", F.col("seq").alias("user_seq"), F.col("value").alias("profile")
        )
        buys = batch.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
            "seq", "key", F.col("value").alias("purchase")
        )
        joined = buys.join(table, "key", "left")
        BatchDirectorySink(out_dir, partition_by=["sink"])(enrichment_sinks(joined), batch_id)

    return _start(purchases.dropDuplicates(["seq"]), None, checkpoint_dir, trigger, sink=enrich_batch)


def _schema(ddl: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(ddl)


