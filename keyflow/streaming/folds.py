"""Folds over each key's records in a stream, by a rule that the caller supplies.

A fold starts from a value and takes a step for every record of a key, in ``seq``
order. Keys can also start from values of their own, such as the balances that an
earlier job left: these opening states are read as a stream beside the records,
whole with the first batch, and are kept as state whether or not the key has records.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions import format_instant_millis
from keyflow.plans.bank import decode_transactions, opening_state
from keyflow.sources import BatchDirectorySink, read_batch_directory
from keyflow.streaming.jobs import AVAILABLE_NOW, _schema, _start
from keyflow.streaming.state import BALANCE, RecordStep, add_transaction, fold_stream

# Ship the rules with each query instead of requiring the package on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def start_fold(
    transactions: DataFrame, start: tuple, step: RecordStep, state: str, out: str, out_dir: str, checkpoint_dir: str,
    *, opening: DataFrame | None = None, trigger: dict = AVAILABLE_NOW, sink=None,
) -> list[StreamingQuery]:
    """Fold each account's valid transactions (``seq, amount, now_ms``) into ``<out_dir>/running`` exactly once, and quarantine
    malformed ones in ``<out_dir>/rejected``."""
    decoded = decode_transactions(transactions)
    valid = decoded.where(F.col("reason").isNull()).select("seq", "key", "amount", "now_ms")
    rejected = decoded.where(F.col("reason").isNotNull()).select("seq", "key", "value", "reason").dropDuplicates(["seq"])
    folded = fold_stream(valid, "key", start, step, state, out, opening)
    return [
        _start(folded, None, f"{checkpoint_dir}/running", trigger, sink=sink or BatchDirectorySink(f"{out_dir}/running")),
        _start(rejected, None, f"{checkpoint_dir}/rejected", trigger, path=f"{out_dir}/rejected"),
    ]


# --- Balances continued from an earlier job ---------------------------------------

def write_opening_balances(snapshots: DataFrame, opening_dir: str) -> None:
    """Each account's opening state from the earlier balance output, as a table that a balance stream can start from."""
    opening_state(snapshots).write.parquet(opening_dir)


def start_resumed_balances(
    spark: SparkSession, transactions: DataFrame, opening_dir: str, out_dir: str, checkpoint_dir: str, *, trigger: dict = AVAILABLE_NOW, sink=None
) -> list[StreamingQuery]:
    """Continue balances live from those in ``opening_dir``, writing the balance after every transaction."""
    opening = spark.readStream.schema(f"key string, {BALANCE}").parquet(opening_dir)
    return start_fold(transactions, (0, 0, 0), add_transaction, BALANCE, BALANCE, out_dir, checkpoint_dir, opening=opening, trigger=trigger, sink=sink)


def resumed_balances_written(spark: SparkSession, out_dir: str) -> DataFrame:
    """``seq, key, count, balance, time`` after every transaction."""
    rows = read_batch_directory(spark, f"{out_dir}/running", _schema(f"seq long, key string, {BALANCE}"))
    return rows.select("seq", "key", "count", "balance", format_instant_millis(F.col("time_ms")).alias("time"))


# --- Decisions on transactions --------------------------------------------------------


def covers(balance: int, amount: int) -> bool:
    """Accepts all but withdrawals that would take the balance below zero."""
    return amount >= 0 or balance + amount >= 0


def start_decisions(
    transactions: DataFrame, out_dir: str, checkpoint_dir: str, *, rule: Callable[[int, int], bool] = covers, start: int = 0, trigger: dict = AVAILABLE_NOW, sink=None
) -> list[StreamingQuery]:
    """Accept or refuse each transaction by ``rule(balance, amount)``; only accepted ones change the balance, which begins at ``start``."""

    def decide(balance: tuple, record) -> tuple[tuple, tuple]:
        amount = int(record.amount)
        accepted = bool(rule(balance[0], amount))
        after = balance[0] + amount * accepted
        return (after,), (amount, accepted, after)

    out = "amount long, accepted boolean, balance long"
    return start_fold(transactions, (start,), decide, "balance long", out, out_dir, checkpoint_dir, trigger=trigger, sink=sink)


def decisions_written(spark: SparkSession, out_dir: str) -> DataFrame:
    """``seq, key, amount, accepted, balance``, one row per valid transaction."""
    return read_batch_directory(spark, f"{out_dir}/running", _schema("seq long, key string, amount long, accepted boolean, balance long")).drop("batch")
