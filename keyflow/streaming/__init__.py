"""The jobs as Structured Streaming queries with checkpoints and
exactly-once file sinks."""

from keyflow.streaming.folds import (
    decisions_written,
    fold_stream,
    resumed_balances_written,
    start_decisions,
    start_fold,
    start_resumed_balances,
    write_opening_balances,
)
from keyflow.streaming.jobs import (
    AVAILABLE_NOW,
    AppendLogSink,
    balance_changes_in_state,
    balances_from_state,
    current_balances,
    current_tally,
    current_word_counts,
    enrichment_written,
    kafka_to_log,
    live_users,
    passed_over_transactions,
    read_kafka_log,
    running_balances_written,
    start_account_balances,
    start_balance_updates_to_log,
    start_color_changelog,
    start_color_deltas,
    start_color_tally,
    start_enrichment,
    start_live_enrichment,
    start_published_balance_updates,
    start_staged_choices,
    start_user_snapshot,
    start_word_count,
    updates_from_log,
    word_count_changelog,
)
from keyflow.streaming.orders import orders_written, read_partitioned_stream, start_order_enrichment

__all__ = [
    "AVAILABLE_NOW",
    "AppendLogSink",
    "balance_changes_in_state",
    "balances_from_state",
    "current_balances",
    "current_tally",
    "current_word_counts",
    "enrichment_written",
    "kafka_to_log",
    "live_users",
    "passed_over_transactions",
    "read_kafka_log",
    "running_balances_written",
    "start_account_balances",
    "start_balance_updates_to_log",
    "start_color_changelog",
    "start_color_deltas",
    "start_color_tally",
    "start_enrichment",
    "start_live_enrichment",
    "start_published_balance_updates",
    "start_staged_choices",
    "start_user_snapshot",
    "start_word_count",
    "updates_from_log",
    "word_count_changelog",
    "decisions_written",
    "fold_stream",
    "orders_written",
    "read_partitioned_stream",
    "resumed_balances_written",
    "start_decisions",
    "start_fold",
    "start_order_enrichment",
    "start_resumed_balances",
    "write_opening_balances",
]
