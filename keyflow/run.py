"""Run a job over a folder of log tables and write its result as a table.

    python -m keyflow.run word_count --tables /data/logs --out /data/out

Writes ``<out>/<job>`` and, for jobs that quarantine records, the quarantine
table next to it (``<out>/lines_rejected`` for the word count). Jobs that
produce several logs write one folder per log.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from keyflow.plans import bank, colors, logs, orders, text, users
from keyflow.sources import write_table

# Job name: (result, quarantine job or None).
JOBS = {
    "word_count": (text.word_count, text.lines_rejected),
    "line_tokens": (text.line_tokens, text.lines_rejected),
    "word_count_top_k": (text.word_count_top_k, None),
    "word_counts_encoded": (text.word_counts_encoded, text.lines_rejected),
    "vocabulary_size": (text.vocabulary_size, None),
    "account_balances": (bank.account_balances, bank.transactions_rejected),
    "account_balances_running": (bank.account_balances_running, bank.transactions_rejected),
    "account_balances_resumed": (bank.account_balances_resumed, bank.transactions_rejected),
    "balances_encoded_json": (bank.balances_encoded_json, bank.transactions_rejected),
    "balance_updates_published": (bank.balance_updates_published, bank.transactions_rejected),
    "opening_balances": (bank.opening_balances, bank.snapshots_rejected),
    "account_balances_snapshots": (bank.account_balances_snapshots, bank.snapshots_rejected),
    "account_statements_daily": (bank.account_statements_daily, bank.transactions_rejected),
    "balance_log_gaps": (bank.balance_log_gaps, bank.snapshots_rejected),
    "ledger_totals": (bank.ledger_totals, None),
    "color_tally": (colors.color_tally, colors.color_choices_rejected),
    "color_tally_changelog": (colors.color_tally_changelog, colors.color_choices_rejected),
    "color_tally_encoded": (colors.color_tally_encoded, colors.color_choices_rejected),
    "user_snapshot": (users.user_snapshot, None),
    "user_profile_changes": (users.user_profile_changes, None),
    "user_profile_history": (users.user_profile_history, None),
    "enrich_as_of_left": (users.enrich_as_of_left, None),
    "enrich_snapshot_left": (users.enrich_snapshot_left, None),
    "log_health": (logs.log_health, None),
    "records_per_key": (logs.records_per_key, None),
}

# Jobs whose output is several logs, written one folder each.
MULTI = {
    "enrich_purchases": lambda spark, tables, out: users.write_enrichment_sinks(
        users.enrich_purchases(spark, tables), f"{out}/enrich_purchases"
    ),
    "enrich_orders_by_buyer": lambda spark, tables, out: users.write_enrichment_sinks(
        orders.enriched_orders(spark, tables), f"{out}/enrich_orders_by_buyer"
    ),
    "log_compaction": lambda spark, tables, out: logs.write_compacted(
        logs.log_compaction(spark, tables), f"{out}/log_compaction"
    ),
}


def run(spark: SparkSession, job: str, tables_dir: str, out_dir: str) -> None:
    out_dir = out_dir.rstrip("/")
    if job in MULTI:
        MULTI[job](spark, tables_dir, out_dir)
        return
    result, quarantine = JOBS[job]
    write_table(result(spark, tables_dir), f"{out_dir}/{job}")
    if quarantine is not None:
        write_table(quarantine(spark, tables_dir), f"{out_dir}/{quarantine.__name__}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted([*JOBS, *MULTI]))
    parser.add_argument("--tables", required=True, help="folder holding the log tables")
    parser.add_argument("--out", required=True, help="folder to write the results into")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"keyflow-{args.job}").getOrCreate()
    run(spark, args.job, args.tables, args.out)


if __name__ == "__main__":
    main()
