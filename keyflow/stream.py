"""Run a streaming job from the command line.

    python -m keyflow.stream balances --source /in/tx --out /out/balances --checkpoint /ckpt/balances
    python -m keyflow.stream enrichment --source /in/purchases --profiles /in/users \\
        --out /out/enriched --checkpoint /ckpt/enriched --every "10 seconds"

Without ``--every`` the job processes everything available and stops; run it
again with the same checkpoint to continue. With ``--every`` it keeps running
on that trigger interval. Sources are folders of log files.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyflow import streaming as S
from keyflow.sources import read_log_stream

JOBS = ["word_count", "balances", "balance_log", "user_snapshot", "color_tally", "color_changelog", "enrichment"]


def start(
    spark: SparkSession,
    job: str,
    source: str,
    out: str,
    checkpoint: str,
    *,
    profiles: str | None = None,
    every: str | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start ``job`` and return its queries. The colour jobs run their stages
    one after another when processing what is available (each stage reads
    the previous stage's durable log); with ``every`` they run side by side."""
    trigger = {"processingTime": every} if every else S.AVAILABLE_NOW
    stream = read_log_stream(spark, source, max_files_per_trigger)
    staged, deltas = f"{out}/staged", f"{out}/deltas"

    def staged_then(*stages):
        first = S.start_staged_choices(spark, stream, staged, f"{out}/rejected", f"{checkpoint}/staged", trigger=trigger)
        queries = list(first)
        for stage in stages:
            if not every:
                for q in queries:
                    q.awaitTermination()
            queries.append(stage())
        return queries

    if job == "word_count":
        return S.start_word_count(spark, stream, out, checkpoint, trigger=trigger)
    if job == "balances":
        return S.start_account_balances(spark, stream, out, checkpoint, trigger=trigger)
    if job == "balance_log":
        return [S.start_balance_updates_to_log(spark, stream, f"{out}/log", checkpoint, trigger=trigger)]
    if job == "user_snapshot":
        return [S.start_user_snapshot(spark, stream, out, checkpoint, trigger=trigger)]
    if job == "color_tally":
        return staged_then(lambda: S.start_color_tally(spark, staged, f"{out}/tally", f"{checkpoint}/tally", trigger=trigger))
    if job == "color_changelog":
        return staged_then(
            lambda: S.start_color_deltas(spark, staged, deltas, f"{checkpoint}/deltas", trigger=trigger),
            lambda: S.start_color_changelog(spark, deltas, f"{out}/changelog", f"{checkpoint}/changelog", trigger=trigger),
        )
    if job == "enrichment":
        if profiles is None:
            raise ValueError("the enrichment job needs --profiles")
        users = read_log_stream(spark, profiles, max_files_per_trigger)
        return [S.start_enrichment(spark, stream, users, out, checkpoint, trigger=trigger)]
    raise ValueError(f"unknown streaming job {job!r}; choose one of {JOBS}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--source", required=True, help="folder of log files (purchases for enrichment)")
    parser.add_argument("--profiles", help="folder of user profile log files (enrichment only)")
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--every", help='trigger interval such as "10 seconds"; omit to process what is there')
    parser.add_argument("--max-files-per-trigger", type=int)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"keyflow-stream-{args.job}").getOrCreate()
    queries = start(
        spark, args.job, args.source, args.out, args.checkpoint,
        profiles=args.profiles, every=args.every, max_files_per_trigger=args.max_files_per_trigger,
    )
    for q in queries:
        q.awaitTermination()


if __name__ == "__main__":
    main()
