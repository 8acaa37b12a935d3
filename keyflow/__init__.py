"""keyflow: batch and streaming jobs over keyed message logs, written for Spark.

The library turns raw exports of keyed logs (``seq, ts, key, value``) into the
tables that log-processing applications maintain: word counts over text,
latest-value tables with deletes, group counts that retract a member's earlier
choice, running account balances over JSON transactions, and purchase
enrichment against a changing user table, both as of each purchase's arrival
and against the final table.

Layout:

* ``keyflow.sources``   explicit-schema reads of logs, redelivery removal, sinks
* ``keyflow.functions`` column expressions (tokenising, lenient JSON, instants)
* ``keyflow.operators`` reusable DataFrame operators (ordered per-key scans,
  latest row per key, approximate summaries)
* ``keyflow.plans``     one function per job, DataFrame in, DataFrame out
* ``keyflow.streaming`` the same jobs as Structured Streaming queries
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
