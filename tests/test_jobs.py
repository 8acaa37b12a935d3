"""The four jobs on small logs built in the tests, including odd rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from keyflow.plans import bank, colors, orders, text, users
from keyflow.sources import LOG_SCHEMA, PARTITIONED_LOG_SCHEMA

T0 = datetime.datetime(2026, 3, 2, 0, 0, 0)


def log(spark, rows):
    """Rows of ``(seq, key, value)`` as a raw log."""
    return spark.createDataFrame([(s, T0, k, v) for s, k, v in rows], LOG_SCHEMA)


# --- word count ------------------------------------------------------------------


def test_word_count_example_and_edge_lines(spark):
    lines = log(spark, [
        (1, None, "Rain on Rain"), (2, "src", "a  b"), (3, None, " a"), (4, None, "a  "),
        (5, None, ""), (6, None, "  "), (7, None, "A, a\tb"), (8, None, None),
        (9, None, "Rain on Rain"), (9, None, "Rain on Rain"),
    ])
    got = {r.word: r["count"] for r in text.count_words(lines).collect()}
    assert got == {"rain": 4, "on": 2, "a": 3, "": 3, "b": 1, "a,": 1, "a\tb": 1}
    rejected = [tuple(r) for r in text.rejected_lines(lines).select("seq", "reason").collect()]
    assert rejected == [(8, "null value")]
    voc = text.vocabulary(lines).first()
    assert (voc.lines, voc.words, voc.distinct_words) == (8, sum(got.values()), len(got))


def test_line_tokens_positions(spark):
    lines = log(spark, [(1, None, " a b"), (2, None, "  "), (3, None, "")])
    got = sorted(tuple(r) for r in text.tokens(lines).collect())
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, "b"), (3, 0, "")]


def test_top_words_breaks_ties_by_code_point(spark):
    lines = log(spark, [(1, None, "b a ä z z")])
    got = [tuple(r) for r in text.top_words(text.count_words(lines), 3).collect()]
    assert got == [(1, "z", 2), (2, "a", 1), (3, "b", 1)]


# --- colour tally ------------------------------------------------------------------

# Made up for the test: colour messages including malformed ones.
VOTES = [
    (1, "ann,blue"), (2, "Ben,GREEN"), (3, "ANN,red"), (4, "cy,red"), (5, "ann,red"), (6, "ben,yellow"),
    (7, "no comma"), (8, "dee, red"), (9, "eve,green,extra"), (10, ",red"), (11, "fay,,red"),
    (12, "gus,"), (13, "gus,,"), (14, ","), (15, None), (5, "ann,red"),
]


def test_colour_changelog_follows_retractions(spark):
    votes = log(spark, [(s, None, v) for s, v in VOTES])
    chosen = colors.choices(votes, distinct=False)
    got = [(r.color, r["count"]) for r in colors.tally_changelog(chosen).orderBy("seq", "step").collect()]
    assert got == [("blue", 1), ("green", 1), ("blue", 0), ("red", 1), ("red", 2), ("red", 1), ("red", 2),
                   ("green", 2), ("red", 3)]
    final = {r.color: r["count"] for r in colors.tally(chosen).collect()}
    assert final == {"red": 3, "green": 2, "blue": 0}
    rejected = sorted((r.seq, r.reason) for r in colors.rejected_votes(votes).collect())
    assert rejected == [(12, "missing colour"), (13, "missing colour"), (14, "missing colour"), (15, "null value")]


def test_voter_profiles(spark):
    votes = log(spark, [(s, None, v) for s, v in VOTES])
    got = {r.user: (r.choices, r.switches, r.color) for r in colors.voter_profiles(colors.choices(votes)).collect()}
    assert got["ann"] == (3, 1, "red")
    assert got[""] == (1, 0, "red")


# --- balances -------------------------------------------------------------------------

# Made up for the test: transactions including deliberately malformed JSON.
TRANSACTIONS = [
    (1, "ann", '{"name":"ann","amount":"85","now":"2020-05-31T19:24:31.323Z"}'),
    (2, "ann", '{"amount": 12.9, "name": "ann", "now": "2020-05-31T19:00:00Z"}'),
    (3, "ben", '{"name":"ben","amount":0,"now":"2020-05-31T19:25:00.000Z"}'),
    (4, "ben", '{"name":"ben","amount":"abc","now":"2020-05-31T19:25:00.100999Z"}'),
    (5, "cy", '{"name":"cy","amount":-5,"now":"1969-01-01T00:00:00Z"}'),
    (6, "cy", '{"name":"cy","amount":null,"now":"1970-01-01T00:00:01Z"}'),
    (7, None, '{"name":"x","amount":1,"now":"2020-05-31T19:24:31.323Z"}'),
    (8, "dan", None),
    (9, "dan", '{"name":"dan","amount":1,'),
    (10, "dan", '{"name":"dan","now":"2020-05-31T19:24:31.323Z"}'),
    (11, "dan", '{"name":"dan","amount":1}'),
    (12, "dan", '{"name":"dan","amount":1,"now":"2020-05-31"}'),
    (13, "dan", '{"name":"dan","amount":1,"now":null}'),
    (14, "eve", '{"name":"eve","amount":2147483647,"now":"2020-05-31T19:24:31.323Z"}'),
    (15, "eve", '{"name":"ben","amount":1,"now":"2020-05-31T19:24:31.323Z"}'),
    (1, "ann", '{"name":"ann","amount":"85","now":"2020-05-31T19:24:31.323Z"}'),
]


def test_running_balances_sequence(spark):
    txs = log(spark, TRANSACTIONS)
    run = bank.running_balances(bank.valid_transactions(txs, distinct=False))
    got = [(r.seq, r.key, r["count"], r.balance, r.time) for r in run.orderBy("seq").collect()]
    assert got == [
        (1, "ann", 1, 85, "2020-05-31T19:24:31.323Z"),
        (2, "ann", 2, 97, "2020-05-31T19:24:31.323Z"),
        (3, "ben", 1, 0, "2020-05-31T19:25:00Z"),
        (4, "ben", 2, 0, "2020-05-31T19:25:00.100Z"),
        (5, "cy", 1, -5, "1970-01-01T00:00:00Z"),
        (6, "cy", 2, -5, "1970-01-01T00:00:01Z"),
        (14, "eve", 1, 2147483647, "2020-05-31T19:24:31.323Z"),
        (15, "eve", 2, 2147483648, "2020-05-31T19:24:31.323Z"),
    ]
    final = {r.key: (r["count"], r.balance, r.time) for r in bank.balances(bank.valid_transactions(txs)).collect()}
    assert final["ann"] == (2, 97, "2020-05-31T19:24:31.323Z")
    assert final["eve"] == (2, 2147483648, "2020-05-31T19:24:31.323Z")


def test_rejected_transactions_reasons(spark):
    got = sorted((r.seq, r.reason) for r in bank.rejected_transactions(log(spark, TRANSACTIONS)).collect())
    assert got == [(9, "invalid json"), (10, "missing amount"), (11, "missing now"), (12, "bad now"), (13, "bad now")]
    ledger = bank.ledger(log(spark, TRANSACTIONS)).first()
    assert (ledger.records, ledger.redelivered, ledger.skipped, ledger.rejected, ledger.applied) == (15, 1, 2, 5, 8)


def test_balance_advances_from_opening_state(spark):
    # Made up for the test: an opening balance with quoted numbers and one transaction.
    snaps = log(spark, [(1, "mara", '{"count":"4","balance":"60","time":"2026-03-01T08:00:00Z"}')])
    txs = log(spark, [(2, "mara", '{"name":"mara","amount":"17","now":"2026-03-02T09:30:15.250Z"}')])
    out = bank.resumed_balances(bank.opening_state(snaps), bank.valid_transactions(txs)).first()
    assert (out.key, out["count"], out.balance, out.time) == ("mara", 5, 77, "2026-03-02T09:30:15.250Z")
    value = bank.balances(bank.valid_transactions(txs)).select(
        bank.balance_json(F.col("count"), F.col("balance"), F.col("time")).alias("v")).first().v
    assert value == '{"count":1,"balance":17,"time":"2026-03-02T09:30:15.250Z"}'


def test_cleared_snapshot_removes_account(spark):
    snaps = log(spark, [
        (1, "a", '{"count":1,"balance":5,"time":"2026-01-01T00:00:00Z"}'), (2, "a", None),
        (3, "b", '{"count":2,"balance":7,"time":"2026-01-01T00:00:00Z"}'), (4, "b", '{"count":3,"balance":'),
    ])
    got = sorted(tuple(r) for r in bank.opening_state(snaps).collect())
    assert got == [("b", 2, 7, 1767225600000)]


def test_late_transactions_and_repeats(spark):
    txs = log(spark, TRANSACTIONS + [(16, "ann", '{"name":"ann","amount": 12.9, "now": "2020-05-31T19:00:00Z"}')])
    late = sorted((r.seq, r.lag_ms) for r in bank.late_records(bank.valid_transactions(txs, distinct=False)).collect())
    assert late == [(2, 1471323), (16, 1471323)]
    rep = [(r.seq, r.prev_seq) for r in bank.repeated_records(txs).collect()]
    assert rep == []
    txs2 = log(spark, TRANSACTIONS + [(16, "ann", TRANSACTIONS[1][2])])
    assert [(r.seq, r.prev_seq) for r in bank.repeated_records(txs2).collect()] == [(16, 2)]


# --- enrichment --------------------------------------------------------------------------

# Made up for the test: invented people and goods.
USERS = [
    (3, "mara", "Mara Quill; tier gold"),
    (5, "odo", "Odo; tier 2"),
    (6, "odo", None),
    (8, "mara", "Mara Venn; tier silver"),
    (9, "tibo", "Tibo Reed"),
    (12, "tibo", None),
]
PURCHASES = [
    (1, "mara", "hose, green"), (4, "mara", "2 x lantern"), (7, "odo", "socks, wool"), (10, "mara", "kettle]"),
    (11, "tibo", "chess set, User Info["), (13, "tibo", "field guide"), (15, "nell", "umbrella"), (16, None, "gloves"), (17, "mara", None),
]


def test_enrichment_as_of_and_final(spark):
    profiles, buys = log(spark, USERS), log(spark, PURCHASES)
    as_of = {r.seq: r.user_seq for r in users.enrich_as_of(buys, profiles).collect()}
    assert as_of == {1: None, 4: 3, 7: None, 10: 8, 11: 9, 13: None, 15: None}
    final = {r.seq: r.user_seq for r in users.enrich_final(buys, profiles).collect()}
    assert final == {1: 8, 4: 8, 7: None, 10: 8, 11: None, 13: None, 15: None}
    sinks = {(r.sink, r.seq): r.value for r in users.enrichment_sinks(users.enrich_as_of(buys, profiles)).collect()}
    assert len([k for k in sinks if k[0] == "left"]) == 7 and len([k for k in sinks if k[0] == "inner"]) == 3
    assert sinks[("inner", 11)] == "Purchase=chess set, User Info[, User Info[Tibo Reed]"
    assert sinks[("left", 7)] == "Purchase=socks, wool, User Info=null"


def test_snapshot_and_change_feed(spark):
    profiles = log(spark, USERS + [(18, "odo", "First=Od"), (19, "zed", None), (18, "odo", "First=Od")])
    snap = sorted(tuple(r) for r in users.snapshot(profiles).collect())
    assert snap == [("mara", USERS[3][2], 8), ("odo", "First=Od", 18)]
    ops = {r.seq: r.op for r in users.change_feed(profiles).collect()}
    assert ops == {3: "insert", 5: "insert", 6: "delete", 8: "update", 9: "insert", 12: "delete", 18: "insert", 19: "noop"}


def test_publish_transactions_round_trips_through_decoding(spark):
    rows = spark.createDataFrame(
        [(1, "ann", 85, 1772705472345000), (2, "ben", 0, 1772705472000000), (3, "cy", 7, 1772705472345678)],
        "seq long, name string, amount long, now long",
    )
    published = bank.publish_transactions(rows)
    assert [r.value for r in published.orderBy("seq").collect()][0] == (
        '{"name":"ann","amount":85,"now":"2026-03-05T10:11:12.345Z"}')
    decoded = bank.valid_transactions(published.withColumn("ts", F.current_timestamp()))
    got = sorted((r.seq, r.key, r.amount, r.now_ms) for r in decoded.collect())
    assert got == [(1, "ann", 85, 1772705472345), (2, "ben", 0, 1772705472000), (3, "cy", 7, 1772705472345)]
    stamped = bank.publish_transactions(rows.drop("now")).first().value
    assert stamped.startswith('{"name":"ann","amount":85,"now":"20')


def test_jobs_accept_empty_logs(spark):
    empty = spark.createDataFrame([], LOG_SCHEMA)
    assert bank.running_balances(bank.valid_transactions(empty, distinct=False)).count() == 0
    assert colors.tally_changelog(colors.choices(empty, distinct=False)).count() == 0
    assert users.enrich_as_of(empty, empty).count() == 0
    assert tuple(bank.ledger(empty).first()) == (0, 0, 0, 0, 0, 0, 0)
    assert tuple(text.vocabulary(empty).first()) == (0, 0, 0)


def test_colour_with_a_final_newline_is_a_field(spark):
    votes = log(spark, [(1, None, "gus,\n"), (2, None, "gus,"), (3, None, "gus,,")])
    assert sorted(r.seq for r in colors.rejected_votes(votes).collect()) == [2, 3]


def test_profile_history_skips_resent_profiles_and_ends_at_deletes(spark):
    profiles = log(spark, [(1, "a", "x"), (2, "a", "x"), (3, "b", None), (4, "a", "y"), (4, "a", "y"), (6, "a", None), (7, "a", None), (9, "a", "y"), (10, None, "z")])
    got = sorted((r.key, r.value, r.from_seq, r.to_seq) for r in users.history(profiles).collect() if r.to_seq)
    assert got == [("a", "x", 1, 4), ("a", "y", 4, 6)]
    assert [(r.from_seq, r.to_ts) for r in users.history(profiles).where("to_seq is null").collect()] == [(9, None)]


def test_count_gaps_after_losses_repeats_and_clears(spark):
    state = lambda n: f'{{"count":{n},"balance":0,"time":"2026-03-01T00:00:00Z"}}'
    snapshots = log(spark, [(1, "a", state(1)), (2, "a", state(2)), (3, "a", state(5)), (4, "a", "{bad"), (5, "a", state(5)), (6, "a", None), (7, "a", state(1)), (8, None, state(9))])
    got = sorted(tuple(r) for r in bank.count_gaps(snapshots).collect())
    assert got == [(3, "a", 2, 2, 5, 2), (5, "a", 3, 5, 5, -1)]


def test_daily_statements_carry_the_balance_over_days(spark):
    day = 86_400_000
    rows = spark.createDataFrame([(1, "a", 5, -1), (2, "a", 7, day), (3, "a", -2, 0), (4, "a", 1, day + 3), (5, "b", 4, 0)], "seq long, key string, amount long, now_ms long")
    got = sorted((r.key, str(r.day), *r[2:]) for r in bank.daily_statements(rows).collect())
    assert got == [("a", "1969-12-31", 1, 5, 0, 5), ("a", "1970-01-01", 1, -2, 5, 3), ("a", "1970-01-02", 2, 8, 3, 11), ("b", "1970-01-01", 1, 4, 0, 4)]


def test_snapshots_written_resume_the_balances(spark):
    opening = log(spark, [(5, "old", '{"count":2,"balance":9,"time":"1960-01-01T00:00:00Z"}')])
    transactions = log(spark, [(1, "new", '{"name":"new","amount":4,"now":"2026-03-02T00:00:00Z"}')])
    resumed = bank.resumed_balances(bank.opening_state(opening), bank.valid_transactions(transactions))
    assert {r.key: r.time for r in resumed.collect()} == {"old": "1960-01-01T00:00:00Z", "new": "2026-03-02T00:00:00Z"}
    following = bank.next_snapshots(resumed, opening)
    assert following.where("seq <= 5 or ts is null").isEmpty()
    state = bank.opening_state(opening.unionByName(following))
    assert sorted(tuple(r)[:3] for r in state.collect()) == [("new", 1, 4), ("old", 2, 9)]


def test_orders_find_their_buyer_across_partitions(spark):
    at = lambda s: T0 + datetime.timedelta(seconds=s)
    members = spark.createDataFrame(
        [(7, 90, at(1), "kim", "first"), (2, 1, at(5), "kim", "tied, low partition"), (3, 1, at(5), "kim", "tied, high partition"), (1, 95, at(8), "kim", None), (1, 2, at(0), None, "nobody")],
        PARTITIONED_LOG_SCHEMA,
    )
    order = lambda position, s, value: (0, position, at(s), f"o{position}", value)
    placed = [order(1, 0, '{"user":"kim"}'), order(2, 4, '{"user":"kim"}'), order(3, 5, '{"user":"kim"}'), order(3, 5, '{"user":"kim"}'),
              order(4, 9, '{"user":"kim"}'), order(5, 5, '{"user":5}'), order(6, 5, "{bad"), order(7, 5, None)]
    enriched = orders.enrich_by_buyer(spark.createDataFrame(placed, PARTITIONED_LOG_SCHEMA), members)
    got = sorted((r.position, r.buyer, r.profile) for r in enriched.collect())
    assert got == [(1, "kim", None), (2, "kim", "first"), (3, "kim", "tied, high partition"), (4, "kim", None), (5, None, None), (6, None, None)]
    assert orders.order_sinks(enriched).where("sink = 'inner'").count() == 2
