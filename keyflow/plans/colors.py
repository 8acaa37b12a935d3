"""Favourite-colour tally with retractions.

Messages read ``user,colour``. Both fields are lower-cased (Unicode full
mapping) and never trimmed; fields after the second are ignored. Only the
colours in :data:`ALLOWED_COLORS` count. A user's latest valid choice by
``seq`` decides their colour; an invalid message changes nothing. When a user
changes colour, the old colour loses one member and the new one gains one, so
a colour can fall to zero and still be reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import fold_case, long_to_bytes_be
from keyflow.operators import approx_distinct, latest_by_key, previous_by_key, running_by_key
from keyflow.plans.text import _LOWER_FULL_SQL
from keyflow.operators.ordered import DEFAULT_SPAN
from keyflow.sources import distinct_records, read_log

VOTE_LOG = "color_votes"

# The colours the tally accepts, after lower-casing.
ALLOWED_COLORS = ["red", "blue", "green"]


# --- Parsing ------------------------------------------------------------------


def parse_votes(log: DataFrame) -> DataFrame:
    """Classify every message: ``seq, user, color, status, reason, value``.

    ``status`` is ``valid``, ``skipped`` (no comma, or a colour the tally does
    not accept) or ``rejected`` (null value, or nothing left for the colour
    once trailing empty fields are dropped, as in ``gus,``). The message is
    split and folded once; each step is its own column.
    """
    value = F.col("value")
    rows = log.select("seq", "value", F.split(value, ",", -1).alias("_fields"))
    rows = rows.select(
        "seq",
        "value",
        fold_case(F.get(F.col("_fields"), 0)).alias("user"),
        fold_case(F.get(F.col("_fields"), 1)).alias("color"),
        value.contains(",").alias("_comma"),
        # Dropping trailing empty fields is dropping trailing commas.
        (value.contains(",") & ~F.regexp_replace(value, r",+\z", "").contains(",")).alias("_no_colour"),
    )
    status = (
        F.when(value.isNull(), "rejected")
        .when(~F.col("_comma"), "skipped")
        .when(F.col("_no_colour"), "rejected")
        .when(F.col("color").isin(ALLOWED_COLORS), "valid")
        .otherwise("skipped")
    )
    reason = F.when(value.isNull(), "null value").when(F.col("_no_colour"), "missing colour")
    return rows.select("seq", "user", "color", status.alias("status"), reason.alias("reason"), "value")


def choices(log: DataFrame, *, distinct: bool = True) -> DataFrame:
    """Valid choices: ``seq, user, color``."""
    ok = parse_votes(log).where(F.col("status") == "valid").select("seq", "user", "color")
    return distinct_records(ok) if distinct else ok


def rejected_votes(log: DataFrame) -> DataFrame:
    """Malformed messages: ``seq, value, reason``."""
    bad = parse_votes(log).where(F.col("status") == "rejected").select("seq", "value", "reason")
    return distinct_records(bad)


def skipped_votes(log: DataFrame) -> DataFrame:
    """Messages the tally drops silently: ``seq, value, reason`` with reason
    ``no comma`` or ``colour not accepted``. Not malformed, but worth watching
    when a producer changes its message format."""
    rows = parse_votes(log).where(F.col("status") == "skipped")
    reason = F.when(~F.col("value").contains(","), "no comma").otherwise("colour not accepted")
    return distinct_records(rows.select("seq", "value", reason.alias("reason")))


# --- Tally ----------------------------------------------------------------------


def latest_choices(chosen: DataFrame) -> DataFrame:
    """Each user's current colour: ``user, color, seq``."""
    return latest_by_key(chosen.select("user", "seq", "color"), "user", "seq").select("user", "color", "seq")


def tally(chosen: DataFrame) -> DataFrame:
    """``color, count`` of users whose latest choice is that colour, with a
    zero row for every colour that was ever chosen and is now held by nobody.

    One aggregate per user (partial on every partition, so a hot voter sends
    one row per partition) keeps the latest choice and the few colours the
    user ever named. Each named colour is then counted, as one when it is the
    user's current colour and zero otherwise: one pass, no join.
    """
    per_user = chosen.groupBy("user").agg(
        F.max(F.struct("seq", "color")).alias("_last"), F.collect_set("color").alias("_named")
    )
    named = per_user.select(F.explode("_named").alias("color"), F.col("_last.color").alias("_current"))
    return named.groupBy("color").agg(
        F.count(F.when(F.col("color") == F.col("_current"), 1)).cast("bigint").alias("count")
    )


def deltas(chosen: DataFrame, span: Column | int = DEFAULT_SPAN) -> DataFrame:
    """Retractions and additions: ``seq, step, user, color, delta``.

    For every choice, step 0 takes one from the user's previous colour (when
    there is one) and step 1 adds one to the new colour. ``chosen`` may hold
    redelivered copies; the ordered scan drops them.
    """
    prev = previous_by_key(chosen, "user", "seq", F.col("color"), "_old", dedupe=True, span=span)
    steps = F.array(
        F.struct(F.lit(0).alias("step"), F.col("_old").alias("color"), F.lit(-1).cast("bigint").alias("delta")),
        F.struct(F.lit(1).alias("step"), F.col("color").alias("color"), F.lit(1).cast("bigint").alias("delta")),
    )
    out = prev.select("seq", "user", F.inline(F.filter(steps, lambda s: s["color"].isNotNull())))
    return out.select("seq", F.col("step").cast("int"), "user", "color", "delta")


def tally_changelog(chosen: DataFrame, span: Column | int = DEFAULT_SPAN) -> DataFrame:
    """The colour's count after every retraction or addition, in
    ``(seq, step)`` order: ``seq, step, color, count``.

    There are only a few colours, so a plain running window would run on a
    few tasks; the ordered scan splits every colour into ``seq`` ranges.
    """
    run = running_by_key(deltas(chosen, span), "color", ["seq", "step"], {"count": ("sum", F.col("delta"))}, span=span)
    return run.select("seq", "step", "color", F.col("count").cast("bigint"))


def voter_profiles(chosen: DataFrame, span: Column | int = DEFAULT_SPAN) -> DataFrame:
    """Per user: valid ``choices``, colour ``switches``, current ``color``,
    ``first_seq`` and ``last_seq``."""
    prev = previous_by_key(chosen, "user", "seq", F.col("color"), "_old", dedupe=True, span=span)
    switched = F.col("_old").isNotNull() & (F.col("_old") != F.col("color"))
    return prev.groupBy("user").agg(
        F.count(F.lit(1)).alias("choices"),
        F.count(F.when(switched, 1)).alias("switches"),
        F.max_by("color", "seq").alias("color"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def encode_tally(counts: DataFrame) -> DataFrame:
    """The tally in the log's binary value format: colour key, 8-byte count."""
    return counts.select(F.col("color").alias("key"), long_to_bytes_be(F.col("count")).alias("value"))


# --- Jobs over a folder of tables -------------------------------------------


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log(spark, tables_dir, VOTE_LOG)


def midpoint_seq(log: DataFrame) -> Column:
    """Default audit position: halfway between the log's first and last seq."""
    return log.agg(F.floor((F.min("seq") + F.max("seq")) / 2).cast("bigint")).scalar()


def color_choices_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ``(user, colour)`` choices in log order."""
    return choices(_log(spark, tables_dir))


def color_choices_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour messages quarantined with a reason."""
    return rejected_votes(_log(spark, tables_dir))


def color_choices_skipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour messages the tally skips without rejecting them, and why."""
    return skipped_votes(_log(spark, tables_dir))


def color_choices_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current favourite colour."""
    return latest_choices(choices(_log(spark, tables_dir), distinct=False))


def color_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each colour change as a retraction and an addition."""
    log = _log(spark, tables_dir)
    return deltas(choices(log, distinct=False))


def color_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per current favourite colour, zero counts kept."""
    return tally(choices(_log(spark, tables_dir), distinct=False))


def color_tally_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every intermediate count of the tally, record by record."""
    log = _log(spark, tables_dir)
    return tally_changelog(choices(log, distinct=False))


def color_tally_as_of(spark: SparkSession, tables_dir: str, position: int | None = None) -> DataFrame:
    """The tally as it stood at ``position`` (default: mid-log)."""
    log = _log(spark, tables_dir)
    limit = F.lit(position) if position is not None else midpoint_seq(log)
    return tally(choices(log.where(F.col("seq") <= limit), distinct=False))


def color_tally_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tally as colour-keyed 8-byte big-endian counts."""
    return encode_tally(color_tally(spark, tables_dir))


def voter_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choices, switches and current colour of every voter."""
    log = _log(spark, tables_dir)
    return voter_profiles(choices(log, distinct=False))


def distinct_voters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate of how many users made a valid choice."""
    est = approx_distinct(choices(_log(spark, tables_dir), distinct=False), "user")
    return est.select(F.col("estimate").alias("voters"))


# --- Reference SQL (DuckDB) --------------------------------------------------

_PARSED_SQL = f"""
WITH recs AS (SELECT DISTINCT seq, value FROM color_votes),
f AS (SELECT seq, value, string_split(value, ',') AS parts FROM recs),
p AS (SELECT seq, value,
        {_LOWER_FULL_SQL.format(v='parts[1]')} AS "user",
        {_LOWER_FULL_SQL.format(v='parts[2]')} AS color,
        CASE WHEN value IS NULL THEN 'null value'
             WHEN contains(value, ',') AND NOT contains(regexp_replace(value, ',+$', ''), ',') THEN 'missing colour'
        END AS reason
      FROM f),
ch AS (SELECT seq, "user", color FROM p
       WHERE reason IS NULL AND contains(value, ',') AND color IN ('red', 'blue', 'green'))
"""

COLOR_CHOICES_PARSED_SQL = _PARSED_SQL + 'SELECT seq, "user", color FROM ch'

COLOR_CHOICES_REJECTED_SQL = _PARSED_SQL + "SELECT seq, value, reason FROM p WHERE reason IS NOT NULL"

COLOR_CHOICES_SKIPPED_SQL = _PARSED_SQL + """
SELECT seq, value, CASE WHEN NOT contains(value, ',') THEN 'no comma' ELSE 'colour not accepted' END AS reason
FROM p WHERE reason IS NULL AND value IS NOT NULL AND (NOT contains(value, ',') OR color NOT IN ('red', 'blue', 'green'))
"""

COLOR_CHOICES_LATEST_SQL = _PARSED_SQL + (
    ', l AS (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY seq DESC) AS rn FROM ch) '
    'SELECT "user", color, seq FROM l WHERE rn = 1'
)

_DELTAS_SQL = _PARSED_SQL + """
, lg AS (SELECT seq, "user", color, lag(color) OVER (PARTITION BY "user" ORDER BY seq) AS old FROM ch),
dl AS (SELECT seq, 0 AS step, "user", old AS color, -1 AS delta FROM lg WHERE old IS NOT NULL
       UNION ALL SELECT seq, 1 AS step, "user", color, 1 AS delta FROM lg)
"""

COLOR_DELTAS_SQL = _DELTAS_SQL + 'SELECT seq, step::INTEGER AS step, "user", color, delta::BIGINT AS delta FROM dl'

COLOR_TALLY_SQL = _DELTAS_SQL + "SELECT color, sum(delta)::BIGINT AS count FROM dl GROUP BY color"

COLOR_TALLY_CHANGELOG_SQL = _DELTAS_SQL + (
    "SELECT seq, step::INTEGER AS step, color, (sum(delta) OVER (PARTITION BY color ORDER BY seq, step "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS count FROM dl"
)

COLOR_TALLY_AS_OF_SQL = _DELTAS_SQL.replace(
    "FROM ch)", "FROM ch WHERE seq <= (SELECT floor((min(seq) + max(seq)) / 2) FROM color_votes))", 1
) + "SELECT color, sum(delta)::BIGINT AS count FROM dl GROUP BY color"

COLOR_TALLY_ENCODED_SQL = (
    "WITH t AS (" + COLOR_TALLY_SQL + ") SELECT color AS key, unhex(lpad(hex(count), 16, '0')) AS value FROM t"
)

VOTER_ACTIVITY_SQL = _PARSED_SQL + """
, lg AS (SELECT seq, "user", color, lag(color) OVER (PARTITION BY "user" ORDER BY seq) AS old FROM ch)
SELECT "user", count(*)::BIGINT AS choices, count(*) FILTER (WHERE old IS NOT NULL AND old <> color)::BIGINT AS switches,
       arg_max(color, seq) AS color, min(seq) AS first_seq, max(seq) AS last_seq
FROM lg GROUP BY "user"
"""
