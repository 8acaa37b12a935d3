"""Column expressions: tokenising, lenient JSON values, instants, bytes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyflow.functions import (
    field,
    fold_case,
    format_instant_micros,
    format_instant_millis,
    json_object,
    lenient_long,
    long_to_bytes_be,
    parse_instant_millis,
    split_words,
)
from keyflow.functions.binary import bytes_be_to_long

LINES = [
    ("Rain on Rain again", ["rain", "on", "rain", "again"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("A, a\tb", ["a,", "a\tb"]),
    ("line\none two", ["line\none", "two"]),
    ("ΟΔΟΣ ΣΑΣ", ["οδος", "σας"]),
    ("İstanbul", ["i̇stanbul"]),
]


def test_split_words_follows_single_space_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in LINES], "line string")
    got = [r.w for r in df.select(split_words(fold_case(F.col("line"))).alias("w")).collect()]
    assert got == [w for _, w in LINES]


def test_fold_case_matches_unicode_full_lowercasing(spark):
    words = ["ΡΟΤΕΡΟΣ,", "İ", "STRAßE", "KIŞ", "ΣΑΣ.", "Ärger"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.l for r in df.select(fold_case(F.col("w")).alias("l")).collect()]
    assert got == [w.lower() for w in words]


AMOUNTS = [
    ('{"amount":"85"}', 85),
    ('{"amount":12.9}', 12),
    ('{"amount":-12.9}', -12),
    ('{"amount":true}', 1),
    ('{"amount":false}', 0),
    ('{"amount":null}', 0),
    ('{"amount":"abc"}', 0),
    ('{"amount":""}', 0),
    ('{"amount":"12.5"}', 0),
    ('{"amount":"85\\n"}', 0),
    ('{"amount":2147483648}', 2147483648),
    ('{"amount":[1]}', 0),
    ('{"other":1}', None),
]


def test_lenient_long(spark):
    df = spark.createDataFrame([(v,) for v, _ in AMOUNTS], "v string")
    got = [r.a for r in df.select(lenient_long(field(json_object(F.col("v")), "amount")).alias("a")).collect()]
    assert got == [a for _, a in AMOUNTS]


def test_text_field_reads_only_json_strings(spark):
    from keyflow.functions import text_field

    values = ['{"now":"2026-03-05T10:11:12Z"}', '{"now":12}', '{"now":null}', '{"other":"x"}']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(text_field(json_object(F.col("v")), "now").alias("t")).collect()]
    assert got == ["2026-03-05T10:11:12Z", None, None, None]


def test_json_object_rejects_non_objects(spark):
    # Made up for the test, most of them malformed on purpose.
    values = ['{"a":1}', ' {"a":1} ', "[1,2]", "12", '{"a":', "not json", '{"a":1} trailing', '{"a":1}}', '{"a":1},{"a":2}', '{"a":1},"~end"']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.ok for r in df.select(json_object(F.col("v")).isNotNull().alias("ok")).collect()]
    assert got == [True, True] + [False] * 8


INSTANTS = [
    ("2020-05-31T19:24:31.323Z", 1590953071323, "2020-05-31T19:24:31.323Z"),
    ("2020-05-31T19:25:00.000Z", 1590953100000, "2020-05-31T19:25:00Z"),
    ("2020-05-31T19:25:00.100999Z", 1590953100100, "2020-05-31T19:25:00.100Z"),
    ("1969-12-31T23:59:59.9999Z", -1, "1969-12-31T23:59:59.999Z"),
    ("1960-01-01T00:00:00Z", -315619200000, "1960-01-01T00:00:00Z"),
    ("2026-03-05", None, None),
    ("2026-03-05T10:11:12Z\n", None, None),
    ("2026-02-30T10:00:00Z", None, None),
    ("2026-03-05T10:11:12+01:00", None, None),
]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_instants_parse_and_print_independently_of_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in INSTANTS], "t string")
        rows = df.select(parse_instant_millis(F.col("t")).alias("ms")).select(
            "ms", format_instant_millis(F.col("ms")).alias("s")
        ).collect()
        assert [r.ms for r in rows] == [ms for _, ms, _ in INSTANTS]
        assert [r.s for r in rows] == [s for _, _, s in INSTANTS]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_format_instant_micros_picks_fraction_digits(spark):
    cases = [(1772705472345000, "2026-03-05T10:11:12.345Z"), (1772705472345600, "2026-03-05T10:11:12.345600Z"),
             (1772705472000000, "2026-03-05T10:11:12Z"), (-1, "1969-12-31T23:59:59.999999Z")]
    df = spark.createDataFrame([(u,) for u, _ in cases], "u long")
    assert [r.s for r in df.select(format_instant_micros(F.col("u")).alias("s")).collect()] == [s for _, s in cases]


def test_long_to_bytes_round_trip(spark):
    values = [0, 1, 2, 255, 256, 2**31, 2**63 - 1, -1, -(2**63)]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    rows = df.select(long_to_bytes_be(F.col("n")).alias("b")).select("b", bytes_be_to_long(F.col("b")).alias("n")).collect()
    assert [bytes(r.b) for r in rows] == [v.to_bytes(8, "big", signed=True) for v in values]
    assert [r.n for r in rows] == values
