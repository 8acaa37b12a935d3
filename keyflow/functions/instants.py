"""ISO-8601 instants: strict parsing and printing, independent of the session
time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an instant: date 'T' time, optional fraction, 'Z'.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"

_MS_PER_DAY = 86_400_000
_US_PER_DAY = 86_400_000_000


def _floor_div(a: Column, b: int) -> Column:
    """Exact floor division of a long by a positive constant."""
    return ((a - F.pmod(a, F.lit(b))) / b).cast("bigint")


def parse_instant_millis(text: Column) -> Column:
    """Epoch milliseconds (rounded down) of a strict ISO instant, else null.

    The shape check rejects bare dates and offsets other than ``Z``, which a
    plain cast would accept; the cast, anchored by the ``Z``, does not depend on
    the session time zone and rejects impossible dates such as February 30.
    """
    ts = F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))
    return F.unix_millis(ts)


def _digits(number: Column, width: int) -> Column:
    """A number of at most ``width`` digits with leading zeros; much cheaper than ``format_string``."""
    return F.lpad(number.cast("string"), width, "0")


def _date_and_clock(days: Column, seconds_of_day: Column) -> Column:
    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.lit("T"),
        _digits(_floor_div(seconds_of_day, 3600), 2),
        F.lit(":"),
        _digits(_floor_div(seconds_of_day, 60) % 60, 2),
        F.lit(":"),
        _digits(seconds_of_day % 60, 2),
    )


def format_instant_millis(ms: Column) -> Column:
    """Print epoch milliseconds as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, leaving
    the fraction out on a whole second (``2026-03-05T10:11:12Z``)."""
    ms = ms.cast("bigint")
    ms_of_day = F.pmod(ms, F.lit(_MS_PER_DAY))
    days = _floor_div(ms, _MS_PER_DAY)
    frac = ms_of_day % 1000
    head = _date_and_clock(days, _floor_div(ms_of_day, 1000))
    tail = F.when(frac == 0, F.lit("Z")).otherwise(F.concat(F.lit("."), _digits(frac, 3), F.lit("Z")))
    return F.when(ms.isNotNull(), F.concat(head, tail))


def format_instant_micros(us: Column) -> Column:
    """Print epoch microseconds in UTC with 3 fraction digits when the instant
    has whole milliseconds, 6 otherwise, and none on a whole second."""
    us = us.cast("bigint")
    us_of_day = F.pmod(us, F.lit(_US_PER_DAY))
    days = _floor_div(us, _US_PER_DAY)
    frac = us_of_day % 1_000_000
    head = _date_and_clock(days, _floor_div(us_of_day, 1_000_000))
    tail = (
        F.when(frac == 0, F.lit("Z"))
        .when(frac % 1000 == 0, F.concat(F.lit("."), _digits(_floor_div(frac, 1000), 3), F.lit("Z")))
        .otherwise(F.concat(F.lit("."), _digits(frac, 6), F.lit("Z")))
    )
    return F.when(us.isNotNull(), F.concat(head, tail))
