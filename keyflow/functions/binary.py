"""Binary value formats of a keyed log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes_be(n: Column) -> Column:
    """A 64-bit integer as exactly 8 big-endian two's-complement bytes.

    ``hex`` of a negative long already prints all 16 digits of its two's
    complement, so left-padding to 16 digits covers every value.
    """
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def bytes_be_to_long(b: Column) -> Column:
    """Inverse of :func:`long_to_bytes_be`."""
    # A negative target base makes conv read the 64 bits as signed.
    return F.conv(F.hex(b), 16, -10).cast("bigint")
