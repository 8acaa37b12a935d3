"""Text expressions and byte helpers shared by the document operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The ASCII white space characters: space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``tables``."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def whole_text(text: Column | str) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other character as it is.

    ``lower`` also changes letters beyond ASCII, so it serves only the texts
    that have none (as many bytes as characters)."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside the lambda of a higher-order function a column expression would be
    computed again for each element; a lambda variable is not."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def without_space(text: Column) -> Column:
    """The text without its ASCII white space."""
    for character in ASCII_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


#: What lies between words: ASCII other than digits and lower-case letters.
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The lower-cased words of a text: runs of letters, digits and anything beyond ASCII."""
    return F.array_remove(F.split(ascii_lower(text), NOT_A_WORD), "")


def up_to(last: Column, body) -> Column:
    """``body`` of the array ``0 .. last``; null if ``last`` is negative."""
    return F.when(last >= 0, body(F.sequence(F.lit(0), F.greatest(last, F.lit(0)))))


def word_grams(hashes: Column, size: int) -> Column:
    """A hash for each run of ``size`` consecutive elements of an array of word hashes; null if it is shorter."""
    return up_to(F.size(hashes) - size, lambda at: F.transform(at, lambda i: F.xxhash64(*(F.get(hashes, i + n) for n in range(size)))))
