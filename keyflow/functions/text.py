"""Text handling shared by the word count and the colour parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_case(text: Column) -> Column:
    """Unicode full lower-casing, independent of any locale.

    Spark's ``lower`` applies the full mapping: a final capital sigma becomes
    ``ς`` and a capital dotted I becomes ``i`` followed by U+0307.
    """
    return F.lower(text)


def split_words(line: Column) -> Column:
    """Split a line at every single space (U+0020) into an array of words.

    Tabs, newlines and punctuation stay inside words. Empty words before and
    between spaces are kept, trailing empty words are dropped: an empty line
    gives one empty word and a line of only spaces gives none. ``rtrim``
    removes exactly the trailing spaces, so splitting the trimmed line with no
    limit yields the kept words.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_fields(text: Column, sep: str = ",") -> Column:
    """Split at every ``sep`` with no trimming, keeping trailing empty fields."""
    return F.split(text, sep if sep not in ".|*+?()[]{}^$\\" else "\\" + sep, -1)
