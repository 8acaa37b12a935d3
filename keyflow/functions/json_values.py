"""Lenient reading of flat JSON objects, decoded once with Spark's variant type.

Reading a field as ``variant`` tells a missing field (SQL null) from a JSON
``null`` (a variant holding null), which the lenient number rules need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string holding a whole number, as the lenient readers accept it.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def json_object(text: Column) -> Column:
    """Parse text into a variant when it is a JSON object, else null.

    Invalid JSON and JSON that is not an object (an array, a bare number) are
    both null, and so is an object with anything after it: the parser stops at
    the first value, so the text is parsed as the first element of an array
    whose second must be a hash of the text, which no text can hold in that place.
    """
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = (F.try_variant_get(listed, "$[1]", "bigint") == mark) & F.try_variant_get(listed, "$[2]", "variant").isNull()
    return F.when(text.rlike(r"^\s*\{") & alone, F.try_variant_get(listed, "$[0]", "variant"))


def field(obj: Column, name: str) -> Column:
    """The named top-level field as a variant: SQL null when absent."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def text_field(obj: Column, name: str) -> Column:
    """The named field as text when it is a JSON string, else null."""
    f = field(obj, name)
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))


def lenient_long(value: Column, kind: Column | None = None, as_text: Column | None = None) -> Column:
    """Read a JSON value as a whole number the lenient way.

    Numbers truncate toward zero, a string holding a whole number is that
    number, ``true`` is 1 and ``false`` 0; JSON null, any other string and any
    other value are 0. A missing field (SQL null) stays null so callers can
    reject it. ``kind`` (``schema_of_variant``) and ``as_text`` (the value read
    as a string) can be passed in when the caller has computed them already.
    """
    kind = F.schema_of_variant(value) if kind is None else kind
    as_text = F.try_variant_get(value, "$", "string") if as_text is None else as_text
    return (
        F.when(value.isNull(), F.lit(None).cast("bigint"))
        .when(kind.rlike(_NUMERIC_TYPES), F.coalesce(F.try_variant_get(value, "$", "bigint"), F.lit(0)))
        .when(
            kind == "STRING",
            F.when(as_text.rlike(WHOLE_NUMBER_PATTERN), F.coalesce(as_text.try_cast("bigint"), F.lit(0))).otherwise(0),
        )
        .when(kind == "BOOLEAN", F.when(as_text == "true", 1).otherwise(0))
        .otherwise(0)
        .cast("bigint")
    )
