"""Column expressions used by the jobs. Every function returns a ``Column``
built from Spark's own functions, so it runs inside whole-stage code
generation on the executors."""

from keyflow.functions.binary import long_to_bytes_be
from keyflow.functions.instants import (
    ISO_INSTANT_PATTERN,
    format_instant_micros,
    format_instant_millis,
    parse_instant_millis,
)
from keyflow.functions.json_values import (
    field,
    json_object,
    lenient_long,
    text_field,
)
from keyflow.functions.text import fold_case, split_fields, split_words

__all__ = [
    "ISO_INSTANT_PATTERN",
    "field",
    "fold_case",
    "format_instant_micros",
    "format_instant_millis",
    "json_object",
    "lenient_long",
    "long_to_bytes_be",
    "parse_instant_millis",
    "split_fields",
    "split_words",
    "text_field",
]
