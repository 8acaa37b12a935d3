"""Reusable DataFrame operators."""

from keyflow.operators.approx import approx_distinct, approx_quantiles, frequent_items
from keyflow.operators.latest import latest_by_key
from keyflow.operators.ordered import as_of_join, previous_by_key, running_by_key, seq_span

__all__ = [
    "approx_distinct",
    "approx_quantiles",
    "as_of_join",
    "frequent_items",
    "latest_by_key",
    "previous_by_key",
    "running_by_key",
    "seq_span",
]
