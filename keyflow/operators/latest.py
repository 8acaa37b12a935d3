"""Latest record per key: the table a log of upserts and deletes describes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    seq: str = "seq",
    *,
    drop_deletes: str | None = None,
) -> DataFrame:
    """One row per key: the row with the largest ``seq``.

    The aggregate runs partially on every input partition before the shuffle,
    so a hot key sends one row per partition, not all its records. Deletes
    are removed only after the latest row is chosen (``drop_deletes`` names the
    column whose null marks a delete); removing them first would bring deleted
    keys back to life. Redelivered copies need no special care: they are
    identical, so either copy of the winner is the winner.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max(F.struct(F.col(seq), *[F.col(c) for c in others if c != seq])).alias("_kf_row"))
    out = latest.select(*keys, *[F.col(f"_kf_row.{c}").alias(c) for c in others])
    if drop_deletes is not None:
        out = out.where(F.col(drop_deletes).isNotNull())
    return out
