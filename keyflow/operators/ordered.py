"""Order-dependent scans per key, safe under heavy key skew.

A running balance, the previous record of a key and an as-of lookup all scan
each key's records in ``seq`` order. A plain window partitioned by the key
sends every record of a hot key to one task. Here each key is cut into
ranges of ``seq`` (``span`` positions wide). Because ``seq`` is unique per
record, a range holds at most ``span`` records however hot its key is.

1. Scan inside every (key, range) with a window: many small tasks.
2. Summarise every (key, range) with an aggregate that runs partially before
   its shuffle, so it moves about one row per (key, range) per partition.
3. Carry summaries across the ranges of a key. This is the same kind of
   scan, one level up: the summaries are ordered by range and are split
   into ranges of ``span`` range ids in turn (``levels`` deep), so a key
   that touches very many ranges (a sparse ``seq``) is split too. No
   assumption about how dense ``seq`` is is needed.
4. Join the carried values back on (key, range) and combine.

Full rows are shuffled once, by key and range. With ``dedupe=True`` redelivered
copies (identical rows) are removed after that shuffle, where copies already lie
together; the window and the summaries reuse it, and so does the join with the
carried values. Only summaries are shuffled again. Rows without a key or a
position have no place in any order and are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_kf_range"
DEFAULT_SPAN = 1 << 20
DEFAULT_LEVELS = 2
ROWS_PER_RANGE = 1 << 20

_COMBINE = {"sum", "max", "min", "count"}


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _orders(order: str | Sequence[str]) -> list[str]:
    return [order] if isinstance(order, str) else list(order)


def seq_span(log: DataFrame, seq: str = "seq", rows_per_range: int = ROWS_PER_RANGE) -> Column:
    """A range width (in ``seq`` positions) giving about ``rows_per_range``
    records per range on average over ``log``.

    A scalar subquery over the ``seq`` column alone: Spark runs it once, on a
    pruned scan, before the main query.
    """
    width = (F.max(seq) - F.min(seq) + 1) * F.lit(rows_per_range) / F.count(F.lit(1))
    return log.agg(F.greatest(F.lit(1), F.coalesce(F.ceil(width), F.lit(1))).cast("bigint")).scalar()


def with_ranges(df: DataFrame, seq: str, span: int | Column = DEFAULT_SPAN, name: str = BUCKET) -> DataFrame:
    """Add the ``seq`` range column used to split hot keys. Any width keeps
    the result exact: ranges only need to follow ``seq`` order."""
    width = F.lit(span) if isinstance(span, int) else span
    return df.withColumn(name, F.floor(F.col(seq) / width).cast("bigint"))


def _ranged(df: DataFrame, keys: list[str], seq: str, span: int | Column, bucket: str, dedupe: bool) -> DataFrame:
    """The rows with their range. Copies are removed behind the shuffle by key and range, which later steps reuse.

    The filters say what a join on these columns implies anyway. Without them the
    optimizer would add them to one side of the join only, and the sides could not
    share their input."""
    placed = with_ranges(df.dropna(subset=[*keys, seq]), seq, span, bucket).where(F.col(bucket).isNotNull())
    return placed.repartition(*keys, bucket).distinct() if dedupe else placed


def _join_carried(within: DataFrame, carried: DataFrame, keys: list[str], bucket: str) -> DataFrame:
    """Left-join the carried values back on (key, range), by which ``within`` is partitioned already."""
    cols = [*keys, bucket]
    tag = f"_kf_j{bucket}_"
    renamed = carried.withColumnsRenamed({c: f"{tag}{i}" for i, c in enumerate(cols)})
    cond = [F.col(c) == F.col(f"{tag}{i}") for i, c in enumerate(cols)]
    return within.join(renamed, cond, "left").drop(*[f"{tag}{i}" for i in range(len(cols))])


def _agg(kind: str, col: Column) -> Column:
    if kind == "sum":
        return F.sum(col)
    if kind == "count":
        return F.count(col)
    if kind == "max":
        return F.max(col)
    if kind == "min":
        return F.min(col)
    raise ValueError(f"unsupported running aggregate {kind!r}; use one of {sorted(_COMBINE)}")


def _merge(kind: str, carried: Column, within: Column) -> Column:
    if kind in ("sum", "count"):
        return F.when(carried.isNull() & within.isNull(), None).otherwise(
            F.coalesce(carried, F.lit(0)) + F.coalesce(within, F.lit(0))
        )
    if kind == "max":
        return F.greatest(carried, within)
    return F.least(carried, within)


def running_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: str | Sequence[str],
    aggs: dict[str, tuple[str, Column | str]],
    *,
    inclusive: bool = True,
    dedupe: bool = False,
    span: int | Column = DEFAULT_SPAN,
    levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``aggs`` maps an output column to ``(kind, input)`` with kind ``sum``,
    ``count``, ``max`` or ``min``. With ``inclusive`` the current row is part
    of its own aggregate; otherwise only strictly earlier rows are (null for a
    key's first row). ``order[0]`` must be a long that is unique per record
    (``seq``); further order columns break ties inside a record. ``span`` is
    the range width, a number or a column such as :func:`seq_span`;
    ``levels`` is how many times the carry across ranges is split again.
    """
    keys, orders = _keys(key), _orders(order)
    bucket = f"{BUCKET}{levels}"
    base = _ranged(df, keys, orders[0], span, bucket, dedupe)
    inputs = {name: (kind, F.col(c) if isinstance(c, str) else c) for name, (kind, c) in aggs.items()}
    tag = f"_kf{levels}"
    for name, (_, col) in inputs.items():
        base = base.withColumn(f"{tag}_in_{name}", col)

    w = Window.partitionBy(*keys, bucket).orderBy(*orders)
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    within = base
    for name, (kind, _) in inputs.items():
        within = within.withColumn(f"{tag}_w_{name}", _agg(kind, F.col(f"{tag}_in_{name}")).over(frame))

    # One summary row per (key, range), partially aggregated before its shuffle.
    totals = base.groupBy(*keys, bucket).agg(
        *[_agg(kind, F.col(f"{tag}_in_{name}")).alias(f"{tag}_t_{name}") for name, (kind, _) in inputs.items()]
    )
    # Counts of earlier ranges add up like sums.
    carry_aggs = {
        f"{tag}_c_{name}": ("sum" if kind == "count" else kind, f"{tag}_t_{name}") for name, (kind, _) in inputs.items()
    }
    if levels > 1:
        carried = running_by_key(
            totals, keys, bucket, carry_aggs, inclusive=False, span=span if isinstance(span, int) else DEFAULT_SPAN,
            levels=levels - 1,
        )
    else:
        wr = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        carried = totals.select(
            *keys, bucket, *[_agg(kind, F.col(c)).over(wr).alias(out) for out, (kind, c) in carry_aggs.items()]
        )
    carried = carried.select(*keys, bucket, *carry_aggs)
    joined = _join_carried(within, carried, keys, bucket)
    for name, (kind, _) in inputs.items():
        joined = joined.withColumn(name, _merge(kind, F.col(f"{tag}_c_{name}"), F.col(f"{tag}_w_{name}")))
    helper = [c for c in joined.columns if c.startswith(tag) or c == bucket]
    return joined.drop(*helper)


def previous_by_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: str | Sequence[str],
    value: Column,
    out: str,
    *,
    dedupe: bool = False,
    span: int | Column = DEFAULT_SPAN,
    levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Add ``out``: the latest non-null ``value`` among a key's strictly earlier rows.

    With a value that is never null this is the previous row of the key (a
    ``lag`` by ``seq``). With a value that is null on some rows it is an as-of
    lookup: every row sees the last non-null value before it. Wrap several
    columns in a ``struct`` to carry them together, including nulls inside.
    """
    keys, orders = _keys(key), _orders(order)
    bucket = f"{BUCKET}{levels}"
    tag = f"_kf{levels}"
    base = _ranged(df, keys, orders[0], span, bucket, dedupe).withColumn(f"{tag}_v", value)

    w = Window.partitionBy(*keys, bucket).orderBy(*orders)
    within = base.withColumn(
        f"{tag}_prev", F.last(f"{tag}_v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    order_key = F.struct(*[F.col(c) for c in orders])
    # The latest non-null value of each (key, range), partially aggregated
    # before its shuffle.
    totals = base.groupBy(*keys, bucket).agg(
        F.max_by(f"{tag}_v", F.when(F.col(f"{tag}_v").isNotNull(), order_key)).alias(f"{tag}_last")
    )
    if levels > 1:
        carried = previous_by_key(
            totals, keys, bucket, F.col(f"{tag}_last"), f"{tag}_carry",
            span=span if isinstance(span, int) else DEFAULT_SPAN, levels=levels - 1,
        )
    else:
        wr = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        carried = totals.select(
            *keys, bucket, F.last(f"{tag}_last", ignorenulls=True).over(wr).alias(f"{tag}_carry")
        )
    carried = carried.select(*keys, bucket, f"{tag}_carry")
    joined = _join_carried(within, carried, keys, bucket)
    joined = joined.withColumn(out, F.coalesce(F.col(f"{tag}_prev"), F.col(f"{tag}_carry")))
    return joined.drop(f"{tag}_v", f"{tag}_prev", f"{tag}_carry", bucket)


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, at: str, *, include_equal: bool = False, span: int | Column = DEFAULT_SPAN
) -> DataFrame:
    """Every row of ``left`` with ``match``, the last row of ``right`` with the same ``key`` before it (null if none).

    ``at`` is a long column of both sides that places a row in their common
    order. Rows of ``right`` at the same place as the left row count as earlier
    only with ``include_equal``. Several of them at one place are ordered by
    their columns from left to right, nulls first, and the last one decides.
    """
    unkeyed = left.where(F.col(key).isNull())  # match nothing, and would all be one group
    turn = {"_left": int(include_equal), "match": int(not include_equal)}
    sides = [
        df.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(turn[name]).alias("_turn"), F.struct(*df.columns).alias(name))
        for name, df in (("_left", left), ("match", right))
    ]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    scanned = previous_by_key(both, "_key", ["_at", "_turn", "match"], F.col("match"), "_found", span=span)
    found = scanned.where(F.col("_left").isNotNull()).select("_left.*", F.col("_found").alias("match"))
    return found.unionByName(unkeyed, allowMissingColumns=True)
