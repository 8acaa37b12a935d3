"""Folds over the records of each key in a stream, in ``seq`` order.

A fold keeps one value for every key and takes a step for every record. Streams have
many keys with few records each, and calling a Python function for every key of every
batch costs far more than the steps themselves. So keys are dealt into ``BUCKETS``
groups, and one call folds all keys of a group. The group's state holds the values of
its keys as parallel arrays, which Spark's ``statestore`` source can read back.

The steps remember the last ``seq`` they applied, so a redelivered copy or a stale
record that arrives in a later batch is ignored. The rows a group holds in one batch
are bounded by the batch size (``maxFilesPerTrigger`` on the source).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

#: Groups of keys in a stream's state. A checkpoint keeps the number it was started with.
BUCKETS = 512
#: Rows that a fold gathers before it hands them on.
BLOCK = 100_000
#: Before every ``seq``: stands for none in columns of whole numbers.
NEVER = -1 << 63

BALANCE = "count long, balance long, time_ms long"

PROFILE_OUT = "seq long, key string, value string, live boolean"
DELTA_OUT = "seq long, step int, user string, color string, delta long"

COUNT_OUT = "seq long, step int, color string, count long"
COUNT_TOTALS = "color string, total long, seq long, step int"

#: Takes a key's value and a record; returns the next value, or the same object if nothing changed, and the rows to emit.
Step = Callable[[tuple, object], tuple[tuple, list[tuple]]]
#: The step of :func:`fold_stream`: returns the next value and the one row to emit.
RecordStep = Callable[[tuple, object], tuple[tuple, tuple]]


def fold_group(key: str, start: tuple, step: Step, out: list[str]) -> Callable:
    """The function that folds one group of keys, for ``applyInPandasWithState``."""
    names = ["seq", key, *out]

    def fold(_: tuple, frames: Iterator[pd.DataFrame], kept) -> Iterator[pd.DataFrame]:
        values: dict[str, tuple] = {}
        if kept.exists:
            keys, *columns, _changed = kept.get
            values = dict(zip(keys, zip(*columns)))
        rows = pd.concat(list(frames), ignore_index=True).sort_values("seq", kind="stable")
        changed, found = set(), []
        for of, record in zip(rows[key], rows.itertuples(index=False)):
            before = values.get(of, start)
            after, emitted = step(before, record)
            if after is not before:
                values[of] = after
                changed.add(of)
            for row in emitted:
                found.append((record.seq, of, *row))
            if len(found) >= BLOCK:
                yield pd.DataFrame(found, columns=names)
                found = []
        if changed:
            kept.update((list(values), *map(list, zip(*values.values())), [of in changed for of in values]))
        if found:
            yield pd.DataFrame(found, columns=names)

    return fold


def fold_keys(records: DataFrame, key: str, start: tuple, step: Step, state: str, out: str) -> DataFrame:
    """``seq``, ``key`` and the columns ``out`` for every row that ``step`` emits. A key's value has the columns ``state``."""
    return fold_groups(records, key, fold_group(key, start, step, T.StructType.fromDDL(out).names), state, out)


def fold_groups(records: DataFrame, key: str, fold: Callable, state: str, out: str) -> DataFrame:
    """What ``fold`` returns for each group of keys: ``seq``, ``key`` and the columns ``out``."""
    kept = T.StructType.fromDDL(f"key string, {state}, changed boolean")
    arrays = T.StructType([T.StructField(field.name, T.ArrayType(field.dataType)) for field in kept])
    return (
        records.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(BUCKETS)))
        .groupBy("_group")
        .applyInPandasWithState(
            fold, f"seq long, {key} string, {out}", arrays, "append", GroupStateTimeout.NoTimeout
        )
    )


def apply_once(step: RecordStep) -> Step:
    """``step`` on a value that ends with the last ``seq`` applied; a record at or before it changes nothing."""

    def apply(kept: tuple, record) -> tuple[tuple, list[tuple]]:
        if kept[-1] is not None and record.seq <= kept[-1]:
            return kept, []
        value, emitted = step(kept[:-1], record)
        return (*value, record.seq), [emitted]

    return apply


def fold_stream(
    records: DataFrame, key: str, start: tuple, step: RecordStep, state: str, out: str, opening: DataFrame | None = None
) -> DataFrame:
    """One row per record, ``seq``, ``key`` and the columns ``out``, as ``step`` returns them.

    ``step(value, record)`` gives the key's next value and the columns to emit; ``value``
    has the columns ``state``, and ``start`` is the value of keys without an opening state.
    ``opening``, a stream, holds ``key`` and the columns ``state``. Batches must follow ``seq``
    order; a record at or before the last one applied is a redelivered copy and is ignored."""
    apply = apply_once(step)

    def apply_or_open(kept: tuple, record) -> tuple[tuple, list[tuple]]:
        if record.opens:
            return (*(getattr(record, name) for name in opened), kept[-1]), []
        return apply(kept, record)

    if opening is not None:
        fields = T.StructType.fromDDL(state).names
        opened = [f"opening_{name}" for name in fields]
        # Numbers stay whole numbers in pandas only without nulls, so unused columns of a row are filled.
        blank = lambda kind: F.lit(None if kind == "string" else 0).cast(kind)
        # Opening states come before every record.
        unused = [F.lit(-1 << 63).alias(c) if c == "seq" else blank(kind).alias(c) for c, kind in records.dtypes if c != key]
        kinds = dict(opening.dtypes)
        first = opening.select(key, *unused, F.lit(True).alias("opens"), *(F.col(f).alias(o) for f, o in zip(fields, opened)))
        records = records.select("*", F.lit(False).alias("opens"), *(blank(kinds[f]).alias(o) for f, o in zip(fields, opened))).unionByName(first)
    return fold_keys(records, key, (*start, None), apply if opening is None else apply_or_open, f"{state}, last_seq long", out)


def kept_values(states: DataFrame, *others: str) -> DataFrame:
    """One row per key of the groups read from a state store: ``key``, the columns of its value, whether the group's last
    batch ``changed`` it, and the columns ``others`` of the store's rows."""
    groups = states.select(*others, "value.groupState.*")
    columns = [c for c in groups.columns if c not in others]
    return groups.select(*others, F.inline(F.arrays_zip(*columns)))


def add_transaction(balance: tuple, record) -> tuple[tuple, tuple]:
    """The balance after a transaction: one more, the amount added, the later time."""
    count, total, time_ms = balance
    balance = (count + 1, total + record.amount, max(time_ms, record.now_ms))
    return balance, balance


def add_transactions(group: tuple, frames: Iterator[pd.DataFrame], kept) -> Iterator[pd.DataFrame]:
    """The balance after every transaction of one group of accounts: :func:`add_transaction`, on whole columns at once."""
    keys, *columns, _changed = kept.get if kept.exists else [[]] * 6
    rows = pd.concat(list(frames), ignore_index=True).sort_values("seq", kind="stable").drop_duplicates(["key", "seq"])
    # An account's place is its index in the state; new accounts follow the known ones.
    place, accounts = pd.factorize(np.array([*keys, *rows["key"]], dtype=object))
    place = place[len(keys):]
    new = np.zeros(len(accounts) - len(keys), dtype="int64")
    count, balance, time_ms, last_seq = (np.concatenate([np.array(column, dtype="int64"), new]) for column in columns)
    if np.abs(rows["amount"].astype("float64")).sum() + np.abs(balance.astype("float64")).max() >= 2.0**62:
        # Whole columns would wrap silently where a balance leaves 64 bits.
        yield from fold_group("key", (0, 0, 0, None), apply_once(add_transaction), ["count", "balance", "time_ms"])(group, iter([rows]), kept)
        return
    due = (place >= len(keys)) | (rows["seq"].to_numpy() > last_seq[place])
    rows, place = rows[due], place[due]
    if rows.empty:
        return
    of_account = rows.groupby(place, sort=False)
    out = pd.DataFrame({
        "seq": rows["seq"],
        "key": rows["key"],
        "count": count[place] + of_account.cumcount() + 1,
        "balance": balance[place] + of_account["amount"].cumsum(),
        "time_ms": np.maximum(time_ms[place], of_account["now_ms"].cummax()),
    })
    changed = np.zeros(len(accounts), dtype=bool)
    changed[place] = True
    # Rows are in order, so an account's last one stays.
    for column, name in ((count, "count"), (balance, "balance"), (time_ms, "time_ms"), (last_seq, "seq")):
        column[place] = out[name]
    kept.update(tuple(column.tolist() for column in (accounts, count, balance, time_ms, last_seq, changed)))
    for at in range(0, len(out), BLOCK):
        yield out.iloc[at:at + BLOCK]


def _values(kept, keys: pd.Series, *blanks: int | None) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The group's values as whole columns: each record's place in them, the keys, and a column for each blank. Keys without
    a value get the blanks; a blank number makes a column of whole numbers."""
    known, *columns, _changed = kept.get if kept.exists else [[]] * (len(blanks) + 2)
    place, every = pd.factorize(np.array([*known, *keys], dtype=object))
    new = len(every) - len(known)
    filled = [
        np.array([*column, *[None] * new], dtype=object) if blank is None
        else np.array([*(blank if value is None else value for value in column), *[blank] * new], dtype="int64")
        for column, blank in zip(columns, blanks)
    ]
    return place[len(known):], every, filled


def _keep(kept, place: np.ndarray, keys: np.ndarray, *columns: np.ndarray) -> None:
    """Store the group's values; those at ``place`` have changed."""
    changed = np.zeros(len(keys), dtype=bool)
    changed[place] = True
    plain = ([None if value == NEVER else value for value in column.tolist()] for column in columns)
    kept.update((keys.tolist(), *plain, changed.tolist()))


def latest_profiles(_: tuple, frames: Iterator[pd.DataFrame], kept) -> Iterator[pd.DataFrame]:
    """Keep the largest ``seq`` per user, deletes included; emit the record when it replaces an older one."""
    rows = pd.concat(list(frames), ignore_index=True).sort_values("seq", kind="stable").drop_duplicates("key", keep="last")
    place, users, (last_seq,) = _values(kept, rows["key"], NEVER)
    due = rows["seq"].to_numpy() > last_seq[place]
    rows, place = rows[due], place[due]
    if rows.empty:
        return
    last_seq[place] = rows["seq"]
    _keep(kept, place, users, last_seq)
    yield rows[["seq", "key", "value"]].assign(live=rows["value"].notna())


def choice_deltas(_: tuple, frames: Iterator[pd.DataFrame], kept) -> Iterator[pd.DataFrame]:
    """Turn each new choice of a user into a retraction of the old colour (step 0) and an addition of the new one (step 1)."""
    rows = pd.concat(list(frames), ignore_index=True).sort_values("seq", kind="stable").drop_duplicates(["user", "seq"])
    place, users, (color, last_seq) = _values(kept, rows["user"], None, NEVER)
    due = rows["seq"].to_numpy() > last_seq[place]
    rows, place = rows[due], place[due]
    if rows.empty:
        return
    first = ~pd.Series(place).duplicated().to_numpy()
    old = rows["color"].groupby(place, sort=False).shift().to_numpy(dtype=object)
    old[first] = color[place[first]]
    # Rows are in order, so a user's last one stays.
    color[place], last_seq[place] = rows["color"], rows["seq"]
    _keep(kept, place, users, color, last_seq)
    columns = ["seq", "user", "step", "color", "delta"]
    yield rows.assign(step=1, delta=1)[columns]
    switched = pd.notna(old)
    if switched.any():
        yield rows[switched].assign(step=0, color=old[switched], delta=-1)[columns]


def enrich_purchases(_: tuple, frames: Iterator[pd.DataFrame], kept) -> Iterator[pd.DataFrame]:
    """Put the profile in force on every purchase. Stale profile records are ignored, and so are copies of purchases.
    Each purchase is written to the ``left`` sink, and also to ``inner`` when a profile is live at that point."""
    rows = pd.concat(list(frames), ignore_index=True).sort_values("seq", kind="stable").drop_duplicates(["key", "seq", "is_profile"])
    place, users, (changed_seq, profile, bought_seq) = _values(kept, rows["key"], NEVER, None, NEVER)
    is_profile = rows["is_profile"].to_numpy(dtype=bool)
    due = rows["seq"].to_numpy() > np.where(is_profile, changed_seq[place], bought_seq[place])
    rows, place, is_profile = rows[due], place[due], is_profile[due]
    if rows.empty:
        return
    value = rows["value"].to_numpy(dtype=object)
    value[pd.isna(value)] = None
    # The row of the user's latest profile so far; users without one in this batch have the kept profile.
    at = pd.Series(np.where(is_profile, np.arange(len(rows)), -1)).groupby(place, sort=False).cummax().to_numpy()
    in_force = np.where(at >= 0, value[at], profile[place])
    seq, changes, buys = rows["seq"].to_numpy(), place[is_profile], place[~is_profile]
    changed_seq[changes], profile[changes], bought_seq[buys] = seq[is_profile], value[is_profile], seq[~is_profile]
    _keep(kept, place, users, changed_seq, profile, bought_seq)
    bought, live = rows.loc[~is_profile, ["seq", "key"]], in_force[~is_profile]
    if bought.empty:
        return
    left = bought.assign(sink="left", value=[
        f"Purchase={item}, User Info=null" if user is None else f"Purchase={item}, User Info[{user}]"
        for item, user in zip(value[~is_profile], live)
    ])
    yield left
    matched = pd.notna(live)
    if matched.any():
        yield left[matched].assign(sink="inner")


def enrich_in_order(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The enrichment of one user's records, for streams that are grouped by user already."""
    return enrich_purchases(key, (frame.assign(key=key[0]) for frame in frames), state)
