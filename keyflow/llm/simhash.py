"""Near duplicates by SimHash: fingerprints that differ in a few bits are linked.

A fingerprint is a ring of eight 8-bit segments. If two fingerprints differ in
at most ``d`` bits, then on some start segment every chain of ``l`` consecutive
segments differs in at most ``l * d / 8`` bits (the pigeonring principle). For
``d = 3`` the first two segments of that chain are equal, and so are all but one
of the first five. Fingerprints are joined on the segments that must be equal,
32 bits at a time; the budgets of all chain lengths prune the pairs before the
whole distance is checked.

Equal fingerprints are one node, so exact copies, however many, make no pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.graph import components, saved
from keyflow.llm.text import read_table, whole_text

SEGMENTS = 8
#: Segments of a chain that the join looks at.
CHAIN = 5
HASH_SEED = 42


def simhash(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer. Without words it is zero."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams), dtype="<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        block = hashes[start : start + 4096].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """SimHash of the lower-cased words of a text; words end at ASCII white space. Null counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(x.as_py(), shingle) for x in texts.cast(pa.binary())), pa.int64())

    return fingerprints(whole_text(text))


def chain_keys(print_col: Column, distance: int) -> Column:
    """An array of ``(key, ring)``: the bits that must be equal for one start segment and one choice of segments
    that may differ, and the fingerprint turned so that the chain comes first."""
    differ = CHAIN * distance // SEGMENTS
    allowed = [
        c for c in combinations(range(CHAIN), differ) if all(sum(i < n for i in c) <= n * distance // SEGMENTS for n in range(1, CHAIN + 1))
    ]
    keys = []
    for start in range(SEGMENTS):
        turn = 8 * start
        ring = print_col if not turn else F.shiftleft(print_col, turn).bitwiseOR(F.shiftrightunsigned(print_col, 64 - turn))
        for n, choice in enumerate(allowed):
            mask = int.from_bytes(bytes(255 * (i < CHAIN and i not in choice) for i in range(8)), "big", signed=True)
            keys.append(F.struct(F.lit(start * len(allowed) + n).alias("table"), ring.bitwiseAND(F.lit(mask)).alias("key"), ring.alias("ring")))
    return F.array(*keys)


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``(a, b)`` of the ids of different fingerprints that differ in at most ``distance`` bits.

    ``prints`` has one row ``(node, print)`` for each fingerprint."""
    keyed = prints.select("node", F.explode(chain_keys(F.col("print"), distance)).alias("k")).select("node", "k.*")
    a, b = keyed.alias("a"), keyed.alias("b")
    differ = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    pair = (F.col("a.table") == F.col("b.table")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node"))
    for n in range(CHAIN, SEGMENTS):
        pair &= F.bit_count(F.shiftrightunsigned(differ, 64 - 8 * n)) <= n * distance // SEGMENTS
    pair &= F.bit_count(differ) <= distance
    return a.join(b, pair).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints link at ``distance`` or fewer differing bits, and a component
    holds all that links reach; it is named by its smallest id. Texts without
    words have fingerprint zero and link like any other. Rows with a null id get
    the component of their text, which is null only if no row of it has an id.
    Repeated rows are repeated in the result; an empty table gives an empty one."""
    if not 0 <= distance < SEGMENTS:
        raise ValueError(f"distance must be between 0 and {SEGMENTS - 1}")
    rows = saved(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle).alias("print")))
    prints = saved(rows.groupBy("print").agg(F.min("id").alias("node")))
    linked = components(links(prints.filter("node is not null"), distance))
    named = prints.join(linked, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Components of near-duplicate documents of the folder: three-word shingles, at most three differing bits."""
    return near_duplicates(read_table(spark, tables, "documents"), shingle=3, distance=3)
