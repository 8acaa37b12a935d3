"""The tree of shared openings of conversations, with totals over every subtree.

Conversations that begin with the same turns share the nodes of those turns. A
node is known by its depth and a hash of the turns up to it, which is a running
sum, so it is worked out without gathering a conversation in one place; it is
named by its smallest member and its depth.

Totals over subtrees are rolled up by centroid decomposition of the forest of
parent edges. Each round takes in every large component the node that leaves no
part with more than half of the weight, adds the totals below it to all nodes on
the way from it to the component's top, and cuts the component there. Rounds grow
with the logarithm of the input, however deep or wide the tree is. A component of
bounded weight is added up within one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.graph import written
from keyflow.llm.text import read_table, whole_text
from keyflow.operators import running_by_key

#: A component up to this weight, which bounds its nodes, is added up within one row.
SMALL = 4096
#: Conversation ids of one node that are joined within one row.
IDS = 4096
HASHES = ["a", "b", "c", "d"]


def turn_hashes(depth: Column, first: Column, second: Column) -> list[Column]:
    """Four 32-bit numbers for a turn at its depth. Their sums over a conversation's first turns tell openings apart."""
    halves = [F.xxhash64(depth, first, second), F.xxhash64(second, depth, first, F.lit(1))]
    return [x for half in halves for x in (half.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(half, 32))]


def numbered_turns(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv, at, first, second, chars``: each turn with its place in its conversation from 1, two hashes and its length.

    Turns are in the order of their number, null first, then of role and text.
    Null roles and texts are empty. Rows without a conversation are left out."""
    turn = F.col(turn_col).cast("long")
    rows = conversations.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"),
        F.coalesce(turn, F.lit(-(1 << 62))).alias("turn"),
        turn.isNotNull().alias("numbered"),
        whole_text(role_col).alias("role"),
        whole_text(text_col).alias("text"),
    )
    placed = running_by_key(rows, "conv", ["turn", "numbered", "role", "text"], {"at": ("count", F.lit(1))})
    return placed.select(
        "conv", "at", F.xxhash64("role", "text").alias("first"), F.xxhash64("text", F.lit(1), "role").alias("second"), F.char_length("text").cast("long").alias("chars")
    )


def share_openings(turns: DataFrame, group: int, most: int) -> DataFrame:
    """Numbered turns, rebuilt so that conversations of one group open alike.

    Conversation ``c`` takes the first ``h`` turns of the first of its group of
    ``group`` ids (``h = crc32(c) mod (most + 1)``; fewer if it has fewer, none if it is
    missing), then its own turns after its first ``h``. Returns all conversations,
    also those left without turns, as ``conv, at, first, second, chars`` with ``at`` 0
    on a row that stands for the conversation itself."""
    opening = F.sort_array(F.collect_list(F.when(F.col("at") <= most, F.struct("at", "first", "second", "chars"))))
    convs = turns.groupBy("conv").agg(opening.alias("opening"))
    taken = (F.crc32(F.col("conv").cast("string")) % (most + 1)).cast("int")
    itself = F.struct(*(F.lit(0).cast("long").alias(x) for x in ("at", "first", "second", "chars")))
    heads = (
        convs.select("conv", (F.col("conv") - F.col("conv") % group).alias("base"), taken.alias("taken"))
        .join(convs.select(F.col("conv").alias("base"), "opening"), "base", "left")
        .select("conv", "taken", F.coalesce(F.slice("opening", 1, F.col("taken")), F.slice(F.array(itself), 1, 0)).alias("head"))
    )
    heads = written(heads)
    rest = turns.join(heads.select("conv", "taken", F.size("head").alias("before")), "conv").filter(F.col("at") > F.col("taken"))
    return heads.select("conv", F.inline(F.concat(F.array(itself), "head"))).unionByName(
        rest.select("conv", (F.col("at") - F.col("taken") + F.col("before")).cast("long").alias("at"), "first", "second", "chars")
    )


def tree_nodes(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree over ``turns`` (as :func:`share_openings` returns them), and the path of each conversation.

    Nodes: ``conv`` (the smallest member) and ``depth``, which name the node,
    ``parent_conv, n_convs, n_children, chars`` and ``weight``, the number of turns of
    all members from here on. Path: ``conv, depth, node, parent_node, last``, the names
    of the nodes at each depth, and whether the conversation ends there."""
    hashes = turn_hashes(F.col("at"), F.col("first"), F.col("second"))
    summed = running_by_key(turns, "conv", "at", {name: ("sum", value) for name, value in zip(HASHES, hashes)})
    sizes = turns.groupBy("conv").agg(F.max("at").alias("turns"))
    rows = written(summed.join(sizes, "conv").select("conv", F.col("at").alias("depth"), "chars", "turns", *HASHES))
    owners = rows.groupBy("depth", *HASHES).agg(
        F.min("conv").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"), F.sum(F.col("turns") - F.col("depth") + 1).alias("weight")
    )
    owners = written(owners)
    named = written(rows.join(owners.select("depth", *HASHES, "node"), ["depth", *HASHES]).select("conv", "depth", "node", (F.col("depth") == F.col("turns")).alias("last")))
    above = named.select("conv", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_node"))
    path = written(named.join(above, ["conv", "depth"], "left"))
    nodes = owners.select(F.col("node").alias("conv"), "depth", "n_convs", "chars", "weight").join(
        path.select("conv", "depth", F.col("parent_node").alias("parent_conv")), ["conv", "depth"]
    )
    children = nodes.groupBy(F.col("parent_conv").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["conv", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    return written(nodes), path


def add_up(components: pa.Array) -> pa.Array:
    """Totals over the subtrees of small components, deepest nodes first. A component lists
    ``(conv, depth, parent_conv, top, leaves, saved)`` for each node."""
    offsets = components.offsets.to_numpy() - components.offsets[0].as_py()
    rows = components.flatten()
    conv, depth, parent, top, leaves, saved = (rows.field(n).cast(pa.int64()).fill_null(0).to_numpy() for n in range(6))
    component = np.repeat(np.arange(len(components)), np.diff(offsets))
    order = np.lexsort((conv, depth, component))  # by component, then depth
    conv, depth, parent, top, component = (x[order] for x in (conv, depth, parent, top, component))
    totals = np.array([leaves[order], saved[order]], np.int64)
    places = {key: n for n, key in enumerate(zip(component.tolist(), depth.tolist(), conv.tolist()))}
    above = np.array([-1 if t else places[c, d - 1, p] for c, d, p, t in zip(component.tolist(), depth.tolist(), parent.tolist(), top.tolist())], np.int64)
    deepest = np.argsort(-depth, kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1):
        level = level[above[level] >= 0]
        np.add.at(totals[0], above[level], totals[0, level])
        np.add.at(totals[1], above[level], totals[1, level])
    out = pa.StructArray.from_arrays([pa.array(x) for x in (conv, depth, *totals)], ["conv", "depth", "leaves", "saved"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), out)


def roll_up(nodes: DataFrame, path: DataFrame, small: int = SMALL) -> DataFrame:
    """``conv, depth, leaves, saved`` of each node: the sums of ``leaves`` and ``saved`` over its subtree.

    ``nodes`` holds ``conv, depth, parent_conv, weight, leaves, saved``, where ``weight`` is a sum over the
    subtree of a number of 1 or more for each node; ``path`` is as :func:`tree_nodes` returns it."""
    component = ["top_conv", "top_depth"]
    top = F.struct("depth", "conv")
    # Sums from parts that were cut off are kept apart from a node's own values, which are still to be added up.
    state = nodes.select(
        nodes.agg(F.min("conv")).scalar().alias("top_conv"), F.lit(0).cast("long").alias("top_depth"), "conv", "depth", "parent_conv", "weight", "leaves", "saved",
        F.lit(0).cast("long").alias("more_leaves"), F.lit(0).cast("long").alias("more_saved"),
    )
    done = []
    while True:
        state = written(state)
        totals = state.groupBy(*component).agg(F.max("weight").alias("total"))
        sized = state.join(totals, component)
        done.append(sized.filter(F.col("total") <= small).drop("total"))
        large = sized.filter(F.col("total") > small)
        if large.isEmpty():
            break
        # The nodes with at least half of the weight below them lie on one path from the top. The last of them is the centroid.
        centroids = written(
            large.filter(2 * F.col("weight") >= F.col("total"))
            .groupBy(*component)
            .agg(F.max(F.struct("depth", "conv", "weight")).alias("c"))
            .select(*component, F.col("c.depth").alias("c_depth"), F.col("c.conv").alias("c_conv"), F.col("c.weight").alias("c_weight"))
        )
        lower = F.when(F.col("depth") > F.col("c_depth"), F.col("c_depth") + 1)
        steps = path.select(F.col("conv").alias("of"), F.col("depth").alias("at"), "node", "parent_node")
        placed = large.join(centroids, component).withColumn("lower", lower)
        placed = placed.join(steps, (F.col("conv") == F.col("of")) & (F.col("lower") == F.col("at")), "left")
        below = F.coalesce(F.col("parent_node") == F.col("c_conv"), F.lit(False))
        centre = (F.col("depth") == F.col("c_depth")) & (F.col("conv") == F.col("c_conv"))
        placed = written(placed.select(*state.columns, "c_depth", "c_conv", "node", below.alias("below"), centre.alias("centre")))
        sums = placed.filter("below or centre").groupBy("c_conv", "c_depth").agg(F.sum("leaves").alias("add_leaves"), F.sum("saved").alias("add_saved"))
        gains = (
            centroids.join(sums, ["c_conv", "c_depth"])
            .join(steps, (F.col("c_conv") == F.col("of")) & F.col("at").between(F.col("top_depth"), F.col("c_depth")))
            .select(F.col("node").alias("conv"), F.col("at").alias("depth"), "add_leaves", "add_saved", "c_weight")
        )
        gained = placed.join(gains, ["conv", "depth"], "left").withColumns(
            {"more_leaves": F.col("more_leaves") + F.coalesce("add_leaves", F.lit(0)), "more_saved": F.col("more_saved") + F.coalesce("add_saved", F.lit(0))}
        )
        # The centroid is finished: its own values are in its sums. It stays as a component of one node that adds nothing.
        own = lambda name: F.when(F.col("centre"), 0).otherwise(F.col(name)).cast("long").alias(name)
        state = gained.select(
            F.when(F.col("centre"), F.col("conv")).when(F.col("below"), F.col("node")).otherwise(F.col("top_conv")).alias("top_conv"),
            F.when(F.col("centre"), F.col("depth") + 0).when(F.col("below"), F.col("c_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
            "conv", "depth", "parent_conv",
            F.when(F.col("centre"), 1).when(F.col("below"), F.col("weight")).otherwise(F.col("weight") - F.coalesce("c_weight", F.lit(0))).cast("long").alias("weight"),
            own("leaves"), own("saved"), "more_leaves", "more_saved",
        )
    rest = done[0]
    for part in done[1:]:
        rest = rest.unionByName(part)
    is_top = (F.col("conv") == F.col("top_conv")) & (F.col("depth") == F.col("top_depth"))
    listed = rest.groupBy(*component).agg(F.collect_list(F.struct("conv", "depth", "parent_conv", is_top.alias("top"), "leaves", "saved")).alias("rows"))
    inner = listed.select(F.inline(F.arrow_udf(add_up, "array<struct<conv: long, depth: long, leaves: long, saved: long>>")("rows")))
    return inner.join(rest.select("conv", "depth", "more_leaves", "more_saved"), ["conv", "depth"]).select(
        "conv", "depth", (F.col("leaves") + F.col("more_leaves")).alias("leaves"), (F.col("saved") + F.col("more_saved")).alias("saved")
    )


def digest_ends(path: DataFrame) -> DataFrame:
    """``conv, depth, ends_sha256`` of the nodes where conversations end: the digest of their ids, in rising order, comma-joined.

    Ids are joined in short ranges first; the digest reads these one after another, so no node's ids are held together."""
    ranges = (
        path.filter("last")
        .groupBy("node", "depth", F.floor(F.col("conv") / IDS).alias("range"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row["node"], row["depth"], row["ids"]) for batch in batches for row in batch.to_pylist())
        found = []
        for key, parts in groupby(rows, key=lambda row: row[:2]):
            ids, comma = hashlib.sha256(), b""
            for _, _, text in parts:
                ids.update(comma + text.encode())
                comma = b","
            found.append((*key, ids.hexdigest()))
            if len(found) == IDS:
                yield pa.record_batch(list(map(pa.array, zip(*found))), ["conv", "depth", "ends_sha256"])
                found = []
        if found:
            yield pa.record_batch(list(map(pa.array, zip(*found))), ["conv", "depth", "ends_sha256"])

    return ranges.repartition("node", "depth").sortWithinPartitions("node", "depth", "range").mapInArrow(digest, "conv long, depth long, ends_sha256 string")


def prefix_tree(turns: DataFrame, small: int = SMALL) -> DataFrame:
    """The nodes of the tree over conversations given as :func:`share_openings` returns them.

    One row for each distinct opening, the empty one included: ``conv_id`` (the
    smallest conversation that begins so), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (characters
    that need not be repeated in the subtree, as each node's text is stored once)
    and ``ends_sha256`` of the conversations that end there. An empty table gives an
    empty result."""
    nodes, path = tree_nodes(turns)
    own = nodes.select(
        "conv", "depth", "parent_conv", "weight", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")
    )
    ends = digest_ends(path)
    return (
        nodes.join(roll_up(own, path, small), ["conv", "depth"])
        .join(ends, ["conv", "depth"], "left")
        .select(
            F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children",
            F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def conversation_tree(spark: SparkSession, tables: str) -> DataFrame:
    """The tree of the folder's conversations. Each group of 100 ids shares openings of up to five turns."""
    return prefix_tree(share_openings(written(numbered_turns(read_table(spark, tables, "conversations"))), group=100, most=5))
