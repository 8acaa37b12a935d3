"""Tree of shared openings against a tree built in plain Python."""

import hashlib
import random
import zlib
from collections import defaultdict

from keyflow.llm import prefix_tree as pt
from keyflow.llm.graph import written

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(rows, group, most):
    convs = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(convs):
        h = zlib.crc32(str(c).encode()) % (most + 1)
        built = tuple(convs.get(c - c % group, [])[:h] + convs[c][h:])
        for d in range(len(built) + 1):
            members[built[:d]].append(c)
        ends[built].append(c)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, of in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(of) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (of[0], len(node), members[node[:-1]][0] if node else None, len(of), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, of in members.items()
    )


def tree(spark, rows, small, group=100, most=5):
    turns = written(pt.numbered_turns(spark.createDataFrame(rows, SCHEMA)))
    return sorted(map(tuple, pt.prefix_tree(pt.share_openings(turns, group, most), small).collect()))


def test_tree_equals_plain_python(spark):
    """Made-up turns: short and long conversations, copies, nulls, repeated turn numbers and rows, missing groups."""
    rng = random.Random(1)
    rows = []
    for conv in [*range(0, 60), *range(130, 170), 777]:
        for turn in range(rng.choice([1, 2, 4, 8, 30])):
            rows.append((conv, turn, "user" if turn % 2 else None, rng.choice(["hi", "yes é", "", "no"]), 1))
    rows += [(5, None, "system", None, 1), (5, 1, "user", "b", 1), (5, 1, "user", "a", 1), (6, 0, None, "hi", 1), (6, 0, None, "hi", 1), (None, 0, "user", "lost", 1)]
    want = expected(rows, 100, 5)
    for small in (4096, 60):
        assert tree(spark, rows, small) == want


def test_empty_table(spark):
    assert tree(spark, [], 4096) == []
