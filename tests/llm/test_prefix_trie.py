"""The prefix trie against one built prefix by prefix."""

import hashlib
import random
from collections import defaultdict

import pytest

from orderlens.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string, path int"


def brute_force(turns, silent=()):
    rows = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text, *_ in turns:
        rows[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((role, text) for _, _, role, text in sorted(r)) for c, r in rows.items()}
    members, below, leaves, spared = defaultdict(list), defaultdict(list), {}, {}
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for path in sorted(members, key=len, reverse=True):
        if path:
            below[path[:-1]].append(path)
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        spared[path] = own + sum(spared[p] for p in below[path])
    ends = lambda path: hashlib.sha256(",".join(str(c) for c in members[path] if paths[c] == path).encode()).hexdigest()
    return sorted(
        (m[0], len(p), members[p[:-1]][0] if p else -1, len(m), len(below[p]), leaves[p], spared[p], ends(p)) for p, m in members.items()
    )


@pytest.mark.parametrize("turns_per_task", [200_000, 25])
def test_equals_the_trie_of_all_prefixes(spark, turns_per_task):
    # Made-up chat turns from a small stock, so that openings and whole conversations recur.
    rng = random.Random(3)
    turns = []
    for conv in range(120):
        length = rng.choice([1, 2, 3, 4, 9])
        turns += [(conv, t, rng.choice(["user", None]), rng.choice(["hello", "é", "", None]) if t else "hi", "x", 1) for t in range(length)]
    turns += [(c, t, "user", f"same {t}", "x", 1) for c in range(200, 260) for t in range(5)]
    turns += [(300, t, "user", "x" * 3000, "x", 1) for t in range(400)] + [(301, t, "user", "x" * 3000, "x", 1) for t in range(399)]
    turns += [(302, None, "user", "first", "x", 1), (302, 1, "user", "second", "x", 1), (302, 1, "user", "second", "x", 1)]
    ids = spark.createDataFrame([(5,), (400,), (401,), (401,), (None,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame([*turns, (None, 1, "user", "nobody", "x", 1)], TURNS), ids, turns_per_task).fillna(-1).collect()
    assert sorted(map(tuple, got)) == brute_force(turns, silent=(400, 401))


def test_no_conversation_and_only_silent_ones(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert prefix_trie(nothing).collect() == []
    silent = spark.createDataFrame([(7,), (6,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie(nothing, silent).fillna(-1).collect()] == brute_force([], silent=(6, 7))
