"""The trie of all conversation prefixes, for reusing what several conversations share.

Conversations are sorted by their turns, so those with a common prefix lie side by side,
and neighbours are linked by the length of the prefix they share. Each task takes a range
of the sorted conversations and joins them over these links, the longest first, with union
and find: every merge of two components makes a branching node. What reaches across the
edge of a range can only lie on the paths of its first or last conversation. The nodes of
these paths are merged by a hash of their prefix, all others are final in their task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import saved

#: Turns of distinct conversations that one task joins, about.
TURNS_PER_TASK = 200_000
NODE = (
    "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, parent binary, node binary, side int, own_chars long"
)
NODE_FIELDS = [part.split()[0] for part in NODE.split(", ")]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path (digest of each turn) and chars (its length).

    Turns come in the order of ``turn``, null first; ties are ordered by role and digest.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    parts = turns.select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), F.char_length(text).alias("chars")).alias("t"))
    rows = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    rows = rows.select("conv_id", F.col("t.digest").alias("path"), F.col("t.chars").alias("chars"))
    if conversations is None:
        return rows
    empty = lambda name, kind: F.coalesce(name, F.array().cast(kind)).alias(name)
    every = rows.join(conversations.select("conv_id").distinct(), "conv_id", "full")
    return every.select("conv_id", empty("path", "array<binary>"), empty("chars", "array<int>"))


def hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per path key: number of conversations, smallest conv_id, and SHA-256 of their ids.

    Rows arrive sorted by key and conv_id, and pass by one after the other, so that a path
    of any number of conversations needs no memory.
    """
    key, count, least, digest = None, 0, None, None
    for batch in batches:
        done = []
        for k, conv in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
            if k == key:
                digest.update(b",%d" % conv)
                count += 1
                continue
            if key is not None:
                done.append((key, count, least, digest.hexdigest()))
            key, count, least, digest = k, 1, conv, hashlib.sha256(b"%d" % conv)
        yield members_batch(done)
    if key is not None:
        yield members_batch([(key, count, least, digest.hexdigest())])


def members_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], [], []]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["key", "n", "least", "ends"])


def distinct_paths(rows: DataFrame) -> DataFrame:
    """Each different conversation once: path, chars, n, least (conv_id) and ends (digest)."""
    keyed = saved(rows.withColumn("key", F.unhex(F.sha2(F.array_join(F.transform("path", F.hex), ""), 256))), "trie_paths")
    members = keyed.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    members = members.mapInArrow(hash_members, "key binary, n long, least long, ends string")
    return keyed.join(members, "key").where("conv_id = least").select("path", "chars", "n", "least", "ends")


@dataclass
class Node:
    """A branching node or the end of a conversation, while its component grows.

    ``low`` and ``high`` bound its conversations. ``children``, ``leaves`` and ``spared``
    count only subtrees that are complete within the range.
    """

    depth: int
    low: int
    high: int
    n: int
    least: int
    ends: str | None = None
    children: int = 0
    leaves: int = 0
    spared: int = 0
    below: list[Node] = field(default_factory=list)


def common_length(a: list, b: list) -> int:
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def join_neighbours(paths: list[list[bytes]], totals: list[list[int]], n: list[int], least: list[int], ends: list[str]) -> Node:
    """The root over sorted distinct ``paths``; ``totals`` are running sums of turn lengths."""
    last = len(paths) - 1
    group = list(range(len(paths)))
    top = [Node(len(p), i, i, n[i], least[i], ends[i]) for i, p in enumerate(paths)]

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def adopt(parent: Node, child: Node) -> None:
        parent.below.append(child)
        parent.low, parent.high = min(parent.low, child.low), max(parent.high, child.high)
        parent.n, parent.least = parent.n + child.n, min(parent.least, child.least)
        if child.low > 0 and child.high < last:
            row = totals[child.low]
            parent.children += 1
            parent.leaves += child.leaves or 1
            parent.spared += child.spared + (child.n - 1) * (row[child.depth] - row[parent.depth])

    shared = [common_length(a, b) for a, b in zip(paths, paths[1:])]
    for i in sorted(range(last), key=lambda i: -shared[i]):
        a, b, depth = find(i), find(i + 1), shared[i]
        left, right = top[a], top[b]
        if left.depth > depth:
            node = Node(depth, left.low, left.high, 0, left.least)
            adopt(node, left)
        else:
            node = left
        if right.depth > depth:
            adopt(node, right)
        else:
            # Both sides branch at this depth: one node takes over the other's subtrees.
            node.below += right.below
            node.low, node.high, node.n, node.least = min(node.low, right.low), max(node.high, right.high), node.n + right.n, min(node.least, right.least)
            node.children, node.leaves, node.spared = node.children + right.children, node.leaves + right.leaves, node.spared + right.spared
        group[b], top[a] = a, node
    root = top[find(0)]
    if root.depth:
        above = Node(0, 0, last, 0, root.least)
        adopt(above, root)
        root = above
    return root


def prefix_keys(path: list[bytes]) -> list[bytes]:
    """A key for each prefix of ``path``, the empty one first."""
    digest, keys = hashlib.sha256(), []
    for turn in [b"", *path]:
        digest.update(turn)
        keys.append(digest.digest()[:16])
    return keys


def list_nodes(root: Node, paths: list[list[bytes]], totals: list[list[int]]) -> Iterator[tuple]:
    """A row of NODE for every prefix in the range, turns without a branch included.

    Nodes on the path of the first conversation (side 0) or the last one (side 1) carry
    their key, and only what complete subtrees below them add up to. A node on both paths
    comes twice, the second time with nothing to add.
    """
    last = len(paths) - 1
    keys = (prefix_keys(paths[0]), prefix_keys(paths[-1]))
    todo = [(root, None)]
    while todo:
        node, parent = todo.pop()
        todo += [(child, node) for child in node.below]
        row, at_edge = totals[node.low], node.low == 0 or node.high == last
        lowest = -1 if parent is None else parent.depth
        for depth in range(node.depth, lowest, -1):
            here = depth == node.depth
            ends = node.ends if here else None
            if at_edge:
                own = row[depth] - row[depth - 1] if depth else 0
                sides = [side for side, inside in ((0, node.low == 0), (1, node.high == last)) if inside]
                for side in sides:
                    add = (node.n, node.children, node.leaves, node.spared) if here else (node.n, 0, 0, 0)
                    n, children, leaves, spared = add if side == sides[0] else (0, 0, 0, 0)
                    above = keys[side][depth - 1] if depth else None
                    yield node.least, depth, None, n, children, leaves, spared, ends, above, keys[side][depth], side, own
                continue
            spared = node.spared + (node.n - 1) * (row[node.depth] - row[depth - 1])
            open_parent = depth - 1 == parent.depth and (parent.low == 0 or parent.high == last)
            above = keys[0 if parent.low == 0 else 1][parent.depth] if open_parent else None
            up = None if open_parent else parent.least if depth - 1 == parent.depth else node.least
            yield node.least, depth, up, node.n, node.children if here else 1, node.leaves or 1, spared, ends, above, None, None, None


def range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range of sorted distinct conversations."""
    held = list(batches)
    if not sum(map(len, held)):
        return
    table = pa.Table.from_batches(held)
    paths = table["path"].to_pylist()
    totals = [list(accumulate(chars, initial=0)) for chars in table["chars"].to_pylist()]
    root = join_neighbours(paths, totals, *(table[name].to_pylist() for name in ("n", "least", "ends")))
    types = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[part.split()[1]] for part in NODE.split(", ")]
    rows = []
    for row in list_nodes(root, paths, totals):
        rows.append(row)
        if len(rows) == 10_000:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], NODE_FIELDS)
            rows = []
    if rows:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], NODE_FIELDS)


def merge_edges(edges: DataFrame) -> DataFrame:
    """Final nodes from those on the edges of ranges, which several ranges may share.

    A merged node belongs to one of its paths. What it adds to the nodes above it is summed
    up along this path, and then over all paths that run through the same node.
    """
    path = F.struct("range", "side")
    nodes = edges.groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("own_chars").alias("own_chars"),
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"), F.min(path).alias("home"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("open_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("open_children", F.lit(0)))
    nodes = saved(nodes.drop("open_children"), "trie_edges")
    leaves = F.col("n_leaves") + (F.col("n_children") == 0).cast("int")
    spared = F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("own_chars")
    adds = nodes.select("node", "home", leaves.alias("leaves"), spared.alias("spared"))
    steps = edges.select("node", "depth", "range", "side", path.alias("path")).join(adds, "node")
    below = Window.partitionBy("range", "side").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = lambda name: F.sum(F.when(F.col("path") == F.col("home"), F.col(name)).otherwise(0)).over(below).alias(name)
    sums = steps.select("node", own("leaves"), own("spared")).groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("spared").alias("saved_tokens"))
    return nodes.drop("n_leaves", "saved_tokens", "home", "own_chars").join(sums, "node")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id, the smallest that has the prefix; depth, its turns; parent_conv_id (null for the
    root); n_convs; n_children; n_leaves below it or itself; saved_tokens, the characters
    that need no second reading in its subtree; ends_sha256, of the ascending ids of the
    conversations that end here.

    ``conversations`` may name further ones (conv_id) without turns. Null roles and texts
    count as empty, null conv_ids are ignored, repeated rows are further turns, other columns
    don't matter. Without any conversation there is no node. The digests of one conversation,
    16 bytes a turn, have to fit one row.
    """
    turns = turns.where("conv_id is not null")
    if conversations is not None:
        conversations = conversations.where("conv_id is not null")
    paths = saved(distinct_paths(conversation_paths(turns, conversations)), "trie_distinct")
    total = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    ranges = paths.repartitionByRange(max(1, -(-total // turns_per_task)), "path").sortWithinPartitions("path")
    found = saved(ranges.mapInArrow(range_nodes, NODE).withColumn("range", F.spark_partition_id()), "trie_nodes")
    edges = merge_edges(found.where("node is not null"))
    edges = saved(edges, "trie_merged")
    heads = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("up"))
    columns = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = found.where("node is null and parent is null").select(*columns, "parent_conv_id")
    outer = found.where("node is null and parent is not null").select(*columns, "parent").unionByName(edges.select(*columns, "parent"))
    nodes = inner.unionByName(outer.join(heads, "parent", "left").select(*columns, F.col("up").alias("parent_conv_id")))
    number = [F.col(c).cast("bigint").alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    return nodes.select(*number, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
