"""Shared openings of conversations, as the nodes of a prefix tree with what sharing them saves.

Conversations are sorted by their coded turns and cut into ranges.  Each range
builds its own tree: a ternary search tree over numbered turns, filled median
first so that it is balanced.  Figures are added up from the last node to the
first.  Only nodes on the edge of a range can also lie in its neighbour; these
are merged afterwards, and the rest is final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsentry.session import saved

CODE_BYTES = 16
RANGE_TURNS = 200_000
WORD = r"[^\x20\x09-\x0D]+"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
# A node that may also lie in another range has a key; ``ends`` then lists the ids so far, and ``part`` orders the lists.
PARTIAL = NODE + ", key binary, parent_key binary, part long, ends string"


def coded_turn(role: Column, text: Column) -> Column:
    """(code, words) of a turn: equal turns have equal 16-byte codes; a null role or text counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    code = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    return F.struct(code.alias("code"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))


@dataclass
class Tree:
    """A ternary search tree over sequences of numbers; node 0 is the empty sequence."""

    code: list[int] = field(default_factory=lambda: [-1])
    low: list[int] = field(default_factory=lambda: [0])
    high: list[int] = field(default_factory=lambda: [0])
    below: list[int] = field(default_factory=lambda: [0])
    parent: list[int] = field(default_factory=lambda: [-1])

    def _add(self, code: int, parent: int) -> int:
        for column, value in ((self.code, code), (self.low, 0), (self.high, 0), (self.below, 0), (self.parent, parent)):
            column.append(value)
        return len(self.code) - 1

    def insert(self, codes: list[int]) -> list[int]:
        """The nodes on the way from the first to the last code, made where they are missing."""
        path, node = [], 0
        for code in codes:
            links, at = self.below, node
            while links[at]:
                at = links[at]
                if code == self.code[at]:
                    break
                links = self.low if code < self.code[at] else self.high
            else:
                links[at] = self._add(code, node)
                at = links[at]
            node = at
            path.append(node)
        return path


def median_first(n: int) -> Iterator[int]:
    """0 to n - 1 so that the middle of every stretch comes before the rest of it."""
    stretches = [(0, n)]
    while stretches:
        start, end = stretches.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            stretches += [(start, middle), (middle + 1, end)]


def common_turns(a: bytes | None, b: bytes | None) -> int:
    """The number of leading turns that two coded conversations share; -1 if one of them is missing."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // CODE_BYTES
    return next((i for i in range(n) if a[i * CODE_BYTES:(i + 1) * CODE_BYTES] != b[i * CODE_BYTES:(i + 1) * CODE_BYTES]), n)


def range_nodes(rows: pd.DataFrame, part: int, before: bytes | None, after: bytes | None) -> pd.DataFrame:
    """The nodes of one range of conversations, given the last path before it and the first one after it.

    The figures of all ranges add up: a node in several of them is a child, and
    read once, in the first, and can be a leaf only in the last, as whatever
    continues it is sorted behind it.
    """
    rows = rows.sort_values(["path", "conv_id"])
    paths = rows["path"].drop_duplicates().tolist()
    codes = {code: i for i, code in enumerate(sorted({p[i:i + CODE_BYTES] for p in paths for i in range(0, len(p), CODE_BYTES)}))}
    tree, nodes_of = Tree(), {}
    for i in median_first(len(paths)):
        path = paths[i]
        nodes_of[path] = tree.insert([codes[path[k:k + CODE_BYTES]] for k in range(0, len(path), CODE_BYTES)])

    size = len(tree.code)
    low, n_convs, children, leaves, spared, words, depth = (np.zeros(size, np.int64) for _ in range(7))
    low[:] = np.iinfo(np.int64).max
    ends: dict[int, list[str]] = {}
    for path, conv_id, turn_words in zip(rows["path"], rows["conv_id"], rows["words"]):
        nodes = nodes_of[path]
        last = nodes[-1] if nodes else 0
        if last not in ends:
            words[nodes], depth[nodes], ends[last] = turn_words, np.arange(1, len(nodes) + 1), []
        ends[last].append(str(conv_id))
        n_convs[last] += 1
        low[last] = min(low[last], conv_id)

    keys: list[bytes | None] = [None] * size
    shared_before, shared_after = np.zeros((2, size), bool)
    for shared, path, turns in ((shared_before, paths[0], common_turns(before, paths[0])),
                                (shared_after, paths[-1], common_turns(paths[-1], after))):
        for d, node in enumerate([0, *nodes_of[path]][:turns + 1]):
            shared[node], keys[node] = True, hashlib.sha256(path[:d * CODE_BYTES]).digest()
    has_child = np.zeros(size, bool)
    has_child[[p for p in tree.parent if p >= 0]] = True
    for node in range(size - 1, -1, -1):  # children come after their parent
        leaves[node] += not (has_child[node] or shared_after[node])
        spared[node] += (n_convs[node] - (not shared_before[node])) * words[node]
        if (up := tree.parent[node]) >= 0:
            n_convs[up] += n_convs[node]
            low[up] = min(low[up], low[node])
            children[up] += not shared_before[node]
            leaves[up] += leaves[node]
            spared[up] += spared[node]

    up = np.array(tree.parent)
    listed = [",".join(ends.get(node, ())) for node in range(size)]
    return pd.DataFrame({
        "conv_id": low, "depth": depth, "parent_conv_id": pd.arrays.IntegerArray(low[up], up < 0), "n_convs": n_convs,
        "n_children": children, "n_leaves": leaves, "saved_tokens": spared,
        "ends_sha256": [None if key else hashlib.sha256(ids.encode()).hexdigest() for key, ids in zip(keys, listed)],
        "key": keys, "parent_key": [keys[p] if p >= 0 else None for p in tree.parent], "part": part,
        "ends": [ids if key else None for key, ids in zip(keys, listed)],
    })


def merge_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds up the rows of each key, which come together and in the order of their ranges."""
    def finished(node: dict, digest) -> pd.DataFrame:
        return pd.DataFrame([node | {"ends_sha256": digest.hexdigest(), "ends": None}]).astype({"parent_conv_id": "Int64"})

    node, digest, any_end = None, None, False
    for batch in batches:
        for row in batch.to_dict("records"):
            if node is None or row["key"] != node["key"]:
                if node is not None:
                    yield finished(node, digest)
                node, digest, any_end = row | {"parent_conv_id": None}, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += row[name]
            if row["ends"]:
                digest.update(("," * any_end + row["ends"]).encode())
                any_end = True
    if node is not None:
        yield finished(node, digest)


def prefix_nodes(conversations: DataFrame, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row per distinct opening of ``conversations(conv_id, turns array<struct<code, words>>)``.

    ``conv_id`` names a node by its smallest member, ``parent_conv_id`` is its
    parent's name, null for the empty opening.  ``n_convs`` counts members,
    ``n_children`` longer openings by one turn, ``n_leaves`` those that nothing
    continues.  ``saved_tokens`` are the words that need not be read again if
    each opening below the node, itself included, is read once.
    ``ends_sha256`` digests the ids of the members that end here.

    Null and empty turns are a conversation that ends at the empty opening.
    Rows without an id are left out, repeated rows are members of their own,
    other columns are ignored, and an empty table has no openings.  A range
    holds about ``range_turns`` turns; one conversation must fit in a task.
    """
    paths = saved(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.expr("aggregate(turns, cast('' as binary), (path, t) -> concat(path, t.code))"), F.lit(b"")).alias("path"),
        F.coalesce(F.expr("transform(turns, t -> t.words)"), F.array().cast("array<long>")).alias("words")),
        "paths")
    n_turns = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranges = saved(paths.repartitionByRange(n_turns // range_turns + 1, "path", "conv_id").withColumn("part", F.spark_partition_id().cast("long")), "ranges")

    edges = ranges.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("part")
    neighbours = edges.select("part", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    none = F.lit(None)
    rows = ranges.select("part", "conv_id", "path", "words", none.cast("binary").alias("before"), none.cast("binary").alias("after"),
                         F.lit(False).alias("edge")).union(
        neighbours.select("part", F.lit(0).cast("long"), none.cast("binary"), none.cast("array<long>"), "before", "after", F.lit(True)))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        edge = group[group["edge"]].iloc[0]
        return range_nodes(group[~group["edge"]], int(edge["part"]), edge["before"], edge["after"])

    nodes = saved(rows.groupBy("part").applyInPandas(build, PARTIAL), "nodes")
    names = [part.split()[0] for part in NODE.split(", ")]
    merged = saved(nodes.where("key is not null").repartition("key").sortWithinPartitions("key", "part")
                   .mapInPandas(merge_edges, PARTIAL), "edges")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_id"))
    inner = nodes.where("key is null")
    below_edge = inner.where("parent_key is not null").union(merged).join(parents, "parent_key", "left")
    return inner.where("parent_key is null").select(names).union(
        below_edge.withColumn("parent_conv_id", F.col("parent_id")).select(names))


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` as one row per conversation with its coded turns, null turns first."""
    coded = turns.select("conv_id", F.struct("turn", coded_turn(F.col("role"), F.col("text")).alias("coded")).alias("t"))
    return coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.col("t.coded").alias("turns"))
