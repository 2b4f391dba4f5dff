"""Shared beginnings of conversations, as a prefix tree over whole turns.

Each turn gets an id of fixed width, made from a hash of its role and text and
from the text's length; a conversation is the string of its turns' ids.  Spark
sorts these strings over all partitions, and every batch of them goes into an
adaptive radix tree over single bytes: node layouts grow with their children,
and a path without branches is one node.  Only byte depths at which a turn ends
become nodes of the result.

A node whose conversations all lie inside one batch is final there, and that
holds for nearly all nodes.  Only those on the path of a batch's first or last
conversation can go on in the next batch.  Their figures are sums, so the parts
are added up, and what two neighbouring batches both counted is taken off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mensa.llm.text import broadcast_if_few
from mensa.operators.stage import stage

# Bytes of a turn's id; the last SIZE_BYTES are the length of its text.
TURN_BYTES, SIZE_BYTES = 16, 4
ROOT = bytes(16)
NODE = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved long, ends string, at_edge boolean, place long, first_path binary, last_path binary")
COUNTS = ("n_convs", "n_children", "n_leaves", "saved")


class Sparse:
    """Children of a node with up to 4, then 16 of them: their bytes beside them."""

    def __init__(self, room: int = 4):
        self.room, self.bytes, self.nodes = room, bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return None if at < 0 else self.nodes[at]

    def add(self, byte: int, node: Node) -> Sparse | Indexed:
        if len(self.nodes) == self.room:
            larger = Sparse(16) if self.room == 4 else Indexed()
            for b, n in zip(self.bytes, self.nodes):
                larger.add(b, n)
            return larger.add(byte, node)
        self.bytes.append(byte)
        self.nodes.append(node)
        return self

    def items(self) -> Iterable[tuple[int, Node]]:
        return zip(self.bytes, self.nodes)


class Indexed:
    """Up to 48 children, found through a table over all bytes."""

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        at = self.places[byte]
        return self.nodes[at - 1] if at else None

    def add(self, byte: int, node: Node) -> Indexed | Full:
        if len(self.nodes) == 48:
            larger = Full()
            for b, n in self.items():
                larger.add(b, n)
            return larger.add(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def items(self) -> Iterable[tuple[int, Node]]:
        return ((b, self.nodes[at - 1]) for b, at in enumerate(self.places) if at)


class Full:
    """A place for every byte."""

    def __init__(self):
        self.nodes: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def add(self, byte: int, node: Node) -> Full:
        self.nodes[byte] = node
        return self

    def items(self) -> Iterable[tuple[int, Node]]:
        return ((b, n) for b, n in enumerate(self.nodes) if n is not None)


class Node:
    """A branch or an end: the bytes that lead to it without a branch, its children, and what ends here."""

    __slots__ = ("path", "children", "ends")

    def __init__(self, path: bytes):
        self.path, self.children, self.ends = path, Sparse(), []


def common(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` begin with alike."""
    n = min(len(a), len(b))
    different = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (different.bit_length() + 7) // 8


def insert(root: Node, key: bytes, value: int) -> None:
    node, at = root, 0
    while True:
        if not key.startswith(node.path, at):
            same = common(node.path, key[at:at + len(node.path)])
            lower = Node(node.path[same + 1:])
            lower.children, lower.ends = node.children, node.ends
            node.children, node.ends = Sparse().add(node.path[same], lower), []
            node.path = node.path[:same]
        at += len(node.path)
        if at == len(key):
            node.ends.append(value)
            return
        child = node.children.get(key[at])
        if child is None:
            child = Node(key[at + 1:])
            child.ends.append(value)
            node.children = node.children.add(key[at], child)
            return
        node, at = child, at + 1


def below(node: bytes, turn: bytes) -> bytes:
    """Name of the node that ``turn`` leads to from ``node``."""
    return hashlib.blake2b(node + turn, digest_size=16).digest()


def turns_of(path: bytes) -> list[bytes]:
    return [path[i:i + TURN_BYTES] for i in range(0, len(path), TURN_BYTES)]


def text_bytes(turn: bytes) -> int:
    return int.from_bytes(turn[-SIZE_BYTES:], "big")


def nodes_on(path: bytes) -> list[bytes]:
    """Names of the nodes on a path, the root first."""
    found = [ROOT]
    for turn in turns_of(path):
        found.append(below(found[-1], turn))
    return found


class Branch:
    """A tree node on the way through it: the result nodes its bytes pass, and the sums of what hangs below."""

    __slots__ = ("node", "above", "rest", "passed", "n_convs", "conv_id", "n_children", "n_leaves", "saved")

    def __init__(self, node: Node, above: Branch | None, way: bytes):
        self.node, self.above = node, above
        # Depth, name, parent's name and text length of each turn that ends on the way here.
        self.passed = [] if above else [(0, ROOT, None, 0)]
        depth, name = above.last() if above else (0, ROOT)
        way = (above.rest if above else b"") + way + node.path
        whole = len(way) - len(way) % TURN_BYTES
        for turn in turns_of(way[:whole]):
            depth, parent, name = depth + 1, name, below(name, turn)
            self.passed.append((depth, name, parent, text_bytes(turn)))
        self.rest = way[whole:]
        self.n_convs, self.conv_id = len(node.ends), min(node.ends, default=None)
        self.n_children = self.n_leaves = self.saved = 0

    def last(self) -> tuple[int, bytes]:
        branch = self
        while not branch.passed:
            branch = branch.above
        return branch.passed[-1][:2]


def tree_rows(paths: list[bytes], conv_ids: list[int], place: int) -> Iterator[tuple]:
    """The result nodes of a batch of sorted conversations, children before their parents."""
    root = Node(b"")
    for path, conv_id in zip(paths, conv_ids):
        insert(root, path, conv_id)
    edges = {*nodes_on(paths[0]), *nodes_on(paths[-1])}
    branches = [Branch(root, None, b"")]
    for branch in branches:
        branches += [Branch(child, branch, bytes([byte])) for byte, child in branch.node.children.items()]
    parents: dict[bytes, int] = {}
    rows = []
    for branch in reversed(branches):
        ends = branch.node.ends
        for depth, name, parent, size in reversed(branch.passed):
            branch.n_leaves += not branch.n_children
            branch.saved += (branch.n_convs - 1) * size
            parents[name] = branch.conv_id
            at_edge = name in edges
            listed = ",".join(map(str, ends))
            rows.append((name, parent, depth, branch.conv_id, branch.n_convs, branch.n_children, branch.n_leaves, branch.saved,
                         listed if at_edge else hashlib.sha256(listed.encode()).hexdigest(), at_edge))
            branch.n_children, ends = 1, []
        if above := branch.above:
            above.conv_id = branch.conv_id if above.conv_id is None else min(above.conv_id, branch.conv_id)
            for count in COUNTS:
                setattr(above, count, getattr(above, count) + getattr(branch, count))
    for name, parent, depth, conv_id, *counts, ends, at_edge in rows:
        yield name, parent, depth, conv_id, parents.get(parent), *counts, ends, at_edge, place, None, None


def counted_twice(last: bytes, first: bytes) -> Iterator[tuple]:
    """What to take off because one batch ends with the path ``last`` and the next begins with ``first``."""
    turns = turns_of(last[:common(last, first) // TURN_BYTES * TURN_BYTES])
    # The last conversation looked like a leaf, but the next batch goes on from it.
    leaf = len(turns) * TURN_BYTES == len(last)
    names, saved = nodes_on(b"".join(turns)), 0
    for depth in range(len(turns), -1, -1):
        saved += text_bytes(turns[depth - 1]) if depth else 0
        yield (names[depth], names[depth - 1] if depth else None, depth, None, None, 0, -(depth < len(turns)), -leaf, saved,
               None, True, None, None, None)


def framed(rows: Iterable[tuple]) -> pd.DataFrame:
    # As objects, so that missing values don't turn large ids into floating-point numbers.
    return pd.DataFrame(list(rows), columns=[column.split()[0] for column in NODE.split(", ")], dtype=object)


def partition_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of every batch of a partition, the corrections between batches, and the partition's two ends."""
    first = last = None
    place = 0
    for batch in batches:
        if not len(batch):
            continue
        paths = batch["path"].tolist()
        if last is None:
            first, place = paths[0], int(batch["part"].iloc[0]) << 32
        else:
            yield framed(counted_twice(last, paths[0]))
        yield framed(tree_rows(paths, batch["conv_id"].tolist(), place))
        last, place = paths[-1], place + 1
    if last is not None:
        yield framed([(None,) * 11 + (place, first, last)])


def border_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield framed(row for last, first in zip(batch["last_path"], batch["next_path"]) for row in counted_twice(last, first))


def joined_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each node's listed conversations; their parts come in order and are hashed as they come."""
    node, digest, empty = None, None, True
    for batch in batches:
        done = []
        for name, ends in zip(batch["node"], batch["ends"]):
            if name != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest, empty = name, hashlib.sha256(), True
            if ends:
                digest.update(("" if empty else ",").encode() + ends.encode())
                empty = False
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def turn_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``, the ids of its turns in a row, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns without a number come first; turns of one number follow each other
    by their ids.  A null role or text is an empty one.  Rows without
    ``conv_id`` belong to no conversation and are left out.  A path has 16 bytes a turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = F.md5(F.concat(F.md5(role.cast("binary")), text).cast("binary"))
    turn_id = F.concat(F.substring(hashed, 1, 2 * (TURN_BYTES - SIZE_BYTES)), F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0"))
    turns = conversations.where("conv_id is not null").select("conv_id", F.struct(F.col("turn"), turn_id.alias("id")).alias("turn"))
    in_order = F.sort_array(F.collect_list("turn"))
    return turns.groupBy("conv_id").agg(F.unhex(F.array_join(in_order["id"], "")).alias("path"))


def prefix_tree(paths: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``paths`` has one row per conversation: ``conv_id`` and ``path`` (see
    ``turn_paths``; empty without turns).  A node has the smallest ``conv_id`` of
    its conversations and that of its parent, its ``depth`` in turns, how many
    conversations begin with it, its children, the leaves below it, the bytes
    of text ``saved`` by storing each node below it once, and a digest of the
    conversations that end there.  Without conversations there are no nodes.
    """
    order = ["path", "conv_id"]
    rows = paths.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    found = stage(rows.mapInPandas(partition_rows, NODE), "prefix-tree")

    # One row per partition that holds anything, so this window is small.
    ends = found.where("node is null").select("place", "last_path", F.lead("first_path").over(Window.orderBy("place")).alias("next_path"))
    borders = ends.where("next_path is not null").mapInPandas(border_rows, NODE)
    at_edge = found.where("at_edge").unionByName(borders)
    listed = at_edge.where("ends is not null").select("node", "place", "ends")
    digests = listed.repartition("node").sortWithinPartitions("node", "place").mapInPandas(joined_ends, "node binary, ends_sha256 string")
    merged = at_edge.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                         *[F.sum(c).cast("long").alias(c) for c in COUNTS])
    merged = stage(merged.join(digests, "node"), "prefix-tree-edges")

    columns = ["node", "parent", "depth", "conv_id", *COUNTS, "ends_sha256"]
    inner = found.where("not at_edge").withColumnRenamed("ends", "ends_sha256").select(*columns, "parent_conv_id")
    nodes = inner.unionByName(merged.select(*columns), allowMissingColumns=True)
    # A parent that lies inside a batch is already known; the others are among the merged nodes.
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_id"))
    nodes = nodes.join(broadcast_if_few(parents, merged.count()), "parent", "left")
    return nodes.select("conv_id", "depth", F.coalesce("merged_id", "parent_conv_id").alias("parent_conv_id"), *COUNTS, "ends_sha256")
