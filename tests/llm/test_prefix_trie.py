"""The prefix tree against one built from plain dictionaries.  All conversations are invented for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from mensa.llm import prefix_trie

BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
TURNS = "conv_id long, turn long, role string, text string, path string"


def plain_tree(rows):
    """All columns of every node, from the definition."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, own in sorted(turns.items()):
        way = tuple((role, text) for _, _, role, text in sorted(own))
        for d in range(len(way) + 1):
            members[way[:d]].append(conv_id)
        ends[way].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for way in members:
        if way:
            children[way[:-1]] += 1
    for way, own in members.items():
        for d in range(len(way) + 1):
            leaves[way[:d]] += not children[way]
            saved[way[:d]] += (len(own) - 1) * len(way[-1][1].encode()) if way else 0
    return sorted((own[0], len(way), members[way[:-1]][0] if way else None, len(own), children[way], leaves[way], saved[way],
                   hashlib.sha256(",".join(map(str, ends[way])).encode()).hexdigest()) for way, own in members.items())


def invented(seed, conversations):
    """Conversations that often begin alike, many of them exact copies, one of them very long."""
    rng = random.Random(seed)
    rows = []
    for c in range(conversations):
        words = ["hi"] * rng.choice([1, 2, 2, 5]) if rng.random() < 0.4 else [rng.choice(["hi", "é", "no", "", None]) for _ in range(rng.randint(1, 7))]
        words = ["long"] * 1500 if c == 3 else words
        rows += [(c * 2 ** 40, i, "user" if i % 2 else None, text) for i, text in enumerate(words)]
    return rows + [(2 ** 62 + 1, None, "user", "hi"), (2 ** 62 + 1, 0, "user", "hi")]


@pytest.mark.parametrize("batch", [7, 10_000])
@pytest.mark.parametrize("rows", [invented(1, 400), [(5, None, None, None)], []], ids=["many", "one", "empty"])
def test_tree_equals_plain_dictionaries(spark, batch, rows):
    # Small batches cut shared beginnings apart; the figures must not change.
    before = spark.conf.get(BATCH)
    spark.conf.set(BATCH, batch)
    try:
        table = spark.createDataFrame([(*row, "x") for row in rows], TURNS)
        got = prefix_trie.prefix_tree(prefix_trie.turn_paths(table)).collect()
    finally:
        spark.conf.set(BATCH, before)
    assert sorted(map(tuple, got), key=str) == sorted(plain_tree(rows), key=str)


def test_conversations_without_turns_belong_to_the_root(spark):
    paths = spark.createDataFrame([(2, b""), (1, b""), (3, bytes(16))], "conv_id long, path binary")
    got = {r.depth: r for r in prefix_trie.prefix_tree(paths).collect()}
    assert (got[0].conv_id, got[0].n_convs, got[0].n_children, got[0].n_leaves) == (1, 3, 1, 1)
    assert got[0].ends_sha256 == hashlib.sha256(b"1,2").hexdigest() and got[1].parent_conv_id == 1


def test_nodes_find_all_children_as_their_layout_grows():
    for n in (3, 4, 5, 16, 17, 48, 49, 256):
        root = prefix_trie.Node(b"")
        keys = [bytes([b]) + b"same end" for b in random.Random(n).sample(range(256), n)]
        for i, key in enumerate(keys):
            prefix_trie.insert(root, key, i)
        assert sorted((bytes([b]) + node.path, node.ends) for b, node in root.children.items()) == sorted((key, [i]) for i, key in enumerate(keys))
        assert all(root.children.get(key[0]).ends == [i] for i, key in enumerate(keys))
