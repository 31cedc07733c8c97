"""The trie of conversations against one built from all prefixes in dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from peerlink.llm import trie
from peerlink.llm.trie import RadixNode, conversation_trie, insert
from peerlink.storage import Outputs


def from_prefixes(conversations: dict[int, list[tuple[str, str]]]):
    """The expected rows; conversations are lists of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children, leaves, saved, rows = defaultdict(int), defaultdict(int), defaultdict(int), []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            for sums, own in ((children, 1), (leaves, leaves[node]), (saved, saved[node])):
                sums[node[:-1]] += own
        ended = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), children[node], leaves[node], saved[node], ended))
    return sorted(rows, key=lambda r: r[:2])


def build(spark, rows, **options):
    """Rows are (conv_id, turn, role, text); further columns have names that the operator uses inside."""
    schema = "conv_id long, turn long, role string, text string, id int, key string, node int, part int"
    table = spark.createDataFrame([(*r, 1, "x", 2, 3) for r in rows], schema).repartition(3)
    found = conversation_trie(table, Outputs(spark, None, "test"), **options).collect()
    return sorted(map(tuple, found), key=lambda r: r[:2])


def test_beginnings_equal_those_of_all_prefixes(spark, monkeypatch):
    monkeypatch.setattr(trie, "LISTED_IDS", 7)
    pick = random.Random(3)
    made = {c: [(pick.choice("ua"), pick.choice(("", "yes", "né", "no " * 50))) for _ in range(pick.randint(1, 6))] for c in range(200)}
    made |= {c: made[0] + [("u", "so")] for c in range(300, 420)}  # a large group of equal ones, which spans several tasks
    made |= {500: [("u", str(i)) for i in range(300)], 501: [("u", str(i)) for i in range(299)]}
    rows = [(c, i, *turn) for c, turns in made.items() for i, turn in enumerate(turns)]
    assert build(spark, rows) == from_prefixes(made)


def test_odd_rows(spark):
    rows = [(1, None, "u", "first"), (1, 0, None, None), (2, 5, "u", "first"), (2, 6, "", ""), (None, 1, "u", "x"), (3, 1, "u", "twice"), (3, 1, "u", "twice")]
    bare = spark.createDataFrame([(1,), (9,), (None,)], "conv_id long")
    expected = {1: [("u", "first"), ("", "")], 2: [("u", "first"), ("", "")], 3: [("u", "twice")] * 2, 9: []}
    assert build(spark, rows, conversations=bare) == from_prefixes(expected)


def test_no_rows(spark):
    assert build(spark, []) == []


def test_role_and_text_do_not_run_into_each_other(spark):
    assert [r[1] for r in build(spark, [(1, 1, "ab", "c"), (2, 1, "a", "bc")])] == [0, 1, 1]


def test_nodes_grow_through_all_layouts():
    root, pick = RadixNode(b""), random.Random(1)
    keys = [bytes((first, second)) + bytes(6) for first in range(256) for second in pick.sample(range(256), 1 + first % 60)]
    pick.shuffle(keys)
    for i, key in enumerate(keys):
        insert(root, key, i)
    assert root.labels is None
    for i, key in enumerate(keys):
        node, at = root, 0
        while at < len(key):
            node = node.child(key[at])
            at += len(node.prefix)
        assert node.ends == [i]
