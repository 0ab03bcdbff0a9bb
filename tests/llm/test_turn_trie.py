"""The conversation trie against a plain one, with ranges so small that they cut through most nodes."""

import collections
import hashlib
import random

import pytest

from dataward.llm.radix import RadixTree
from dataward.llm.turn_trie import conversation_trie


def plain_trie(conversations):
    """Rows of the trie from {conv_id: [(role, text), ...]}."""
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = collections.defaultdict(lambda: [0, 0])
    children = collections.Counter(p[:-1] for p in members if p)
    for path in sorted(members, key=len, reverse=True):
        below[path][0] += not children[path]
        below[path][1] += (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        if path:
            below[path[:-1]][0] += below[path][0]
            below[path[:-1]][1] += below[path][1]
    rows = []
    for path, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(path))
        rows.append((min(found), len(path), min(members[path[:-1]]) if path else None, len(found), children[path],
                     *below[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("range_turns", [7, 60, 10_000])
def test_equals_a_plain_trie(spark, range_turns):
    """The turns are made up: few different ones, so that conversations share openings, repeats and whole texts."""
    draw = random.Random(range_turns)
    said = [(r, t) for r in ("user", "bot") for t in ("", "a", "a b", " c\td ", "é e")]
    made = {c: [draw.choice(said[:draw.choice((2, 10))]) for _ in range(draw.randrange(6))] for c in range(120)}
    made |= {c: [said[1], said[2]] for c in range(200, 260)}  # a conversation that many had
    made |= {300: [said[3]] * 70, 301: [said[3]] * 40}
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in made.items() for i, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    rows.append((None, 1, "user", "nobody's", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    conversations = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = conversation_trie(turns, conversations, range_turns).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_trie(made)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(none).count() == 0


def test_radix_tree_moves_through_all_layouts():
    """Keys with up to 256 different bytes at one place, some of them openings of others."""
    draw = random.Random(5)
    keys = {bytes([7, b]) + draw.randbytes(draw.randrange(3)) for b in range(256)} | {b"", b"\x07", b"\x07\x05"}
    tree = RadixTree()
    for n, key in enumerate(draw.sample(sorted(keys), len(keys))):
        tree.insert(key, key)
        assert sum(1 for _ in _values(tree.root, b"")) == n + 1
    assert list(_values(tree.root, b"")) == sorted(keys)


def _values(node, before):
    path = before + node.path
    if node.value is not None:
        assert node.value == path
        yield path
    for child in node:
        assert node.child(child.path[0]) is child
        yield from _values(child, path)
