"""The prefix trie against one built node by node."""

from __future__ import annotations

import hashlib
import random

import pytest

from daystar.llm import prefix_trie as pt

TURNS = "conv_id bigint, turn bigint, role string, text string"


def _plain_trie(turns, names=()):
    convs = {name: [] for name in names}
    for conv_id, turn, role, text in turns:
        convs.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(rows)] for c, rows in convs.items()}
    rank = lambda c: (c is not None, c or 0)
    members = {}
    for conv_id in sorted(convs, key=rank):
        for depth in range(len(convs[conv_id]) + 1):
            members.setdefault(tuple(convs[conv_id][:depth]), []).append(conv_id)
    rows = []
    for node, who in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        childless = lambda n: not any(m[:-1] == n for m in members if m)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in subtree if n)
        ends = ",".join("" if c is None else str(c) for c in who if len(convs[c]) == len(node))
        rows.append((who[0], len(node), members[node[:-1]][0] if node else None, len(who),
                     sum(len(m) == len(node) + 1 and m[:-1] == node for m in members), sum(map(childless, subtree)), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _built(spark, turns, names=None):
    listed = None if names is None else spark.createDataFrame([(n,) for n in names], "conv_id bigint")
    return sorted(map(tuple, pt.prefix_trie(spark.createDataFrame(turns, TURNS), listed).collect()), key=str)


def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch):
    draw = random.Random(4)
    turns = []  # made-up turns from few words, so that conversations share beginnings
    for conv in range(120):
        turns += [(conv, i, "user" if i % 2 else None, draw.choice(["a", "a", "é", None, "ccc"])) for i in range(draw.randint(1, 11))]
    turns += [(200 + c, i, "user", f"same {i}") for c in range(40) for i in range(9)]
    turns += [(300, i, "user", f"same {i}" if i < 6 else "other") for i in range(12)]
    turns += [(None, 1, "user", "no id"), (5, None, "user", "first"), (5, 3, "user", "x"), (5, 3, "user", "x")]
    monkeypatch.setattr(pt, "_PIECE", 20)
    monkeypatch.setattr(pt, "_BUSY_SHARE", 0.05)
    names = [0, 7, 400, 401]
    assert _built(spark, turns, names) == _plain_trie(turns, names)


@pytest.mark.parametrize("turns, names", [([], None), ([], [3, 4]), ([(1, 0, "user", "x" * 100_000)], [1])])
def test_small_tries(spark, turns, names):
    assert _built(spark, turns, names) == _plain_trie(turns, names or ())
