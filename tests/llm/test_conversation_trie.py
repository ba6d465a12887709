"""The prefix tree against plain dictionaries; the conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from linkkpi.llm.conversation_trie import prefix_tree


def _plain(conversations):
    """The tree of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        convs, below = members[node], [rows[c] for c in children[node]]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        rows[node] = (
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(below),
            sum(r[5] for r in below) or 1, sum(r[6] for r in below) + (len(convs) - 1) * (len(node[-1][1]) if node else 0),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(rows.values(), key=repr)


def _tree(spark, conversations, ids=None):
    rows = [(c, i if i else None, r, t, 0) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long") if ids is None else ids
    return sorted(map(tuple, prefix_tree(turns, ids).collect()), key=repr)


def test_equals_plain_tree(spark):
    rng = random.Random(6)
    texts = ["a", "bb", "", "éé", "long " * 50]
    conversations = {}
    for conv in range(400):
        start = conversations[rng.randrange(conv)] if conv and rng.random() < 0.8 else []
        turns = start[: rng.randint(0, len(start))] + [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.randint(0, 6))]
        conversations[conv] = turns
    # a third are copies of one, and one is very long
    conversations |= {c: conversations[7] for c in range(1000, 1200)} | {5000: [("u", str(i)) for i in range(900)]}
    conversations |= {5001: conversations[5000][:451], 5002: conversations[5000][:450] + [("a", "other")] * 9}
    assert _tree(spark, conversations) == _plain(conversations)


def test_odd_tables(spark):
    assert _tree(spark, {3: [], 5: []}) == _plain({3: [], 5: []})
    assert _tree(spark, {}) == []
    odd = spark.createDataFrame([(None, 1, "u", "x"), (1, 2, None, None), (1, None, "u", None)], "conv_id long, turn long, role string, text string")
    assert sorted(map(tuple, prefix_tree(odd).collect()), key=repr) == _plain({1: [("u", ""), ("", "")]})
