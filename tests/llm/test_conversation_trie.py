from __future__ import annotations

import hashlib
from collections import defaultdict

from callmart.llm.prefix_trie import numbered_turns, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, node string, saved string"


def by_hand(conversations):
    """The trie's rows from lists of turns, by walking every prefix."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))

    def subtree(node):
        below = [subtree(c) for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield min(convs), len(node), parent, len(convs), len(children[node]), *subtree(node), hashlib.sha256(ends.encode()).hexdigest()


def test_nodes_equal_a_walk_over_every_prefix(spark):
    # Made-up turns: a common opening, equal conversations, one that ends inside another,
    # null and repeated turns, ids on both sides of a range, and one without turns.
    said = {7: "abc", 3: "abc", 100_001: "ab", 12: "abd", -5: "x", 40: "aaa", 41: "a", 250_000: "ab"}
    conversations = {c: [("user", t * 3) for t in text] for c, text in said.items()} | {9: [("", ""), ("bot", "é")], 8: []}
    rows = [(c, i, r, t, "mine", "mine") for c, turns in conversations.items() if c != 9 for i, (r, t) in enumerate(turns)]
    rows += [(9, 1, "bot", "é", None, None), (9, None, None, None, None, None), (None, 1, "user", "no id", None, None)]
    ids = spark.createDataFrame([(8,), (7,), (None,)], "conv_id long")
    got = prefix_trie(numbered_turns(spark.createDataFrame(rows, TURNS)), ids)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(by_hand(conversations), key=str)


def test_one_conversation_and_none(spark):
    one = spark.createDataFrame([(4, 0, "user", "hi", None, None)], TURNS)
    got = sorted(map(tuple, prefix_trie(numbered_turns(one)).collect()), key=lambda r: r[1])
    assert got == sorted(by_hand({4: [("user", "hi")]}), key=lambda r: r[1])
    assert prefix_trie(numbered_turns(one.limit(0))).collect() == []
