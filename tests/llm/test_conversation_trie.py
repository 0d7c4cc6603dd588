"""The prefix tree against one built turn by turn in memory."""

import hashlib
from collections import defaultdict

import pytest

from tickwise.llm import joins
from tickwise.llm.conversation_trie import numbered_turns, prefix_nodes, rebuilt

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, origin string"


def _tree(conversations):
    """The nodes of {conv_id: [(role, text), ...]}, each compared with every conversation."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in members)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below), len(leaves),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [4096, 2])
def test_nodes_equal_a_tree_built_in_memory(spark, monkeypatch, block):
    monkeypatch.setattr(joins, "BLOCK", block)
    # All turns are made up for the test.
    a, b, c, none = ("user", "hé"), ("assistant", "yes"), ("user", "no\nmore"), ("", "")
    told = {1: [a, b, c], 2: [a, b], 3: [a, b, c], 4: [a, c], 70_000: [a, b], 140_000: [a, b], 7: [none], 8: [b] * 9, 9: [c]}
    rows = [(i, t if t else None, role or None, text or None, 1, "x") for i, turns in told.items()
            for t, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "without a conversation", 1, "x")]
    turns = numbered_turns(spark.createDataFrame(rows, SCHEMA))
    forks = spark.createDataFrame([(i, i, 0) for i in told if i != 9] + [(9, 404, 3), (10, 1, 2), (11, 8, 20)],
                                  "conv_id bigint, origin bigint, shared int")
    want = {**told, 9: [], 10: [a, b], 11: [b] * 9}
    assert sorted(map(tuple, prefix_nodes(*rebuilt(turns, forks)).collect()), key=str) == _tree(want)


def test_no_conversations_give_no_nodes(spark):
    turns = numbered_turns(spark.createDataFrame([], SCHEMA))
    forks = spark.createDataFrame([], "conv_id bigint, origin bigint, shared int")
    assert prefix_nodes(*rebuilt(turns, forks)).count() == 0
