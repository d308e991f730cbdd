"""The conversation trie against a brute-force version."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from paddock.llm.conversation_trie import (WIDTH, ZFastTrie, common_depth, conversation_turns, prefix_trie,
                                           two_fattest)

TURNS = "conv_id long, turn long, role string, text string, path string, key long"


def expected_nodes(turns):
    """Every prefix of every conversation with its members, by plain dictionaries."""
    talks = defaultdict(list)
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            talks[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    members = defaultdict(list)
    for conv_id, talk in talks.items():
        talk = tuple(x[1:] for x in sorted(talk))
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append((conv_id, len(talk)))
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n and m for m in below)]
        ends = ",".join(str(c) for c, n in sorted(convs) if n == len(node))
        found.append((min(convs)[0], len(node), min(members[node[:-1]])[0] if node else None, len(convs),
                      len(children), len(leaves),
                      sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                      sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


def nodes(spark, turns):
    trie = prefix_trie(conversation_turns(spark.createDataFrame(turns, TURNS)))
    return sorted((tuple(r) for r in trie.collect()), key=repr)


def shared_openings(seed, n, kinds=3, longest=6):
    """Made-up chats that draw turns from a few texts, so that many openings are shared."""
    rng = random.Random(seed)
    return [(c, t, rng.choice(["user", "assistant"]), "é" * rng.randrange(kinds), "x", 1)
            for c in range(n) for t in range(rng.randrange(1, longest))]


@pytest.mark.parametrize("batch", ["7", "10000"])
def test_nodes_equal_a_plain_count_of_prefixes(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    turns = shared_openings(1, 150)
    turns += [(200 + i, t, "user", f"the same {t}", "x", 1) for i in range(40) for t in range(3)]
    turns += [(300, None, None, None, None, None), (300, None, None, None, None, None), (301, 5, "", "", "", 0),
              (None, 1, "user", "no conversation", "x", 1), (302, 1, "1", "2:a", "x", 1), (303, 1, "12", ":a", "x", 1)]
    turns += [(400, t, "user", str(t % 5), "x", 1) for t in range(300)]
    try:
        assert nodes(spark, turns) == expected_nodes(turns)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_equal_conversations_over_many_tasks_are_one_leaf(spark):
    turns = [(c, t, "user", "hello", "x", 1) for c in range(500) for t in range(2)]
    assert nodes(spark, turns) == expected_nodes(turns)


def test_no_conversations_have_no_nodes(spark):
    assert nodes(spark, []) == []


def test_exit_nodes_are_found_by_handles():
    """A path leaves the trie where the longest common prefix with any inserted path ends."""
    rng = random.Random(2)
    turn = lambda: bytes([rng.randrange(2)]) * WIDTH
    trie, inserted = ZFastTrie(), []
    for _ in range(300):
        path = b"".join(turn() for _ in range(rng.randrange(12)))
        node, below = trie.exit_node(path)
        longest = max((common_depth(path, other) for other in inserted), default=0)
        assert path.startswith(node.path)
        assert longest == (common_depth(path, below.path) if below else node.depth)
        assert trie.insert(path).path == path
        inserted.append(path)


def test_two_fattest_numbers():
    for low in range(20):
        for high in range(low + 1, 40):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)
