from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from shoplens.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string, weight string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The same rows from sets of members, one beginning at a time."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = sorted(c for c in inside if len(conversations[c]) == len(node))
        rows.append((
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
            sum(bool(m) and m[:-1] == node for m in members), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def test_equals_plain_version_on_made_up_conversations(spark):
    """Common beginnings, repeated conversations, nulls, odd turn numbers and one long one."""
    rng = random.Random(2)
    rows, expected = [], {}
    for conv_id in range(-20, 60):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["é", "bb", "", "🙂c"]))
                 for _ in range(rng.randrange(5))]
        if conv_id > 40:
            turns = [("user", "common"), ("assistant", "answer")]
        if conv_id == 7:
            turns = [("user", str(i % 7)) for i in range(300)]
        expected[conv_id] = turns
        # Turn numbers with gaps, from null on; block borders lie at multiples of 65,536.
        numbers = [None, *range(-3, 10**6, 3001)]
        rows += [(conv_id, turn, role or None, text or None, "x", "y")
                 for turn, (role, text) in zip(numbers, turns)]
    rows.append((None, 1, "user", "lost", "x", "y"))
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in expected], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_trie(expected), key=repr)


def test_repeated_rows_are_turns_and_no_rows_no_tree(spark):
    twice = [(1, 0, "user", "a", None, None)] * 2
    got = prefix_trie(spark.createDataFrame(twice, TURNS)).collect()
    assert sorted(row.depth for row in got) == [0, 1, 2]
    assert prefix_trie(spark.createDataFrame([], TURNS)).isEmpty()
