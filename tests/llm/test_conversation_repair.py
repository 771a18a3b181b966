from __future__ import annotations

import heapq
import random
import re

import pytest

from shoplens.llm.conversation_repair import repaired_conversations

TURNS = "conv_id long, turn int, role string, text string, block string, cost string"
FOLLOWS = {"": {"s", "u"}, "s": {"u"}, "u": {"a"}, "a": {"u"}}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(rows: list[tuple[str, str]]) -> tuple[list[int], int, str, list[tuple[str, str]]]:
    """Faults, cost, edits and result, from the cheapest way through all edits."""
    faults, seen = [], set()
    for role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else
                      "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    ways, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, kept = heapq.heappop(ways)
        if at == len(rows) and last in ("", "a"):
            counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
            return [*counts, illegal], cost, edits, list(kept)
        if (at, last) in done:
            continue
        done.add((at, last))
        new = [role for role in "ua" if role in FOLLOWS[last]]
        for role in new:
            heapq.heappush(ways, (cost + 2, edits + "I", at, role, (*kept, (NAMES[role], ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(ways, (cost + 3, edits + "D", at + 1, last, kept))
            if faults[at] in ("", "truncated"):
                cost += faults[at] == "truncated"
                if role[:1] in FOLLOWS[last]:
                    heapq.heappush(ways, (cost, edits + "K", at + 1, role[0], (*kept, rows[at])))
                for other in new:
                    heapq.heappush(ways, (cost + 2, edits + "R", at + 1, other,
                                          (*kept, (NAMES[other], text))))


@pytest.mark.parametrize("block_bits", [1, 12])
def test_equals_cheapest_of_all_ways(spark, block_bits):
    """Made-up conversations with every fault, up to 150 turns long, in chunks of 2 turns or whole."""
    rng = random.Random(6)
    conversations, rows = {}, []
    for conv_id in range(60):
        turns = []
        for i in range(rng.choice([1, 2, 5, 9, 30, 150])):
            role = rng.choice(["user", "assistant"] * 3 + ["system", "tool", ""])
            text = rng.choice(["Yes.", f"Number {i}.", f"Cut {i}", " \n", "", f"Why {i}?  "])
            turns.append((role, text))
        if conv_id == 3:  # Rows that must all go, so chunks learn nothing from each other.
            turns = [("user", "Hello.")] * 40
        conversations[conv_id] = turns
        rows += [(conv_id, 2 * i, role, text, "x", "y") for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found, mended = repaired_conversations(spark.createDataFrame(rows, TURNS), block_bits=block_bits)
    kept = {conv_id: [] for conv_id in conversations}
    for row in mended.collect():
        kept[row.conv_id].append((row.role, row.text))
    got = {row.conv_id: row for row in found.collect()}
    assert set(got) == set(conversations)
    for conv_id, turns in conversations.items():
        faults, cost, edits, result = plain_repair(turns)
        row = got[conv_id]
        assert [row.blank, row.duplicate, row.truncated, row.illegal] == faults
        assert (row.cost, row.audit, row.gaps) == (cost, edits, max(0, len(turns) - 1))
        assert kept[conv_id] == result
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in result))


def test_nulls_and_empty_table(spark):
    rows = [(1, None, None, None, "", ""), (1, None, "user", "Hi.", "", ""),
            (None, 1, "user", "lost", "", ""), (2, None, "assistant", "Hi!", "", "")]
    found, mended = repaired_conversations(spark.createDataFrame(rows, TURNS))
    assert sorted(map(tuple, found.collect())) == [(1, 0, 1, 0, 0, 1, 5, "DKI"), (2, 0, 0, 0, 0, 0, 2, "IK")]
    assert sorted(map(tuple, mended.collect())) == [
        (1, "assistant", ""), (1, "user", "Hi."), (2, "assistant", "Hi!"), (2, "user", "")]
    found, mended = repaired_conversations(spark.createDataFrame([], TURNS))
    assert found.isEmpty() and mended.isEmpty()
