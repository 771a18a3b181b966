"""Finding and mending faults in the structure of conversations.

A sound conversation is empty or holds an optional system turn and then pairs of a user's and an
assistant's turn. The cheapest edits that lead there follow from a shortest-path search, row by
row, over what may come next (nothing yet, after system, after user, after assistant).

Long conversations are cut into chunks that are searched at the same time (rank-convergence
Viterbi). What lies behind a chunk enters its search only as four costs, one per state. Chunks
start from guessed costs; where the true ones turn out to differ by more than a constant, the
chunk is searched again. A few rows usually suffice to forget the guess, so this ends soon. The
constants then add up to the conversation's cost, and each chunk is traced forward on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import staged
from shoplens.llm.turns import TURN_ORDER, order_columns

SPACE = " \t\n\x0b\x0c\r"
EDITS = {"D": "delete", "I": "insert", "K": "keep", "R": "change the role"}
# A row as one letter: its role (system, user, assistant, other), in upper case if its text is cut
# off, or as a digit if the row must go.
_LETTERS = "suaxSUAX0123"

# States: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
_DUE = (2, 2, 3, 2)  # The state after the user's or assistant's turn that is due.
_KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "x": {}}
_AT_END = (0, 4, 2, 0)  # Cost of the turns that are still missing at the end.
_GUESS = (0, 0, 0, 0)
_FIRST_BLOCK = -2 ** 62


def _edits(letter: str, state: int) -> list[tuple[str, int, int]]:
    """Ways to deal with a row: the edit, its cost and the state after it."""
    at = _LETTERS.index(letter)
    if at >= 8:
        return [("D", 3, state)]
    kept, cut = _KEPT[_LETTERS[at % 4]].get(state), at // 4
    return [("D", 3, state), *([("K", cut, kept)] if kept else []), ("R", 2 + cut, _DUE[state])]


@lru_cache(maxsize=None)
def _before(letter: str, after: tuple) -> tuple[tuple, int]:
    """Least costs before a row, given those after it: relative to their minimum, and that."""
    costs = [min(cost + after[to] for _, cost, to in _edits(letter, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, 2 + costs[_DUE[state]]) for state, cost in enumerate(costs)]
    return tuple(cost - min(costs) for cost in costs), min(costs)


@lru_cache(maxsize=None)
def _edit(letter: str, after: tuple, state: int) -> tuple[str, int]:
    """The first letter of the alphabet among the cheapest edits, and the state after it."""
    here, least = _before(letter, after)
    ways = [(edit, to) for edit, cost, to in _edits(letter, state)
            if cost + after[to] == here[state] + least]
    if 2 + here[_DUE[state]] == here[state]:
        ways.append(("I", _DUE[state]))
    return min(ways)


def front_costs(rows: str, after: tuple) -> tuple[tuple, int]:
    """Costs before a chunk of rows, given those after it."""
    total = 0
    for letter in reversed(rows):
        after, least = _before(letter, after)
        total += least
    return after, total


def traced(rows: str, after: tuple, state: int, last: bool) -> tuple[str, int]:
    """The edits for a chunk that is entered in ``state``, and the state it is left in."""
    behind = [after]
    for letter in reversed(rows):
        behind.append(_before(letter, behind[-1])[0])
    behind.pop()
    edits = []
    for letter in rows:
        costs = behind.pop()
        edit = None
        while edit in (None, "I"):
            edit, state = _edit(letter, costs, state)
            edits.append(edit)
    while last and _AT_END[state]:
        edits.append("I")
        state = _DUE[state]
    return "".join(edits), state


def _as_text(costs: tuple) -> str:
    return "".join(map(str, costs))


def _searched(chunks: DataFrame) -> DataFrame:
    """Add ``front`` and ``cost`` to chunks with ``letters`` and ``after``."""

    @F.pandas_udf("front string, cost long")
    def search(rows: pd.Series, after: pd.Series) -> pd.DataFrame:
        found = [front_costs(r, tuple(map(int, a))) for r, a in zip(rows, after)]
        return pd.DataFrame([(_as_text(front), cost) for front, cost in found],
                            columns=["front", "cost"])

    return (chunks.withColumn("found", search("letters", "after"))
            .select("conv_id", "block", "letters", "after", "found.*"))


def _converged(chunks: DataFrame) -> DataFrame:
    """Search all chunks until each has started from the true costs behind it."""
    later = (Window.partitionBy("conv_id").orderBy(F.desc("block"))
             .rowsBetween(Window.unboundedPreceding, -1))
    is_last = F.count(F.lit(1)).over(later) == 0
    now = staged(_searched(chunks.withColumn("after", F.when(is_last, _as_text(_AT_END))
                                             .otherwise(_as_text(_GUESS)))), "chunks")
    while True:
        # Rows that must go add the same to all costs, so a chunk of such rows hides nothing.
        passes = F.translate("letters", "0123", "") == ""
        known = F.last(F.when(~passes, F.col("front")), ignorenulls=True).over(later)
        checked = now.withColumn("behind", F.coalesce(known, F.lit(_as_text(_AT_END))))
        if checked.where("after <> behind").isEmpty():
            return now
        again = checked.where("after <> behind").select("conv_id", "block", "letters",
                                                        F.col("behind").alias("after"))
        right = checked.where("after = behind").drop("behind")
        now = staged(right.unionByName(_searched(again)), "chunks")


def _audited(chunks: DataFrame) -> DataFrame:
    """Add ``edits`` to searched chunks: one letter per edit, in order."""

    @F.pandas_udf("array<struct<edits: string, state: int>>")
    def trace(rows: pd.Series, after: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([[traced(r, tuple(map(int, a)), state, end)
                           for state in range(1 if start else 4)]
                          for r, a, start, end in zip(rows, after, first, last)])

    @F.pandas_udf("array<int>")
    def entered(states: pd.Series) -> pd.Series:
        """The state in which each chunk of a conversation is entered."""
        out = []
        for chunks in states:
            now = [0]
            for exits in chunks[:-1]:
                now.append(int(exits[now[-1]]))
            out.append(now)
        return pd.Series(out)

    conversation = Window.partitionBy("conv_id")
    ends = chunks.withColumns({"first": F.col("block") == F.min("block").over(conversation),
                               "last": F.col("block") == F.max("block").over(conversation)})
    ways = staged(ends.select("conv_id", "block", "front", "cost", "first", "last",
                              trace("letters", "after", "first", "last").alias("ways")), "traces")
    whole = ways.where("first AND last").select("*", F.lit(0).alias("state"))
    parts = ways.where("NOT (first AND last)")
    order = F.array_sort(F.collect_list(F.struct("block", F.col("ways.state").alias("states"))))
    entries = (parts.groupBy("conv_id").agg(order.alias("parts"))
               .select("conv_id", F.inline(F.arrays_zip(
                   F.col("parts.block").alias("block"),
                   entered("parts.states").alias("state")))))
    return (whole.unionByName(parts.join(entries, ["conv_id", "block"]))
            .select("conv_id", "block", "cost", F.when(F.col("first"), F.substring("front", 1, 1))
                    .cast("int").alias("front_cost"), F.col("ways")[F.col("state")]["edits"].alias("edits")))


def _lines(turns: DataFrame) -> DataFrame:
    space = F.lit(" ")
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))


def _block(bits: int) -> Column:
    return F.coalesce(F.shiftright("turn", bits), F.lit(_FIRST_BLOCK)).alias("block")


def _chunks(lines: DataFrame, bits: int) -> DataFrame:
    """Per conversation and block of turn numbers: its rows as letters, and counts of faults."""
    text = F.rtrim("text", F.lit(SPACE))
    rows = lines.select("conv_id", *order_columns(), F.hash("role", "text").alias("other_hash"),
                        (text == "").alias("blank"),
                        (~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    same = ["role", "text_hash", "other_hash"]
    turn = F.coalesce("turn", F.lit(_FIRST_BLOCK))
    # Equal rows of a turn stand together; all but the first are repeats.
    runs = rows.groupBy("conv_id", *TURN_ORDER, "other_hash", "blank", "cut").agg(
        F.count(F.lit(1)).alias("rows"))
    spread = (runs.groupBy("conv_id", *same).agg(F.min(turn).alias("first_turn"),
                                                 F.count(F.lit(1)).alias("turns"))
              .where("turns > 1").drop("turns"))
    runs = runs.join(spread, ["conv_id", *same], "left")
    seen = F.coalesce(turn > F.col("first_turn"), F.lit(False))
    role = F.position(F.left("role", F.lit(1)), F.lit("sua"))
    role = F.when((F.col("role") == "") | (role == 0), 4).otherwise(role)
    kind = F.when(F.col("blank") | seen, 8).when(F.col("cut"), 4).otherwise(0)
    letters = F.concat(F.substring(F.lit(_LETTERS), role + kind, F.lit(1)),
                       F.repeat(F.substring(F.lit(_LETTERS), role + 8, F.lit(1)),
                                (F.col("rows") - 1).cast("int")))
    blank = F.when(F.col("blank"), F.col("rows")).otherwise(0)
    repeated = F.when(F.col("blank"), 0).otherwise(F.col("rows") - F.when(seen, 0).otherwise(1))
    cut = (~F.col("blank") & ~seen & F.col("cut")).cast("int")
    ordered = F.array_sort(F.collect_list(F.struct(*TURN_ORDER, "other_hash", letters.alias("letters"))))
    return runs.groupBy("conv_id", _block(bits)).agg(
        F.array_join(ordered["letters"], "").alias("letters"), F.sum(blank).alias("blank"),
        F.sum(repeated).alias("duplicate"), F.sum(cut).alias("truncated"),
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"),
        F.size(F.collect_set("turn")).alias("turns"))


def _mended(lines: DataFrame, edits: DataFrame, bits: int) -> DataFrame:
    """The turns that remain or were added, in order and each conversation in one partition."""
    rows = lines.select("conv_id", _block(bits), *order_columns(),
                        F.hash("role", "text").alias("other_hash"), "text",
                        F.lit(None).cast("string").alias("edits"))
    both = rows.unionByName(edits.select("conv_id", "block", "edits"), allowMissingColumns=True)
    # The edits of a block come before its rows.
    ordered = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", F.col("edits").isNull(), *TURN_ORDER, "other_hash")
    schema = pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, left, at, out = None, 0, "", 0, []
        due = ("user", "user", "assistant", "user")

        def add() -> None:
            """Take over the inserted turns that come next."""
            nonlocal state, at
            while at < len(left) and left[at] == "I":
                out.append((now, due[state], ""))
                state, at = _DUE[state], at + 1

        for batch in batches:
            for conv_id, role, text, edits in zip(*(column.to_pylist() for column in batch.columns)):
                if edits is not None:
                    add()
                    if conv_id != now:
                        now, state = conv_id, 0
                    left, at = edits, 0
                    continue
                add()
                edit, at = left[at], at + 1
                if edit == "K":
                    out.append((now, role, text))
                    state = _KEPT[role[0]][state]
                elif edit == "R":
                    out.append((now, due[state], text))
                    state = _DUE[state]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)
            out.clear()
        add()
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)

    return (ordered.select("conv_id", "role", "text", "edits")
            .mapInArrow(mend, "conv_id long, role string, text string"))


def repaired_conversations(turns: DataFrame, *, block_bits: int = 12) -> tuple[DataFrame, DataFrame]:
    """Count the faults of conversations and mend them with the cheapest edits.

    ``turns`` has conv_id, turn, role and text; other columns are ignored, null roles and texts
    count as one space, and rows without conv_id are left out. Rows are ordered by turn. A row is
    blank without a visible character, a duplicate if role and text occurred before, or truncated
    if its text doesn't end in ``.``, ``!`` or ``?``; only the first of these counts.

    Keeping a row is free, a new role (user or assistant) costs 2, deleting 3 and inserting an
    empty turn 2; a truncated row that stays costs 1 more. Blank and duplicate rows must go.

    The first result has a row per conversation: gaps (turn numbers missing between the first and
    the last), blank, duplicate, truncated, illegal (neighbouring roles that can't follow each
    other), cost, and audit: the initials of the edits in ``EDITS``, in order, the first in the
    alphabet if several are equally cheap. The second has the turns after repair (conv_id, role,
    text), in order, each conversation in one partition.

    ``block_bits`` sets how many turn numbers are searched together (a power of two).
    """
    lines = _lines(turns)
    chunks = staged(_chunks(lines, block_bits), "conversations")
    edits = staged(_audited(_converged(chunks.select("conv_id", "block", "letters"))), "edits")

    roles = F.translate("letters", "SUAX0123", "suaxsuax")
    before = F.lag(F.right(roles, F.lit(1)), 1, "").over(Window.partitionBy("conv_id").orderBy("block"))
    joined = F.concat(before, roles)
    faults = ["blank", "duplicate", "truncated", "illegal"]
    follow = F.regexp_count(joined, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    counted = (chunks.withColumn("illegal", F.length(joined) - 1 - follow).groupBy("conv_id")
               .agg(F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0))
                    .cast("bigint").alias("gaps"),
                    *[F.sum(name).cast("bigint").alias(name) for name in faults]))
    whole = edits.groupBy("conv_id").agg(
        (F.sum("cost") + F.max("front_cost")).alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "edits")))["edits"], "").alias("audit"))
    return counted.join(whole, "conv_id"), _mended(lines, edits, block_bits)
