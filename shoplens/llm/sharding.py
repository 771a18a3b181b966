"""Reproducible shuffle into shards by a permutation of global row numbers.

Rows get consecutive numbers in the order of the given columns. A Feistel network
permutes the numbers 0 to n-1; permuted number p lies in shard ``p % shards`` at
slot ``p // shards``. So shard sizes differ by one row at most, slots have no gaps,
and the place of any row number can be computed without reading the data.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import staged

ROUNDS = 6
_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition here


def with_row_numbers(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Number all rows from 0 in the order of ``order``, without one task seeing all rows.

    Rows that tie in ``order`` are numbered in any order. The sorted rows are staged
    first, so that numbers cannot change when a task is repeated.
    """
    place = F.monotonically_increasing_id()
    rows = staged(df.sort(*order).select("*", place.alias("_place")), "sorted")
    part = F.shiftright("_place", _ROW_BITS)
    rows = rows.select("*", part.alias("_part"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition reaches the window, not one per input row.
    offsets = (rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")))
    within = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (rows.join(F.broadcast(offsets), "_part")
            .select(*df.columns, (F.col("_first") + within).alias(name)))


def grid(n: int) -> tuple[int, int]:
    """Sides a, b with a * b >= n that leave few unused cells, a near the root of n."""
    root = max(1, isqrt(n))
    sides = range(max(1, root - min(root // 2, 20_000)), root + 1)
    a = min(sides, key=lambda side: (-n % side, -side))
    return a, max(1, -(-n // a))


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of ``number`` in a keyed permutation of 0 to n-1.

    A Feistel network works on the cells of an a by b grid. Where a result falls on
    an unused cell, the network is applied again (cycle walking). A walk meets each
    unused cell once at most, so a * b - n repeats always suffice.
    """
    a, b = grid(n)

    def network(x: Column) -> Column:
        left, right = F.floor(x / F.lit(b)).cast("long"), x % F.lit(b)
        state = F.struct(left.alias("l"), right.alias("r"))
        for i in range(0, ROUNDS, 2):
            state = F.transform(F.array(state), lambda s, i=i: F.struct(
                F.pmod(s["l"] + F.pmod(F.xxhash64(s["r"], F.lit(seed), F.lit(i)), F.lit(a)),
                       F.lit(a)).alias("l"), s["r"].alias("r")))[0]
            state = F.transform(F.array(state), lambda s, i=i: F.struct(
                s["l"].alias("l"),
                F.pmod(s["r"] + F.pmod(F.xxhash64(s["l"], F.lit(seed), F.lit(i + 1)), F.lit(b)),
                       F.lit(b)).alias("r")))[0]
        return F.transform(F.array(state), lambda s: s["l"] * F.lit(b) + s["r"])[0]

    first = network(number)
    unused = a * b - n
    if not unused:
        return first
    return F.aggregate(F.sequence(F.lit(1), F.lit(unused)), first,
                       lambda x, _: F.when(x < n, x).otherwise(network(x)))


def shuffled_shards(df: DataFrame, order: list[str], *, shards: int, seed: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of ``df``.

    The result depends on the rows, ``shards`` and ``seed`` alone, not on how the
    rows are partitioned. Nulls in ``order`` come first; rows repeated in full get
    places of their own; an empty table stays empty.
    """
    rows = with_row_numbers(df, order, "_number")
    n = rows.count()
    place = permuted(F.col("_number"), max(n, 1), seed)
    return (rows.withColumn("_place", place)
            .select(*df.columns, (F.col("_place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("_place") / shards).cast("long").alias("slot")))
