"""Ranking inside periods and change between consecutive periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKERS = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}


def rank_within(df: DataFrame, partition: Sequence[str], metric: str, *,
                method: str = "rank", name: str = "rank", k: int | None = None,
                ascending: bool = False) -> DataFrame:
    """Rank the rows of each ``partition`` group by ``metric``.

    ``rank`` lets ties share a rank and leaves gaps, ``dense_rank`` leaves no
    gaps. With ``k`` only ranks 1 to k are kept, ties included; Spark then
    plans a ``WindowGroupLimit`` that trims each group before the window sort.
    The window is partitioned by the period keys, so it should run on an
    aggregate (one row per period and dimension), never on raw events.
    """
    order = F.col(metric).asc_nulls_last() if ascending else F.col(metric).desc_nulls_last()
    window = Window.partitionBy(*partition).orderBy(order)
    ranked = df.withColumn(name, _RANKERS[method]().over(window))
    if k is not None:
        ranked = ranked.where(F.col(name) <= k)
    return ranked


def previous_value(metric: str, order: Sequence[str | Column], *, default=None,
                   partition: Sequence[str] = ()) -> Column:
    """The value of ``metric`` on the preceding row in ``order``.

    Without ``partition`` the window spans the whole frame in one task, so use
    it only on small aggregates such as one row per quarter.
    """
    window = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    if default is None:
        return F.lag(metric, 1).over(window)
    return F.lag(metric, 1, default).over(window)


def part_limits(df: DataFrame, parts: int) -> dict[str, list[int]]:
    """For each integer column of ``df``, the exact values that part it into ``parts`` equal shares.

    A value above the k-th limit has at least k/parts of all rows strictly below it. Ranking
    all rows would sort them in one task. Instead, approximate quantiles a little below and
    above each limit come first; then only the distinct values between these are put in order,
    while all others are merely counted. An empty frame has no limits. Columns hold no NULLs.
    """
    margin, accuracy = 0.001, 10_000  # The quantiles are ten times as exact as needed.
    ends = [k / parts + side for k in range(1, parts) for side in (-margin, margin)]
    near = df.agg(F.count(F.lit(1)).alias("n"), *[
        F.percentile_approx(c, ends, accuracy).alias(c) for c in df.columns]).first()
    if not near["n"]:
        return {c: [] for c in df.columns}

    def place(name: str) -> Column:
        value, lows, highs = F.col(name), near[name][::2], near[name][1::2]
        between = [value.between(low, high) for low, high in zip(lows, highs)]
        passed = [value >= low for low in lows] + [value > high for high in highs]
        return F.struct(F.lit(name).alias("name"),
                        sum([p.cast("int") for p in passed], F.lit(0)).alias("stretch"),
                        F.when(F.array_contains(F.array(*between), True), value).alias("value"))

    counts = (df.select(F.explode(F.array(*[place(c) for c in df.columns])).alias("at"))
              .groupBy("at.name", "at.stretch", "at.value").agg(F.count(F.lit(1)).alias("n")))
    so_far = F.sum("n").over(Window.partitionBy("name").orderBy("stretch", "value"))
    reached = counts.withColumn("so_far", so_far).groupBy("name").agg(*[
        F.min(F.when(F.col("so_far") >= -(-k * near["n"] // parts), F.col("value")))
        for k in range(1, parts)])
    return {row[0]: list(row[1:]) for row in reached.collect()}
