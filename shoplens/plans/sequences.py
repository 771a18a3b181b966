"""Orders of pages that many visits share, detours allowed.

Sequences grow one page at a time from those already found: if few visits contain a sequence,
few contain a longer one, so rare ones end there. Visits that have the same pages left after a
sequence behave alike from then on and are carried as one row with their number.

A crawler's visit may hold a large part of all hits. No frequent sequence is longer than the
visits that must contain it, so in a longer visit most hits can't matter: one is needed only if
some sequence short enough first ends there. The others are dropped, in blocks of hits, before
any visit is gathered into one row.

The few pages that can be in a sequence are numbered, and hits are shuffled and compared with
these numbers in place of URLs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ratios import rounded_ratio
from shoplens.operators.sessions import PAGEVIEW, SESSION, URL, distinct_hits
from shoplens.operators.spread import spread

_BLOCK_BITS = 20
_BLOCK = "_block"
_PAGE = "page"
_HIT = f"{SESSION} long, {PAGEVIEW} long, {_PAGE} int"


def needed_hits(path: list, longest: int, need: dict | None = None) -> list[bool]:
    """Which hits of a path any sequence of up to ``longest`` pages needs.

    A sequence is looked for by taking each of its pages at the first chance. A hit is needed
    if the shortest sequence that ends there in this way is short enough. ``need`` holds, for
    each page seen, the length of that sequence should the page come next; pass it on to go
    through a path in parts.
    """
    need = {} if need is None else need
    kept = []
    for page in path:
        length = need.get(page, 1)
        kept.append(length <= longest)
        if length <= longest:
            for other, known in need.items():
                if known > length + 1:
                    need[other] = length + 1
        need[page] = length + 1
    return kept


def _dealt(hits: DataFrame, rows: int, block_bits: int) -> DataFrame:
    """``hits``, about ``rows``, in tasks of limited size: by visit and block of hit ids.

    No block is NULL. So no join filters its hits first, and several joins can share a shuffle.
    """
    block = F.coalesce(F.shiftright(PAGEVIEW, block_bits), F.lit(0))
    return spread(hits.withColumn(_BLOCK, block), rows, SESSION, _BLOCK)


def _shortened(hits: DataFrame, rows: int, longest: int, block_bits: int) -> DataFrame:
    """``hits`` without those that no sequence of up to ``longest`` pages needs within a block."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, need = None, {}
        for batch in batches:
            place = list(zip(batch[SESSION], batch[PAGEVIEW] // (1 << block_bits)))
            kept = []
            for at, page in zip(place, batch[_PAGE]):
                if at != now:
                    now, need = at, {}
                kept += needed_hits([page], longest, need)
            yield batch[kept]

    ordered = _dealt(hits, rows, block_bits).drop(_BLOCK).sortWithinPartitions(SESSION, PAGEVIEW)
    return ordered.mapInPandas(keep, _HIT)


def parts_of_visits(hits: DataFrame, parts: DataFrame, rows: int, block_bits: int, how: str) -> DataFrame:
    """The ``hits`` in (``left_semi``) or outside (``left_anti``) the given parts of visits.

    A part is a visit and a block of hit ids, so a crawler's hits stay in many tasks.
    """
    return _dealt(hits, rows, block_bits).join(parts, [SESSION, _BLOCK], how).select(*hits.columns)


def _paths(hits: DataFrame, rows: int, least: int, block_bits: int) -> DataFrame:
    """One row per visit with its pages in order, long visits shortened."""
    hits = hits.where(F.col(SESSION).isNotNull())
    parts = _dealt(hits, rows, block_bits).groupBy(SESSION, _BLOCK).agg(F.count(F.lit(1)).alias("hits"))
    visit_hits = F.sum("hits").over(Window.partitionBy(SESSION))
    parts = spread(parts, rows, SESSION).withColumn("visit_hits", visit_hits).checkpoint()
    by_size = parts.groupBy("visit_hits").agg(F.expr("sum(hits) div visit_hits").alias("visits"))
    as_long = F.sum("visits").over(Window.orderBy(F.desc("visit_hits")))
    longest = (by_size.select("visit_hits", as_long.alias("visits")).where(f"visits >= {least}")
               .agg(F.max("visit_hits")).first()[0])
    if longest is None:
        return hits.limit(0).groupBy(SESSION).agg(F.collect_list(_PAGE).alias("path"))
    is_long = F.col("visit_hits") > longest
    last_block, long_rows = parts.agg(F.max(_BLOCK), F.sum(F.when(is_long, F.col("hits")))).first()
    # Fewer than ``least`` visits are longer, so this is a small table.
    keys = parts.where(is_long).select(SESSION, _BLOCK)
    all_visits = parts_of_visits(hits, keys, rows, block_bits, "left_anti")
    if long_rows:
        long_visits = parts_of_visits(hits, keys, rows, block_bits, "left_semi").distinct()
        # What is left of a block fits into a larger one, until one block holds the whole visit.
        long_visits = _shortened(long_visits, long_rows, longest, block_bits)
        while last_block:
            block_bits, last_block = block_bits + 10, last_block >> 10
            long_visits = _shortened(long_visits, long_rows, longest, block_bits)
        # In this order, Spark sees that both joins can use the same shuffled hits.
        all_visits = long_visits.unionByName(all_visits)
    path = F.array_sort(F.collect_set(F.struct(PAGEVIEW, _PAGE)))
    return spread(all_visits, rows, SESSION).groupBy(SESSION).agg(path[_PAGE].alias("path"))


def frequent_page_sequences(pageviews: DataFrame, orders: DataFrame, *, percent: int = 1,
                            block_bits: int = _BLOCK_BITS) -> DataFrame:
    """Sequences of pages that at least ``percent`` of all visits, and two, went through.

    Returns pages, the visits that contain them in this order (other hits may lie between),
    their share of all visits with page hits, and how many of them ordered. Hits without a
    path are left out and redelivered hits count once.
    """
    hits = pageviews.where(F.col(URL).isNotNull()).select(SESSION, PAGEVIEW, URL)
    rows, total = hits.count(), distinct_hits(hits, SESSION).count()
    least = max(2, -(-total * percent // 100))
    # Few pages can be in so many visits, so every task gets them all.
    number = F.row_number().over(Window.orderBy(URL)).alias(_PAGE)
    pages = (distinct_hits(hits, SESSION, URL).groupBy(URL).count()
             .where(F.col("count") >= least).select(URL, number).checkpoint())
    urls = F.array(*[F.lit(row[URL]) for row in pages.orderBy(_PAGE).collect()]).cast("array<string>")
    paths = _paths(hits.join(F.broadcast(pages), URL).select(SESSION, PAGEVIEW, _PAGE), rows, least, block_bits)
    buyers = orders.select(SESSION, F.lit(1).alias("bought")).distinct()
    totals = [F.sum(name).alias(name) for name in ("sessions", "ordering_sessions")]
    rest = (paths.join(buyers, SESSION, "left").groupBy(F.col("path").alias("rest"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count("bought").alias("ordering_sessions"))
            .withColumn("pages", F.array().cast("array<int>")))
    found = []
    while True:
        after = F.expr("slice(rest, array_position(rest, page) + 1, size(rest))")
        grown = (rest.withColumn("page", F.explode(F.array_distinct("rest")))
                 .groupBy(F.array_append("pages", F.col("page")).alias("pages"),
                          after.alias("rest"))
                 .agg(*totals).checkpoint())
        frequent = (grown.groupBy("pages").agg(*totals)
                    .where(F.col("sessions") >= least).checkpoint())
        found.append(frequent)
        if frequent.isEmpty():
            break
        rest = grown.where(F.size("rest") > 0).join(frequent.select("pages"), "pages")
    share = rounded_ratio(F.col("sessions"), F.lit(total), 2, factor=100)
    return reduce(DataFrame.unionByName, found).select(
        F.transform("pages", lambda page: F.element_at(urls, page)).alias("pages"), "sessions", share.alias("share_pct"), "ordering_sessions")
