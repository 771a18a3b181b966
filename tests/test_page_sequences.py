"""Frequent page sequences equal a count of all subsequences of small visits."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest

from shoplens import jobs
from shoplens.plans import sequences
from shoplens.plans.sequences import frequent_page_sequences, needed_hits
from shoplens.session import checkpoint_dir
from shoplens.sources.schemas import SHOP_ORDERS, WEBSITE_PAGEVIEWS

from .conftest import scale_dir

NOW = dt.datetime(2022, 1, 1)


def subsequences(path: list[str], longest: int) -> set[tuple]:
    return {pick for n in range(1, longest + 1) for pick in itertools.combinations(path, n)}


@pytest.mark.parametrize("block_bits", [3, 20])
def test_equals_a_count_of_all_subsequences(spark, block_bits):
    """Made-up visits in random order of arrival, one of them a crawler with most hits."""
    checkpoint_dir(spark)
    rng = random.Random(4)
    hits = [(rng.choice(range(1, 41)), rng.choice("abcd")) for _ in range(160)]
    hits += [(99, page) for page in "abcdbadc" * 60]
    rng.shuffle(hits)
    rows = [(i, NOW, visit, f"/{page}") for i, (visit, page) in enumerate(hits)]
    rows += rows[:30] + [(5000, NOW, 3, None), (5001, NOW, 7, "/rare")]
    rows += [(None, NOW, 3, "/a"), (None, NOW, 99, "/b")]  # Hits without an id come first.
    buyers = {1, 2, 3, 99}
    orders = [(i, NOW, visit, 1, 1, 1, Decimal(5), Decimal(1)) for i, visit in enumerate([*buyers, 2])]
    got = frequent_page_sequences(
        spark.createDataFrame(rows, WEBSITE_PAGEVIEWS).repartition(5),
        spark.createDataFrame(orders, SHOP_ORDERS), percent=10, block_bits=block_bits).collect()

    paths: dict[int, list[str]] = {}
    for visit, page in hits:
        paths.setdefault(visit, ["/a"] if visit == 3 else []).append(f"/{page}")
    longest = max(len(path) for visit, path in paths.items() if visit != 99)
    found, bought = Counter(), Counter()
    for visit, path in paths.items():
        if visit != 99:
            each = subsequences(path, longest)
            found.update(each)
            bought.update(each if visit in buyers else ())
    crawled = "".join(path[1] for path in paths[99])
    for pages in found:  # The crawler went through the pages often enough for any of these.
        at = -1
        for page in pages:
            at = crawled.index(page[1], at + 1)
        found[pages] += 1
        bought[pages] += 1
    least = max(2, -(-len(paths) * 10 // 100))
    expected = {pages: (n, bought[pages]) for pages, n in found.items() if n >= least}
    assert {tuple(r.pages): (r.sessions, r.ordering_sessions) for r in got} == expected


def test_long_and_other_visits_share_a_shuffle(spark):
    """Made-up visits of three hits, and one of a crawler."""
    checkpoint_dir(spark)
    visits = [i // 3 if i < 90 else 99 for i in range(200)]
    hits = spark.createDataFrame([(visit, i, i % 3) for i, visit in enumerate(visits)],
                                 "website_session_id long, website_pageview_id long, page int")
    paths = sequences._paths(hits, 200, 2, 5)
    assert sorted(row.path for row in paths.collect())[:30] == [[0, 1, 2]] * 30
    plan = paths._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan


def test_a_crawlers_visit_keeps_few_hits_and_all_short_sequences():
    rng = random.Random(1)
    path = rng.choices("abcde", k=3000) + ["z"] + rng.choices("abcde", k=3000)
    kept = [page for page, keep in zip(path, needed_hits(path, 3)) if keep]
    assert len(kept) < 150

    def contains(pages: tuple, text: list[str]) -> bool:
        rest = iter(text)
        return all(page in rest for page in pages)

    for pages in itertools.product("abcdez", repeat=3):
        assert contains(pages, kept) == contains(pages, path)


def test_parts_of_a_listed_sequence_are_listed(spark):
    checkpoint_dir(spark)
    rows = {tuple(r.pages): r for r in
            jobs.frequent_page_sequences(spark, scale_dir("sf0.001")).collect()}
    assert rows
    for pages, row in rows.items():
        assert row.ordering_sessions <= row.sessions
        for i in range(len(pages)):
            shorter = pages[:i] + pages[i + 1:]
            assert not shorter or rows[shorter].sessions >= row.sessions
