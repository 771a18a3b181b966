"""Visits rebuilt from made-up hits around the 30-minute limit."""

from __future__ import annotations

import datetime as dt
import random

from shoplens.plans.visits import rebuilt_visits
from shoplens.sources.schemas import WEBSITE_PAGEVIEWS

NOON = dt.datetime(2024, 1, 1, 12)


def _rebuilt(spark, hits, visitors):
    rows = [(i, NOON + dt.timedelta(seconds=after), visit, url) for i, after, visit, url in hits]
    sessions = spark.createDataFrame(visitors, "website_session_id long, user_id long")
    found = rebuilt_visits(spark.createDataFrame(rows, WEBSITE_PAGEVIEWS), sessions).collect()
    return sorted((r.user_id, int((r.visit_start - NOON).total_seconds()),
                   int((r.visit_end - NOON).total_seconds()), *r[3:]) for r in found)


def test_only_more_than_thirty_minutes_split(spark):
    hits = [(1, 60, 1, "/a"), (2, 60 + 1800, 1, "/b"), (3, 60 + 3601, 1, "/c"),
            (4, 60, 2, "/d"), (4, 60, 2, "/d")]
    assert _rebuilt(spark, hits, [(1, 7), (2, 8)]) == [
        (7, 60, 1860, "/a", 2, 1), (7, 3661, 3661, "/c", 1, 1), (8, 60, 60, "/d", 1, 1)]


def test_recorded_visits_of_one_visitor_are_joined(spark):
    """The first page is that of the lowest id, though that hit is later; visit 9 is unknown."""
    hits = [(5, 0, 1, "/late-id"), (2, 1700, 2, None), (3, 3400, 1, "/c"), (4, 100, 9, "/d")]
    assert _rebuilt(spark, hits, [(1, 7), (2, 7)]) == [(7, 0, 3400, None, 3, 2)]


def test_crawler_timeline_stays_short(spark):
    """A crawler's hits every ten seconds for a day are one visit, put in order as 48 half hours."""
    hits = [(i, i, 1, "/a") for i in range(0, 86400, 10)]
    assert _rebuilt(spark, hits, [(1, 7)]) == [(7, 0, 86390, "/a", 8640, 1)]


def test_recorded_visits_that_come_back_count_once(spark):
    """Made-up hits of two visitors, whose recorded visits take turns for a day."""
    rng = random.Random(3)
    hits = [(i, rng.randrange(86400), rng.randrange(8), rng.choice(["/a", "/b", None])) for i in range(160)]
    expected = []
    for visitor in (0, 1):
        run = []
        for hit in [*sorted((h for h in hits if h[2] % 2 == visitor), key=lambda h: h[1]), (0, 10 ** 9, 0, "")]:
            if run and hit[1] - run[-1][1] > 1800:
                expected.append((visitor, run[0][1], run[-1][1], min(run)[3], len(run), len({h[2] for h in run})))
                run = []
            run.append(hit)
    assert any(row[5] < row[4] for row in expected)
    assert _rebuilt(spark, hits + hits[:20], [(visit, visit % 2) for visit in range(8)]) == sorted(
        expected, key=lambda row: row[:2])


def test_odd_rows(spark):
    """Hits without a time and visits without a visitor are left out. A visit listed twice has its
    hits counted twice, but is one recorded visit."""
    hits = spark.createDataFrame([(1, None, 1, "/a"), (2, NOON, 1, "/b"), (None, NOON, 1, "/c"), (3, NOON, 2, "/d"),
                                  (4, NOON, None, "/e"), (None, NOON, 3, "/f")], WEBSITE_PAGEVIEWS)
    sessions = spark.createDataFrame([(1, 7), (1, 7), (2, None), (None, 8), (3, 9)],
                                     "website_session_id long, user_id long")
    assert sorted(map(tuple, rebuilt_visits(hits, sessions).collect())) == [
        (7, NOON, NOON, "/b", 4, 1), (9, NOON, NOON, None, 1, 1)]


def test_five_shuffles(spark, capsys):
    """By visit and half hour, by visit (hits and visits), by visitor and half hour, by visitor."""
    hits = spark.createDataFrame([(1, NOON, 1, "/a")], WEBSITE_PAGEVIEWS)
    sessions = spark.createDataFrame([(1, 7)], "website_session_id long, user_id long")
    rebuilt_visits(hits, sessions).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 5
