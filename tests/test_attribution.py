"""First-touch revenue and time on site on small made-up rows, checked by hand."""

from __future__ import annotations

import datetime as dt
import decimal

from shoplens.plans import conversion, landing
from shoplens.sources.schemas import SHOP_ORDERS, WEBSITE_PAGEVIEWS, WEBSITE_SESSIONS

D = decimal.Decimal


def _visit(sid, at, user, source):
    return (sid, at, user, 0, source, "camp", None, "desktop", None)


def test_first_touch_takes_earliest_visit_then_smaller_id(spark):
    day = dt.datetime(2014, 1, 2)
    sessions = spark.createDataFrame([
        _visit(1, None, 1, "a"), _visit(3, day, 1, "b"), _visit(2, day, 1, "c"),
        _visit(4, None, 2, "a"), _visit(5, day, None, "z"),
    ], WEBSITE_SESSIONS)
    orders = spark.createDataFrame([
        (10, day, 3, 1, 1, 1, D("10.00"), D("1.00")),
        (11, day, 1, 1, 1, 1, D("20.00"), D("2.00")),
        (12, day, 9, 3, 1, 1, D("99.00"), D("9.00")),
        (13, day, 5, None, 1, 1, D("50.00"), D("5.00")),
    ], SHOP_ORDERS)
    got = {r["utm_source"]: r for r in
           conversion.channel_first_touch_revenue(sessions, orders).collect()}
    assert set(got) == {"a", "c"}
    assert (got["c"]["visitors"], got["c"]["buyers"], got["c"]["orders"]) == (1, 1, 2)
    assert got["c"]["revenue_usd"] == D("30.00")
    assert (got["a"]["visitors"], got["a"]["buyers"], got["a"]["revenue_usd"]) == (1, 0, D("0.00"))
    assert got["a"]["buyer_pct"] == D("0.00")


def test_time_on_site_whole_seconds_and_untimed_visits(spark):
    t = dt.datetime(2014, 1, 2, 10, 0, 0)
    hits = spark.createDataFrame([
        (1, t, 1, "/home"), (2, t + dt.timedelta(seconds=90.5), 1, "/products"),
        (3, t, 2, "/home"),
        (4, None, 3, "/home"),
        (5, t, 4, "/home"), (6, t + dt.timedelta(seconds=11), 4, "/cart"),
    ], WEBSITE_PAGEVIEWS)
    sessions = spark.createDataFrame([_visit(s, t, 1, "a") for s in (1, 2, 3, 4)],
                                     WEBSITE_SESSIONS)
    [row] = landing.session_duration_by_landing_page(sessions, hits).collect()
    assert (row["landing_page"], row["sessions"]) == ("/home", 4)
    assert row["median_seconds"] == 11.0
    assert row["avg_seconds"] == D("33.67")
    assert row["max_seconds"] == 90
