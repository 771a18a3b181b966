"""Hand-checked results on a tiny shop built inside the test.

All rows below are made up for the test; they exercise the cases that are
easy to get wrong: two orders in one visit, a reload versus a bounce, an
exactly repeated single hit, a NULL first URL, a visit without hits, an
order of an unknown visit and a segment that differs from the landing page.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.plans import sales
from shoplens.operators.sessions import session_entry, session_orders
from shoplens.plans import conversion, funnel, landing, traffic
from shoplens.sources.schemas import SHOP_ORDERS, WEBSITE_PAGEVIEWS, WEBSITE_SESSIONS


def ts(day, hour=0):
    return dt.datetime(2023, 1, day, hour)


# (visit id, day, source, campaign, referer, device)
VISITS = [
    (1, 5, "search_a", "nonbrand", "a.example", "desktop"),
    (2, 6, "search_a", "nonbrand", "a.example", "mobile"),
    (3, 7, "search_b", "nonbrand", "b.example", "desktop"),
    (4, 8, "search_b", "nonbrand", "b.example", "desktop"),
    (5, 9, None, None, None, "desktop"),
    (6, 10, None, None, None, "mobile"),
    (7, 11, None, None, "a.example", "desktop"),
    (8, 12, "search_a", "brand", "a.example", None),
]
# visit id -> URLs in hit order; visit 6 has one hit delivered twice
HITS = {
    1: ["/home", "/products", "/the-velvet-otter", "/cart", "/shipping", "/billing", "/thank-you"],
    2: ["/lander-1"],
    3: ["/lander-1", "/home", "/the-cloud-lamb", "/billing", "/billing-2", "/thank-you"],
    4: ["/lander-2", "/lander-2"],
    5: ["/products"],
    6: ["/lander-3"],
    8: [None, "/home"],
}
ORDERS = [(101, 1, "49.99"), (102, 1, "59.99"), (103, 3, "99.98"), (104, 99, "10.00")]


@pytest.fixture(scope="module")
def shop(spark):
    sessions = spark.createDataFrame(
        [(i, ts(d), 1000 + i, 0, s, c, None, dev, r) for i, d, s, c, r, dev in VISITS],
        WEBSITE_SESSIONS)
    rows, next_id = [], 1
    for visit, urls in HITS.items():
        day = next(d for i, d, *_ in VISITS if i == visit)
        for k, url in enumerate(urls):
            rows.append((next_id, ts(day, k), visit, url))
            next_id += 1
    rows.append(next(r for r in rows if r[2] == 6))
    pageviews = spark.createDataFrame(rows, WEBSITE_PAGEVIEWS)
    orders = spark.createDataFrame(
        [(o, ts(5, 3), v, 1000 + v, 1, 1, Decimal(p), Decimal("1.00")) for o, v, p in ORDERS],
        SHOP_ORDERS)
    return sessions, pageviews, orders


def test_session_orders(shop):
    sessions, _, orders = shop
    got = {r[0]: (r[1], r[2]) for r in session_orders(sessions, orders).collect()}
    assert got[1] == (2, Decimal("109.98"))
    assert got[2] == (0, None)
    assert 99 not in got and len(got) == len(VISITS)


def test_session_entry(shop):
    _, pageviews, _ = shop
    got = {r.website_session_id: r for r in session_entry(pageviews).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 8}
    assert (got[2].pageviews, got[2].is_bounce) == (1, 1)
    assert (got[4].pageviews, got[4].is_bounce) == (2, 0)
    assert (got[6].pageviews, got[6].is_bounce) == (2, 0)
    assert got[8].landing_page is None
    assert got[3].landing_page == "/lander-1"


def test_landing_page_bounce(shop):
    _, pageviews, orders = shop
    got = {r.landing_page: tuple(r[1:]) for r in
           landing.landing_page_bounce(pageviews, orders).collect()}
    assert got["/lander-1"] == (2, 1, 1, Decimal("50.00"))
    assert got["/home"] == (1, 2, 0, Decimal("0.00"))
    assert got["/lander-3"] == (1, 0, 0, Decimal("0.00"))
    assert got[None] == (1, 0, 0, Decimal("0.00"))


def test_weekly_bounce_counts_repeated_hit_once(shop):
    _, pageviews, _ = shop
    got = {r.landing_page: (r.sessions, r.bounces) for r in
           landing.landing_page_weekly_bounce(pageviews).collect()}
    assert got["/lander-3"] == (1, 1)
    assert got["/lander-2"] == (1, 0)


def test_conversion_funnel_segments(shop):
    _, pageviews, _ = shop
    got = {r.landing_segment: r.asDict() for r in funnel.conversion_funnel(pageviews).collect()}
    assert got["saw_homepage"]["total_sessions"] == 3
    assert got["saw_homepage"]["sessions_saw_billing"] == 2
    assert got["saw_homepage"]["sessions_saw_product_2"] == 1
    assert got["saw_lander_1"]["total_sessions"] == 1
    assert got["other"]["total_sessions"] == 1
    assert got["other"]["sessions_saw_products"] == 1
    assert sum(v["total_sessions"] for v in got.values()) == 7


def test_monthly_conversion_ignores_unknown_visits(shop):
    sessions, _, orders = shop
    (row,) = conversion.monthly_conversion(sessions, orders).collect()
    assert (row.month_name, row.total_sessions, row.total_orders) == ("January", 8, 3)
    assert row.conversion_rate == Decimal("37.50")


def test_channel_trend_counts_visit_per_order(shop):
    sessions, _, orders = shop
    got = {(r.utm_source, r.device_type): (r.session_count, r.orders_placed) for r in
           traffic.monthly_channel_device_trend(sessions, orders).collect()}
    assert got[("search_a", "desktop")] == (2, 2)
    assert got[("search_a", None)] == (1, 0)


def test_funnel_dropoff_is_cumulative(shop):
    _, pageviews, _ = shop
    got = [(r.stage, r.sessions, r.pct_lost) for r in funnel.funnel_dropoff(pageviews).collect()]
    assert got == [("products", 2, None), ("product_page", 1, Decimal("50.00")),
                   ("cart", 1, Decimal("0.00")), ("shipping", 1, Decimal("0.00")),
                   ("billing", 1, Decimal("0.00")), ("thankyou", 1, Decimal("0.00"))]


def test_refund_lag_does_not_depend_on_the_time_zone(spark):
    """Made-up refund two wall-clock days after its line, across a clock change."""
    items = spark.sql("SELECT 1L order_item_id, 1L product_id, TIMESTAMP_NTZ'2024-03-09 12:00:00' created_at")
    refunds = spark.sql("SELECT 1L order_item_refund_id, 1L order_item_id, "
                        "TIMESTAMP_NTZ'2024-03-11 12:00:00' created_at")
    products = spark.sql("SELECT 1L product_id, 'Otter' product_name")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row, = sales.refund_lag_by_product(refunds, items, products).collect()
            assert row.max_lag_days == 2.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
