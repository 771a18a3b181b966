"""Reports over a few rows, made up for the tests, whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.plans import conversion, sales, traffic
from shoplens.sources.schemas import (
    ORDER_ITEM_REFUNDS, ORDER_ITEMS, PRODUCTS, SHOP_ORDERS, WEBSITE_SESSIONS)


def rows(df):
    return [tuple(str(x) if isinstance(x, Decimal) else x for x in row) for row in df.collect()]


def visits(spark, *found):
    """Visits from (id, time, visitor, source, campaign, device)."""
    return spark.createDataFrame(
        [(i, at, user, 0, source, campaign, None, device, None)
         for i, at, user, source, campaign, device in found], WEBSITE_SESSIONS)


def orders(spark, *found):
    """Orders from (id, time, visit, buyer); each is worth 20.00."""
    return spark.createDataFrame(
        [(i, at, visit, user, 1, 1, Decimal("20.00"), Decimal("5.00")) for i, at, visit, user in found],
        SHOP_ORDERS)


@pytest.fixture(scope="module")
def shop(spark):
    """An order of two lines, one of a line, one of an unlisted product; a refund sent twice."""
    day = dt.datetime
    lines = [(1, day(2023, 1, 5), 1, 1, 1, "50.00", "20.00"), (2, day(2023, 1, 5), 1, 2, 0, "30.00", "10.00"),
             (3, day(2023, 2, 7), 2, 1, 1, "50.00", "20.00"), (4, day(2024, 1, 9), 3, 99, 1, "10.00", "4.00")]
    refunds = [(1, day(2023, 2, 1), 1, 1, "50.00")] * 2 + [(2, day(2023, 2, 2), 1, 2, "5.00")]
    return (spark.createDataFrame([(*x[:5], *map(Decimal, x[5:])) for x in lines], ORDER_ITEMS),
            spark.createDataFrame([(*x[:4], Decimal(x[4])) for x in refunds], ORDER_ITEM_REFUNDS),
            spark.createDataFrame([(1, day(2022, 1, 1), "Otter"), (2, day(2022, 1, 1), "Lamb"),
                                   (3, day(2022, 1, 1), "Never sold")], PRODUCTS))


def test_sales_by_month_and_year(shop):
    items, _, _ = shop
    assert sorted(rows(sales.monthly_sales(items))) == [
        (2023, 1, 1, "80.00", "50.00"), (2023, 2, 1, "50.00", "30.00"), (2024, 1, 1, "10.00", "6.00")]
    assert rows(sales.yearly_sales_rank(items)) == [
        (2023, "130.00", "80.00", 1, 1), (2024, "10.00", "6.00", 2, 2)]


def test_sales_by_product_in_order_of_profit(shop):
    items, _, products = shop
    assert rows(sales.product_sales(items, products)) == [
        (1, "Otter", 2, "100.00", "60.00", "50.000000"), (2, "Lamb", 1, "30.00", "20.00", "30.000000")]
    assert rows(sales.top_products(items, products, k=1)) == [(1, 1, "Otter", "100.00", "60.00")]


def test_refunds_sent_twice(shop):
    """The plain total counts every row, the refund rate counts repeats once."""
    items, refunds, products = shop
    assert rows(sales.product_refunds(refunds, items, products)) == [
        (1, "Otter", "100.00"), (2, "Lamb", "5.00")]
    rate = sales.product_refund_rate(refunds, items, products)
    assert sorted(rows(rate.select("product_id", "lines", "refunded_lines", "refunded_amount"))) == [
        (1, 2, 1, "50.00"), (2, 1, 1, "5.00")]


def test_repeat_purchases(spark):
    """Day 30 still counts; a repeated row and orders without a buyer are no second purchase."""
    start = dt.datetime(2023, 1, 1)
    found = [(1, 0, 1), (2, 30, 1), (3, 31, 1), (4, 0, 2), (5, 74, 2), (6, 3, 3), (6, 3, 3),
             (7, 4, None), (8, 5, None)]
    result = sales.repeat_purchase_rate(orders(
        spark, *[(i, start + dt.timedelta(days), None, user) for i, days, user in found]))
    assert rows(result) == [(2023, 1, 4, 1, 1, 2, "25.00", "25.00", "50.00")]


def test_conversion_drivers_across_a_quarter_without_visits(spark):
    """One group converts better, one ends and one begins; a visit without a time counts nowhere."""
    first, third = dt.datetime(2023, 2, 1), dt.datetime(2023, 8, 1)
    sessions = visits(spark, (1, first, 1, "a", None, "desktop"), (2, first, 2, "a", None, "desktop"),
                      (3, first, 3, "b", None, "desktop"), (4, first, 4, "b", None, "desktop"),
                      (5, third, 5, "a", None, "desktop"), (6, third, 6, None, None, None),
                      (7, None, 7, "a", None, "desktop"))
    result = conversion.conversion_change_drivers(sessions, orders(
        spark, (1, first, 1, 1), (2, third, 5, 5), (3, None, 7, 7)))
    assert rows(result) == [
        (2023, 3, None, None, 1, 0, 0, 0, -0.1875, 0.0),
        (2023, 3, "a", "desktop", 1, 1, 2, 1, 0.0, 0.25),
        (2023, 3, "b", "desktop", 0, 0, 2, 0, 0.1875, 0.0)]


def test_visitor_cohorts(spark):
    day = dt.datetime
    sessions = visits(spark, *[(i, at, user, None, None, None) for i, at, user in (
        (1, day(2023, 1, 5), 1), (2, day(2023, 1, 20), 1), (3, day(2023, 3, 2), 1), (4, day(2023, 1, 7), 2))])
    january = dt.date(2023, 1, 1)
    assert rows(conversion.visitor_cohorts(sessions, orders(spark, (1, day(2023, 3, 2), 3, 1)))) == [
        (january, 0, 2, "100.00", 3, 0, None), (january, 2, 1, "50.00", 1, 1, "20.00")]


def test_busiest_groups_and_campaign_shares(spark):
    """Two groups tie for the first rank and both stay."""
    at = dt.datetime(2023, 1, 5)
    sessions = visits(spark, *[(i, at, i, source, campaign, "mobile") for i, (source, campaign) in enumerate(
        [("a", "x"), ("a", "x"), ("b", "x"), ("b", "x"), (None, None)], 1)])
    top = traffic.monthly_top_channel_devices(sessions, orders(spark), k=1)
    assert sorted(rows(top.select("utm_source", "session_count", "traffic_rank"))) == [("a", 2, 1), ("b", 2, 1)]
    assert rows(traffic.session_share_by_campaign(sessions)) == [("x", 4, "80.00"), (None, 1, "20.00")]
