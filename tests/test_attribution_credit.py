"""Revenue shared among earlier visits, and weeks counted from product launches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.plans.attribution import multi_touch_revenue
from shoplens.plans.launches import product_launch_impact
from shoplens.sources.schemas import PRODUCTS, SHOP_ORDERS, WEBSITE_SESSIONS

NOON = dt.datetime(2022, 5, 4, 12)


def visit(i: int, hours: float, source: str | None, user: int = 1) -> tuple:
    return (i, NOON + dt.timedelta(hours=hours), user, 0, source, None, None, "mobile", None)


def order(i: int, hours: float, price: int, user: int = 1, visit_id: int = 0) -> tuple:
    return (i, NOON + dt.timedelta(hours=hours), visit_id, user, 1, 1,
            Decimal(price), Decimal(0))


def test_each_earlier_visit_gets_an_equal_share(spark):
    """Made-up visitor: a visit at the order's own time counts, later ones and other users don't."""
    visits = [visit(1, 0, "a"), visit(2, 5, "b"), visit(3, 5, "b"), visit(4, 30, "c"),
              visit(5, 0, "d", user=2)]
    orders = [order(1, 5, 90), order(2, 40, 40), order(3, -1, 1000), order(4, 9, 1000, user=3)]
    got = multi_touch_revenue(spark.createDataFrame(visits, WEBSITE_SESSIONS),
                              spark.createDataFrame(orders, SHOP_ORDERS)).collect()
    rows = {row.utm_source: row[3:] for row in got}
    assert rows["a"] == (2, pytest.approx(1 / 3 + 1 / 4), pytest.approx(30 + 10))
    assert rows["b"] == (2, pytest.approx(2 / 3 + 2 / 4), pytest.approx(60 + 20))
    assert rows["c"] == (1, pytest.approx(1 / 4), pytest.approx(10))
    assert rows["d"] == (0, 0, 0)


def test_a_visitor_with_most_visits_is_spread_over_tasks(spark):
    """Made-up crawler: its rows are dealt by hour, so no task gets more than a few of them."""
    hits = spark.range(20_000).select(
        F.col("id").alias("website_session_id"),
        F.expr("TIMESTAMP_NTZ'2022-01-01 00:00:00' + make_dt_interval(0, 0, id, 0)")
        .alias("created_at"), F.lit(1).cast("long").alias("user_id"),
        F.lit(0).alias("is_repeat_session"), F.lit("a").alias("utm_source"),
        *[F.lit(None).cast("string").alias(c) for c in
          ("utm_campaign", "utm_content", "device_type", "http_referer")])
    orders = spark.createDataFrame([order(1, 24 * 400, 50)], SHOP_ORDERS)
    result = multi_touch_revenue(hits, orders)
    assert [tuple(r)[3:] for r in result.collect()] == [(1, pytest.approx(1), pytest.approx(50))]
    plan = result._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "created_at" in line]
    assert windows and all("hour#" in line for line in windows)


def test_weeks_start_exactly_at_the_launch(spark):
    """Made-up launches in the same minute of the week, one of them years later."""
    second, week = dt.timedelta(seconds=1), dt.timedelta(days=7)
    products = [(1, NOON + 10 * second, "one"), (2, NOON + 20 * second + 100 * week, "two")]
    times = [NOON + 10 * second, NOON + 10 * second - dt.timedelta(microseconds=1),
             NOON + 15 * second, NOON + 20 * second, NOON + 10 * second + week, NOON - 60 * second]
    visits = [(i, at, 1, 0, None, None, None, None, None) for i, at in enumerate(times)]
    orders = [order(1, 0, 30, visit_id=2), order(2, 0, 20, visit_id=2), order(3, 0, 9, visit_id=99)]
    got = product_launch_impact(spark.createDataFrame(products, PRODUCTS),
                                spark.createDataFrame(visits, WEBSITE_SESSIONS),
                                spark.createDataFrame(orders, SHOP_ORDERS)).collect()
    rows = {(r.product_id, r.week_offset): (r.sessions, r.orders, r.revenue) for r in got}
    assert rows == {(1, -1): (2, 0, None), (1, 0): (3, 2, 50), (1, 1): (1, 0, None),
                    (2, -101): (4, 2, 50), (2, -100): (2, 0, None)}
