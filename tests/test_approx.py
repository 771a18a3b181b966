"""Approximate reports stay within their stated tolerances of the exact values."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.sources import ShopTables

from .conftest import scale_dir


def _share_ok(values, v, q):
    below = sum(1 for x in values if x < v) / len(values)
    at_most = sum(1 for x in values if x <= v) / len(values)
    return below <= q + 0.01 and at_most >= q - 0.01


def test_unique_visitors_within_two_percent(spark):
    t = ShopTables(spark, scale_dir("sf0.1"))
    exact = {(r.y, r.m): r.n for r in t.sessions.groupBy(
        F.year("created_at").alias("y"), F.month("created_at").alias("m"))
        .agg(F.count_distinct("user_id").alias("n")).collect()}
    for row in jobs.approx_monthly_unique_visitors(spark, scale_dir("sf0.1")).collect():
        truth = exact[(row.year, row.month)]
        assert abs(row.unique_visitors - truth) <= 0.02 * truth


def test_order_value_quantiles_within_rank_error(spark):
    orders = ShopTables(spark, scale_dir("sf0.01")).orders.toPandas()
    orders["year"] = orders.created_at.dt.year
    orders["quarter"] = orders.created_at.dt.quarter
    for row in jobs.approx_order_value_quantiles(spark, scale_dir("sf0.01")).collect():
        values = [float(v) for v in orders[(orders.year == row.year)
                                           & (orders.quarter == row.quarter)].price_usd]
        assert row.orders == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _share_ok(values, v, q)


def test_session_depth_quantiles_within_rank_error(spark):
    hits = ShopTables(spark, scale_dir("sf0.01")).pageviews.distinct().toPandas()
    first = hits.sort_values("website_pageview_id").groupby("website_session_id").head(1)
    depth = hits.groupby("website_session_id").website_pageview_id.nunique()
    landing = first.set_index("website_session_id").pageview_url
    for row in jobs.approx_session_depth_quantiles(spark, scale_dir("sf0.01")).collect():
        ids = landing[landing.isna()].index if row.landing_page is None else \
            landing[landing == row.landing_page].index
        values = depth.loc[ids].tolist()
        assert row.sessions == len(values)
        assert _share_ok(values, row.median_depth, 0.5)
        assert _share_ok(values, row.p95_depth, 0.95)


def test_top_urls_are_the_most_hit(spark):
    t = ShopTables(spark, scale_dir("sf0.01"))
    exact = (t.pageviews.where("pageview_url is not null").groupBy("pageview_url").count()
             .toPandas().sort_values("count", ascending=False))
    got = jobs.approx_top_urls(spark, scale_dir("sf0.01")).collect()
    assert len(got) == min(20, len(exact))
    twentieth = exact["count"].iloc[19]
    must = set(exact[exact["count"] > 1.01 * twentieth].pageview_url)
    assert must <= {r.pageview_url for r in got}
    counts = dict(zip(exact.pageview_url, exact["count"]))
    for row in got:
        assert abs(row.hits - counts[row.pageview_url]) <= 0.01 * counts[row.pageview_url]


def test_refund_lag_quantiles_within_rank_error(spark):
    t = ShopTables(spark, scale_dir("sf0.1"))
    refunds = t.refunds.select("order_item_refund_id", "order_item_id",
                               F.col("created_at").alias("refunded_at")).distinct().toPandas()
    items = t.items.select("order_item_id", "product_id", "created_at").toPandas()
    listed = set(r[0] for r in t.products.select("product_id").collect())
    joined = refunds.merge(items, on="order_item_id")
    joined = joined[joined.product_id.isin(listed)]
    micros = (joined.refunded_at - joined.created_at) // pd.Timedelta(microseconds=1)
    joined["lag"] = micros / 86_400_000_000
    joined["year"] = joined.created_at.dt.year
    joined["quarter"] = joined.created_at.dt.quarter
    got = jobs.refund_lag_by_product(spark, scale_dir("sf0.1")).collect()
    assert len(got) == joined.groupby(["product_id", "year", "quarter"]).ngroups
    for row in got:
        values = joined[(joined.product_id == row.product_id) & (joined.year == row.year)
                        & (joined.quarter == row.quarter)].lag.tolist()
        assert row.refunds == len(values)
        assert abs(row.max_lag_days - max(values)) < 1e-9
        assert _share_ok(values, row.median_lag_days, 0.5)
        assert _share_ok(values, row.p90_lag_days, 0.9)
