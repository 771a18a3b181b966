"""Rebuild and store the fourteen core shop reports from one read of the inputs.

Each raw table is scanned once. The scans feed three shared, checkpointed
frames (written to the cluster's checkpoint folder, so they survive executor
loss and cut the lineage):

* ``visits``  - one row per visit with its channel, device and order totals;
* ``entries`` - one row per visit seen in page hits with its landing page,
  bounce flag, funnel page flags and order totals;
* the order lines, refunds and products the sales reports need.

All fourteen reports are derived from these frames, so they describe the same
state of the inputs. Every report is stored as a table whose version is a
fingerprint of the input files: a rerun on unchanged input finds the finished
reports and skips them, a restart after a stop writes only the missing ones,
and readers see each report through a view that points at a complete copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.funnel import SHOP_FUNNEL
from shoplens.operators.sessions import SESSION, order_totals, session_rollup, with_session_orders
from shoplens.plans import conversion, funnel, landing, sales, traffic
from shoplens.session import checkpoint_dir
from shoplens.sources.store import complete_path, input_fingerprint, publish_view, store_table
from shoplens.sources.tables import ShopTables, table_path

REPORT_NAMES = (
    "monthly_sales", "product_sales", "product_refunds", "monthly_traffic_rank",
    "monthly_channel_device_trend", "top_channel_frequency", "monthly_conversion",
    "quarterly_conversion_change", "quarterly_revenue_efficiency", "quarterly_channel_orders",
    "quarterly_channel_conversion", "landing_page_bounce", "landing_page_revenue",
    "conversion_funnel",
)

_INPUTS = ("website_sessions", "website_pageviews", "shop_orders", "order_items",
           "order_item_refunds", "products")


def shared_frames(tables: ShopTables) -> dict[str, DataFrame]:
    """The checkpointed frames every report is derived from."""
    spark = tables.spark
    checkpoint_dir(spark)
    totals = order_totals(tables.orders).checkpoint()
    visits = with_session_orders(
        tables.sessions.select(SESSION, "created_at", "utm_source", "utm_campaign",
                               "http_referer", "device_type"), totals).checkpoint()
    entries = with_session_orders(
        session_rollup(tables.pageviews, SHOP_FUNNEL.page_sets()), totals).checkpoint()
    items = tables.items.select("order_item_id", "created_at", "order_id", "product_id",
                                "price_usd", "cogs_usd").checkpoint()
    refunds = tables.refunds.select("order_item_id", "refund_amount_usd").checkpoint()
    products = tables.products.select("product_id", "product_name").checkpoint()
    return {"visits": visits, "entries": entries, "items": items, "refunds": refunds,
            "products": products, "orders": totals}


def report_builders(frames: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    v, e, o = frames["visits"], frames["entries"], frames["orders"]
    i, r, p = frames["items"], frames["refunds"], frames["products"]
    return {
        "monthly_sales": lambda: sales.monthly_sales(i),
        "product_sales": lambda: sales.product_sales(i, p),
        "product_refunds": lambda: sales.product_refunds(r, i, p),
        "monthly_traffic_rank": lambda: traffic.monthly_traffic_rank(v),
        "monthly_channel_device_trend": lambda: traffic.monthly_channel_device_trend(v, o),
        "top_channel_frequency": lambda: traffic.top_channel_frequency(v),
        "monthly_conversion": lambda: conversion.monthly_conversion(v, o),
        "quarterly_conversion_change": lambda: conversion.quarterly_conversion_change(v, o),
        "quarterly_revenue_efficiency": lambda: conversion.quarterly_revenue_efficiency(v, o),
        "quarterly_channel_orders": lambda: conversion.quarterly_channel_orders(v, o),
        "quarterly_channel_conversion": lambda: conversion.quarterly_channel_conversion(v, o),
        "landing_page_bounce": lambda: landing.landing_page_bounce(e, o),
        "landing_page_revenue": lambda: landing.landing_page_revenue(e, o),
        "conversion_funnel": lambda: funnel.conversion_funnel(e),
    }


def refresh_report_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store the fourteen reports under ``out_dir`` and return
    ``(report_name, row_count)`` per report."""
    version = input_fingerprint(spark, [table_path(data_dir, n) for n in _INPUTS])
    pending = [n for n in REPORT_NAMES if complete_path(spark, out_dir, n, version) is None]
    if pending:
        builders = report_builders(shared_frames(ShopTables(spark, data_dir)))
        for name in pending:
            store_table(builders[name](), out_dir, name, version)
    counts = []
    for name in REPORT_NAMES:
        path = complete_path(spark, out_dir, name, version)
        publish_view(spark, name, path)
        counts.append(spark.read.parquet(path).select(
            F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("row_count")))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
