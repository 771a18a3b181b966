"""Declared schemas of the six shop tables.

Ids are ``bigint``, money is ``decimal(12,2)`` USD, times are
``timestamp_ntz`` (wall-clock, no zone) and text is kept exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

WEBSITE_SESSIONS = T.StructType([
    T.StructField("website_session_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("is_repeat_session", T.IntegerType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("utm_content", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("http_referer", T.StringType()),
])

WEBSITE_PAGEVIEWS = T.StructType([
    T.StructField("website_pageview_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("website_session_id", T.LongType()),
    T.StructField("pageview_url", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("website_session_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("primary_product_id", T.LongType()),
    T.StructField("items_purchased", T.IntegerType()),
    T.StructField("price_usd", MONEY),
    T.StructField("cogs_usd", MONEY),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("is_primary_item", T.IntegerType()),
    T.StructField("price_usd", MONEY),
    T.StructField("cogs_usd", MONEY),
])

ORDER_ITEM_REFUNDS = T.StructType([
    T.StructField("order_item_refund_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_item_id", T.LongType()),
    T.StructField("refund_amount_usd", MONEY),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("product_name", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "website_sessions": WEBSITE_SESSIONS,
    "website_pageviews": WEBSITE_PAGEVIEWS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_item_refunds": ORDER_ITEM_REFUNDS,
    "products": PRODUCTS,
}

TABLE_NAMES = tuple(SCHEMAS)
