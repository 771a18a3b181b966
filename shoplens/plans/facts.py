"""The per-visit fact table: one wide row per visit for downstream analysis.

It joins the visit's channel, its first page, depth, bounce, checkout reach
and orders. Hits are de-duplicated and reduced to one row per visit, orders to
one row per visit, and both are joined to the visits on the visit id; the two
joins share the same key, so Spark shuffles each input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import calendar as cal
from shoplens.operators.funnel import CART, THANK_YOU
from shoplens.operators.sessions import (PAGEVIEW, REVENUE, SESSION, URL, distinct_hits,
                                         session_rollup, with_session_orders)

FACT_COLUMNS = ["website_session_id", "created_at", "utm_source", "utm_campaign",
                "http_referer", "device_type", "landing_page", "pageviews", "is_bounce",
                "reached_cart", "reached_thankyou", "n_orders", "revenue"]


def session_facts(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per visit; visits without hits have 0 hits and NULL landing page."""
    hits = distinct_hits(pageviews, SESSION, PAGEVIEW, URL)
    rolled = session_rollup(hits, {"cart": (CART,), "thankyou": (THANK_YOU,)}).select(
        SESSION, "landing_page", "pageviews", F.col("saw_cart").alias("reached_cart"),
        F.col("saw_thankyou").alias("reached_thankyou"))
    visits = sessions.select(SESSION, "created_at", "utm_source", "utm_campaign",
                             "http_referer", "device_type")
    joined = with_session_orders(visits.join(rolled, SESSION, "left"), orders)
    pageviews_col = F.coalesce(F.col("pageviews"), F.lit(0)).cast("bigint")
    return joined.select(
        SESSION, "created_at", "utm_source", "utm_campaign", "http_referer", "device_type",
        "landing_page", pageviews_col.alias("pageviews"),
        (pageviews_col == 1).cast("int").alias("is_bounce"),
        F.coalesce(F.col("reached_cart"), F.lit(0)).cast("int").alias("reached_cart"),
        F.coalesce(F.col("reached_thankyou"), F.lit(0)).cast("int").alias("reached_thankyou"),
        F.col("n_orders").cast("bigint").alias("n_orders"),
        F.col("revenue").cast(REVENUE).alias("revenue"))


def fact_month(df: DataFrame) -> F.Column:
    """Storage partition of a fact row: the first day of its visit's month."""
    return cal.month_start(df["created_at"])
