"""Sharing an order's revenue among all visits that led up to it.

Pairing every order with every earlier visit of its buyer would grow with the square of a
visitor's history. Running totals over the visitor's timeline give the same credits: going
forward, each order learns how many visits came before it; going backward, each visit
collects the shares of all later orders. Timelines are cut into hours, so a visitor with a
large part of all visits is spread over many tasks; only hourly sums cross from one to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import calendar as cal
from shoplens.operators.spread import spread

CHANNEL = ("utm_source", "utm_campaign", "http_referer")
_AT = ("user_id", "hour")


def multi_touch_revenue(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per channel: orders that it touched, and its share of orders and revenue.

    A touch is any visit of the buyer up to the time of the order. An order with n touches
    gives each 1/n of itself and of its price. Orders without a touch are left out; channels
    without credit have zeros.
    """
    visits = sessions.select("user_id", "created_at", *CHANNEL, F.lit(0).alias("is_order"))
    bought = orders.select("user_id", "created_at", "price_usd", F.lit(1).alias("is_order"))
    events = (visits.unionByName(bought, allowMissingColumns=True)
              .withColumn("hour", cal.hour_index("created_at")))

    rows = events.count()

    up_to_now = Window.rowsBetween(Window.unboundedPreceding, 0)
    hours_before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1)
    before = (events.groupBy(*_AT).agg(F.sum(1 - F.col("is_order")).alias("visits"))
              .select(*_AT, F.coalesce(F.sum("visits").over(hours_before), F.lit(0))
                      .alias("visits_before")))
    # At equal times, visits come before orders.
    forward = up_to_now.partitionBy(*_AT).orderBy("created_at", "is_order")
    touches = F.col("visits_before") + F.sum(1 - F.col("is_order")).over(forward)
    counted = (F.col("is_order") == 1) & (F.col("touches") > 0)
    shared = (spread(events, rows, *_AT).join(before, list(_AT)).withColumn("touches", touches)
              .select(*_AT, *CHANNEL, "is_order", "created_at",
                      F.when(counted, 1).otherwise(0).alias("orders"),
                      F.when(counted, 1 / F.col("touches")).otherwise(0.0).alias("share"),
                      F.when(counted, F.col("price_usd").cast("double") / F.col("touches"))
                      .otherwise(0.0).alias("revenue")))

    measures = ("orders", "share", "revenue")
    backward = up_to_now.partitionBy(*_AT).orderBy(F.desc("created_at"), F.desc("is_order"))
    # A visit's row collects what later orders of its hour give it; an order's row keeps its own.
    collected = shared.select(*_AT, *CHANNEL, "is_order", *[
        F.when(F.col("is_order") == 0, F.sum(m).over(backward)).otherwise(F.col(m)).alias(m)
        for m in measures])
    hourly = collected.groupBy(*_AT, "is_order", *CHANNEL).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("share").alias("share"),
        F.sum("revenue").alias("revenue"),
        F.when(F.col("is_order") == 0, F.max("orders")).otherwise(F.sum("orders")).alias("orders"))
    hourly = spread(hourly, rows, "user_id")
    later_hours = Window.partitionBy("user_id").orderBy(F.desc("hour")).rangeBetween(
        Window.unboundedPreceding, -1)
    later = {m: F.coalesce(F.sum(F.when(F.col("is_order") == 1, F.col(m))).over(later_hours),
                           F.lit(0)) for m in measures}
    credited = hourly.select(
        "user_id", "is_order", *CHANNEL, (F.col("orders") + later["orders"]).alias("orders"),
        *[(F.col(m) + F.col("visits") * later[m]).alias(m) for m in ("share", "revenue")])
    # A visitor's first visit from a channel sees all orders that the channel touched.
    per_visitor = credited.where("is_order = 0").groupBy("user_id", *CHANNEL).agg(
        F.max("orders").alias("orders"), F.sum("share").alias("share"),
        F.sum("revenue").alias("revenue"))
    return per_visitor.groupBy(*CHANNEL).agg(
        F.sum("orders").cast("bigint").alias("touched_orders"),
        F.sum("share").alias("credited_orders"), F.sum("revenue").alias("credited_revenue"))
