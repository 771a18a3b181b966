"""What the shop did in the weeks around each product launch.

Every product has week borders of its own, a fixed distance into the calendar week. Instead of
comparing each visit with each product, visits are first counted by the minute of the week (and,
in a minute that holds a border, on either side of it). That leaves some ten thousand rows a
week, however many visits there are. Running totals over these split each week at each border.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import calendar as cal
from shoplens.functions.ratios import rounded_ratio
from shoplens.operators.sessions import REVENUE, SESSION, with_session_orders

_MINUTE = 60_000_000
_WEEK = 7 * 24 * 60 * _MINUTE
_MEASURES = ("sessions", "orders", "revenue")


def _week_and_rest(micros: F.Column) -> tuple[F.Column, F.Column]:
    """Calendar week (counted from 1970) of a time and how far into the week it lies."""
    rest = F.pmod(micros, F.lit(_WEEK))
    return ((micros - rest) / _WEEK).cast("int"), rest


def product_launch_impact(products: DataFrame, sessions: DataFrame,
                          orders: DataFrame) -> DataFrame:
    """Visits, orders, conversion and revenue per visit by product and week from its launch.

    Week 0 starts exactly at the launch and lasts 168 hours; weeks before it are negative.
    All visits count for every product. Orders count in the week of their visit.
    """
    week, border = _week_and_rest(cal.wall_micros("created_at"))
    launches = products.select("product_id", "product_name", week.alias("launch_week"),
                               border.alias("border"))
    # At most one row per minute of a week.
    borders = launches.groupBy(F.floor(F.col("border") / _MINUTE).alias("minute")).agg(
        F.collect_set("border").alias("borders"))

    week, rest = _week_and_rest(cal.wall_micros("created_at"))
    visits = with_session_orders(
        sessions.select(SESSION, week.alias("week"), rest.alias("rest")), orders)
    passed = F.array_max(F.filter("borders", lambda b: b <= F.col("rest")))
    parts = (visits.withColumn("minute", F.floor(F.col("rest") / _MINUTE))
             .join(F.broadcast(borders), "minute", "left")
             .groupBy("week", F.coalesce(passed, F.col("minute") * _MINUTE).alias("start"))
             .agg(F.count(F.lit(1)).alias("sessions"), F.sum("n_orders").alias("orders"),
                  F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("revenue")))

    # Per week, one marker for each product's border among the counted parts of the week.
    part = F.struct("start", F.lit(1).alias("is_part"), *_MEASURES,
                    F.lit(None).cast("bigint").alias("product_id"))
    nothing = [F.lit(0).cast("bigint").alias("sessions"), F.lit(0).cast("bigint").alias("orders"),
               F.lit(0).cast(REVENUE).alias("revenue")]
    markers = launches.select(F.collect_list(F.struct(
        F.col("border").alias("start"), F.lit(0).alias("is_part"), *nothing,
        "product_id"))).scalar()
    rows = (parts.groupBy("week").agg(F.collect_list(part).alias("parts"))
            .select("week", F.inline(F.concat("parts", markers))))
    in_week = Window.partitionBy("week")
    so_far = in_week.orderBy("start", "is_part").rowsBetween(Window.unboundedPreceding, 0)
    split = rows.select("week", "product_id",
                        *[F.sum(m).over(so_far).alias(f"{m}_before") for m in _MEASURES],
                        *[F.sum(m).over(in_week).alias(f"{m}_all") for m in _MEASURES])
    halves = F.array(
        F.struct((F.col("week") - 1).alias("start_week"),
                 *[F.col(f"{m}_before").alias(m) for m in _MEASURES]),
        F.struct(F.col("week").alias("start_week"),
                 *[(F.col(f"{m}_all") - F.col(f"{m}_before")).alias(m) for m in _MEASURES]))
    weekly = (split.where("product_id IS NOT NULL").select("product_id", F.inline(halves))
              .groupBy("product_id", "start_week")
              .agg(*[F.sum(m).alias(m) for m in _MEASURES]).where("sessions > 0"))

    revenue = F.when(F.col("orders") > 0, F.col("revenue")).cast(REVENUE)
    return (weekly.join(launches, "product_id")
            .withColumn("revenue", revenue)
            .select("product_id", "product_name",
                    (F.col("start_week") - F.col("launch_week")).alias("week_offset"),
                    *[F.col(m).cast("bigint") for m in ("sessions", "orders")], "revenue",
                    rounded_ratio("orders", "sessions", 2, factor=100).alias("conversion_pct"),
                    rounded_ratio("revenue", "sessions", 2, num_scale=2, precision=22)
                    .alias("revenue_per_session")))
