"""Traffic reports: where visits come from and how the channels rank.

A channel is the triple (utm_source, utm_campaign, http_referer), compared
exactly; NULL is a value of its own, so organic and direct visits form groups.
Rankings run over the per-month aggregate, partitioned by month, never over
raw visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import calendar as cal
from shoplens.functions.ratios import rounded_ratio
from shoplens.operators.ranking import rank_within
from shoplens.operators.sessions import SESSION, carried_order_columns, with_session_orders

TS = "created_at"
CHANNEL = ["utm_source", "utm_campaign", "http_referer"]


def _month_keys() -> list[F.Column]:
    return [cal.year(TS).alias("year"), cal.month(TS).alias("month")]


def _month_name() -> F.Column:
    return cal.month_name(F.make_date("year", "month", F.lit(1))).alias("month_name")


def monthly_traffic_rank(sessions: DataFrame) -> DataFrame:
    """Visits per month and channel, ranked within the month (ties share a
    rank and leave gaps)."""
    counts = (sessions.groupBy(*_month_keys(), *CHANNEL)
              .agg(F.count(F.lit(1)).alias("session_count")))
    ranked = rank_within(counts, ["year", "month"], "session_count", name="channel_rank")
    return (ranked.select("year", "month", _month_name(), *CHANNEL, "session_count",
                          F.col("channel_rank").cast("int"))
            .orderBy("year", "month", "channel_rank"))


def monthly_channel_device_trend(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits and orders per month, channel and device.

    ``session_count`` counts a visit once per matched order and once if it has
    none (a visit with two orders counts twice); ``orders_placed`` counts
    distinct orders. Every channel is returned.
    """
    frame = sessions.select(SESSION, *_month_keys(), *CHANNEL, "device_type",
                            *carried_order_columns(sessions))
    per_visit = with_session_orders(frame, orders)
    agg = (per_visit.groupBy("year", "month", *CHANNEL, "device_type")
           .agg(F.sum(F.greatest(F.col("n_orders"), F.lit(1))).cast("bigint")
                .alias("session_count"),
                F.sum("n_orders").cast("bigint").alias("orders_placed")))
    return agg.select("year", "month", _month_name(), *CHANNEL, "device_type",
                      "session_count", "orders_placed")


def monthly_top_channel_devices(sessions: DataFrame, orders: DataFrame, k: int = 3) -> DataFrame:
    """The channel and device groups with the ``k`` largest visit counts of each month.

    Groups of equal counts share a rank and leave no gap, so a month can have more than
    ``k`` rows.
    """
    trend = monthly_channel_device_trend(sessions, orders)
    ranked = rank_within(trend, ["year", "month"], "session_count", method="dense_rank",
                         name="traffic_rank", k=k)
    return (ranked.withColumn("traffic_rank", F.col("traffic_rank").cast("int"))
            .orderBy("year", "month", "traffic_rank"))


def top_channel_frequency(sessions: DataFrame, k: int = 3) -> DataFrame:
    """Per channel, the number of months in which it ranked 1..k by visits."""
    counts = (sessions.groupBy(*_month_keys(), *CHANNEL)
              .agg(F.count(F.lit(1)).alias("session_count")))
    top = rank_within(counts, ["year", "month"], "session_count", k=k)
    return (top.groupBy(*CHANNEL).agg(F.count(F.lit(1)).alias("months_in_top"))
            .orderBy(F.desc("months_in_top"), *[F.asc_nulls_first(c) for c in CHANNEL]))


def session_share(sessions: DataFrame, dims: list[str], share_name: str = "share_pct") -> DataFrame:
    """Visits and percentage of all visits per value of ``dims``.

    The total is a scalar subquery: Spark computes it once and feeds it to
    every task as a constant, so the grouped result is never funnelled into a
    single partition, however many groups there are.
    """
    counts = sessions.groupBy(*dims).agg(F.count(F.lit(1)).alias("sessions"))
    total = sessions.select(F.count(F.lit(1))).scalar()
    return (counts.withColumn("_total", total)
            .select(*dims, "sessions",
                    rounded_ratio("sessions", "_total", 2, factor=100).alias(share_name)))


def session_share_by_device(sessions: DataFrame) -> DataFrame:
    """Visits and share of all visits per device type, exactly as stored."""
    return session_share(sessions, ["device_type"]).orderBy(F.desc("sessions"))


def session_share_by_source(sessions: DataFrame) -> DataFrame:
    """Visits and share of all visits per paid source, exactly as stored."""
    return session_share(sessions, ["utm_source"]).orderBy(F.desc("sessions"))


def session_share_by_campaign(sessions: DataFrame) -> DataFrame:
    """Visits and share of all visits per campaign, exactly as stored."""
    return session_share(sessions, ["utm_campaign"]).orderBy(F.desc("sessions"))


def channel_mix_by_quarter(sessions: DataFrame) -> DataFrame:
    """Share of each quarter's visits per paid source."""
    counts = (sessions.groupBy(cal.year(TS).alias("year"), cal.quarter(TS).alias("quarter"),
                               "utm_source")
              .agg(F.count(F.lit(1)).alias("sessions")))
    quarter_total = F.sum("sessions").over(Window.partitionBy("year", "quarter"))
    with_total = counts.withColumn("_quarter_total", quarter_total)
    return (with_total.select("year", "quarter", "utm_source", "sessions",
                              rounded_ratio("sessions", "_quarter_total", 2, factor=100)
                              .alias("share_pct"))
            .orderBy("year", "quarter", F.desc("sessions")))


def hourly_weekday_sessions(sessions: DataFrame) -> DataFrame:
    """Average visits per weekday (ISO, 1 = Monday) and hour of day (0-23).

    The average divides the visits in a weekday and hour by the number of
    calendar days of that weekday between the first and the last visit, so
    days without any visit count as zero. All 7 x 24 slots are returned. Visits
    without a creation time have no slot and are left out. The day grid is
    built from one row of date bounds, so it grows with the days spanned, not
    with the visits.
    """
    ts = F.col("created_at")
    counts = (sessions.where(ts.isNotNull())
              .groupBy((F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour"))
              .agg(F.count(F.lit(1)).alias("sessions")))
    bounds = sessions.agg(F.min(F.to_date(ts)).alias("first_day"),
                          F.max(F.to_date(ts)).alias("last_day"))
    days = (bounds.where(F.col("first_day").isNotNull())
            .select(F.explode(F.sequence("first_day", "last_day")).alias("day"))
            .groupBy((F.weekday("day") + 1).alias("weekday"))
            .agg(F.count(F.lit(1)).cast("int").alias("days")))
    grid = days.select("weekday", "days",
                       F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    joined = grid.join(counts, ["weekday", "hour"], "left").withColumn(
        "sessions", F.coalesce(F.col("sessions"), F.lit(0).cast("bigint")))
    return (joined.select(F.col("weekday").cast("int"), F.col("hour").cast("int"), "days",
                          "sessions", rounded_ratio("sessions", "days", 2).alias("avg_sessions"))
            .orderBy("weekday", "hour"))
