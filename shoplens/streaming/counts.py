"""Streaming counters: hourly visits per source and daily orders and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.ratios import rounded_ratio
from shoplens.sources.schemas import SHOP_ORDERS, WEBSITE_SESSIONS
from shoplens.streaming.pageviews import read_stream
from shoplens.streaming.sinks import BatchVersionedTable

HOURLY_SCHEMA = "window_start timestamp_ntz, utm_source string, sessions long"
DAILY_SCHEMA = "order_date date, orders long, revenue decimal(22,2)"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def hourly_channel_sessions_stream(spark: SparkSession, source: str, result_root: str,
                                   checkpoint: str, *, lateness: str = "3 days",
                                   max_files_per_trigger: int | None = None,
                                   available_now: bool = True) -> StreamingQuery:
    """Visits per event-time hour and paid source from a stream of visits.

    Visits registered up to ``lateness`` after their start still count in
    their own hour: the watermark trails the newest start time by that much,
    and each hour's counter is kept in the state store until the watermark
    passes it, then dropped. Updated counters are upserted into the stored
    table after every micro-batch. Watermarks need a zoned timestamp, so the
    wall-clock start time is taken as a UTC instant and the window start turned
    back into wall-clock time for output; hours stay whole wall-clock hours
    whatever the session time zone.
    """
    visits = read_stream(spark, source, WEBSITE_SESSIONS, "website_sessions",
                         max_files_per_trigger)
    wall_micros = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, created_at)")
    events = visits.select(F.timestamp_micros(wall_micros).alias("event_time"), "utm_source")
    counts = (events.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour").alias("w"), "utm_source")
              .agg(F.count(F.lit(1)).alias("sessions"))
              .select(F.expr(f"timestampadd(MICROSECOND, unix_micros(w.start), {_EPOCH})")
                      .alias("window_start"), "utm_source", "sessions"))
    table = BatchVersionedTable(spark, result_root, HOURLY_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id, ["window_start", "utm_source"])

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_channel_sessions_result(spark: SparkSession, result_root: str) -> DataFrame:
    return BatchVersionedTable(spark, result_root, HOURLY_SCHEMA).latest()


def daily_order_revenue_stream(spark: SparkSession, source: str, result_root: str,
                               checkpoint: str, *, max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Orders and revenue per calendar day from a stream of orders.

    Day counters live in the state store (one per day, restored from
    ``checkpoint`` after a restart) and every micro-batch upserts the days it
    changed into the stored table, so each order is counted exactly once.
    """
    orders = read_stream(spark, source, SHOP_ORDERS, "shop_orders", max_files_per_trigger)
    daily = (orders.groupBy(F.to_date("created_at").alias("order_date"))
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.sum("price_usd").cast("decimal(22,2)").alias("revenue")))
    table = BatchVersionedTable(spark, result_root, DAILY_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id, ["order_date"])

    writer = (daily.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_order_revenue_result(spark: SparkSession, result_root: str) -> DataFrame:
    """Stored daily counters with the average order value."""
    daily = BatchVersionedTable(spark, result_root, DAILY_SCHEMA).latest()
    return daily.select("order_date", "orders", "revenue",
                        rounded_ratio("revenue", "orders", 2, num_scale=2, precision=22)
                        .alias("avg_order_value"))
