"""Orders joined to the visits that brought them, while both stream in."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.sessions import SESSION
from shoplens.sources.schemas import SHOP_ORDERS, WEBSITE_SESSIONS
from shoplens.streaming.pageviews import read_stream

ORDER_CHANNELS = ("order_id long, created_at timestamp_ntz, website_session_id long, "
                  "utm_source string, utm_campaign string, http_referer string, "
                  "device_type string, price_usd decimal(12,2)")


def order_channels_stream(spark: SparkSession, visits: str, orders: str, sink: str,
                          checkpoint: str, *, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Append each order with its visit's channel and device to the Parquet table ``sink``.

    Either side may arrive first, however far apart: the join has no time limit, so both
    sides stay in the state store (visits with their channel columns only) and a late partner
    still finds its match. State thus grows with both streams; it is hashed by visit over the
    state partitions and lives on executor disk. An order whose visit never arrives gives no
    row. The sink's own log commits each micro-batch once, so a replayed one adds nothing.
    """
    channels = (read_stream(spark, visits, WEBSITE_SESSIONS, "website_sessions",
                            max_files_per_trigger)
                .select(SESSION, "utm_source", "utm_campaign", "http_referer", "device_type"))
    placed = (read_stream(spark, orders, SHOP_ORDERS, "shop_orders", max_files_per_trigger)
              .select("order_id", "created_at", SESSION, "price_usd"))
    joined = placed.join(channels, SESSION).select(
        "order_id", "created_at", SESSION, "utm_source", "utm_campaign", "http_referer",
        "device_type", "price_usd")
    writer = (joined.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)
