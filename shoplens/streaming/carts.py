"""Visits with a cart but no order, kept current while hits and orders stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.sessions import SESSION, URL
from shoplens.sources.schemas import SHOP_ORDERS, WEBSITE_PAGEVIEWS
from shoplens.streaming.pageviews import read_stream

CART_PAGE = "/cart"
CART_CHANGES = ("website_session_id long, first_cart_at timestamp_ntz, last_hit_at timestamp_ntz, "
                "ordered boolean")


def open_carts_stream(spark: SparkSession, hits: str, orders: str, changes: str, checkpoint: str, *,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Append the new standing of every visit with a cart to the Parquet table ``changes``.

    Each visit's first cart hit, last hit and whether it ordered are kept in the state store
    without a time limit, so hits and orders may come in any order. All three only ever move
    one way. A micro-batch that is written twice after a stop therefore changes nothing, and an
    ordered cart never comes back.
    """
    seen = (read_stream(spark, hits, WEBSITE_PAGEVIEWS, "website_pageviews", max_files_per_trigger)
            .select(SESSION, F.when(F.col(URL) == CART_PAGE, F.col("created_at")).alias("cart_at"),
                    F.col("created_at").alias("hit_at"), F.lit(False).alias("ordered")))
    none = F.lit(None).cast("timestamp_ntz")
    placed = (read_stream(spark, orders, SHOP_ORDERS, "shop_orders", max_files_per_trigger)
              .select(SESSION, none.alias("cart_at"), none.alias("hit_at"),
                      F.lit(True).alias("ordered")))
    standing = (seen.unionByName(placed).groupBy(SESSION)
                .agg(F.min("cart_at").alias("first_cart_at"), F.max("hit_at").alias("last_hit_at"),
                     F.max("ordered").alias("ordered"))
                .where("first_cart_at IS NOT NULL"))

    # A list without any changes yet can be read too.
    spark.createDataFrame([], CART_CHANGES).write.mode("ignore").parquet(changes)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(changes)

    writer = (standing.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def open_carts(spark: SparkSession, changes: str) -> DataFrame:
    """The visits that have a cart and no order by the latest micro-batch."""
    return (spark.read.schema(CART_CHANGES).parquet(changes).groupBy(SESSION)
            .agg(F.min("first_cart_at").alias("first_cart_at"),
                 F.max("last_hit_at").alias("last_hit_at"), F.max("ordered").alias("ordered"))
            .where("NOT ordered").drop("ordered"))
