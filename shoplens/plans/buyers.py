"""Scoring buyers by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import calendar as cal
from shoplens.operators.ranking import part_limits

PARTS = 5


def buyer_totals(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per buyer: latest order, orders, and revenue net of all refunds of these orders.

    Exact repeated refund rows count once; refunds of unknown orders are left out.
    """
    refunded = (refunds.select("order_item_refund_id", "order_id", "refund_amount_usd").distinct()
                .groupBy("order_id").agg(F.sum("refund_amount_usd").alias("refunded")))
    kept = F.col("price_usd") - F.coalesce("refunded", F.lit(0))
    return (orders.select("order_id", "user_id", "created_at", "price_usd")
            .join(refunded, "order_id", "left").groupBy("user_id")
            .agg(F.max("created_at").alias("last_order_at"), F.count(F.lit(1)).alias("orders"),
                 F.sum(kept).cast("decimal(23,2)").alias("net_revenue")))


def buyer_value_scores(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Buyer totals with three scores from 1 to 5, the latest, most frequent or most valuable
    fifth having 5.

    A score is 1 plus the whole fifths of all buyers that have a strictly lower value, so
    equal values share a score. The totals are checkpointed, as limits and scores both need them.
    """
    buyers = buyer_totals(orders, refunds).checkpoint()
    measures = {"recency_score": cal.wall_micros("last_order_at"),
                "frequency_score": F.col("orders"),
                "value_score": (F.col("net_revenue") * 100).cast("bigint")}
    limits = part_limits(buyers.select(*[m.alias(name) for name, m in measures.items()]), PARTS)
    return buyers.select("*", *[
        sum([(measure > limit).cast("int") for limit in limits[name]], F.lit(1)).alias(name)
        for name, measure in measures.items()])
