"""The propensity models rank held-out rows better than chance and are repeatable."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.sources import ShopTables

from .conftest import scale_dir


def _auc(scored, labels, key, score):
    joined = scored.join(labels, key).select(F.col(score).alias("rawPrediction"),
                                             F.col("label").cast("double"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(joined)


def test_session_conversion_model(spark):
    data = scale_dir("sf0.1")
    t = ShopTables(spark, data)
    scored = jobs.session_conversion_model(spark, data)
    recent = t.sessions.where("created_at >= timestamp_ntz'2024-09-01 00:00:00'")
    assert scored.count() == recent.count()
    ordered = t.orders.select("website_session_id").distinct().withColumn("o", F.lit(1))
    labels = (recent.select("website_session_id").join(ordered, "website_session_id", "left")
              .select("website_session_id", F.coalesce("o", F.lit(0)).alias("label")))
    assert scored.where("p_order < 0 or p_order > 1").count() == 0
    assert _auc(scored, labels, "website_session_id", "p_order") >= 0.58
    again = jobs.session_conversion_model(spark, data)
    diff = scored.join(again.withColumnRenamed("p_order", "p2"), "website_session_id")
    assert diff.where(F.abs(F.col("p_order") - F.col("p2")) > 1e-9).count() == 0


def test_refund_risk_model(spark):
    data = scale_dir("sf0.1")
    t = ShopTables(spark, data)
    scored = jobs.refund_risk_model(spark, data)
    recent = t.items.where("created_at >= timestamp_ntz'2024-06-01 00:00:00'")
    assert scored.count() == recent.count()
    refunded = t.refunds.select("order_item_id").distinct().withColumn("r", F.lit(1))
    labels = (recent.select("order_item_id").join(refunded, "order_item_id", "left")
              .select("order_item_id", F.coalesce("r", F.lit(0)).alias("label")))
    assert scored.where("p_refund < 0 or p_refund > 1").count() == 0
    assert _auc(scored, labels, "order_item_id", "p_refund") >= 0.55
