"""Propensity models: will a visit order, will an order line be refunded.

Both are Spark ML pipelines. Categorical inputs (source, campaign, device,
landing page, product) are feature-hashed into a fixed-width sparse vector, so
no vocabulary is collected on the driver however many distinct values (such as
landing URLs with query strings) the data holds. Logistic regression is fitted
with distributed L-BFGS; the fit and the scoring are plain DataFrame stages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import calendar as cal
from shoplens.operators.sessions import SESSION, order_totals, session_rollup

HASH_WIDTH = 1 << 14


def _time_features(ts: F.Column) -> list[F.Column]:
    """Hour, weekday (categorical) and month index (numeric trend) of a timestamp."""
    return [F.hour(ts).cast("string").alias("hour"),
            F.dayofweek(ts).cast("string").alias("weekday"),
            cal.month_index(ts).cast("double").alias("month_index")]


def _fit_and_score(train: DataFrame, score: DataFrame, key: str, categorical: list[str],
                   numeric: list[str], out: str, reg_param: float) -> DataFrame:
    hasher = FeatureHasher(inputCols=categorical + numeric, categoricalCols=categorical,
                           outputCol="features", numFeatures=HASH_WIDTH)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                               regParam=reg_param, elasticNetParam=0.0, standardization=True)
    fitted = Pipeline(stages=[hasher, model]).fit(train)
    scored = fitted.transform(score)
    return scored.select(key, vector_to_array("probability")[1].cast("double").alias(out))


def session_conversion_model(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                             cutoff: dt.date = dt.date(2024, 9, 1),
                             reg_param: float = 0.01) -> DataFrame:
    """Probability that a visit orders, learned from visits before ``cutoff``
    and scored for every visit on or after it.

    Inputs are the visit's own columns and the URL of its first hit; the label
    is whether any order names the visit.
    """
    landing = session_rollup(pageviews).select(SESSION, "landing_page")
    visits = (sessions.join(landing, SESSION, "left")
              .select(SESSION, "created_at",
                      F.coalesce("utm_source", F.lit("(none)")).alias("source"),
                      F.coalesce("utm_campaign", F.lit("(none)")).alias("campaign"),
                      F.coalesce("utm_content", F.lit("(none)")).alias("content"),
                      F.coalesce("device_type", F.lit("(none)")).alias("device"),
                      F.coalesce("http_referer", F.lit("(none)")).alias("referer"),
                      F.coalesce("landing_page", F.lit("(none)")).alias("landing"),
                      F.col("is_repeat_session").cast("string").alias("repeat"),
                      *_time_features(F.col("created_at"))))
    ordered = order_totals(orders).select(SESSION, F.lit(1.0).alias("_has_order"))
    labelled = (visits.join(ordered, SESSION, "left")
                .withColumn("label", F.coalesce(F.col("_has_order"), F.lit(0.0))))
    start = F.lit(cutoff).cast("timestamp_ntz")
    train = labelled.where(F.col("created_at") < start)
    score = visits.where(F.col("created_at") >= start)
    categorical = ["source", "campaign", "content", "device", "referer", "landing", "repeat",
                   "hour", "weekday"]
    return _fit_and_score(train, score, SESSION, categorical, ["month_index"], "p_order",
                          reg_param)


def refund_risk_model(items: DataFrame, refunds: DataFrame, orders: DataFrame,
                      cutoff: dt.date = dt.date(2024, 6, 1),
                      reg_param: float = 0.01) -> DataFrame:
    """Probability that an order line is refunded, learned from lines before
    ``cutoff`` and scored for every line on or after it.

    Inputs are the line's own columns and its order's columns; the label is
    whether any refund names the line.
    """
    order_cols = orders.select("order_id", "items_purchased", "primary_product_id",
                               F.col("price_usd").alias("order_price"),
                               F.col("cogs_usd").alias("order_cogs"))
    lines = (items.join(order_cols, "order_id", "left")
             .select("order_item_id", "created_at",
                     F.col("product_id").cast("string").alias("product"),
                     F.col("is_primary_item").cast("string").alias("primary"),
                     F.col("primary_product_id").cast("string").alias("primary_product"),
                     F.col("items_purchased").cast("string").alias("n_items"),
                     F.col("price_usd").cast("double").alias("price"),
                     F.col("cogs_usd").cast("double").alias("cogs"),
                     F.col("order_price").cast("double").alias("order_price"),
                     *_time_features(F.col("created_at"))))
    refunded = refunds.select("order_item_id").distinct().withColumn("_refunded", F.lit(1.0))
    labelled = (lines.join(refunded, "order_item_id", "left")
                .withColumn("label", F.coalesce(F.col("_refunded"), F.lit(0.0))))
    start = F.lit(cutoff).cast("timestamp_ntz")
    train = labelled.where(F.col("created_at") < start)
    score = lines.where(F.col("created_at") >= start)
    categorical = ["product", "primary", "primary_product", "n_items", "hour", "weekday"]
    numeric = ["price", "cogs", "order_price", "month_index"]
    return _fit_and_score(train, score, "order_item_id", categorical, numeric, "p_refund",
                          reg_param)
