"""Approximate reports: sketches where exact answers cost a full shuffle.

Distinct visitors use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both are aggregated
partially on the map side and merged after a shuffle of small sketches, so
their cost does not grow with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import calendar as cal
from shoplens.operators.sessions import PAGEVIEW, SESSION, URL, distinct_hits, session_rollup

# Relative standard deviation of the distinct-count sketch: 0.5%, so a 2%
# tolerance is four standard errors.
DISTINCT_RSD = 0.005
# Quantile summaries with a rank error of 1/QUANTILE_ACCURACY (0.01%).
QUANTILE_ACCURACY = 10_000


def approx_monthly_unique_visitors(sessions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Visits (exact) and estimated distinct visitors per month."""
    ts = F.col("created_at")
    return (sessions.groupBy(cal.year(ts).alias("year"), cal.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("unique_visitors"))
            .orderBy("year", "month"))


def approx_order_value_quantiles(orders: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Orders (exact) and estimated 50th, 90th and 99th percentile of order
    value per quarter."""
    ts = F.col("created_at")
    q = F.percentile_approx(F.col("price_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy(cal.year(ts).alias("year"), cal.quarter(ts).alias("quarter"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("year", "quarter", "orders",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))
            .orderBy("year", "quarter"))


def approx_top_urls(pageviews: DataFrame, k: int = 20) -> DataFrame:
    """The k most hit page paths (repeats counted, NULL left out) with their hits.

    Counts are taken by a partial hash aggregate per URL, which is exact and
    only shuffles one row per URL and map task; the top k are then picked by
    a bounded top-k (per-partition heaps merged on one task), so this is the
    exact answer at the cost of a sketch.
    """
    counts = (pageviews.where(F.col(URL).isNotNull()).groupBy(URL)
              .agg(F.count(F.lit(1)).cast("double").alias("hits")))
    return counts.orderBy(F.desc("hits"), URL).limit(k)


def approx_session_depth_quantiles(pageviews: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per landing page: visits (exact) and estimated median and 95th
    percentile of distinct hits per visit."""
    hits = distinct_hits(pageviews, SESSION, PAGEVIEW, URL)
    visits = session_rollup(hits).select("landing_page", F.col("pageviews").alias("depth"))
    q = F.percentile_approx(F.col("depth").cast("double"), [0.5, 0.95], accuracy)
    return (visits.groupBy("landing_page")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("landing_page", "sessions", F.col("_q")[0].alias("median_depth"),
                    F.col("_q")[1].alias("p95_depth")))
