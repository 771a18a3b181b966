"""Landing-page reports: where visits enter, bounce and convert.

Visits here are taken from the page hits (the visits table is not read). A
visit's landing page is the URL of its lowest hit id, exact text, NULL a value
of its own. Each visit is first reduced to one row by a single aggregate over
its hits, then joined to its order totals, then grouped by landing page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import calendar as cal
from shoplens.functions.ratios import rounded_ratio, z_two_proportions
from shoplens.operators.funnel import SHOP_PAGES
from shoplens.operators.sessions import (PAGEVIEW, SESSION, carried_order_columns, session_rollup,
                                         with_session_orders)


def _pct(num: str, den: str) -> F.Column:
    return rounded_ratio(num, den, 2, factor=100)


def visit_entries(pageviews: DataFrame) -> DataFrame:
    """Per-visit entry rows; a frame that is already per visit passes through."""
    return pageviews if "landing_page" in pageviews.columns else session_rollup(pageviews)


def landing_page_summary(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per landing page: visits, distinct orders, bounces (exactly one hit
    row) and revenue (NULL without orders)."""
    entries = visit_entries(pageviews).select(SESSION, "landing_page", "is_bounce",
                                              *carried_order_columns(pageviews))
    per_visit = with_session_orders(entries, orders)
    return (per_visit.groupBy("landing_page")
            .agg(F.count(F.lit(1)).alias("total_sessions"),
                 F.sum("n_orders").cast("bigint").alias("total_orders"),
                 F.sum("is_bounce").cast("bigint").alias("total_bounces"),
                 F.sum("revenue").cast(T.DecimalType(22, 2)).alias("total_revenue")))


def landing_page_bounce(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits, orders, bounces and bounce rate per landing page."""
    summary = landing_page_summary(pageviews, orders)
    return (summary.select("landing_page", "total_sessions", "total_orders", "total_bounces",
                           _pct("total_bounces", "total_sessions").alias("bounce_rate_percentage"))
            .orderBy(F.desc("total_sessions"), F.asc_nulls_first("landing_page")))


def landing_page_revenue(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits, orders and order revenue per landing page."""
    summary = landing_page_summary(pageviews, orders)
    return (summary.select("landing_page", "total_sessions", "total_orders", "total_revenue")
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("landing_page")))


def landing_page_triage(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Landing pages flagged when their bounce rate is above and their
    conversion below the site-wide rates.

    Rates are compared exactly by cross-multiplying integer counts. Site-wide
    totals are one scalar subquery over the per-page summary. It keeps the
    summary's columns, so it can use the same shuffled hits.
    """
    summary = landing_page_summary(pageviews, orders).select(
        "landing_page", "total_sessions", "total_orders", "total_bounces")
    site = summary.agg(F.sum("total_sessions").alias("sessions"),
                       F.sum("total_orders").alias("orders"),
                       F.sum("total_bounces").alias("bounces"),
                       F.count("landing_page").alias("pages"))
    site = site.select(F.struct("*")).scalar()
    all_sessions, all_orders, all_bounces = site.sessions, site.orders, site.bounces
    wide = T.DecimalType(38, 0)

    def times(a, b):
        return a.cast(wide) * b.cast(wide)

    bounce_above = (times(F.col("total_bounces"), all_sessions)
                    > times(all_bounces, F.col("total_sessions")))
    convert_below = (times(F.col("total_orders"), all_sessions)
                     < times(all_orders, F.col("total_sessions")))
    return summary.withColumn("flagged", F.coalesce(bounce_above & convert_below, F.lit(False)))


def landing_page_weekly_bounce(pageviews: DataFrame) -> DataFrame:
    """Weekly bounce rate per landing page, with exact repeated hits once.

    The week is the Monday on or before the date of the landing hit; a bounce
    is a visit with exactly one distinct hit, that is, its lowest and highest
    hit ids coincide. Repeated copies of a hit change neither test, so the hits
    need no de-duplication shuffle.
    """
    visits = session_rollup(pageviews, extra_aggs=[
        F.min_by("created_at", PAGEVIEW).alias("landing_at")])
    bounced = (F.col("landing_pageview_id") == F.col("last_pageview_id")).cast("int")
    weekly = (visits.groupBy(cal.week_start("landing_at").alias("week_start"), "landing_page")
              .agg(F.count(F.lit(1)).alias("sessions"),
                   F.sum(bounced).cast("bigint").alias("bounces")))
    return (weekly.withColumn("bounce_pct", _pct("bounces", "sessions"))
            .orderBy("week_start", F.asc_nulls_first("landing_page")))


def lander_test_comparison(pageviews: DataFrame, orders: DataFrame,
                           control: str = SHOP_PAGES["home"][0],
                           variant: str = SHOP_PAGES["lander_1"][0]) -> DataFrame:
    """Compare two entry pages over the period both ran, with a pooled
    two-proportion z test on conversion.

    Exact repeated hits count once (a bounce compares the lowest and highest
    hit ids, which copies do not change). The test window starts at the first
    landing hit on the variant page; visits landing on either page from then
    on are compared by sessions, bounces (one distinct hit) and conversion
    (any order). ``z_conversion`` is (p_variant - p_control) / pooled standard
    error, the same on both rows.
    """
    visits = session_rollup(pageviews, extra_aggs=[
        F.min_by("created_at", PAGEVIEW).alias("landing_at")])
    start = (visits.where(F.col("landing_page") == variant)
             .select(F.min("landing_at")).scalar())
    in_test = visits.where(F.col("landing_page").isin(control, variant)
                           & (F.col("landing_at") >= start))
    bounced = (F.col("landing_pageview_id") == F.col("last_pageview_id")).cast("int")
    per_visit = with_session_orders(
        in_test.select(SESSION, "landing_page", bounced.alias("is_bounce")), orders)
    per_page = (per_visit.groupBy("landing_page")
                .agg(F.count(F.lit(1)).alias("sessions"),
                     F.sum("is_bounce").cast("bigint").alias("bounces"),
                     F.count_if(F.col("n_orders") > 0).alias("converted")))
    both = Window.partitionBy()

    def pick(page, col):
        return F.max(F.when(F.col("landing_page") == page, F.col(col))).over(both)

    paired = per_page.select("*", pick(control, "converted").alias("_c0"),
                             pick(control, "sessions").alias("_n0"),
                             pick(variant, "converted").alias("_c1"),
                             pick(variant, "sessions").alias("_n1"))
    z = z_two_proportions(F.col("_c0"), F.col("_n0"), F.col("_c1"), F.col("_n1"))
    return paired.select(
        "landing_page", "sessions", "bounces", "converted",
        _pct("bounces", "sessions").alias("bounce_pct"),
        _pct("converted", "sessions").alias("conversion_pct"),
        z.cast("double").alias("z_conversion"))



def session_duration_by_landing_page(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Per landing page and device: visits, and the median, mean and longest
    time on site, where a visit's time on site is the whole seconds between its
    first and last hit time.

    The first and last hit times come out of the same single per-visit aggregate
    as the landing page. The median is exact: Spark's percentile keeps one count
    per distinct duration, so its buffer is bounded by the longest visit in
    seconds, not by the number of visits, and it merges partial buffers on the
    map side. Visits whose hits carry no time count as visits but not in the
    duration figures.
    """
    rolled = session_rollup(pageviews, extra_aggs=[F.min("created_at").alias("_first_at"),
                                                   F.max("created_at").alias("_last_at")])
    seconds = F.expr("timestampdiff(MICROSECOND, _first_at, _last_at) div 1000000")
    visits = (rolled.select(SESSION, "landing_page", seconds.alias("_seconds"))
              .join(sessions.select(SESSION, "device_type"), SESSION))
    per_page = (visits.groupBy("landing_page", "device_type")
                .agg(F.count(F.lit(1)).alias("sessions"),
                     F.count("_seconds").alias("_timed"),
                     F.sum("_seconds").alias("_total"),
                     F.median("_seconds").alias("median_seconds"),
                     F.max("_seconds").alias("max_seconds")))
    return (per_page.select("landing_page", "device_type", "sessions", "median_seconds",
                            rounded_ratio("_total", "_timed", 2, precision=20)
                            .alias("avg_seconds"), "max_seconds")
            .orderBy(F.desc("sessions"), "landing_page", "device_type"))
