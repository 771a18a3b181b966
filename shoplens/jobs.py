"""Entry points: one function per report, taking ``(spark, data_dir)``.

``data_dir`` holds the six shop tables as ``<name>.parquet``. Each function
reads the tables it needs with their declared schemas and returns the report
as a lazy DataFrame; jobs that store tables write under ``output_dir(spark)``
(the ``shoplens.output.dir`` setting, else the SQL warehouse folder) and
return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import sessions as session_ops
from shoplens.plans import (approx, attribution, buyers, conversion, facts, forecast, funnel,
                            labels, landing, launches, limits, models, paths, quality, sales,
                            sequences, shifts, traffic, views, visitors, visits)
from shoplens.plans.merge import DailyPageHits
from shoplens.plans.refresh import refresh_report_tables as _refresh
from shoplens.session import DEFAULT_CONF, STATE_STORE, checkpoint_dir, output_dir
from shoplens.sources.ingest import ingest_shop_tables as _ingest
from shoplens.sources.store import input_fingerprint, read_stored, source_name, store_table
from shoplens.sources.tables import ShopTables, table_path
from shoplens.streaming import carts as stream_carts
from shoplens.streaming import counts as stream_counts
from shoplens.streaming import orders as stream_orders
from shoplens.streaming import pageviews as stream_pageviews


def _t(spark: SparkSession, data_dir: str) -> ShopTables:
    return ShopTables(spark, data_dir)


# Sales -------------------------------------------------------------------

def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(_t(spark, data_dir).items)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.product_sales(t.items, t.products)


def product_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.product_refunds(t.refunds, t.items, t.products)


def yearly_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.yearly_sales_rank(_t(spark, data_dir).items)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.top_products(t.items, t.products)


def product_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.product_refund_rate(t.refunds, t.items, t.products)


def monthly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.monthly_product_sales(t.items, t.products)


def refund_adjusted_monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.refund_adjusted_monthly_profit(t.items, t.refunds)


def month_over_month_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.month_over_month_sales_growth(_t(spark, data_dir).items)


def cumulative_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cumulative_revenue_by_month(_t(spark, data_dir).items)


def refund_ledger_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.refund_ledger_per_line(t.refunds, t.items)


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.repeat_purchase_rate(_t(spark, data_dir).orders)


def product_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.product_cross_sell(t.orders, t.items)


def refund_lag_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return sales.refund_lag_by_product(t.refunds, t.items, t.products)


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    t = _t(spark, data_dir)
    return buyers.buyer_value_scores(t.orders, t.refunds)


# Traffic -----------------------------------------------------------------

def monthly_traffic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.monthly_traffic_rank(_t(spark, data_dir).sessions)


def monthly_channel_device_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return traffic.monthly_channel_device_trend(t.sessions, t.orders)


def monthly_top_channel_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return traffic.monthly_top_channel_devices(t.sessions, t.orders)


def top_channel_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_channel_frequency(_t(spark, data_dir).sessions)


def hourly_weekday_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.hourly_weekday_sessions(_t(spark, data_dir).sessions)


def session_share_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.session_share_by_device(_t(spark, data_dir).sessions)


def session_share_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.session_share_by_source(_t(spark, data_dir).sessions)


def session_share_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.session_share_by_campaign(_t(spark, data_dir).sessions)


def channel_mix_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.channel_mix_by_quarter(_t(spark, data_dir).sessions)


# Conversion --------------------------------------------------------------

def monthly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversion.monthly_conversion(t.sessions, t.orders)


def quarterly_conversion_change(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversion.quarterly_conversion_change(t.sessions, t.orders)


def quarterly_revenue_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversion.quarterly_revenue_efficiency(t.sessions, t.orders)


def quarterly_channel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversion.quarterly_channel_orders(t.sessions, t.orders)


def quarterly_channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversion.quarterly_channel_conversion(t.sessions, t.orders)


def device_source_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversion.device_source_conversion(t.sessions, t.orders)


def repeat_visitor_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversion.repeat_visitor_conversion(t.sessions, t.orders)


def daily_channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversion.daily_channel_kpis(t.sessions, t.orders)


def year_over_year_quarterly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversion.year_over_year_quarterly_conversion(t.sessions, t.orders)


def conversion_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversion.conversion_change_drivers(t.sessions, t.orders)


def visitor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversion.visitor_cohorts(t.sessions, t.orders)


def top_channels_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversion.top_channels_per_quarter(t.sessions, t.orders)


def ad_content_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversion.ad_content_conversion(t.sessions, t.orders)


def channel_first_touch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversion.channel_first_touch_revenue(t.sessions, t.orders)


def channel_device_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return conversion.channel_device_subtotals(t.sessions, t.orders)


def revenue_per_visit_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return limits.revenue_per_visit_limits(t.sessions, t.orders)


def conversion_shift_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return shifts.conversion_shift_dates(t.sessions, t.orders)


def multi_touch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return attribution.multi_touch_revenue(t.sessions, t.orders)


def product_launch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return launches.product_launch_impact(t.products, t.sessions, t.orders)


# Session grain -----------------------------------------------------------

def session_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return session_ops.session_orders(t.sessions, t.orders)


def session_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_ops.session_entry(_t(spark, data_dir).pageviews)


def session_page_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_ops.session_page_flags(_t(spark, data_dir).pageviews)


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-visit fact table partitioned by visit month; return it."""
    t = _t(spark, data_dir)
    table = facts.session_facts(t.sessions, t.pageviews, t.orders)
    stored = table.withColumn("visit_month", facts.fact_month(table))
    path = store_table(stored, output_dir(spark), "session_facts", partition_by=["visit_month"])
    return spark.read.parquet(path).select(*facts.FACT_COLUMNS)


# Landing pages -----------------------------------------------------------

def landing_page_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return landing.landing_page_bounce(t.pageviews, t.orders)


def landing_page_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return landing.landing_page_revenue(t.pageviews, t.orders)


def landing_page_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return landing.landing_page_triage(t.pageviews, t.orders)


def landing_page_weekly_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_page_weekly_bounce(_t(spark, data_dir).pageviews)


def lander_test_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return landing.lander_test_comparison(t.pageviews, t.orders)


def session_duration_by_landing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return landing.session_duration_by_landing_page(t.sessions, t.pageviews)


# Funnels -----------------------------------------------------------------

def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the funnel as the snapshot table ``conversion_funnel``; return it."""
    table = funnel.conversion_funnel(_t(spark, data_dir).pageviews)
    path = store_table(table, output_dir(spark), "conversion_funnel")
    return spark.read.parquet(path)


def product_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return funnel.product_page_conversion(t.pageviews, t.orders)


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_dropoff(_t(spark, data_dir).pageviews)


def product_page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.product_page_funnel(_t(spark, data_dir).pageviews)


def billing_page_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.billing_page_test(_t(spark, data_dir).pageviews)


def billing_page_test_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return funnel.billing_page_test_by_device(t.sessions, t.pageviews)


def device_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return funnel.device_funnel(t.sessions, t.pageviews)


def checkout_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return funnel.checkout_abandonment(t.sessions, t.pageviews)


# Paths -------------------------------------------------------------------

def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.page_transition_counts(_t(spark, data_dir).pageviews)


def page_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return paths.page_reach_probability(_t(spark, data_dir).pageviews)


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    t = _t(spark, data_dir)
    return sequences.frequent_page_sequences(t.pageviews, t.orders)


# Data quality ------------------------------------------------------------

def order_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.order_line_reconciliation(t.orders, t.items)


def orders_without_thankyou(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.orders_without_thankyou(t.orders, t.pageviews, t.sessions)


def sessions_pageviews_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return quality.sessions_pageviews_reconciliation(t.sessions, t.pageviews)


def late_pageviews_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_pageviews_report(_t(spark, data_dir).pageviews)


def quarantine_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store failing rows (with their reason) and passing rows per table; return
    the (table_name, record_id, reason) listing."""
    t = _t(spark, data_dir)
    root = f"{output_dir(spark)}/quarantine"
    version = input_fingerprint(spark, [table_path(data_dir, n) for n in (
        "website_sessions", "website_pageviews", "shop_orders", "order_items",
        "order_item_refunds", "products")])
    inputs = (t.sessions, t.pageviews, t.orders, t.items, t.refunds, t.products)
    failing = quality.quarantine_candidates(*inputs)
    originals = {"website_pageviews": t.pageviews, "shop_orders": t.orders,
                 "order_items": t.items, "order_item_refunds": t.refunds}
    for name, rows in failing.items():
        store_table(rows, f"{root}/failed", name, version, publish=False)
        # The stored rows spare later steps the joins that found them.
        failing[name] = read_stored(spark, f"{root}/failed", name, version)
        store_table(quality.passed_rows(name, originals[name], failing[name]), f"{root}/passed",
                    name, version, publish=False)
    listing = quality.listed_faults(failing)
    store_table(listing, root, "quarantine_orphans", version)
    return read_stored(spark, root, "quarantine_orphans", version)


# Approximate -------------------------------------------------------------

def approx_monthly_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_unique_visitors(_t(spark, data_dir).sessions)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_t(spark, data_dir).orders)


def approx_top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_urls(_t(spark, data_dir).pageviews)


def approx_session_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_session_depth_quantiles(_t(spark, data_dir).pageviews)


# Models and forecasts ----------------------------------------------------

def session_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return models.session_conversion_model(t.sessions, t.pageviews, t.orders)


def refund_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return models.refund_risk_model(t.items, t.refunds, t.orders)


def daily_sessions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.daily_sessions_forecast(_t(spark, data_dir).sessions)


# Stored tables -----------------------------------------------------------

def ingest_shop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, f"{output_dir(spark)}/clean")


def refresh_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return _refresh(spark, data_dir, f"{output_dir(spark)}/reports")


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.publish_report_views(spark, data_dir)


def clean_tracking_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cleaned visits and hits as ``clean_website_sessions`` and
    ``clean_website_pageviews``; return the spellings found in the raw tables."""
    t = _t(spark, data_dir)
    root = output_dir(spark)
    store_table(labels.cleaned(t.sessions, labels.SESSION_LABELS), root, "clean_website_sessions")
    store_table(labels.cleaned(t.pageviews, labels.HIT_LABELS), root, "clean_website_pageviews")
    return labels.tracking_label_spellings(t.sessions, t.pageviews)


def visitors_by_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary of the visitors per date as ``daily_visitors``; return the estimates
    that it gives for all ranges of months."""
    path = store_table(visitors.daily_visitors(_t(spark, data_dir).sessions), output_dir(spark),
                       "daily_visitors")
    return visitors.visitors_by_month_range(spark.read.parquet(path))


def rebuild_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store visits rebuilt from each visitor's hits as ``rebuilt_visits``; return them."""
    t = _t(spark, data_dir)
    path = store_table(visits.rebuilt_visits(t.pageviews, t.sessions), output_dir(spark),
                       "rebuilt_visits")
    return spark.read.parquet(path)


def merge_daily_page_hits(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Merge the hits that arrived since the last merged batch, then return the table.

    The store belongs to the source folder. Hits come in order of their id, so a restart
    or a later run goes on after the highest merged id, in ``batches`` new id ranges.
    """
    source = table_path(data_dir, "website_pageviews")
    store = DailyPageHits(spark, f"{output_dir(spark)}/daily_page_hits/{source_name(source)}")
    merged = store.highest_merged_id()
    hits = _t(spark, data_dir).pageviews
    if merged is not None:
        hits = hits.where(F.col("website_pageview_id") > merged)
    cuts = sorted(set(hits.approxQuantile("website_pageview_id",
                                          [i / batches for i in range(1, batches + 1)], 0.001)))
    number = max(store.merged_batches(), default=-1) + 1
    for low, high in zip([None, *cuts[:-1]], [*cuts[:-1], None] if cuts else []):
        part = hits
        if low is not None:
            part = part.where(F.col("website_pageview_id") > low)
        if high is not None:
            part = part.where(F.col("website_pageview_id") <= high)
        store.merge(part, number)
        number += 1
    return store.current()


# Streams -----------------------------------------------------------------

def _stream_root(spark: SparkSession, data_dir: str, name: str, table: str) -> str:
    """Where a stream keeps its checkpoint and result: one place per source, so that a later
    run reads only the files that arrived since. Its state is held on disk."""
    spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    return f"{output_dir(spark)}/streams/{name}/{source_name(table_path(data_dir, table))}"


def stream_ingest_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, data_dir, "ingest_pageviews", "website_pageviews")
    query = stream_pageviews.ingest_pageviews(
        spark, table_path(data_dir, "website_pageviews"), f"{root}/sink", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(stream_pageviews.WEBSITE_PAGEVIEWS).parquet(f"{root}/sink")


def stream_landing_page_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, data_dir, "landing_page_bounce", "website_pageviews")
    query = stream_pageviews.landing_page_bounce_stream(
        spark, table_path(data_dir, "website_pageviews"), f"{root}/result", f"{root}/checkpoint")
    query.awaitTermination()
    return stream_pageviews.landing_page_bounce_result(spark, f"{root}/result")


def stream_hourly_channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, data_dir, "hourly_channel_sessions", "website_sessions")
    query = stream_counts.hourly_channel_sessions_stream(
        spark, table_path(data_dir, "website_sessions"), f"{root}/result", f"{root}/checkpoint")
    query.awaitTermination()
    return stream_counts.hourly_channel_sessions_result(spark, f"{root}/result")


def stream_daily_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, data_dir, "daily_order_revenue", "shop_orders")
    query = stream_counts.daily_order_revenue_stream(
        spark, table_path(data_dir, "shop_orders"), f"{root}/result", f"{root}/checkpoint")
    query.awaitTermination()
    return stream_counts.daily_order_revenue_result(spark, f"{root}/result")


def stream_order_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, data_dir, "order_channels", "shop_orders")
    query = stream_orders.order_channels_stream(
        spark, table_path(data_dir, "website_sessions"), table_path(data_dir, "shop_orders"),
        f"{root}/sink", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(stream_orders.ORDER_CHANNELS).parquet(f"{root}/sink")


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, data_dir, "open_carts", "website_pageviews")
    query = stream_carts.open_carts_stream(
        spark, table_path(data_dir, "website_pageviews"), table_path(data_dir, "shop_orders"),
        f"{root}/changes", f"{root}/checkpoint")
    query.awaitTermination()
    return stream_carts.open_carts(spark, f"{root}/changes")
