"""The shop reports as lasting catalog views.

Each view holds the text of a query over the raw table folders and no rows. Any session of
the same catalog can read it by name, and it always shows the tables as they are when it is
read. The query texts below are Spark SQL; ``{website_sessions}`` and the like stand for the
table folders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.schemas import TABLE_NAMES
from shoplens.sources.tables import read_table, table_path

SCHEMA = "shop_reports"


def _ratio(top: str, bottom: str, places: int, kind: str, *, top_places: int = 0,
           bottom_places: int = 0) -> str:
    """SQL for ``top / bottom`` rounded half away from zero, computed in whole numbers.

    The operands have ``top_places`` and ``bottom_places`` decimals. ``bottom`` is never
    negative; the result is NULL where it is zero.
    """
    whole_top = (f"CAST(abs({top}) * {10 ** top_places} AS DECIMAL(38, 0))"
                 f" * {10 ** (places + bottom_places)}")
    whole_bottom = (f"nullif(CAST({bottom} * {10 ** bottom_places} AS DECIMAL(28, 0)), 0)"
                    f" * {10 ** top_places}")
    steps = f"(2 * {whole_top} + {whole_bottom}) div (2 * {whole_bottom})"
    return (f"CAST(if({top} < 0, -1, 1) * CAST({steps} AS DECIMAL(20, 0))"
            f" * {10 ** -places:.{places}f}BD AS {kind})")


_ORDER_TOTALS = """
order_totals AS (
    SELECT website_session_id, count(*) AS orders, sum(price_usd) AS revenue
    FROM {shop_orders} GROUP BY website_session_id)"""

# One row per recorded visit, with its orders.
_VISITS = "WITH" + _ORDER_TOTALS + """,
visits AS (
    SELECT year(created_at) AS year, quarter(created_at) AS quarter, month(created_at) AS month,
           date_format(created_at, 'MMMM') AS month_name, utm_source, utm_campaign, http_referer,
           device_type, coalesce(orders, 0) AS orders, revenue
    FROM {website_sessions} LEFT JOIN order_totals USING (website_session_id))
"""

# One row per visit seen in page hits, with the page it began on.
_ENTRIES = "WITH" + _ORDER_TOTALS + """,
entries AS (
    SELECT website_session_id, min_by(pageview_url, website_pageview_id) AS landing_page,
           count(*) AS hits
    FROM {website_pageviews} GROUP BY website_session_id),
landings AS (
    SELECT landing_page, hits, coalesce(orders, 0) AS orders, revenue
    FROM entries LEFT JOIN order_totals USING (website_session_id))
"""

_MONTH = "year, month, month_name"
_CHANNEL = "utm_source, utm_campaign, http_referer"

REPORT_VIEWS: dict[str, str] = {
    "monthly_sales": """
        WITH order_months AS (
            SELECT year(created_at) AS year, month(created_at) AS month, order_id,
                   sum(price_usd) AS revenue, sum(price_usd - cogs_usd) AS profit
            FROM {order_items} GROUP BY ALL)
        SELECT year, month, count(order_id) AS number_of_sales,
               CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_revenue,
               CAST(sum(profit) AS DECIMAL(23, 2)) AS total_profit
        FROM order_months GROUP BY year, month""",
    "product_sales": """
        WITH sold AS (
            SELECT product_id, count(*) AS orders, sum(price_usd) AS total_revenue,
                   CAST(sum(price_usd - cogs_usd) AS DECIMAL(23, 2)) AS total_profit
            FROM {order_items} GROUP BY product_id)
        SELECT product_id, product_name, orders, total_revenue, total_profit, """
        + _ratio("total_revenue", "orders", 6, "DECIMAL(16, 6)", top_places=2) + """
               AS average_order_value
        FROM {products} JOIN sold USING (product_id)""",
    "product_refunds": """
        WITH refunded AS (
            SELECT order_item_id, sum(refund_amount_usd) AS amount
            FROM {order_item_refunds} GROUP BY order_item_id),
        returned AS (
            SELECT product_id, CAST(sum(amount) AS DECIMAL(22, 2)) AS total_refund_amount_usd
            FROM {order_items} JOIN refunded USING (order_item_id) GROUP BY product_id)
        SELECT product_id, product_name, total_refund_amount_usd
        FROM {products} JOIN returned USING (product_id)""",
    "monthly_traffic_rank": f"""
        WITH monthly AS (
            SELECT trunc(created_at, 'MM') AS first_day, {_CHANNEL}, count(*) AS session_count
            FROM {{website_sessions}} GROUP BY ALL)
        SELECT year(first_day) AS year, month(first_day) AS month,
               date_format(first_day, 'MMMM') AS month_name, {_CHANNEL}, session_count,
               rank() OVER (PARTITION BY first_day ORDER BY session_count DESC) AS channel_rank
        FROM monthly""",
    "monthly_channel_device_trend": _VISITS + f"""
        SELECT {_MONTH}, {_CHANNEL}, device_type, sum(greatest(orders, 1)) AS session_count,
               sum(orders) AS orders_placed
        FROM visits GROUP BY {_MONTH}, {_CHANNEL}, device_type""",
    "monthly_conversion": _VISITS + f"""
        SELECT {_MONTH}, count(*) AS total_sessions, sum(orders) AS total_orders,
               {_ratio("sum(orders) * 100", "count(*)", 2, "DECIMAL(10, 2)")} AS conversion_rate
        FROM visits GROUP BY {_MONTH}""",
    "quarterly_conversion_change": _VISITS + f""",
        quarters AS (
            SELECT year, quarter, count(*) AS total_sessions, sum(orders) AS total_orders,
                   {_ratio("sum(orders)", "count(*)", 4, "DECIMAL(10, 4)")} AS conversion_rate
            FROM visits GROUP BY year, quarter),
        compared AS (
            SELECT *, coalesce(lag(conversion_rate) OVER (ORDER BY year, quarter), 0)
                          AS previous_cvr
            FROM quarters)
        SELECT year, quarter, total_sessions, total_orders, conversion_rate,
               CAST(previous_cvr AS DECIMAL(10, 4)) AS previous_cvr,
               CAST(conversion_rate - previous_cvr AS DECIMAL(11, 4)) AS quarterly_inc,
               {_ratio("(conversion_rate - previous_cvr) * 100", "previous_cvr", 2,
                       "DECIMAL(12, 2)", top_places=4, bottom_places=4)}
                   AS quarterly_inc_in_percentage
        FROM compared""",
    "quarterly_revenue_efficiency": _VISITS + f"""
        SELECT year, quarter, count(*) AS total_sessions, sum(orders) AS total_orders,
               CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_revenue_usd,
               {_ratio("sum(orders) * 100", "count(*)", 2, "DECIMAL(10, 2)")}
                   AS conversion_rate_percentage,
               {_ratio("sum(revenue)", "sum(orders)", 2, "DECIMAL(22, 2)", top_places=2)}
                   AS revenue_per_order_usd,
               {_ratio("sum(revenue)", "count(*)", 2, "DECIMAL(22, 2)", top_places=2)}
                   AS revenue_per_session_usd
        FROM visits GROUP BY year, quarter""",
    "quarterly_channel_conversion": _VISITS + f"""
        SELECT year, quarter, utm_source, utm_campaign, count(*) AS total_sessions,
               sum(orders) AS total_orders,
               {_ratio("sum(orders) * 100", "count(*)", 2, "DECIMAL(10, 2)")}
                   AS conversion_rate_percentage
        FROM visits GROUP BY year, quarter, utm_source, utm_campaign""",
    "landing_page_bounce": _ENTRIES + f"""
        SELECT landing_page, count(*) AS total_sessions, sum(orders) AS total_orders,
               count_if(hits = 1) AS total_bounces,
               {_ratio("count_if(hits = 1) * 100", "count(*)", 2, "DECIMAL(10, 2)")}
                   AS bounce_rate_percentage
        FROM landings GROUP BY landing_page""",
    "landing_page_revenue": _ENTRIES + """
        SELECT landing_page, count(*) AS total_sessions, sum(orders) AS total_orders,
               CAST(sum(revenue) AS DECIMAL(22, 2)) AS total_revenue
        FROM landings GROUP BY landing_page""",
}


def view_query(report: str, data_dir: str) -> str:
    """The query of one report's view over the table folders in ``data_dir``."""
    quote = "`{}`".format
    folders = {name: f"parquet.{quote(table_path(data_dir, name).replace('`', '``'))}"
               for name in TABLE_NAMES}
    return REPORT_VIEWS[report].format(**folders)


def publish_report_views(spark: SparkSession, data_dir: str, *, schema: str = SCHEMA) -> DataFrame:
    """Publish one view for each report in ``schema`` and count the rows that it returns.

    The views have a schema of their own, so they take no name from other tables and views.
    A later run replaces them, also if it names another ``data_dir``. The tables are checked
    against their declared columns first. Returns report_name, view_name and row_count.
    """
    for name in TABLE_NAMES:
        read_table(spark, data_dir, name)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    counts = []
    for report in REPORT_VIEWS:
        view = f"{schema}.{report}"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {view_query(report, data_dir)}")
        counts.append(spark.table(view).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(report).alias("report_name"), F.lit(view).alias("view_name"), "row_count"))
    return reduce(DataFrame.unionAll, counts)
