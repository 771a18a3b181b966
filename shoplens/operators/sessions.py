"""Session-grain building blocks.

Most reports count distinct visits and distinct orders per period or page.
Counting distinct values of several columns in one aggregate makes Spark
multiply every row with an ``Expand`` and shuffle twice. Because visit ids and
order ids are unique, the reports instead reduce their input to one row per
visit first and then use plain ``count`` and ``sum``, which aggregate
partially on the map side before the shuffle.

A hot key (one visit holding a large share of all hits) is harmless here:
every aggregate below is algebraic, so each map task folds its share of the hot
visit into a single partial row before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.funnel import SHOP_PAGES, page_flag
from shoplens.operators.spread import spread

SESSION = "website_session_id"
PAGEVIEW = "website_pageview_id"
ORDER_COLUMNS = ("n_orders", "revenue")
URL = "pageview_url"
REVENUE = T.DecimalType(22, 2)


def order_totals(orders: DataFrame) -> DataFrame:
    """Per visit id found in ``orders``: ``n_orders`` and ``revenue``."""
    return (orders.groupBy(SESSION)
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("price_usd").alias("revenue")))


def with_session_orders(frame: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``n_orders`` (0 if none) and ``revenue`` (NULL if none) to a frame
    with one row per visit.

    Orders are first summed per visit, so the join sees at most one row per
    visit on either side and never multiplies the frame. Spark chooses the join
    strategy from measured sizes: the order totals are broadcast only when
    adaptive execution finds them under the broadcast threshold, otherwise both
    sides are shuffled on the visit id.

    ``orders`` may also be the per-visit totals themselves (with ``n_orders``),
    and a frame that already carries ``n_orders`` is returned unchanged, so
    shared per-visit frames can be computed once and reused.
    """
    if "n_orders" in frame.columns:
        return frame
    totals = orders if "n_orders" in orders.columns else order_totals(orders)
    return (frame.join(totals, SESSION, "left")
            .withColumn("n_orders", F.coalesce(F.col("n_orders"), F.lit(0).cast("bigint"))))


def session_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per visit: ``website_session_id, n_orders, revenue``.

    Orders whose visit is missing from ``sessions`` appear nowhere.
    """
    return (with_session_orders(sessions.select(SESSION), orders)
            .select(SESSION, "n_orders", F.col("revenue").cast(REVENUE).alias("revenue")))


def carried_order_columns(frame: DataFrame) -> list[str]:
    """The per-visit order columns ``frame`` already carries, if any."""
    return [c for c in ORDER_COLUMNS if c in frame.columns]


def distinct_hits(pageviews: DataFrame, *columns: str) -> DataFrame:
    """The hits projected to ``columns``, with exact repeated rows kept once.

    Hardly any hit is a repeat, so they are shuffled first: looking for repeats before that
    would only fill the memory of the tasks that read the table.
    """
    return spread(pageviews.select(*columns), pageviews.count(), *columns).distinct()


def session_rollup(pageviews: DataFrame, pages: dict[str, tuple[str, ...]] | None = None,
                   *, extra_aggs: list | None = None) -> DataFrame:
    """One row per visit seen in ``pageviews``.

    Columns: ``landing_pageview_id`` (lowest hit id), ``landing_page`` (URL of
    that hit, NULL possible), ``last_pageview_id``, ``pageviews`` (rows,
    repeats included), ``is_bounce`` (1 for exactly one row) and one
    ``saw_<name>`` 0/1 flag per entry of ``pages``. Hit times are not used.

    Everything comes out of a single aggregate over the hits; Catalyst drops the
    aggregates a caller does not select.
    """
    url = F.col(URL)
    aggs = [
        F.min(PAGEVIEW).alias("landing_pageview_id"),
        F.min_by(URL, PAGEVIEW).alias("landing_page"),
        F.max(PAGEVIEW).alias("last_pageview_id"),
        F.count(F.lit(1)).alias("pageviews"),
    ]
    for name, urls in (pages or {}).items():
        aggs.append(F.max(page_flag(url, urls)).alias(f"saw_{name}"))
    aggs.extend(extra_aggs or [])
    rolled = pageviews.groupBy(SESSION).agg(*aggs)
    return rolled.withColumn("is_bounce", (F.col("pageviews") == 1).cast("int"))


def session_entry(pageviews: DataFrame) -> DataFrame:
    """Per visit: first hit id and URL, number of hits and bounce flag."""
    return session_rollup(pageviews).select(
        SESSION, "landing_pageview_id", "landing_page", "pageviews", "is_bounce")


def session_page_flags(pageviews: DataFrame,
                       pages: dict[str, tuple[str, ...]] = SHOP_PAGES) -> DataFrame:
    """Per visit: a 0/1 ``saw_<name>`` column for each named page set."""
    rolled = session_rollup(pageviews, pages)
    return rolled.select(SESSION, *[F.col(f"saw_{name}").cast("int") for name in pages])


def session_depth(pageviews: DataFrame) -> DataFrame:
    """Per visit, with exact repeated hits counted once: landing hit and URL,
    ``hits`` (distinct hits) and ``is_bounce`` (exactly one distinct hit)."""
    hits = distinct_hits(pageviews, SESSION, PAGEVIEW, URL)
    rolled = session_rollup(hits)
    return rolled.select(SESSION, "landing_pageview_id", "landing_page",
                         F.col("pageviews").alias("hits"), "is_bounce")
