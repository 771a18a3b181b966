"""Funnel reports: which pages visits saw and how far they got.

A visit "saw" a page set when one of its hits has exactly one of the set's
URLs. Flags are taken per visit with one aggregate (``max`` of a 0/1
expression), so a visit is one row however many hits it has. Where a report
only needs visits that saw certain pages, the hits are filtered to those URLs
first; the ``IN`` filter is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import calendar as cal
from shoplens.functions.ratios import rounded_ratio, z_two_proportions
from shoplens.operators.funnel import (CART, CHECKOUT_STAGES, PRODUCT_PAGES, SHOP_FUNNEL,
                                       SHOP_PAGES, THANK_YOU, FunnelSpec)
from shoplens.operators.sessions import (PAGEVIEW, SESSION, URL, order_totals, session_rollup)


def _pct(num, den) -> F.Column:
    return rounded_ratio(num, den, 2, factor=100)


def _only_urls(pageviews: DataFrame, urls) -> DataFrame:
    return pageviews.where(F.col(URL).isin(*urls))


def conversion_funnel(pageviews: DataFrame, spec: FunnelSpec = SHOP_FUNNEL) -> DataFrame:
    """Visits that saw each funnel step, per entry segment.

    The segment is the first of ``spec.segments`` whose page set the visit saw
    anywhere (not necessarily its first page), else ``spec.fallback``. Steps
    are independent flags, so a later step can exceed an earlier one.
    ``pageviews`` may also be a per-visit frame that already has the flags.
    """
    needed = [f"saw_{name}" for name in spec.page_sets()]
    if all(c in pageviews.columns for c in needed):
        flags = pageviews
    else:
        flags = session_rollup(pageviews, spec.page_sets())
    segment = None
    for label, page_set in spec.segments:
        condition = F.col(f"saw_{page_set}") == 1
        segment = (F.when(condition, F.lit(label)) if segment is None
                   else segment.when(condition, F.lit(label)))
    segment = segment.otherwise(F.lit(spec.fallback)) if segment is not None else F.lit(
        spec.fallback)
    steps = [F.sum(f"saw_{page_set}").cast("bigint").alias(f"sessions_saw_{name}")
             for name, page_set in spec.steps]
    return (flags.groupBy(segment.alias("landing_segment"))
            .agg(F.count(F.lit(1)).alias("total_sessions"), *steps)
            .orderBy(F.desc("total_sessions"), "landing_segment"))


def product_page_conversion(pageviews: DataFrame, orders: DataFrame,
                            pages: tuple[str, ...] = PRODUCT_PAGES) -> DataFrame:
    """Per product page: visits that saw it, those with any order, and the share."""
    seen = _only_urls(pageviews, pages).select(URL, SESSION).distinct()
    converted = order_totals(orders).select(SESSION, F.lit(1).alias("_ordered"))
    joined = seen.join(converted, SESSION, "left")
    agg = (joined.groupBy(URL)
           .agg(F.count(F.lit(1)).alias("sessions"),
                F.count("_ordered").alias("converted")))
    return agg.select(URL, "sessions", "converted",
                      _pct("converted", "sessions").alias("conversion_pct"))


def funnel_dropoff(pageviews: DataFrame,
                   stages: tuple[tuple[str, tuple[str, ...]], ...] = CHECKOUT_STAGES) -> DataFrame:
    """Visits that saw each stage and every earlier one, and the share lost
    from the previous stage. Hit order is not checked. Always one row per stage.
    """
    urls = [u for _, stage_urls in stages for u in stage_urls]
    pages = {f"stage_{i}": stage_urls for i, (_, stage_urls) in enumerate(stages, 1)}
    flags = session_rollup(_only_urls(pageviews, urls), pages)
    reached = []
    for i in range(1, len(stages) + 1):
        cumulative = F.least(*[F.col(f"saw_stage_{j}") for j in range(1, i + 1)]) if i > 1 \
            else F.col("saw_stage_1")
        reached.append(F.coalesce(F.sum(cumulative), F.lit(0)).cast("bigint").alias(f"s{i}"))
    totals = flags.agg(*reached)
    stack = ", ".join(f"{i}, '{name}', s{i}" for i, (name, _) in enumerate(stages, 1))
    long = totals.selectExpr(f"stack({len(stages)}, {stack}) as (stage_no, stage, sessions)")
    previous = long.withColumn("_previous", F.lag("sessions").over(Window.orderBy("stage_no")))
    return (previous.select(F.col("stage_no").cast("int"), "stage", "sessions",
                            _pct(F.col("_previous") - F.col("sessions"), "_previous")
                            .alias("pct_lost"))
            .orderBy("stage_no"))


def product_page_funnel(pageviews: DataFrame,
                        pages: tuple[str, ...] = PRODUCT_PAGES) -> DataFrame:
    """Per product page: its visits, how many reached the cart and the order
    confirmation (in any order), and both shares."""
    named = {f"page_{i}": (url,) for i, url in enumerate(pages)}
    flags = session_rollup(_only_urls(pageviews, list(pages) + [CART, THANK_YOU]),
                           {**named, "cart": (CART,), "thankyou": (THANK_YOU,)})
    sums = []
    for key in named:
        seen = F.col(f"saw_{key}")
        sums += [F.sum(seen).cast("bigint").alias(f"{key}_sessions"),
                 F.sum(seen * F.col("saw_cart")).cast("bigint").alias(f"{key}_cart"),
                 F.sum(seen * F.col("saw_thankyou")).cast("bigint").alias(f"{key}_ty")]
    totals = flags.agg(*sums)
    stack = ", ".join(f"'{url}', {key}_sessions, {key}_cart, {key}_ty"
                      for key, (url,) in named.items())
    long = totals.selectExpr(
        f"stack({len(named)}, {stack}) as (pageview_url, sessions, to_cart, to_thankyou)")
    return (long.where(F.col("sessions") > 0)
            .select(URL, "sessions", "to_cart", "to_thankyou",
                    _pct("to_cart", "sessions").alias("cart_pct"),
                    _pct("to_thankyou", "sessions").alias("thankyou_pct")))


def billing_test_visits(pageviews: DataFrame, old_page: str, new_page: str) -> DataFrame:
    """The visits that compare two billing pages: visit id, ``billing_page`` and ``saw_thankyou``.

    The window runs from the first hit on the new page to the last hit on the
    old one. Visits that saw only one of the two pages, and whose first billing
    hit (lowest id) falls in the window, are counted for that page.
    """
    hits = _only_urls(pageviews, [old_page, new_page, THANK_YOU])
    start = hits.where(F.col(URL) == new_page).select(F.min("created_at")).scalar()
    end = hits.where(F.col(URL) == old_page).select(F.max("created_at")).scalar()
    is_billing = F.col(URL).isin(old_page, new_page)
    first_billing = F.min(F.when(is_billing, F.struct(PAGEVIEW, "created_at")))
    visits = session_rollup(hits, {"old": (old_page,), "new": (new_page,),
                                   "thankyou": (THANK_YOU,)},
                            extra_aggs=[first_billing.alias("_first_billing")])
    at = F.col("_first_billing.created_at")
    counted = visits.where(((F.col("saw_old") + F.col("saw_new")) == 1)
                           & (at >= start) & (at <= end))
    page = F.when(F.col("saw_old") == 1, F.lit(old_page)).otherwise(F.lit(new_page))
    return counted.select(SESSION, page.alias("billing_page"), "saw_thankyou")


def _completions(visits: DataFrame, *keys: str) -> DataFrame:
    return visits.groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions"),
                                     F.sum("saw_thankyou").cast("bigint").alias("completed"))


def billing_page_test(pageviews: DataFrame, old_page: str = SHOP_PAGES["billing"][0],
                      new_page: str = SHOP_PAGES["billing"][1]) -> DataFrame:
    """Compare two billing pages by the share of their visits that reached the
    order confirmation while both pages were live."""
    agg = _completions(billing_test_visits(pageviews, old_page, new_page), "billing_page")
    return agg.select("billing_page", "sessions", "completed",
                      _pct("completed", "sessions").alias("completion_pct"))


def billing_page_test_by_device(sessions: DataFrame, pageviews: DataFrame,
                                old_page: str = SHOP_PAGES["billing"][0],
                                new_page: str = SHOP_PAGES["billing"][1]) -> DataFrame:
    """The billing page comparison split by device, with a two-proportion z test per device.

    Visits missing from ``sessions`` count under the NULL device. ``z_completion`` is
    the same on both rows of a device and NULL where it saw only one of the pages.
    """
    visits = (billing_test_visits(pageviews, old_page, new_page)
              .join(sessions.select(SESSION, "device_type"), SESSION, "left"))
    device = Window.partitionBy("device_type")

    def of(page: str, column: str) -> F.Column:
        return F.max(F.when(F.col("billing_page") == page, F.col(column))).over(device)

    paired = _completions(visits, "device_type", "billing_page").withColumns({
        "_c0": of(old_page, "completed"), "_n0": of(old_page, "sessions"),
        "_c1": of(new_page, "completed"), "_n1": of(new_page, "sessions")})
    return paired.select(
        "device_type", "billing_page", "sessions", "completed",
        _pct("completed", "sessions").alias("completion_pct"),
        z_two_proportions(*map(F.col, ("_c0", "_n0", "_c1", "_n1"))).alias("z_completion"))


def _visit_flags(sessions: DataFrame, pageviews: DataFrame,
                 pages: dict[str, tuple[str, ...]], keys: list) -> DataFrame:
    """Visits of ``sessions`` reduced to ``keys`` with 0/1 flags from their hits;
    hits of unknown visits are ignored, visits without hits get 0."""
    urls = [u for page_urls in pages.values() for u in page_urls]
    flags = session_rollup(_only_urls(pageviews, urls), pages).select(
        SESSION, *[f"saw_{name}" for name in pages])
    visits = sessions.select(SESSION, *keys)
    joined = visits.join(flags, SESSION, "left")
    return joined.fillna(0, subset=[f"saw_{name}" for name in pages])


def device_funnel(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Visits per device type that saw each funnel page set."""
    pages = {"products": SHOP_PAGES["products"], "product_page": PRODUCT_PAGES,
             "cart": SHOP_PAGES["cart"], "shipping": SHOP_PAGES["shipping"],
             "billing": SHOP_PAGES["billing"], "thankyou": SHOP_PAGES["thankyou"]}
    visits = _visit_flags(sessions, pageviews, pages, [F.col("device_type")])
    return (visits.groupBy("device_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 *[F.sum(f"saw_{name}").cast("bigint").alias(f"saw_{name}") for name in pages]))


def checkout_abandonment(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Share of cart visits that never reached the order confirmation, per
    month of the visit and device type."""
    ts = F.col("created_at")
    flags = session_rollup(_only_urls(pageviews, [CART, THANK_YOU]),
                           {"cart": (CART,), "thankyou": (THANK_YOU,)})
    carts = flags.where(F.col("saw_cart") == 1).select(SESSION, "saw_thankyou")
    visits = sessions.select(SESSION, cal.year(ts).alias("year"), cal.month(ts).alias("month"),
                             "device_type")
    agg = (visits.join(carts, SESSION)
           .groupBy("year", "month", "device_type")
           .agg(F.count(F.lit(1)).alias("cart_sessions"),
                F.sum("saw_thankyou").cast("bigint").alias("completed")))
    return agg.select("year", "month", "device_type", "cart_sessions", "completed",
                      _pct(F.col("cart_sessions") - F.col("completed"), F.col("cart_sessions"))
                      .alias("abandonment_pct"))
