"""Data-quality reports: reconciliations, tracking audits and orphan records.

They look for the faults a clickstream collects in practice: orders whose
lines disagree, page hits of unknown visits, hits that arrive out of order,
refunds of unknown lines. Reference checks are anti/semi joins on the id
columns; nothing is sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import calendar as cal
from shoplens.functions.ratios import rounded_ratio
from shoplens.operators.funnel import THANK_YOU
from shoplens.operators.sequence import DEFAULT_BLOCK_BITS, prior_max
from shoplens.operators.sessions import PAGEVIEW, SESSION, URL
from shoplens.operators.spread import spread


def order_line_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per month of the order: orders, orders whose line count and price agree
    with their lines, the rest, and lines (by their own month) of no order."""
    per_order = (items.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("_lines"), F.sum("price_usd").alias("_price")))
    joined = orders.select("order_id", "created_at", "items_purchased", "price_usd").join(
        per_order, "order_id", "left")
    matches = F.when(F.col("_lines").isNull(), F.col("items_purchased") == 0).otherwise(
        (F.col("items_purchased") == F.col("_lines")) & (F.col("price_usd") == F.col("_price")))
    ts = F.col("created_at")
    monthly = (joined.groupBy(cal.year(ts).alias("year"), cal.month(ts).alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.count_if(F.coalesce(matches, F.lit(False))).alias("matched")))
    orphans = (items.join(orders.select("order_id"), "order_id", "left_anti")
               .groupBy(cal.year(ts).alias("year"), cal.month(ts).alias("month"))
               .agg(F.count(F.lit(1)).alias("lines_without_order")))
    return (monthly.join(orphans, ["year", "month"], "left")
            .select("year", "month", "orders", "matched",
                    (F.col("orders") - F.col("matched")).alias("mismatched"),
                    F.coalesce(F.col("lines_without_order"), F.lit(0)).cast("bigint")
                    .alias("lines_without_order"))
            .orderBy("year", "month"))


def orders_without_thankyou(orders: DataFrame, pageviews: DataFrame,
                            sessions: DataFrame) -> DataFrame:
    """Orders whose visit never logged the order confirmation page exactly,
    with whether the visit is known at all."""
    confirmed = pageviews.where(F.col(URL) == THANK_YOU).select(SESSION).distinct()
    missing = orders.select("order_id", SESSION, "created_at").join(
        confirmed, SESSION, "left_anti")
    known = sessions.select(SESSION, F.lit(True).alias("has_session"))
    return (missing.join(known, SESSION, "left")
            .select("order_id", SESSION, "created_at",
                    F.coalesce(F.col("has_session"), F.lit(False)).alias("has_session")))


def sessions_pageviews_reconciliation(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """One row comparing visits with page hits: visits with no hits, hit
    visits with no visit row, rows, distinct rows and distinct NULL-URL rows.

    Three passes: one full outer join of visit ids with the distinct hit visit
    ids gives all four id counts, one count of the raw hits and one aggregate
    over the distinct hits. Each is a scalar subquery returning a struct, run
    once and read field by field.
    """
    spark = sessions.sparkSession
    visit_ids = sessions.select(SESSION, F.lit(True).alias("_visit"))
    hit_ids = pageviews.select(SESSION).distinct().withColumn("_hit", F.lit(True))
    both = visit_ids.join(hit_ids, SESSION, "full")
    is_visit, is_hit = F.col("_visit").isNotNull(), F.col("_hit").isNotNull()
    ids = both.select(F.struct(
        F.count_if(is_visit).alias("sessions"),
        F.count_if(is_visit & ~is_hit).alias("sessions_without_hits"),
        F.count_if(is_hit).alias("hit_sessions"),
        F.count_if(is_hit & ~is_visit).alias("unknown_hit_sessions"))).scalar()
    raw = pageviews.select(F.count(F.lit(1))).scalar()
    # Rows that repeat a hit id are exact copies, so distinct rows are the
    # distinct (id, URL-is-NULL) pairs; hashing two small columns instead of
    # whole rows keeps the shuffle narrow.
    hit_keys = pageviews.select(PAGEVIEW, F.col(URL).isNull().alias("_null_url")).distinct()
    distinct = hit_keys.select(F.struct(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_null_url")).alias("null_url"))).scalar()
    return spark.range(1).select(
        ids["sessions"].alias("sessions"),
        ids["sessions_without_hits"].alias("sessions_without_hits"),
        ids["hit_sessions"].alias("hit_sessions"),
        ids["unknown_hit_sessions"].alias("unknown_hit_sessions"),
        raw.cast("bigint").alias("hit_rows"),
        distinct["rows"].alias("distinct_hits"),
        distinct["null_url"].alias("null_url_hits"))


def late_pageviews_report(pageviews: DataFrame, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """Per day: distinct hits, hits that arrived out of order within their
    visit (an earlier id carries a later time) and their share.

    The latest time among earlier hits of the same visit comes from the
    block-partitioned ``prior_max``, so one enormous visit never lands in a
    single task.
    """
    hits = pageviews.select(SESSION, PAGEVIEW, "created_at")
    marked = prior_max(hits, SESSION, PAGEVIEW, "created_at", name="_prior_latest",
                       block_bits=block_bits, dedupe=True)
    late = F.col("created_at") < F.col("_prior_latest")
    daily = (marked.groupBy(cal.day("created_at").alias("hit_date"))
             .agg(F.count(F.lit(1)).alias("hits"),
                  F.count_if(F.coalesce(late, F.lit(False))).alias("late_hits")))
    return (daily.withColumn("late_pct", rounded_ratio("late_hits", "hits", 2, factor=100))
            .orderBy("hit_date"))


def hits_of_unknown_visits(pageviews: DataFrame, sessions: DataFrame,
                           block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """The hits whose visit is not among ``sessions``.

    Visits are looked up once per block of hit ids, and hits are then matched by visit and
    block, so that the hits of one enormous visit never meet in a single task.
    """
    rows, block = pageviews.count(), "_block"
    hits = pageviews.withColumn(
        block, F.coalesce(F.shiftright(PAGEVIEW, block_bits), F.lit(0).cast("long")))
    dealt = spread(hits, rows, SESSION, block)
    known = (spread(dealt.select(SESSION, block).distinct(), rows, SESSION)
             .join(spread(sessions.select(SESSION), rows, SESSION), SESSION, "left_semi"))
    return dealt.join(known, [SESSION, block], "left_anti").select(*pageviews.columns)


def quarantine_candidates(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                          items: DataFrame, refunds: DataFrame,
                          products: DataFrame) -> dict[str, DataFrame]:
    """Per checked table, its failing rows (exact repeats once) with a
    ``reason`` column; a row with several faults appears once per reason.

    Each check filters or anti-joins first and de-duplicates only the few
    failing rows it found, so no whole table is shuffled for de-duplication.
    """
    visit_ids = sessions.select(SESSION)

    def failing(rows: DataFrame, reason: str) -> DataFrame:
        return rows.distinct().withColumn("reason", F.lit(reason))

    return {
        "website_pageviews": failing(pageviews.where(F.col(URL).isNull()), "null_url")
        .unionByName(failing(hits_of_unknown_visits(pageviews, sessions), "unknown_session")),
        "shop_orders": failing(orders.join(visit_ids, SESSION, "left_anti"), "unknown_session"),
        "order_items": failing(items.join(products.select("product_id"), "product_id",
                                          "left_anti"), "unknown_product"),
        "order_item_refunds": failing(refunds.join(items.select("order_item_id"),
                                                   "order_item_id", "left_anti"), "unknown_line"),
    }


_RECORD_ID = {
    "website_pageviews": PAGEVIEW,
    "shop_orders": "order_id",
    "order_items": "order_item_id",
    "order_item_refunds": "order_item_refund_id",
}


def quarantine_orphans(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                       items: DataFrame, refunds: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (table_name, record_id, reason) of a record that breaks a
    reference or lacks a page path."""
    return listed_faults(
        quarantine_candidates(sessions, pageviews, orders, items, refunds, products))


def listed_faults(failing: dict[str, DataFrame]) -> DataFrame:
    """The failing rows of all tables as (table_name, record_id, reason)."""
    parts = [frame.select(F.lit(name).alias("table_name"),
                          F.col(_RECORD_ID[name]).alias("record_id"), "reason")
             for name, frame in failing.items()]
    listing = parts[0]
    for part in parts[1:]:
        listing = listing.unionByName(part)
    return listing.distinct()


def passed_rows(name: str, table: DataFrame, failing: DataFrame) -> DataFrame:
    """Rows of ``table`` without any fault: those not among ``failing``."""
    key = _RECORD_ID[name]
    return table.join(failing.select(key).distinct(), key, "left_anti")
