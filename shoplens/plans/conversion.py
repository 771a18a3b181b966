"""Conversion reports: visits, orders and their ratios per period and channel.

All of them rest on ``conversion_by``: visits reduced to their group keys,
joined once to per-visit order totals, then counted and summed. An order
counts in the period of its visit, not its own time, and orders of unknown
visits are ignored.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import calendar as cal
from shoplens.functions.ratios import rounded_ratio
from shoplens.operators.conversion import conversion_by
from shoplens.operators.ranking import previous_value, rank_within
from shoplens.operators.sessions import REVENUE, SESSION, with_session_orders

TS = "created_at"


def _year_month():
    return [cal.year(TS).alias("year"), cal.month(TS).alias("month")]


def _year_quarter():
    return [cal.year(TS).alias("year"), cal.quarter(TS).alias("quarter")]


def _pct(num: str, den: str) -> F.Column:
    return rounded_ratio(num, den, 2, factor=100)


def monthly_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits, orders and orders per hundred visits per calendar month of the visit."""
    agg = conversion_by(sessions, orders, _year_month())
    return (agg.select(
        "year", "month",
        cal.month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
        "total_sessions", "total_orders",
        _pct("total_orders", "total_sessions").alias("conversion_rate"))
        .orderBy("year", "month"))


def quarterly_conversion_change(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Quarterly conversion as a fraction (4 places) and its change from the
    previous listed quarter.

    Missing quarters are not filled: the previous row is used. The first row's
    previous rate is 0, so its percentage change is NULL. The window runs over
    the quarterly aggregate (a few rows per year) in one task.
    """
    agg = conversion_by(sessions, orders, _year_quarter())
    rate = rounded_ratio("total_orders", "total_sessions", 4)
    rated = agg.select("year", "quarter", "total_sessions", "total_orders",
                       rate.alias("conversion_rate"))
    prev = previous_value("conversion_rate", ["year", "quarter"], default=0)
    with_prev = rated.withColumn("previous_cvr", prev.cast(T.DecimalType(10, 4)))
    inc = (F.col("conversion_rate") - F.col("previous_cvr")).cast(T.DecimalType(11, 4))
    return (with_prev
            .withColumn("quarterly_inc", inc)
            .withColumn("quarterly_inc_in_percentage",
                        rounded_ratio("quarterly_inc", "previous_cvr", 2, factor=100,
                                      num_scale=4, den_scale=4, precision=12))
            .orderBy("year", "quarter"))


def quarterly_revenue_efficiency(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Quarterly conversion percentage, revenue, revenue per order and per visit."""
    agg = conversion_by(sessions, orders, _year_quarter())
    return (agg.select(
        "year", "quarter", "total_sessions", "total_orders",
        F.col("total_revenue").alias("total_revenue_usd"),
        _pct("total_orders", "total_sessions").alias("conversion_rate_percentage"),
        rounded_ratio("total_revenue", "total_orders", 2, num_scale=2,
                      precision=22).alias("revenue_per_order_usd"),
        rounded_ratio("total_revenue", "total_sessions", 2, num_scale=2,
                      precision=22).alias("revenue_per_session_usd"))
        .orderBy("year", "quarter"))


def _quarter_channel(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    return conversion_by(sessions, orders,
                         _year_quarter() + [F.col("utm_source"), F.col("utm_campaign")])


def quarterly_channel_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders per quarter, paid source and campaign of the visit (0 when none)."""
    agg = _quarter_channel(sessions, orders)
    return (agg.select("year", "quarter", "utm_source", "utm_campaign", "total_orders")
            .orderBy("year", "quarter", F.desc("total_orders")))


def quarterly_channel_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits, orders and conversion percentage per quarter, source and campaign."""
    agg = _quarter_channel(sessions, orders)
    return (agg.select("year", "quarter", "utm_source", "utm_campaign",
                       "total_sessions", "total_orders",
                       _pct("total_orders", "total_sessions").alias("conversion_rate_percentage"))
            .orderBy("year", "quarter", F.desc("conversion_rate_percentage")))


def device_source_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Conversion per device type and paid source over the whole history."""
    agg = conversion_by(sessions, orders, [F.col("device_type"), F.col("utm_source")])
    return agg.select("device_type", "utm_source", "total_sessions", "total_orders",
                      _pct("total_orders", "total_sessions").alias("conversion_rate_percentage"))


def repeat_visitor_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Conversion of new against returning visitors, per device type."""
    agg = conversion_by(sessions, orders, [F.col("is_repeat_session"), F.col("device_type")])
    return agg.select("is_repeat_session", "device_type", "total_sessions", "total_orders",
                      _pct("total_orders", "total_sessions").alias("conversion_pct"))


def daily_channel_kpis(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits, orders, revenue (0.00 when none) and conversion per day, source and campaign."""
    agg = conversion_by(sessions, orders, [cal.day(TS).alias("visit_date"),
                                           F.col("utm_source"), F.col("utm_campaign")])
    return agg.select(
        "visit_date", "utm_source", "utm_campaign",
        F.col("total_sessions").alias("sessions"),
        F.col("total_orders").alias("orders"),
        F.coalesce(F.col("total_revenue"), F.lit(0).cast(T.DecimalType(22, 2))).alias("revenue"),
        _pct("total_orders", "total_sessions").alias("conversion_pct"))


def year_over_year_quarterly_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Quarterly conversion against the same quarter one year earlier.

    The prior-year value comes from a join of the quarterly aggregate with
    itself shifted by one year, so a missing prior quarter gives NULL instead
    of silently pairing with an older one.
    """
    agg = conversion_by(sessions, orders, _year_quarter())
    rated = agg.select("year", "quarter", "total_sessions", "total_orders",
                       _pct("total_orders", "total_sessions").alias("conversion_pct"))
    prior = rated.select((F.col("year") + 1).alias("year"), "quarter",
                         F.col("conversion_pct").alias("prior_year_pct"))
    joined = rated.join(prior, ["year", "quarter"], "left")
    change = (F.col("conversion_pct") - F.col("prior_year_pct")).cast(T.DecimalType(11, 2))
    return (joined.select("year", "quarter", "total_sessions", "total_orders", "conversion_pct",
                          "prior_year_pct", change.alias("change_points"))
            .orderBy("year", "quarter"))


def conversion_change_drivers(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """What moved each quarter's conversion: traffic between groups, or conversion within them.

    A group is a paid source and device. Each quarter is compared with the last earlier one
    that had visits. ``mix_effect`` is the part due to the group's changed share of visits,
    ``rate_effect`` that due to its changed orders per visit; over a quarter's groups both
    add up to the change in orders per visit. A group without visits in one of the two
    quarters keeps its rate of the other. Visits without a time belong to no quarter.

    The counts of a quarter and group are made once and then stand in two places: in their
    own quarter and, as the previous counts, in the next one.
    """
    group = ["utm_source", "device_type"]
    counts = ["sessions", "orders", "previous_sessions", "previous_orders"]
    now = (conversion_by(sessions, orders, _year_quarter() + [F.col(c) for c in group])
           .where("year IS NOT NULL"))
    later = (Window.orderBy(F.col("year") * 4 + F.col("quarter"))  # one row per quarter and group
             .rangeBetween(1, Window.unboundedFollowing))
    none, seen, placed = F.lit(0).cast("bigint"), F.col("total_sessions"), F.col("total_orders")
    places = [F.struct(at.getField("year").alias("year"), at.getField("quarter").alias("quarter"),
                       *[n.alias(c) for n, c in zip(numbers, counts)])
              for at, numbers in ((F.struct("year", "quarter"), (seen, placed, none, none)),
                                  (F.col("next"), (none, none, seen, placed)))]
    quarter = Window.partitionBy("year", "quarter")
    both = (now.withColumn("next", F.min(F.struct("year", "quarter")).over(later))
            .select(*group, F.inline(F.array(*places))).where("year IS NOT NULL")
            .groupBy("year", "quarter", *group).agg(*[F.sum(c).alias(c) for c in counts])
            .withColumns({total: F.sum(c).over(quarter)
                          for total, c in zip(("n1", "o1", "n0", "o0"), counts)})
            .where("n0 > 0 AND n1 > 0"))
    rate_now, rate_before = (F.when(F.col(n) > 0, F.col(o) / F.col(n)) for o, n in (
        ("orders", "sessions"), ("previous_orders", "previous_sessions")))
    r1, r0 = F.coalesce(rate_now, rate_before), F.coalesce(rate_before, rate_now)
    s1, s0 = F.col("sessions") / F.col("n1"), F.col("previous_sessions") / F.col("n0")
    overall = F.col("o0") / F.col("n0") + F.col("o1") / F.col("n1")
    return (both.select("year", "quarter", *group, *counts,
                        ((s1 - s0) * (r0 + r1 - overall) / 2).alias("mix_effect"),
                        ((r1 - r0) * (s0 + s1) / 2).alias("rate_effect"))
            .orderBy("year", "quarter", *group))


def visitor_cohorts(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return visits and orders of the visitors first seen in each month.

    ``month_offset`` counts calendar months from a visitor's first visit. Visits are summed
    per visitor and month before anything is sorted, so a visitor with a huge history is
    no more than one row per month.
    """
    visits = with_session_orders(
        sessions.select(SESSION, "user_id", F.trunc(F.to_date(TS), "MM").alias("month")), orders)
    monthly = visits.groupBy("user_id", "month").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n_orders").alias("orders"),
        F.sum("revenue").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("user_id"))
    offset = ((F.year("month") - F.year("cohort_month")) * 12
              + F.month("month") - F.month("cohort_month"))
    cohorts = (monthly.withColumn("cohort_month", first)
               .groupBy("cohort_month", offset.alias("month_offset"))
               .agg(F.count(F.lit(1)).alias("visitors"), F.sum("sessions").alias("sessions"),
                    F.sum("orders").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue")))
    # Every visitor of a cohort has a visit at offset 0.
    size = F.max("visitors").over(Window.partitionBy("cohort_month"))
    return (cohorts.withColumn("_size", size)
            .select("cohort_month", "month_offset", "visitors",
                    _pct("visitors", "_size").alias("retention_pct"), "sessions", "orders", "revenue")
            .orderBy("cohort_month", "month_offset"))


def top_channels_per_quarter(sessions: DataFrame, orders: DataFrame, k: int = 3) -> DataFrame:
    """Source and campaign pairs ranked by orders in each quarter; ranks 1..k
    kept, ties included."""
    agg = _quarter_channel(sessions, orders)
    ranked = rank_within(agg, ["year", "quarter"], "total_orders", name="order_rank", k=k)
    return (ranked.select("year", "quarter", "utm_source", "utm_campaign", "total_sessions",
                          "total_orders", F.col("order_rank").cast("int"))
            .orderBy("year", "quarter", "order_rank"))


def ad_content_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits, orders, revenue and conversion per quarter and ad (source,
    campaign and ad id), to compare individual ads inside a campaign."""
    agg = conversion_by(sessions, orders, _year_quarter() + [
        F.col("utm_source"), F.col("utm_campaign"), F.col("utm_content")])
    return (agg.select("year", "quarter", "utm_source", "utm_campaign", "utm_content",
                       "total_sessions", "total_orders",
                       F.col("total_revenue").alias("total_revenue_usd"),
                       _pct("total_orders", "total_sessions").alias("conversion_pct"))
            .orderBy("year", "quarter", "utm_source", "utm_campaign",
                     F.desc("conversion_pct")))


FIRST_TOUCH_CHANNEL = ["utm_source", "utm_campaign", "http_referer"]


def channel_first_touch_revenue(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue of each visitor credited to the channel (source,
    campaign and referrer, NULL a value of its own) of that visitor's first
    visit.

    A visitor is a non-NULL ``user_id`` of the visits table; the first visit is
    the earliest, ties broken by the smaller visit id, and visits without a time
    come last. A visitor's orders are those carrying the same ``user_id``,
    whichever visit they came from. Both sides are reduced to one row per
    visitor by algebraic aggregates (``min_by`` on the visits, ``count``/``sum``
    on the orders), which fold a visitor with a huge history on the map side,
    and are then joined on the visitor.
    """
    first_key = F.struct(F.col("created_at").isNull(), "created_at", SESSION)
    firsts = (sessions.where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.min_by(F.struct(*FIRST_TOUCH_CHANNEL), first_key).alias("_first")))
    bought = (orders.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("_orders"), F.sum("price_usd").alias("_revenue")))
    visitors = firsts.join(bought, "user_id", "left").select(
        *[F.col(f"_first.{c}").alias(c) for c in FIRST_TOUCH_CHANNEL], "_orders", "_revenue")
    per_channel = (visitors.groupBy(*FIRST_TOUCH_CHANNEL)
                   .agg(F.count(F.lit(1)).alias("visitors"),
                        F.count("_orders").alias("buyers"),
                        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
                        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(REVENUE)
                        .alias("revenue_usd")))
    return (per_channel.select(
        *FIRST_TOUCH_CHANNEL, "visitors", "buyers", "orders", "revenue_usd",
        rounded_ratio("buyers", "visitors", 2, factor=100).alias("buyer_pct"),
        rounded_ratio("revenue_usd", "visitors", 2, num_scale=2, precision=22)
        .alias("revenue_per_visitor"))
            .orderBy(F.desc("revenue_usd"), *[F.asc_nulls_first(c) for c in FIRST_TOUCH_CHANNEL]))


def channel_device_subtotals(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits, orders, revenue and conversion per period, channel and device, with all subtotals.

    Periods are months, years and the whole history; source, campaign, referrer and device are
    each a key or totalled, which makes 48 groupings. A totalled column is NULL and its flag is
    1, which tells it from a stored NULL. Visits are counted at the finest grouping first, so
    only these counts, not the visits, are repeated for every grouping.
    """
    flags = {"utm_source": "all_sources", "utm_campaign": "all_campaigns",
             "http_referer": "all_referers", "device_type": "all_devices"}
    finest = conversion_by(sessions, orders, [*_year_month(), *map(F.col, flags)])
    keys = [*(F.col(name) for name in ("year", "month")), *map(F.col, flags)]
    groupings = [[*period, *map(F.col, labels)]
                 for period in ([], keys[:1], keys[:2])
                 for n in range(len(flags) + 1) for labels in combinations(flags, n)]
    totals = finest.groupingSets(groupings, *keys).agg(
        *[F.grouping(name).cast("int").alias(flag) for name, flag in flags.items()],
        F.sum("total_sessions").alias("sessions"), F.sum("total_orders").alias("orders"),
        F.sum("total_revenue").cast(REVENUE).alias("revenue"))
    return totals.withColumn("conversion_pct", _pct("orders", "sessions"))
