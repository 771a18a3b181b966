"""Sales, margin and refund reports over order lines.

Margin is summed per line as ``price_usd - cogs_usd``: a line with unknown
cost drops out of profit but stays in revenue. Lines are aggregated before
they meet the product list, so the join with products sees one row per
product (or product and month), never the raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import calendar as cal
from shoplens.functions.ratios import rounded_ratio

TS = "created_at"
REVENUE = T.DecimalType(22, 2)
PROFIT = T.DecimalType(23, 2)
NET = T.DecimalType(24, 2)


def _zero() -> F.Column:
    return F.lit(0).cast(REVENUE)


def _margin() -> F.Column:
    return F.col("price_usd") - F.col("cogs_usd")


def _revenue_profit() -> list[F.Column]:
    return [F.sum("price_usd").cast(REVENUE).alias("total_revenue"),
            F.sum(_margin()).cast(PROFIT).alias("total_profit")]


def distinct_refunds(refunds: DataFrame) -> DataFrame:
    """Refund rows with exact repeats (a re-sent batch) kept once.

    Only the columns the reports use are kept; rows that repeat a refund id
    are exact copies, so the refund id keeps distinct refunds apart.
    """
    return refunds.select("order_item_refund_id", "order_item_id", "refund_amount_usd").distinct()


def refund_totals(refunds: DataFrame) -> DataFrame:
    """Per refunded line id: ``refund_rows`` and ``refunded_amount``."""
    return (refunds.groupBy("order_item_id")
            .agg(F.count(F.lit(1)).alias("refund_rows"),
                 F.sum("refund_amount_usd").cast(REVENUE).alias("refunded_amount")))


def monthly_sales(items: DataFrame) -> DataFrame:
    """Distinct orders, revenue and margin per calendar month of the line."""
    return (items.groupBy(cal.year(TS).alias("year"), cal.month(TS).alias("month"))
            .agg(F.count_distinct("order_id").alias("number_of_sales"), *_revenue_profit()))


def _product_totals(items: DataFrame) -> DataFrame:
    return (items.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("orders"), *_revenue_profit()))


def product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines sold, revenue, margin and mean line price per listed product.

    ``orders`` counts lines, and ``average_order_value`` is the mean line price
    rounded half away from zero to 6 places. Unlisted products and unsold
    products give no row.
    """
    totals = _product_totals(items)
    joined = totals.join(products.select("product_id", "product_name"), "product_id")
    return (joined.select(
        "product_id", "product_name", "orders", "total_revenue", "total_profit",
        rounded_ratio("total_revenue", "orders", 6, num_scale=2,
                      precision=16).alias("average_order_value"))
        .orderBy(F.desc_nulls_last("total_profit"), "product_id"))


def product_refunds(refunds: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Total refunded amount per listed product, every refund row counted.

    Refunds are summed per line first, so the join with the lines carries at
    most one row per refunded line.
    """
    per_line = refund_totals(refunds)
    per_product = (per_line.join(items.select("order_item_id", "product_id"), "order_item_id")
                   .groupBy("product_id")
                   .agg(F.sum("refunded_amount").cast(REVENUE).alias("total_refund_amount_usd")))
    return (per_product.join(products.select("product_id", "product_name"), "product_id")
            .select("product_id", "product_name", "total_refund_amount_usd")
            .orderBy(F.desc("total_refund_amount_usd"), "product_id"))


def yearly_sales_rank(items: DataFrame) -> DataFrame:
    """Revenue and profit per year, each ranked (ties share a rank, NULL profit last)."""
    yearly = items.groupBy(cal.year(TS).alias("year")).agg(*_revenue_profit())
    by_revenue = Window.orderBy(F.desc_nulls_last("total_revenue"))
    by_profit = Window.orderBy(F.desc_nulls_last("total_profit"))
    return (yearly.select("year", "total_revenue", "total_profit",
                          F.rank().over(by_revenue).alias("revenue_rank"),
                          F.rank().over(by_profit).alias("profit_rank"))
            .orderBy("year"))


def top_products(items: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k listed products with the highest line revenue, ties broken by the
    smaller product id, numbered 1..k."""
    totals = _product_totals(items).join(products.select("product_id", "product_name"),
                                         "product_id")
    order = Window.orderBy(F.desc_nulls_last("total_revenue"), "product_id")
    ranked = totals.withColumn("position", F.row_number().over(order))
    return (ranked.where(F.col("position") <= k)
            .select(F.col("position").cast("int"), "product_id", "product_name",
                    "total_revenue", "total_profit")
            .orderBy("position"))


def product_refund_rate(refunds: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold listed product: lines, refunded lines and their share, gross
    profit, refunded amount (exact repeated refunds once) and net profit."""
    per_line = refund_totals(distinct_refunds(refunds))
    lines = items.select("order_item_id", "product_id", "price_usd", "cogs_usd")
    joined = lines.join(per_line, "order_item_id", "left")
    per_product = (joined.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.count("refunded_amount").alias("refunded_lines"),
                        F.sum(_margin()).cast(PROFIT).alias("gross_profit"),
                        F.coalesce(F.sum("refunded_amount"), _zero()).cast(REVENUE)
                        .alias("refunded_amount")))
    listed = per_product.join(products.select("product_id", "product_name"), "product_id")
    return listed.select(
        "product_id", "product_name", "lines", "refunded_lines",
        rounded_ratio("refunded_lines", "lines", 2, factor=100).alias("refund_rate_pct"),
        "gross_profit", "refunded_amount",
        (F.col("gross_profit") - F.col("refunded_amount")).cast(NET).alias("net_profit"))


def monthly_product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, distinct orders, revenue and margin per listed product and month."""
    monthly = (items.groupBy(cal.year(TS).alias("year"), cal.month(TS).alias("month"),
                             "product_id")
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.count_distinct("order_id").alias("orders"),
                    *_revenue_profit()))
    return (monthly.join(products.select("product_id", "product_name"), "product_id")
            .select("year", "month", "product_id", "product_name", "lines", "orders",
                    "total_revenue", "total_profit"))


def refund_adjusted_monthly_profit(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Monthly revenue and profit with refunds deducted in the month the
    refunded line was sold (exact repeated refunds once, unknown lines ignored)."""
    per_line = refund_totals(distinct_refunds(refunds))
    lines = items.select("order_item_id", "created_at", "price_usd", "cogs_usd")
    joined = lines.join(per_line, "order_item_id", "left")
    monthly = (joined.groupBy(cal.year(TS).alias("year"), cal.month(TS).alias("month"))
               .agg(F.sum("price_usd").cast(REVENUE).alias("revenue"),
                    F.sum(_margin()).cast(PROFIT).alias("gross_profit"),
                    F.coalesce(F.sum("refunded_amount"), _zero()).cast(REVENUE).alias("refunds")))
    return monthly.select(
        "year", "month", "revenue", "gross_profit", "refunds",
        (F.col("gross_profit") - F.col("refunds")).cast(NET).alias("net_profit"),
        rounded_ratio("refunds", "revenue", 2, factor=100, num_scale=2,
                      den_scale=2).alias("refund_pct"))


def _monthly_revenue(items: DataFrame) -> DataFrame:
    return (items.groupBy(cal.year(TS).alias("year"), cal.month(TS).alias("month"))
            .agg(F.sum("price_usd").cast(REVENUE).alias("revenue")))


def month_over_month_sales_growth(items: DataFrame) -> DataFrame:
    """Monthly line revenue and its change from the calendar month just before.

    The previous month is found by a join on the month number minus one, so a
    month without lines leaves a NULL instead of bridging the gap.
    """
    monthly = _monthly_revenue(items).withColumn("_m", F.col("year") * 12 + F.col("month"))
    previous = monthly.select((F.col("_m") + 1).alias("_m"),
                              F.col("revenue").alias("previous_revenue"))
    joined = monthly.join(previous, "_m", "left")
    growth = rounded_ratio(F.col("revenue") - F.col("previous_revenue"), "previous_revenue", 2,
                           factor=100, num_scale=2, den_scale=2, precision=12)
    return (joined.select("year", "month", "revenue", "previous_revenue",
                          growth.alias("growth_pct"))
            .orderBy("year", "month"))


def cumulative_revenue_by_month(items: DataFrame) -> DataFrame:
    """Monthly line revenue with year-to-date and all-time running totals.

    The running windows run over the monthly aggregate (twelve rows a year).
    """
    monthly = _monthly_revenue(items)
    ytd = (Window.partitionBy("year").orderBy("month")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (Window.orderBy("year", "month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly.select("year", "month", "revenue",
                           F.sum("revenue").over(ytd).cast(REVENUE).alias("year_to_date"),
                           F.sum("revenue").over(running).cast(REVENUE).alias("running_total"))
            .orderBy("year", "month"))


def refund_ledger_per_line(refunds: DataFrame, items: DataFrame) -> DataFrame:
    """Per refunded line id: refund rows, amount, line price and a status of
    'unknown_line', 'over_refunded', 'full' or 'partial'."""
    per_line = refund_totals(distinct_refunds(refunds))
    prices = items.select("order_item_id", F.col("price_usd").alias("line_price"))
    joined = per_line.join(prices, "order_item_id", "left")
    status = (F.when(F.col("line_price").isNull(), "unknown_line")
              .when(F.col("refunded_amount") > F.col("line_price"), "over_refunded")
              .when(F.col("refunded_amount") == F.col("line_price"), "full")
              .otherwise("partial"))
    return joined.select("order_item_id", F.col("refund_rows").alias("refunds"),
                         "refunded_amount", "line_price", status.alias("status"))


def repeat_purchase_rate(orders: DataFrame, horizons: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per month of a buyer's first order: buyers, and how many ordered again
    within each horizon (in days) of that first order.

    The first order is the earliest (ties: lowest order id). Whether a buyer came back in time
    shows in the first two orders alone, so every task passes on no more than these, however
    many a buyer has. Orders without a buyer count as one buyer who never comes back.
    """
    in_time = Window.partitionBy("user_id").orderBy("created_at", "order_id")
    nth = (orders.select("user_id", "order_id", "created_at")
           .withColumn("_n", F.dense_rank().over(in_time)).where("_n <= 2"))
    buyers = nth.groupBy("user_id").agg(
        F.max(F.when(F.col("_n") == 1, F.col("created_at"))).alias("first_at"),
        F.max(F.when(F.col("_n") == 2, F.col("created_at"))).alias("second_at"))
    ts = F.col("first_at")
    buyers = buyers.select(ts, *[
        (F.col("user_id").isNotNull() & (F.col("second_at") <= ts + F.make_interval(days=F.lit(n))))
        .cast("int").alias(f"_r{n}") for n in horizons])
    sums = [F.coalesce(F.sum(f"_r{n}"), F.lit(0)).cast("bigint").alias(f"repeat_{n}d")
            for n in horizons]
    monthly = (buyers.groupBy(cal.year(ts).alias("year"), cal.month(ts).alias("month"))
               .agg(F.count(F.lit(1)).alias("buyers"), *sums))
    shares = [rounded_ratio(f"repeat_{n}d", "buyers", 2, factor=100).alias(f"repeat_{n}d_pct")
              for n in horizons]
    return monthly.select("*", *shares).orderBy("year", "month")


def refund_lag_by_product(refunds: DataFrame, items: DataFrame, products: DataFrame,
                          accuracy: int = 10_000) -> DataFrame:
    """Per listed product and quarter of the refunded line: refunds (exact
    repeats once), and the median, 90th percentile and maximum days from the
    order line to its refund (quantiles estimated with rank error
    1/``accuracy``)."""
    distinct = refunds.select("order_item_refund_id", "order_item_id",
                              F.col("created_at").alias("refunded_at")).distinct()
    lines = items.select("order_item_id", "product_id", "created_at")
    lagged = distinct.join(lines, "order_item_id").withColumn(
        "lag_days", F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("refunded_at")) / 86_400_000_000)
    ts = F.col("created_at")
    q = F.percentile_approx("lag_days", [0.5, 0.9], accuracy)
    per_product = (lagged.groupBy("product_id", cal.year(ts).alias("year"),
                                  cal.quarter(ts).alias("quarter"))
                   .agg(F.count(F.lit(1)).alias("refunds"), q.alias("_q"),
                        F.max("lag_days").alias("max_lag_days")))
    return (per_product.join(products.select("product_id", "product_name"), "product_id")
            .select("product_id", "product_name", "year", "quarter", "refunds",
                    F.col("_q")[0].alias("median_lag_days"), F.col("_q")[1].alias("p90_lag_days"),
                    "max_lag_days")
            .orderBy("product_id", "year", "quarter"))


def product_cross_sell(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per quarter of the order, primary product and product sold beside it:
    orders of that primary product, those that also carried the other product
    on a non-primary line, and that share as a percentage.

    Each order contributes one pair per distinct cross-sold product, so the
    work grows with the order lines, never with pairs inside a group. Lines of
    orders missing from ``orders`` are ignored; a product on several extra
    lines of one order counts once.
    """
    ts = F.col("created_at")
    per_order = orders.select("order_id", "primary_product_id",
                              cal.year(ts).alias("year"), cal.quarter(ts).alias("quarter"))
    key = ["year", "quarter", "primary_product_id"]
    primary = per_order.groupBy(*key).agg(F.count(F.lit(1)).alias("primary_orders"))
    extras = (items.where(F.col("is_primary_item") == 0)
              .select("order_id", F.col("product_id").alias("cross_sell_product_id"))
              .distinct())
    pairs = (extras.join(per_order, "order_id")
             .groupBy(*key, "cross_sell_product_id")
             .agg(F.count(F.lit(1)).alias("cross_sell_orders")))
    return (pairs.join(primary, key)
            .select(*key, "cross_sell_product_id", "primary_orders", "cross_sell_orders",
                    rounded_ratio("cross_sell_orders", "primary_orders", 2, factor=100)
                    .alias("attach_rate_pct"))
            .orderBy(*key, "cross_sell_product_id"))
