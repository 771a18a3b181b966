"""Distinct visitors over any range of dates, from stored daily summaries.

Distinct counts of single days can't be added up, but sketches of their visitors can be merged.
One sketch a day is stored; any range then needs only its days' sketches, not the visits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import calendar as cal

# 2**17 registers give a standard error of 0.3%, so 2% is more than six of them.
PRECISION = 17


def daily_visitors(sessions: DataFrame) -> DataFrame:
    """Per calendar date: its visits and a sketch of its visitors (128 KB at most)."""
    return (sessions.groupBy(cal.day("created_at").alias("visit_date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.hll_sketch_agg("user_id", PRECISION).alias("visitors")))


def visitors_between(days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row with the visits and estimated distinct visitors from ``first`` to ``last``."""
    return (days.where(F.col("visit_date").between(F.lit(first), F.lit(last)))
            .agg(F.coalesce(F.sum("sessions"), F.lit(0)).alias("sessions"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("visitors")), F.lit(0))
                 .cast("double").alias("unique_visitors")))


def visitors_by_month_range(days: DataFrame) -> DataFrame:
    """Visits and distinct visitors from every month with visits to every later one.

    Days are merged into months once. From each first month a running union then adds one
    month at a time, so the work depends on the length of the calendar alone.
    """
    months = (days.groupBy(F.trunc("visit_date", "month").alias("to_month"))
              .agg(F.sum("sessions").alias("sessions"), F.hll_union_agg("visitors").alias("visitors")))
    first_months = F.collect_list("to_month").over(Window.orderBy("to_month"))
    ranges = (months.withColumn("first_months", first_months)
              .withColumn("from_month", F.explode("first_months")))
    so_far = (Window.partitionBy("from_month").orderBy("to_month")
              .rowsBetween(Window.unboundedPreceding, 0))
    return ranges.select(
        "from_month", "to_month", F.sum("sessions").over(so_far).alias("sessions"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors").over(so_far)).cast("double")
        .alias("unique_visitors"))
