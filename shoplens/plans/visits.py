"""Visits rebuilt from page hits, as recorded ones can run for years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import calendar as cal
from shoplens.operators.sessions import PAGEVIEW, SESSION, URL

PAUSE = "INTERVAL '30' MINUTE"


def _half_hour(time: str) -> Column:
    """Wall-clock half hours since the start of 1970."""
    return cal.hour_index(time) * 2 + (F.minute(time) >= 30).cast("int")


def rebuilt_visits(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per run of a visitor's hits with no pause of more than 30 minutes.

    Hits in the same half hour of the clock always belong together, so they are summed up
    first. Only these sums are joined with the visitors and put in order: however many hits a
    crawler sends, or recorded visits it starts, a half hour takes few rows of its timeline.
    Exact repeated hits count once; hits of unknown visits are left out.

    A recorded visit may be seen in several half hours of a rebuilt one. It counts in the
    first, so each sum is kept apart by when its recorded visits were ``seen`` before.
    """
    totals = [F.max("last_at").alias("last_at"), F.min_by("page", "first_id").alias("page"),
              F.min("first_id").alias("first_id"), F.sum("hits").alias("hits")]
    # Computed again after the shuffle, half hours take no room in it.
    half_hour = _half_hour("created_at")
    hits = (pageviews.where("created_at IS NOT NULL").repartition(SESSION, half_hour)
            .withColumn("half_hour", half_hour).dropDuplicates())
    visitors = sessions.select(SESSION, "user_id").where("user_id IS NOT NULL")
    seen = F.lag("half_hour").over(Window.partitionBy(SESSION, "user_id").orderBy("half_hour"))
    parts = (hits.groupBy(SESSION, "half_hour")
             .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
                  F.min(PAGEVIEW).alias("first_id"), F.min_by(URL, PAGEVIEW).alias("page"),
                  F.count(F.lit(1)).alias("hits"))
             .join(visitors, SESSION).withColumn("seen", seen)
             .groupBy("user_id", "half_hour", "seen")
             .agg(F.min("first_at").alias("first_at"), *totals, F.count(F.lit(1)).alias("recorded")))

    timeline = Window.partitionBy("user_id").orderBy("first_at")
    before = F.max("last_at").over(timeline.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.coalesce(F.col("first_at") - before > F.expr(PAUSE), F.lit(True)), F.col("first_at"))
    is_new = F.coalesce(F.col("seen") < _half_hour("visit_start"), F.lit(True))
    return (parts.withColumn("begins", begins)
            .withColumn("visit_start", F.last("begins", ignorenulls=True).over(timeline))
            .withColumn("recorded", F.when(is_new, F.col("recorded")).otherwise(0))
            .groupBy("user_id", "visit_start").agg(*totals, F.sum("recorded").alias("recorded_visits"))
            .select("user_id", "visit_start", F.col("last_at").alias("visit_end"),
                    F.col("page").alias("landing_page"), F.col("hits").alias("pageviews"),
                    "recorded_visits"))
