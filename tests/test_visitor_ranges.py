"""Distinct visitors over ranges of dates stay within two percent of the exact count."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans.visitors import daily_visitors, visitors_between, visitors_by_month_range
from shoplens.sources.schemas import WEBSITE_SESSIONS

from .conftest import scale_dir


def test_month_ranges_match_exact_counts(spark, duck_sf001):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in
           jobs.visitors_by_date_range(spark, scale_dir("sf0.01")).collect()}
    exact = duck_sf001.execute("""
        WITH m AS (SELECT DISTINCT date_trunc('month', created_at)::DATE AS d FROM website_sessions)
        SELECT a.d, b.d, count(*), count(DISTINCT user_id)
        FROM m AS a JOIN m AS b ON a.d <= b.d
        JOIN website_sessions ON created_at >= a.d AND created_at < b.d + INTERVAL 1 MONTH
        GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for first, last, sessions, visitors in exact:
        assert got[first, last][0] == sessions
        assert abs(got[first, last][1] - visitors) <= 0.02 * visitors


def test_any_range_comes_from_the_summaries(spark, duck_sf001):
    days = daily_visitors(spark.read.parquet(f"{scale_dir('sf0.01')}/website_sessions.parquet"))
    days = days.cache()
    rng = random.Random(3)
    for _ in range(6):
        first = dt.date(2021, 3, 1) + dt.timedelta(days=rng.randrange(1400))
        last = first + dt.timedelta(days=rng.randrange(900))
        sessions, visitors = visitors_between(days, first, last).first()
        exact = duck_sf001.execute(
            "SELECT count(*), count(DISTINCT user_id) FROM website_sessions "
            "WHERE created_at::DATE BETWEEN ? AND ?", [first, last]).fetchone()
        assert sessions == exact[0] and abs(visitors - exact[1]) <= 0.02 * exact[1]
    assert tuple(visitors_between(days, dt.date(1990, 1, 1), dt.date(1990, 2, 1)).first()) == (0, 0)


def test_many_visitors_and_an_empty_table(spark):
    """Made-up visits of 300,000 visitors on two days, a third of them on both."""
    ids = spark.range(400_000).select(
        (F.col("id") % 300_000).alias("user_id"),
        F.when(F.col("id") < 200_000, F.lit(dt.datetime(2022, 1, 31)))
        .otherwise(F.lit(dt.datetime(2022, 2, 1))).cast("timestamp_ntz").alias("created_at"))
    rows = {tuple(r)[:2]: r for r in visitors_by_month_range(daily_visitors(ids)).collect()}
    whole = rows[dt.date(2022, 1, 1), dt.date(2022, 2, 1)]
    assert len(rows) == 3 and whole.sessions == 400_000
    assert abs(whole.unique_visitors - 300_000) < 6_000
    empty = spark.createDataFrame([], WEBSITE_SESSIONS)
    assert visitors_by_month_range(daily_visitors(empty)).isEmpty()
