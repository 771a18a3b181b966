"""The visit forecast recovers a known weekly pattern and holds up on unseen weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.plans.forecast import daily_sessions_forecast
from shoplens.sources import ShopTables

from .conftest import scale_dir


def test_forecast_recovers_a_steady_weekly_pattern(spark):
    # Made-up visits: source "steady" has 1..7 visits on Monday..Sunday for 52
    # weeks, "gone" one visit long ago, "new" ten a day for the last 60 days, and a
    # few visits carry no source at all.
    start = dt.date(2024, 1, 1)  # a Monday
    rows = []
    for day in range(364):
        date = start + dt.timedelta(days=day)
        for k in range(date.weekday() + 1):
            rows.append((dt.datetime(date.year, date.month, date.day, 9, k), "steady"))
    rows.append((dt.datetime(2022, 5, 1, 8, 0), "gone"))
    rows += [(dt.datetime(2024, 6, 3, 10, 0), None)] * 3
    rows += [(dt.datetime(2024, 12, 29, 10, k) - dt.timedelta(days=day), "new")
             for day in range(60) for k in range(10)]
    sessions = spark.createDataFrame(rows, "created_at timestamp_ntz, utm_source string")
    got = daily_sessions_forecast(sessions, horizon_days=14).collect()
    steady = [r for r in got if r.utm_source == "steady"]
    assert [r.forecast_date for r in steady] == [
        dt.date(2024, 12, 30) + dt.timedelta(days=i) for i in range(14)]
    for r in steady:
        assert abs(r.forecast_sessions - (r.forecast_date.weekday() + 1)) < 1e-9
        assert abs(r.trend_per_day) < 1e-12
    gone = [r for r in got if r.utm_source == "gone"]
    assert len(gone) == 14 and all(r.forecast_sessions < 0.01 for r in gone)
    assert all(abs(r.forecast_sessions - 10) < 1e-6 for r in got if r.utm_source == "new")
    assert {r.utm_source for r in got} == {"steady", "gone", "new"}


def test_forecast_holds_up_on_the_last_four_weeks(spark):
    sessions = ShopTables(spark, scale_dir("sf0.1")).sessions
    cut = sessions.select(F.date_sub(F.max(F.to_date("created_at")), 28)).first()[0]
    train = sessions.where(F.to_date("created_at") <= F.lit(cut))
    actual = (sessions.where(F.col("utm_source").isNotNull()
                             & (F.to_date("created_at") > F.lit(cut)))
              .groupBy("utm_source", F.to_date("created_at").alias("forecast_date"))
              .agg(F.count(F.lit(1)).alias("visits")))

    def total_error(forecast):
        joined = forecast.join(actual, ["utm_source", "forecast_date"], "left")
        return joined.select(F.sum(F.abs(
            F.col("forecast_sessions") - F.coalesce("visits", F.lit(0))))).first()[0]

    forecast = daily_sessions_forecast(train)
    model = total_error(forecast)
    short = total_error(daily_sessions_forecast(train, half_life_days=14))
    recent_mean = (train.where(F.col("utm_source").isNotNull()
                               & (F.to_date("created_at") > F.date_sub(F.lit(cut), 56)))
                   .groupBy("utm_source").agg((F.count(F.lit(1)) / 56).alias("mean")))
    flat = total_error(forecast.select("utm_source", "forecast_date")
                       .join(recent_mean, "utm_source", "left")
                       .select("utm_source", "forecast_date",
                               F.coalesce("mean", F.lit(0.0)).alias("forecast_sessions")))
    level = actual.select(F.sum("visits")).first()[0]
    assert model < short
    assert model <= 1.1 * flat
    assert model / level < 0.15
