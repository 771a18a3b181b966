"""Daily visit forecast per paid source.

A deliberately simple, explainable model that runs entirely as Spark
aggregates: for every paid source, daily visit counts since its first visit
(missing days filled with 0) are fitted by weighted least squares with one level
per weekday and one linear trend shared by all weekdays. A day's weight halves
every ``half_life_days``, so the whole history counts but recent growth leads.
The slope comes from each day's deviation from its weekday's mean visits and mean
day number, so a weekly pattern never leaks into the trend. The forecast for each
of the ``horizon_days`` days after the data ends is that weekday's level moved
along the trend, never below zero. The work grows with days x sources, not with
the number of visits, after the first daily aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_sessions_forecast(sessions: DataFrame, horizon_days: int = 28,
                            half_life_days: int = 180) -> DataFrame:
    """Per paid source and future day: forecast visits, with the fitted trend
    and the weekday's mean visits behind it."""
    paid = sessions.where(F.col("utm_source").isNotNull())
    last_day = sessions.select(F.max(F.to_date("created_at"))).scalar()
    daily = (paid.groupBy("utm_source", F.to_date("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("sessions")))
    sources = daily.groupBy("utm_source").agg(F.min("day").alias("first_day"))
    calendar = sources.select("utm_source",
                              F.explode(F.sequence("first_day", last_day)).alias("day"))
    t = F.datediff("day", last_day).cast("double")
    history = (calendar.join(daily, ["utm_source", "day"], "left")
               .select("utm_source",
                       F.coalesce(F.col("sessions"), F.lit(0)).cast("double").alias("sessions"),
                       t.alias("t"), F.pow(F.lit(2.0), t / half_life_days).alias("w"),
                       F.dayofweek("day").alias("weekday")))
    weekly = (history.groupBy("utm_source", "weekday")
              .agg((F.sum(F.col("w") * F.col("sessions")) / F.sum("w")).alias("weekday_mean"),
                   (F.sum(F.col("w") * F.col("t")) / F.sum("w")).alias("weekday_t")))
    deviations = history.join(weekly, ["utm_source", "weekday"]).select(
        "utm_source", "w",
        (F.col("sessions") - F.col("weekday_mean")).alias("dy"),
        (F.col("t") - F.col("weekday_t")).alias("dt"))
    # Under two weeks no weekday comes twice, so there is no trend to tell from the levels.
    spread = F.sum(F.col("w") * F.col("dt") * F.col("dt"))
    trend = (deviations.groupBy("utm_source")
             .agg(F.when(spread > 1e-9, F.sum(F.col("w") * F.col("dy") * F.col("dt")) / spread)
                  .alias("slope")))
    future = sources.select("utm_source", F.explode(F.sequence(
        F.date_add(last_day, 1), F.date_add(last_day, horizon_days))).alias("forecast_date"))
    with_t = future.select("utm_source", "forecast_date",
                           F.datediff("forecast_date", last_day).cast("double").alias("t"),
                           F.dayofweek("forecast_date").alias("weekday"))
    joined = (with_t.join(weekly, ["utm_source", "weekday"])
              .join(trend, "utm_source"))
    slope = F.coalesce(F.col("slope"), F.lit(0.0))
    level = F.col("weekday_mean") + slope * (F.col("t") - F.col("weekday_t"))
    return (joined.select("utm_source", "forecast_date",
                          F.greatest(level, F.lit(0.0)).alias("forecast_sessions"),
                          slope.alias("trend_per_day"),
                          F.col("weekday_mean"))
            .orderBy("utm_source", "forecast_date"))
