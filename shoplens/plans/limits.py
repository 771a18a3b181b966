"""Confidence limits for revenue per visit, by resampling the visits.

Most visits bring nothing and orders come at few prices, so revenue per visit is far from a
normal distribution in small groups. Drawing visits again and again shows how far the mean
moves by chance alone. Visits of equal revenue are alike, so one pass over the visits counts
how many bring each amount, and each draw takes its numbers of visits from these counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import calendar as cal
from shoplens.functions.ratios import rounded_ratio
from shoplens.operators.sessions import REVENUE, SESSION, with_session_orders

# The chance of a mean below a limit is then right to about 0.001.
DRAWS = 20_000
_CELLS = 2_000_000


def resampled_limits(cents: np.ndarray, visits: np.ndarray, *, draws: int = DRAWS,
                     seed: int = 7) -> tuple[float, float]:
    """Quantiles 0.025 and 0.975 of the mean of as many visits as there are, in cents.

    ``visits[i]`` visits brought ``cents[i]``. Equal input gives equal limits.
    """
    rng, total = np.random.default_rng(seed), int(visits.sum())
    step = max(1, _CELLS // len(cents))
    sums = np.sort(np.concatenate([
        rng.multinomial(total, visits / total, min(step, draws - done)) @ cents
        for done in range(0, draws, step)]))
    low, high = (sums[int(np.ceil(q * draws)) - 1] for q in (0.025, 0.975))
    return float(low / total), float(high / total)


def revenue_per_visit_limits(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per quarter and paid source: visits, mean revenue and its 95% confidence limits.

    Groups without orders have neither mean nor limits. One task holds the distinct revenue
    amounts of one group, whose number depends on prices, not on visits.
    """
    keys = ["year", "quarter", "utm_source"]
    visits = with_session_orders(sessions.select(
        SESSION, cal.year("created_at").alias("year"), cal.quarter("created_at").alias("quarter"),
        "utm_source"), orders)
    amounts = visits.groupBy(*keys, "revenue").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("n_orders").alias("orders"))
    cents = (F.coalesce("revenue", F.lit(0)) * 100).cast("bigint")
    groups = amounts.groupBy(*keys).agg(
        F.sum("visits").alias("sessions"), F.sum("orders").alias("orders"),
        F.sum(F.col("revenue") * F.col("visits")).cast(REVENUE).alias("revenue"),
        F.array_sort(F.collect_list(F.struct(cents.alias("cents"), "visits"))).alias("amounts"))

    @F.pandas_udf("lower double, upper double")
    def limits(cents: pd.Series, visits: pd.Series) -> pd.DataFrame:
        pairs = [resampled_limits(c, v) for c, v in zip(cents, visits)]
        return pd.DataFrame(pairs, columns=["lower", "upper"])

    with_limits = groups.withColumn("limits", limits("amounts.cents", "amounts.visits"))
    sold = F.col("orders") > 0
    return with_limits.select(
        *keys, "sessions",
        F.when(sold, rounded_ratio("revenue", "sessions", 2, num_scale=2, precision=22))
        .alias("revenue_per_session"),
        F.when(sold, F.col("limits.lower") / 100).alias("lower_95"),
        F.when(sold, F.col("limits.upper") / 100).alias("upper_95"))
