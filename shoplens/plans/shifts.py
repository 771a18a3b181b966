"""Dates on which a channel's conversion moved to a new level.

A channel's days are cut into stretches of steady conversion. More stretches always fit the
orders better, so each cut has a price, and the best cut is the one with the largest likelihood
less that price. Visits are reduced to one row per channel and day before any search, so the
search sees a few thousand rows a channel however large the shop is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import calendar as cal
from shoplens.functions.ratios import rounded_ratio
from shoplens.operators.conversion import conversion_by

_CLOSE = 1e-6
STRETCHES = ("utm_source string, utm_campaign string, start_date date, end_date date, "
             "sessions long, orders long")


def steady_stretches(visits: np.ndarray, orders: np.ndarray) -> list[int]:
    """First days of the stretches that days with these visits and orders fall into.

    The best cut has the largest sum of ``K ln(K / N)`` over its stretches of N visits and K
    orders, less ``2 ln(days)`` for each after the first. Among cuts equally good to within
    1e-6, the one with the fewest stretches is taken, then that with the earliest dates.
    """
    days = len(visits)
    n = np.concatenate(([0], np.cumsum(visits)))
    k = np.concatenate(([0], np.cumsum(orders)))
    price = 2 * np.log(days)

    def fit(first: int) -> np.ndarray:
        """Fit of the stretches that begin on ``first`` and end after 1, 2, ... days."""
        sold = k[first + 1:] - k[first]
        return sold * np.log(np.maximum(sold, 1) / (n[first + 1:] - n[first]))

    # Best value of the days from i on, and the number of stretches it takes.
    best, count = np.zeros(days + 1), np.zeros(days + 1, dtype=int)
    best[days] = price
    for i in range(days - 1, -1, -1):
        values = fit(i) - price + best[i + 1:]
        at = int(np.argmax(values))
        best[i], count[i] = values[at], count[i + 1 + at] + 1
    # The same with exactly 1, 2, ... stretches, up to the number found.
    exact = np.full((count[0] + 1, days + 1), -np.inf)
    exact[0, days] = price
    for i in range(days - 1, -1, -1):
        exact[1:, i] = (fit(i) - price + exact[:-1, i + 1:]).max(axis=1)
    left = int(np.argmax(exact[:, 0] >= best[0] - _CLOSE))
    starts, gained = [0], 0.0
    while left > 1:
        here = starts[-1]
        values = gained + fit(here) - price + exact[left - 1, here + 1:]
        step = int(np.argmax(values >= best[0] - _CLOSE))
        gained += fit(here)[step] - price
        starts.append(here + 1 + step)
        left -= 1
    return starts


def conversion_shift_dates(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per channel (source and campaign): its stretches of steady conversion.

    Each start date but a channel's first is a shift. Orders count on their visit's date.
    """
    channel = ["utm_source", "utm_campaign"]
    daily = (conversion_by(sessions, orders, [*map(F.col, channel),
                                              cal.day("created_at").alias("visit_date")])
             .select(*channel, "visit_date", "total_sessions", "total_orders"))

    def stretches(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("visit_date", ignore_index=True)
        visits, sold = days["total_sessions"].to_numpy(), days["total_orders"].to_numpy()
        starts = np.array(steady_stretches(visits, sold))
        ends = np.append(starts[1:], len(days)) - 1
        return pd.DataFrame({
            **{name: days[name].iloc[:1].repeat(len(starts)).to_numpy() for name in channel},
            "start_date": days["visit_date"].to_numpy()[starts],
            "end_date": days["visit_date"].to_numpy()[ends],
            "sessions": np.add.reduceat(visits, starts), "orders": np.add.reduceat(sold, starts)})

    found = daily.groupBy(*channel).applyInPandas(stretches, STRETCHES)
    return found.withColumn("conversion_pct",
                            rounded_ratio("orders", "sessions", 2, factor=100))
