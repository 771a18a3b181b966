"""Confidence limits for revenue per visit agree with exact chances."""

from __future__ import annotations

import math

import numpy as np

from shoplens import jobs
from shoplens.plans.limits import resampled_limits

from .conftest import scale_dir


def chance_below(sold: int, visits: int, orders: int) -> float:
    """Chance that fewer than ``sold`` of ``visits`` draws hit one of ``orders`` visits."""
    p = orders / visits
    return sum(math.comb(visits, i) * p ** i * (1 - p) ** (visits - i) for i in range(sold))


def test_limits_are_the_quantiles_of_the_exact_distribution():
    for visits, orders in [(3, 1), (40, 3), (400, 21), (900, 899)]:
        low, high = resampled_limits(np.array([0, 5000]), np.array([visits - orders, orders]))
        for limit, q in ((low, 0.025), (high, 0.975)):
            sold = round(limit * visits / 5000)
            assert chance_below(sold, visits, orders) <= q + 0.005
            assert chance_below(sold + 1, visits, orders) >= q - 0.005


def test_limits_match_the_formula_on_normal_amounts():
    """Made-up amounts in a bell shape: limits lie 1.96 standard errors from the mean."""
    cents = np.arange(1, 20_000)
    visits = np.round(1000 * np.exp(-((cents - 10_000) / 2000) ** 2 / 2)).astype(int)
    cents, visits = cents[visits > 0], visits[visits > 0]
    low, high = resampled_limits(cents, visits)
    mean = np.average(cents, weights=visits)
    error = 1.96 * math.sqrt(np.average((cents - mean) ** 2, weights=visits) / visits.sum())
    assert abs(low - mean + error) < 0.05 * error and abs(high - mean - error) < 0.05 * error


def test_report_repeats_itself_and_leaves_groups_without_orders_open(spark):
    rows, again = (sorted(map(tuple, jobs.revenue_per_visit_limits(spark, scale_dir("sf0.01"))
                              .collect()), key=repr) for _ in range(2))
    assert rows == again
    for _, _, _, sessions, mean, low, high in rows:
        assert sessions > 0 and (mean is None) == (low is None) == (high is None)
        if mean is not None:
            assert low <= float(mean) + 0.005 and high >= float(mean) - 0.005
    assert any(row[4] is None for row in rows)
    visits = spark.read.parquet(f"{scale_dir('sf0.01')}/website_sessions.parquet").count()
    assert sum(row[3] for row in rows) == visits
